"""Cohorts: groups of authors whose release years make them structurally equivalent in the graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfscope.functions import headers
from shelfscope.plans.joins import LookupTable, aggregate_matches
from shelfscope.plans.layout import select_without_pushdown
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics

WINDOW_YEARS = 10


def validate_window(window: int) -> int:
    """Require a window of at least one year and cap it at ``CALENDAR_YEARS``."""
    if window < 1:
        raise ValueError(f"the window must be at least 1 year, not {window}")
    return min(window, headers.CALENDAR_YEARS)


def author_year_columns() -> list[Column]:
    """Return expressions that parse ``author`` and ``year`` from the ``text`` column."""
    return [headers.extract_header_field("author"), headers.loose_year().alias("year")]


def author_years(books: DataFrame) -> DataFrame:
    """Return ``(file_name, author, year)`` for books with both an author and a year."""
    return select_without_pushdown(books, "file_name", *author_year_columns()).dropna(
        subset=["author", "year"]
    )


def careers(dated_books: DataFrame) -> DataFrame:
    """Return ``(author, years)`` with sorted, distinct release years (at most 10,000 per author)."""
    return dated_books.groupBy("author").agg(
        sort_array(collect_set("year")).alias("years")
    )


def _years_at_offsets(
    years: Column | str, start_offset: int, end_offset: int
) -> Column:
    year_ranges = transform(
        years, lambda year: sequence(year + start_offset, year + end_offset)
    )
    return array_distinct(flatten(year_ranges))


def years_after(years: Column | str, window: int) -> Column:
    """Return the distinct years that are 1 to ``window`` years after any of ``years``.

    An author of ``years`` influences the authors with a book in one of the returned years.
    """
    return _years_at_offsets(years, 1, window)


def years_before(years: Column | str, window: int) -> Column:
    """Return the distinct years that are 1 to ``window`` years before any of ``years``.

    An author of ``years`` is influenced by the authors with a book in one of the returned years.
    """
    return _years_at_offsets(years, -1, -window)


def canonicalize_years(years: Column, window: int) -> Column:
    """Return a canonical array of years that yields exactly the same edges as the sorted ``years``.

    The years are sessionized, starting a new session at each gap longer than the window. No window
    fits between consecutive books in a session, so only its first and last year matter. The years
    in between are replaced by evenly spaced ones, which maps many inputs to the same array.
    """

    def find_session_boundaries(offset: int) -> Column:
        def is_boundary(year: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(years, index + offset) - year) > window, lit(True)
            )

        return F.filter(years, is_boundary)

    sessions = zip_with(
        find_session_boundaries(-1),
        find_session_boundaries(1),
        lambda first, last: array_union(
            sequence(first, last, lit(window)), array(last)
        ),
    )
    return flatten(sessions)


def canonical_author_years(dated_books: DataFrame, window: int) -> DataFrame:
    """Return ``(author, years)`` with the years normalized by :func:`canonicalize_years`."""
    return careers(dated_books).withColumn(
        "years", canonicalize_years(col("years"), validate_window(window))
    )


class CohortGraph:
    """The author graph with each cohort collapsed into one node.

    ``members`` has ``author``, ``years`` and any extra columns; authors that match on every column
    except ``author`` form a cohort. ``cohorts`` adds a ``cohort`` ID, its ``size`` and its
    ``first_author`` by name. This handles skewed years: a year shared by a third of all authors
    yields a few large cohorts and costs no more than any other year.
    """

    def __init__(self, members: DataFrame, window: int = WINDOW_YEARS):
        self.window = validate_window(window)
        self.members = checkpoint(members)
        self.key = [name for name in members.columns if name != "author"]
        grouped = self.members.groupBy(*self.key).agg(
            count("*").alias("size"), F.min("author").alias("first_author")
        )
        self.cohorts, metrics = materialize_with_metrics(
            grouped.withColumn("cohort", monotonically_increasing_id()),
            cohorts=count("*"),
            authors=F.sum("size"),
            largest=F.max("size"),
        )
        self.cohort_count: int = metrics["cohorts"]
        self.author_count: int = metrics["authors"] or 0
        self.largest_cohort: int = metrics["largest"] or 0

    @classmethod
    def of(cls, dated_books: DataFrame, window: int = WINDOW_YEARS) -> CohortGraph:
        """Build the graph from the ``(author, year)`` rows of ``dated_books``."""
        return cls(canonical_author_years(dated_books, window), window)

    def links(self, directed: bool = True) -> DataFrame:
        """Return the cohort pairs connected by edges; see :meth:`links_through` for the schema.

        If ``directed`` is false, an edge in either direction produces links in both.
        """
        adjacent_years = years_after("years", self.window)
        if not directed:
            adjacent_years = array_union(
                adjacent_years, years_before("years", self.window)
            )
        return self.links_through(explode(adjacent_years).alias("year"))

    def links_through(
        self, year_generator: Column, **aggregations: Column
    ) -> DataFrame:
        """Link each cohort to those with a book in a ``year`` produced by ``year_generator``.

        Every author of ``source`` has edges to ``fan_out`` authors of ``target``, and every author
        of ``target`` has edges from ``fan_in`` authors of ``source``. The result also includes
        ``source_size``, ``target_size`` and the ``aggregations`` computed over the matching years.
        A cohort with multiple authors may have a self-loop.
        """
        sources, targets = (
            self.cohorts.select(
                col("cohort").alias(endpoint),
                col("size").alias(f"{endpoint}_size"),
                generator,
            )
            for endpoint, generator in (
                ("source", year_generator),
                ("target", explode("years").alias("year")),
            )
        )
        size_aggs = {name: F.max(name) for name in ("source_size", "target_size")}
        pairs = aggregate_matches(
            sources,
            targets,
            "year",
            ("source", "target"),
            self.cohort_count,
            size_aggs | aggregations,
        )
        self_loop = (col("source") == col("target")).cast("long")
        return pairs.withColumns(
            {
                "fan_out": col("target_size") - self_loop,
                "fan_in": col("source_size") - self_loop,
            }
        ).filter(col("fan_out") > 0)

    def per_author(self, cohort_values: DataFrame) -> DataFrame:
        """Left-join ``cohort_values`` to each cohort's members, with nulls for unmatched cohorts."""
        enriched_cohorts = self.cohorts.select(
            "cohort", *self.key, col("size").alias("_size")
        ).join(cohort_values, "cohort", "left")
        return (
            LookupTable(enriched_cohorts, self.key, load="_size")
            .join(self.members)
            .drop("cohort", "_size")
        )

    def split(self, split_counts: DataFrame) -> CohortGraph:
        """Return an equivalent graph with cohorts split into smaller ones by author hash.

        ``split_counts`` has ``(cohort, pieces)``, where ``pieces`` is the number of hash buckets.
        """
        bucket = pmod(xxhash64("author"), coalesce("pieces", lit(1)))
        members = self.per_author(split_counts).select(
            "author", *self.key, bucket.alias("piece")
        )
        return CohortGraph(members, self.window)


def explode_endpoints(
    source_columns: dict[str, Column], target_columns: dict[str, Column]
) -> Column:
    """Explode each link into one row per endpoint, with ``cohort`` and that endpoint's columns."""
    rows = [
        struct(
            col(endpoint).alias("cohort"),
            *(columns[name].alias(name) for name in source_columns),
        )
        for endpoint, columns in (
            ("source", source_columns),
            ("target", target_columns),
        )
    ]
    return inline(array(*rows))
