"""Join strategies for skewed keys."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from shelfscope.plans.layout import block_count, get_task_count
from shelfscope.plans.scratch import checkpoint, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.shelfscope.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 500_000
BLOCK_SIZE = 1024
PACKS_PER_GRID_CELL = 64
KEYS_PER_BLOOM_WORD = 2
MAX_BLOOM_WORDS = 1 << 22


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(kind, StructType):
        size = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        size = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
    else:
        return lit(8)
    return coalesce(size.cast("long"), lit(0)) + 16


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    sizes = [
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    ]
    return coalesce(F.sum(sum(sizes)), lit(0))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _deterministic_parts(value: Column, kind: DataType) -> list[Column]:
    """Extract integral, string and binary fields. Floats can vary with summation order."""
    element_type = kind.elementType if isinstance(kind, ArrayType) else kind
    if not isinstance(element_type, StructType):
        return (
            [value]
            if isinstance(element_type, (IntegralType, StringType, BinaryType))
            else []
        )
    wrap_type = (lambda dtype: dtype) if element_type is kind else ArrayType
    return [
        x
        for field in element_type
        for x in _deterministic_parts(value[field.name], wrap_type(field.dataType))
    ]


def _deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Hash each row to a salt in ``[0, num_salts)`` that is stable across task retries."""
    hash_cols = [
        x
        for field in df.schema
        for x in _deterministic_parts(col(field.name), field.dataType)
    ]
    return pmod(xxhash64(*hash_cols), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), num_salts - 1))


class LookupTable:
    """A lookup table with few rows per key, for joining to a large, skewed DataFrame.

    The table is materialized once and its size is compared with ``spark.shelfscope.broadcastBytes``:

    1. If it fits, it is broadcast.
    2. If its most frequent keys fit and cover most rows (e.g. common terms in a vocabulary), they
       are broadcast and only the remaining rows are shuffled.
    3. In a shuffle join, each hot key is salted in proportion to its row count.

    ``load`` is the estimated row count per key on the large side: either a column of the table or
    a constant for all keys. If omitted, a shuffle join computes the counts first.
    """

    def __init__(
        self, table: DataFrame, on: str | Sequence[str], load: str | int | None = None
    ):
        self.keys = [on] if isinstance(on, str) else list(on)
        self._knows_load = load is not None
        self._load = col(load) if isinstance(load, str) else lit(load or 0)
        self.table, metrics = materialize_with_metrics(
            table,
            rows=count("*"),
            bytes=estimate_total_bytes(table),
            load=F.max(self._load),
        )
        self.rows: int = metrics["rows"]
        self.heaviest_load: int = metrics["load"] or 0
        self.fits_in_memory = metrics["bytes"] <= get_broadcast_limit(
            table.sparkSession
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Compute ``rows.join(table, on, how)`` for an inner, left, left semi or left anti join.

        Unless the table fits in memory, ``rows`` may be read twice.
        """
        if self.fits_in_memory:
            return rows.join(broadcast(self.table), self.keys, how)
        if self._least_heavy_load is None:
            return self._shuffled_join(rows, self.table, self.heaviest_load, how)

        is_frequent = self._load >= self._least_heavy_load
        frequent_df = broadcast(self.table.filter(is_frequent))
        remaining_df = rows.join(frequent_df, self.keys, "left_anti")
        shuffled_df = self._shuffled_join(
            remaining_df, self.table.filter(~is_frequent), self._least_heavy_load, how
        )
        if how == "left_anti":
            return shuffled_df
        return rows.join(
            frequent_df, self.keys, "inner" if how == "left" else how
        ).unionByName(shuffled_df)

    def join_few(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Run :meth:`join` with a prefilter, for wide rows with a low match rate.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead.
        Only rows that pass the filter are shuffled and joined exactly; the rest skip the shuffle.
        """
        if self.fits_in_memory:
            return self.join(rows, how)
        candidates_df, unmatched_df = self.sift(rows)
        joined_df = self.join(candidates_df, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        word_index, mask = self._sieve_cell()
        joined_df = rows.withColumn("_word", word_index).join(
            broadcast(self._sieve), "_word", "left"
        )
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined_df.filter(condition).drop("_word", "_bits")
            for condition in (may_match, ~may_match)
        )

    def _sieve_cell(self) -> tuple[Column, Column]:
        """Return the index of a key's 64-bit Bloom filter word and its mask of up to four bits."""
        keys = [col(key).cast(self.table.schema[key].dataType) for key in self.keys]
        num_words = min(self.rows // KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)
        shifts = [shiftright(F.hash(*keys), 6 * i) for i in range(4)]
        bits = [
            call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
        ]
        return pmod(xxhash64(*keys), lit(num_words)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    @cached_property
    def _sieve(self) -> DataFrame:
        """The Bloom filter, at most 64 MB of raw values. Saturation only adds false positives."""
        word_index, mask = self._sieve_cell()
        by_word = self.table.groupBy(word_index.alias("_word"))
        return checkpoint(by_word.agg(bit_or(mask).alias("_bits")))

    @cached_property
    def _least_heavy_load(self) -> int | None:
        """The minimum ``load`` for a key to be broadcast, or None if too few keys fit to benefit."""
        if self.heaviest_load <= 1:
            return None
        log2_load = (length(F.bin(self._load)) - 1).alias("power")
        buckets_df = self.table.groupBy(log2_load).agg(
            estimate_total_bytes(self.table), F.sum(self._load)
        )
        exponents, sizes, loads = zip(*sorted(buckets_df.collect(), reverse=True))
        cutoff = bisect_right(
            list(accumulate(sizes)), get_broadcast_limit(self.table.sparkSession)
        )
        return (
            2 ** exponents[cutoff - 1] if 2 * sum(loads[:cutoff]) > sum(loads) else None
        )

    def _shuffled_join(
        self, rows: DataFrame, table: DataFrame, max_load: int, how: str
    ) -> DataFrame:
        if not self._knows_load:
            hot_keys_df = self._hot_keys(rows, count("*"))
        elif max_load > ROWS_PER_SALT:
            hot_keys_df = self._hot_keys(table, F.max(self._load))
        else:
            return rows.join(table.hint("merge"), self.keys, how)
        num_salts = coalesce("_ways", lit(1))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            hashed_df = side.withColumn("_key", xxhash64(*self.keys))
            joined_df = hashed_df.join(broadcast(hot_keys_df), "_key", "left")
            return joined_df.select(*side.columns, salt.alias("_salt"))

        return (
            add_salt(rows, _deterministic_salt(rows, num_salts))
            .join(
                add_salt(table, _explode_salts(num_salts)).hint("merge"),
                [*self.keys, "_salt"],
                how,
            )
            .drop("_salt")
        )

    def _hot_keys(self, source: DataFrame, load: Column) -> DataFrame:
        """Return the hashes and salt counts of the hottest keys (at most 8 MB of raw values).

        A key excluded by the limit has less than ``1 / MAX_HOT_KEYS`` of the rows and is joined
        without salting.
        """
        return checkpoint(
            source.groupBy(xxhash64(*self.keys).alias("_key"))
            .agg(ceil(load / ROWS_PER_SALT).alias("_ways"))
            .filter(col("_ways") > 1)
            .orderBy(desc("_ways"))
            .limit(MAX_HOT_KEYS)
        )


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides.

    Each hot key is salted into a grid with cells of about ``side`` by ``side`` rows, and the
    cells are distributed across all tasks. Both inputs are read twice.
    """
    keys_df = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    grid_sizes_df = keys_df.groupBy(*on).agg(
        ceil(count_if("_left") / side).alias("_rows"),
        ceil(count_if(~col("_left")) / side).alias("_columns"),
        count("*").alias("_load"),
    )
    grid_lookup = LookupTable(
        grid_sizes_df.filter(greatest("_rows", "_columns") > 1), on, load="_load"
    )
    num_salts = {axis: greatest(axis + "s", lit(1)) for axis in ("_row", "_column")}
    join_keys = [*on, "_row", "_column"]

    def partition_by_cell(
        df: DataFrame, salt_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            grid_lookup.join(df, "left")
            .select(
                *df.columns,
                _deterministic_salt(df, num_salts[salt_axis]).alias(salt_axis),
                _explode_salts(num_salts[replicate_axis]).alias(replicate_axis),
            )
            .repartition(get_task_count(df.sparkSession), *join_keys)
        )

    return (
        partition_by_cell(left, "_row", "_column")
        .join(partition_by_cell(right, "_column", "_row").hint("merge"), join_keys)
        .drop("_row", "_column")
    )


def aggregate_matches(
    left: DataFrame,
    right: DataFrame,
    on: str,
    ids: tuple[str, str],
    population: int,
    aggregates: Mapping[str, Column],
    unordered: bool = False,
    apart: str | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on).groupBy(*ids).agg(...)`` without shuffling individual matches.

    Each side must have at most one row per ID and key; ``population`` is the approximate ID count.
    IDs are hashed into blocks, and the rows for each block and key are packed into an array of
    bounded size. Partitioning by block pair colocates all matches for an ID pair, so the final
    aggregation needs no further shuffle. Even a key shared by all IDs is distributed evenly.

    With ``unordered``, both sides must contain the same IDs and each pair is returned once. Rows
    with the same non-null value in the ``apart`` column are not matched.
    """
    num_blocks = block_count(left.sparkSession, population, BLOCK_SIZE)
    num_partitions = min(get_task_count(left.sparkSession), num_blocks**2)

    def pack_rows(df: DataFrame, id_col: str, side: str) -> DataFrame:
        payload_cols = [name for name in df.columns if name not in (on, apart)]
        block_id = pmod(xxhash64(id_col), lit(num_blocks)).alias(f"{side}_block")
        exclusion_cols = [col(apart).alias(f"{side}_party")] if apart else []
        return df.groupBy(on, block_id, *exclusion_cols).agg(
            collect_list(struct(*payload_cols)).alias(side)
        )

    sides = [(left, ids[0], "_a"), (right, ids[1], "_b")]
    if num_blocks <= PACKS_PER_GRID_CELL:
        # All arrays for a key fit in one task, so the grouping and the join can share a shuffle.
        left_packed_df, right_packed_df = (
            pack_rows(df.repartition(num_partitions, on), *names)
            for df, *names in sides
        )
        joined_df = left_packed_df.join(right_packed_df.hint("merge"), on)
    else:
        joined_df = grid_join(
            *(checkpoint(pack_rows(*side)) for side in sides), [on], PACKS_PER_GRID_CELL
        )
    if apart:
        joined_df = joined_df.filter(
            coalesce(col("_a_party") != col("_b_party"), lit(True))
        )
    if unordered:
        joined_df = joined_df.filter(col("_a_block") <= col("_b_block"))

    block_cols = ["_a_block", "_b_block"]
    matches_df = (
        joined_df.repartition(num_partitions, *block_cols)
        .select(*block_cols, on, "_b", inline("_a"))
        .select("*", inline("_b"))
    )
    if unordered:
        matches_df = matches_df.filter(
            (col("_a_block") < col("_b_block")) | (col(ids[0]) < col(ids[1]))
        )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return matches_df.groupBy(*block_cols, *ids).agg(*agg_exprs).drop(*block_cols)
