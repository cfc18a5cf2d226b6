"""Build and render analysis summary tables with the schema ``(section, position, label, value)``."""

from collections.abc import Iterable
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, inline, lit, struct

STATISTICS_SECTION = "statistics"


def statistics(metrics: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into a summary section, preserving column order."""
    entries = [
        struct(
            lit(STATISTICS_SECTION).alias("section"),
            lit(position).alias("position"),
            lit(name).alias("label"),
            col(name).cast("double").alias("value"),
        )
        for position, name in enumerate(metrics.columns, 1)
    ]
    return metrics.select(inline(array(*entries)))


def build_ranking_section(
    section: str, ranking: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    """Build a summary section from a small DataFrame with a ``rank`` column."""
    return ranking.select(
        lit(section).alias("section"),
        col("rank").alias("position"),
        col(label_col).alias("label"),
        col(value_col).cast("double").alias("value"),
    )


def combine_sections(*sections: DataFrame) -> DataFrame:
    """Union sections into a single summary table."""
    return reduce(DataFrame.unionByName, sections)


def _format_value(row: Row) -> str:
    if row.value is None:
        return "n/a"
    if row.section == STATISTICS_SECTION and row.label.startswith("pct_"):
        return f"{row.value:.1f}%"
    return f"{row.value:.0f}"


def render_report(title: str, summary: Iterable[Row]) -> list[str]:
    """Format collected summary rows of counts and percentages as the lines of a text report."""
    sorted_rows = sorted(
        summary, key=lambda row: (row.section != STATISTICS_SECTION, row)
    )
    report = [title]
    for section, rows in groupby(sorted_rows, key=lambda row: row.section):
        report += ["", section.replace("_", " ").capitalize()]
        report += [f"  {row.label}: {_format_value(row)}" for row in rows]
    return report
