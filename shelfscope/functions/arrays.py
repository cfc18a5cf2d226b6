"""Array expressions that operate within a row to avoid a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return transform(array(value), func)[0]


def element_counts(items: Column, name: str) -> Column:
    """Count each distinct array element, returning a sorted array of ``struct<name, tf>``.

    The array is sorted and then run-length encoded. Nulls are not counted.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        def build_runs(bounds: Column) -> Column:
            return transform(
                array_remove(bounds, size(sorted_items)),
                lambda start, i: struct(
                    sorted_items[start].alias(name),
                    (bounds[i + 1] - start).cast("long").alias("tf"),
                ),
            )

        run_bounds = F.filter(
            sequence(lit(0), size(sorted_items)),
            lambda i: ~get(sorted_items, i).eqNullSafe(get(sorted_items, i - 1)),
        )
        return bind_once(run_bounds, build_runs)

    return bind_once(sort_array(coalesce(items, array())), run_length_encode)
