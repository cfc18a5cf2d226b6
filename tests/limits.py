"""Helpers that lower size thresholds so that small inputs exercise the large-scale code paths."""

from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from shelfscope.plans.joins import BROADCAST_BYTES_SETTING

SCALE_TEST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LIMIT_OVERRIDES = {
    "plans.joins.ROWS_PER_SALT": 3,
    "plans.joins.BLOCK_SIZE": 8,
    "plans.joins.PACKS_PER_GRID_CELL": 2,
    "sources.folder.WHOLE_FILE_BYTES": 20,
    "sources.store.MAX_PARTS": 2,
    "operators.lines.LINES_PER_STRETCH": 4,
    "operators.neighbours.VECTORS_PER_BLOCK": 7,
    "operators.neighbours.TERMS_PER_SHARD": 16,
    "operators.editions.VECTORS_PER_BLOCK": 4,
    "operators.related_books.NAMES_PER_GRID_CELL": 4,
    "operators.related_books.CROWDED_TERM": 2,
    "operators.network.edges.AUTHORS_PER_ROSTER": 2,
    "operators.network.triangles.COHORTS_PER_BLOCK": 5,
}


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def shrunk(spark):
    with ExitStack() as stack:
        for name, value in SCALE_TEST_SETTINGS.items():
            stack.enter_context(setting(spark, name, value))
        for name, value in LIMIT_OVERRIDES.items():
            stack.enter_context(patch(f"shelfscope.{name}", value))
        yield
