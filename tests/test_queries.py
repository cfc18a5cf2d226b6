"""Compare every query that has a SQL equivalent with a brute-force DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfscope.cli import named_queries
from shelfscope.plans.joins import BROADCAST_BYTES_SETTING
from tests import limits
from tests.comparing import assert_same_table, run_reference_sql, get_queries_with_sql
from tests.libraries import generate_edge_case_tables, write_library

QUERIES = named_queries()
STATEMENTS = {
    name: statement for name, (_, statement) in get_queries_with_sql().items()
}


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the class's selected queries concurrently in one session and yield their futures by name."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(lambda n=name: QUERIES[n](spark, folder).toArrow())
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


class DuckDbParityTests:
    @pytest.mark.parametrize("name", STATEMENTS)
    def test_result(self, folder, results, name):
        expected = run_reference_sql(STATEMENTS[name], folder)
        assert len(expected) > 0
        assert_same_table(results[name].result(), expected)


class TestSampleLibrary(DuckDbParityTests):
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(sample_libraries):
        return str(sample_libraries / "sf0.01")


class TestAwkwardLibraryOnThePathsForHugeInputs(DuckDbParityTests):
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(spark, tmp_path_factory):
        with limits.shrunk(spark):
            yield write_library(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
            )


@pytest.mark.parametrize(
    "name", ["book_keywords", "collocations", "similar_book_pairs"]
)
def test_matches_reference_with_partially_broadcast_vocabulary(
    spark, settings, sample_libraries, name
):
    settings(BROADCAST_BYTES_SETTING, "8000" if name == "collocations" else "250000")
    folder = str(sample_libraries / "sf0.01")
    assert_same_table(
        QUERIES[name](spark, folder), run_reference_sql(STATEMENTS[name], folder)
    )


class TestEmptyLibrary:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(tmp_path_factory):
        return write_library(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_result(self, folder, results, name):
        assert_same_table(
            results[name].result(), run_reference_sql(STATEMENTS[name], folder)
        )

    @pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
    def test_queries_without_reference_sql_return_no_rows(self, results, name):
        assert len(results[name].result()) == 0
