"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfscope import queries
from shelfscope.jobs import models, refresh, reports, text
from shelfscope.session import build_session
from shelfscope.sources.filesystem import join_path
from shelfscope.sources.library import read_corpus, read_stop_words, read_table
from shelfscope.sources.sinks import look_up, write_parquet
from shelfscope.sources.store import Store
from shelfscope.streaming import books, lines
from shelfscope.streaming.runner import Pacing

log = logging.getLogger("shelfscope")

# argparse options for all command arguments, keyed by function parameter name.
_ARGUMENTS = {
    "source": {"help": "the input file or folder"},
    "folder": {"help": "a folder of .txt books"},
    "corpus": {"help": "the stored corpus"},
    "book_lines": {"help": "Parquet data of shipped lines"},
    "updates": {"help": "Parquet data of book updates"},
    "subjects": {"help": "Parquet data of the books' subjects"},
    "searches": {"help": "Parquet data of saved searches"},
    "library": {"help": "a folder of library tables"},
    "trained": {"help": "the output folder of a training command"},
    "store": {"help": "the folder of an updatable store"},
    "index": {"help": "a stored inverted or positional index"},
    "word": {"help": "a word in lower case"},
    "table": {"help": "the name of one of the store's tables"},
    "output": {"help": "where to write"},
    "name": {"help": "the query, as listed by the queries command"},
    "kind": {
        "choices": models.APPLICABLE_MODELS,
        "help": "what the model was trained for",
    },
    "stop_words": {
        "help": "Parquet data with a column word (default: Spark's English list)"
    },
    "normalize": {
        "action": argparse.BooleanOptionalAction,
        "help": "drop case and punctuation",
    },
    "decompress": {
        "action": "store_true",
        "help": "unpack files named like .gz or .bz2",
    },
    "target": {"help": "the book to compare with (default: the smallest file name)"},
    "trial_books": {"type": int, "help": "use only this many books"},
    "num_features": {"type": int, "help": "the width of the hashed vectors"},
    "window": {"type": int, "help": "the most years between two linked books"},
    "n": {"type": int, "help": "the words per n-gram"},
    "k": {"type": int, "help": "how many to find"},
    "interval": {
        "help": "keep running and poll this often, e.g. '1 minute' (default: catch up)"
    },
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries in :mod:`shelfscope.queries`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(importlib.import_module(module.name))
        if inspect.isfunction(query)
        and query.__module__ == module.name
        and not name.startswith("_")
        and inspect.signature(query).return_annotation is DataFrame
    }


def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name}: {query.__doc__}")


def _query(
    spark: SparkSession, name: str, library: str, output: str | None = None
) -> None:
    """Run a built-in query, and write the result as Parquet or show the first rows."""
    if name not in named_queries():
        raise ValueError(
            f"there is no query named {name}; the queries command lists them"
        )
    _write_or_show(named_queries()[name](spark, library), output)


def _export(
    spark: SparkSession, store: str, table: str, output: str | None = None
) -> None:
    """Export a store table's current snapshot as plain Parquet, or show the first rows."""
    _write_or_show(Store(spark, store).read(table), output)


def _obsolete_parts(spark: SparkSession, store: str) -> None:
    """List the store folders that no recent version references and that can be deleted."""
    for part in Store(spark, store).obsolete_parts():
        print(join_path(store, part))


def _look_up(
    spark: SparkSession, index: str, word: str, output: str | None = None
) -> None:
    """Look up a word in an index, and write its postings as Parquet or show the first rows."""
    _write_or_show(look_up(spark, index, word), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        write_parquet(df, output)
    else:
        df.show(truncate=60)


def _apply_model(spark, kind, trained, corpus, stop_words, output=None) -> None:
    """Score the books in a corpus with a saved model."""
    new_books = text.stored_books(spark, corpus)
    _write_or_show(
        models.apply_model(spark, kind, trained, new_books, stop_words), output
    )


def _watch_folder(spark, folder, corpus, interval=None) -> None:
    """Watch a folder and append each new book to a corpus exactly once."""
    books.watch_folder(spark, folder, corpus, Pacing(interval)).awaitTermination()


def _stream_word_counts(spark, source, store, interval=None) -> None:
    """Maintain running word counts over a stream of lines."""
    lines.WordCountStream(spark, store).start(
        source, Pacing(interval)
    ).awaitTermination()


def _stream_daily_terms(spark, source, store, stop_words, k=10, interval=None) -> None:
    """Maintain the most frequent terms per day over a stream of lines."""
    stream = lines.DailyTopTermsStream(spark, store, stop_words, k)
    stream.start(source, Pacing(interval)).awaitTermination()


def _stream_file_progress(spark, source, store, interval=None) -> None:
    """Track which lines of each file have been received."""
    lines.FileProgressStream(spark, store).start(
        source, Pacing(interval)
    ).awaitTermination()


def _stream_catalog(spark, corpus, source, store, interval=None) -> None:
    """Maintain book metadata and counts per language and year from a stream of updates."""
    stream = books.CatalogStream(spark, store)
    stream.build(read_corpus(spark, corpus))
    stream.start(source, Pacing(interval)).awaitTermination()


def _stream_similarity(
    spark, corpus, source, output, stop_words, target=None, interval=None
):
    """Score each incoming update by its similarity to a target book in the corpus."""
    stream = books.SimilarityStream(spark, output, stop_words)
    stream.build(text.stored_books(spark, corpus), target)
    stream.start(source, Pacing(interval)).awaitTermination()


def _stream_alerts(spark, searches, source, store, interval=None) -> None:
    """Emit an alert when an incoming update contains every word of a saved search."""
    stream = books.SearchAlertStream(
        spark, store, read_table(spark, "saved_searches", searches)
    )
    stream.start(source, Pacing(interval)).awaitTermination()


COMMANDS = {
    "word-count": text.count_words,
    "audit-folder": reports.audit_folder,
    "load-books": reports.load_books,
    "metadata": reports.report_metadata,
    "similarity": reports.report_similarity,
    "network": reports.report_network,
    "reports": reports.folder_to_reports,
    "inverted-index": text.build_inverted_index,
    "positional-index": text.build_positional_index,
    "look-up": _look_up,
    "ngrams": text.count_ngrams,
    "term-weights": text.store_term_weights,
    "vocabulary-sketches": text.store_vocabulary_sketches,
    "update-corpus": refresh.update_corpus,
    "sync-folder": refresh.sync_folder,
    "update-word-counts": refresh.update_word_counts,
    "update-index": refresh.update_index,
    "update-network": refresh.update_network,
    "history": refresh.store_metadata_history,
    "watch-folder": _watch_folder,
    "stream-word-counts": _stream_word_counts,
    "stream-daily-terms": _stream_daily_terms,
    "stream-file-progress": _stream_file_progress,
    "stream-catalog": _stream_catalog,
    "stream-similarity": _stream_similarity,
    "stream-alerts": _stream_alerts,
    "train-subjects": models.train_subjects,
    "train-authors": models.train_authors,
    "train-years": models.train_years,
    "train-clusters": models.train_clusters,
    "train-latent": models.train_latent,
    "train-topics": models.train_topics,
    "train-word-vectors": models.train_word_vectors,
    "apply-model": _apply_model,
    "export": _export,
    "obsolete-parts": _obsolete_parts,
    "query": _query,
    "queries": _list_queries,
}


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a positional argument, or an option if the parameter is optional or ``stop_words``."""
    options = _ARGUMENTS[parameter.name]
    is_required = parameter.default is parameter.empty
    if is_required and parameter.name != "stop_words":
        subparser.add_argument(parameter.name, **options)
        return
    default = None if is_required else parameter.default
    help_text = options["help"] + (f" (default: {default})" if default else "")
    flag = ("-" if len(parameter.name) == 1 else "--") + parameter.name.replace(
        "_", "-"
    )
    subparser.add_argument(flag, **{**options, "default": default, "help": help_text})


def _setting(assignment: str) -> tuple[str, str]:
    name, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {assignment}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per :data:`COMMANDS` function, based on its signature."""
    parser = argparse.ArgumentParser(
        "shelfscope", description="Analytics for libraries of books."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler).replace("``", "")
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, log the outcome, and return the exit code."""
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark_conf = dict(arguments.pop("conf") or [])
    if command == "queries":
        _list_queries()
        return 0

    start_time = time.monotonic()
    try:
        spark = build_session(f"shelfscope {command}", spark_conf)
        if "stop_words" in arguments:
            arguments["stop_words"] = read_stop_words(spark, arguments["stop_words"])
        COMMANDS[command](spark, **arguments)
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.error("%s failed: %s", command, error)
        return 1
    log.info("%s succeeded in %.1f s", command, time.monotonic() - start_time)
    return 0
