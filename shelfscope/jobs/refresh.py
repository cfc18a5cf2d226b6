"""Jobs that incrementally refresh a store from a batch of updates.

The first run builds the store from the corpus. Every job is safe to rerun; see :mod:`.stores`.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs import stores
from shelfscope.jobs.text import stored_books
from shelfscope.operators.network.cohorts import WINDOW_YEARS
from shelfscope.operators.updates import metadata_history
from shelfscope.sources.library import read_corpus, read_table
from shelfscope.sources.sinks import write_parquet


def update_corpus(
    spark: SparkSession, corpus: str, updates: str, store: str
) -> DataFrame:
    """Merge updates into a stored copy of the corpus.

    Returns the books after the merge, as ``(file_name, text, update_id)``.
    """
    corpus_store = stores.StoredCorpus(spark, store)
    corpus_store.build(read_corpus(spark, corpus))
    corpus_store.apply(read_table(spark, "book_updates", updates))
    return corpus_store.books()


def sync_folder(spark: SparkSession, corpus: str, folder: str, store: str) -> DataFrame:
    """Upsert a folder's new and changed books into a stored copy of the corpus.

    Returns the books after the sync, as ``(file_name, text, status)``.
    """
    corpus_store = stores.StoredCorpus(spark, store)
    corpus_store.build(read_corpus(spark, corpus))
    return corpus_store.sync(folder)


def update_word_counts(
    spark: SparkSession, corpus: str, updates: str, store: str
) -> DataFrame:
    """Update the stored word counts, recounting only the changed books.

    Returns ``(word, old_count, new_count)``, with 0 where a word is absent.
    """
    count_store = stores.StoredWordCounts(spark, store)
    count_store.build(stored_books(spark, corpus))
    old_counts = count_store.counts().toDF("word", "old_count")
    count_store.apply(
        read_corpus(spark, corpus), read_table(spark, "book_updates", updates)
    )
    return old_counts.join(
        count_store.counts().toDF("word", "new_count"), "word", "full"
    ).fillna(0)


def update_index(
    spark: SparkSession, corpus: str, updates: str, store: str
) -> DataFrame:
    """Update the stored inverted index, reindexing only the changed books.

    Returns the changed postings, as ``(word, file_name, old_tf, new_tf)``.
    """
    index_store = stores.StoredIndex(spark, store)
    index_store.build(stored_books(spark, corpus))
    return index_store.apply(
        read_corpus(spark, corpus), read_table(spark, "book_updates", updates)
    )


def update_network(
    spark: SparkSession,
    corpus: str,
    updates: str,
    store: str,
    window: int = WINDOW_YEARS,
) -> DataFrame:
    """Update the stored edges of the author network.

    Returns the added and removed edges, as ``(influencer, influenced, status)``.
    """
    network_store = stores.StoredNetwork(spark, store, window)
    network_store.build(read_corpus(spark, corpus))
    return network_store.apply(read_table(spark, "book_updates", updates))


def store_metadata_history(
    spark: SparkSession, corpus: str, updates: str, output: str
) -> DataFrame:
    """Rebuild and overwrite every book's title, author and year history from all updates.

    A late-arriving update can renumber all later versions of a book, so this is a full refresh.
    """
    book_updates = read_table(spark, "book_updates", updates)
    return write_parquet(
        metadata_history(read_corpus(spark, corpus), book_updates), output
    )
