"""Queries for TF-IDF weights and for book and author similarity."""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscope.functions import headers, text
from shelfscope.jobs import reports
from shelfscope.jobs.text import store_term_weights
from shelfscope.operators import hashed, neighbours, related_books, tfidf
from shelfscope.operators.approximate_neighbours import approximate_nearest_books
from shelfscope.operators.editions import Editions
from shelfscope.operators.network.cohorts import author_year_columns
from shelfscope.operators.words import explode_tokens
from shelfscope.plans.scratch import new_scratch_path
from shelfscope.sources.library import Library


def fit_hashed_model(spark: SparkSession, folder: str) -> hashed.HashedTfIdf:
    """Fit a hashed TF-IDF model on the library's corpus."""
    library = Library(spark, folder)
    return hashed.HashedTfIdf(library.books(), library.stop_words())


def fit_term_model(
    spark: SparkSession, folder: str, *header_cols: Column
) -> tfidf.TermTfIdf:
    """Fit an unhashed TF-IDF model on the corpus, retaining ``header_cols`` for each book."""
    library = Library(spark, folder)
    return tfidf.TermTfIdf(
        library.books().select("*", *header_cols), library.stop_words()
    )


def _editions(spark: SparkSession, folder: str) -> Editions:
    library = Library(spark, folder)
    return Editions(library.books(), library.stop_words())


def limit_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic subset of 50 books for a trial run."""
    return hashed.limit_corpus(Library(spark, folder).table("corpus"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each book and replace digits, punctuation and accented letters with spaces."""
    cleaned = text.clean_text("text").alias("clean_text")
    return Library(spark, folder).books().select("file_name", cleaned)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's tokens and their positions, before stop word removal."""
    return explode_tokens(Library(spark, folder).books(), text.tokens("text"))


def book_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens used to build each book's hashed vector, with their positions."""
    library = Library(spark, folder)
    return hashed.book_tokens(library.books(), library.stop_words())


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term frequency per book and hashed feature."""
    library = Library(spark, folder)
    return hashed.count_entries(
        hashed.count_features(library.books(), library.stop_words())
    )


def hashed_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inverse document frequency of each of the 2,000 hashed features."""
    return fit_hashed_model(spark, folder).idf_table()


def hashed_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term frequency and TF-IDF weight per book and hashed feature."""
    return fit_hashed_model(spark, folder).entries()


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report hash collisions per feature, to assess whether the feature space is large enough."""
    library = Library(spark, folder)
    return hashed.hash_collisions(library.books(), library.stop_words())


def cosine_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's hashed TF-IDF cosine similarity to the first book by file name."""
    book_vectors = fit_hashed_model(spark, folder).vectors()
    return hashed.cosine_to_target(book_vectors, hashed.find_target(book_vectors))


def similarity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return corpus statistics, the target and its five nearest neighbours in one table."""
    return hashed.similarity_summary(fit_hashed_model(spark, folder))


def similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all hashed TF-IDF vectors and a report; return the target's five nearest neighbours."""
    library = Library(spark, folder)
    output = new_scratch_path(spark, "similarity")
    return reports.report_similarity(
        spark, library.path("corpus"), output, library.stop_words()
    )


def nearest_books_for_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's five exact nearest neighbours by hashed TF-IDF."""
    model = fit_hashed_model(spark, folder)
    return neighbours.nearest_vectors(
        model.vectors(), "file_name", model.total_books, stored=True
    )


def term_tfidf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the TF-IDF weight per book and term."""
    library = Library(spark, folder)
    output = new_scratch_path(spark, "weights")
    return store_term_weights(
        spark, library.path("corpus"), output, library.stop_words()
    )


def book_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's top ten terms by TF-IDF weight."""
    return tfidf.book_keywords(fit_term_model(spark, folder))


def similar_books_for_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar books for each target book."""
    targets = Library(spark, folder).table("target_books")
    return tfidf.similar_books_for_targets(fit_term_model(spark, folder), targets)


def similarity_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms contributing most to each target's similarity to its nearest neighbour."""
    targets = Library(spark, folder).table("target_books")
    return tfidf.similarity_explained(fit_term_model(spark, folder), targets)


def similar_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's five nearest neighbours by TF-IDF cosine similarity."""
    return neighbours.similar_authors(
        fit_term_model(spark, folder, headers.extract_header_field("author"))
    )


def closest_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's top three influencers by TF-IDF cosine similarity."""
    return neighbours.closest_influencers(
        fit_term_model(spark, folder, *author_year_columns())
    )


def similar_book_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of highly similar books, such as sequels and other editions."""
    return related_books.similar_book_pairs(_editions(spark, folder))


def related_book_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group books into connected components, using highly similar pairs as edges."""
    return related_books.related_book_groups(_editions(spark, folder))


def approx_nearest_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's five approximate nearest neighbours, without comparing all pairs."""
    return approximate_nearest_books(_editions(spark, folder))
