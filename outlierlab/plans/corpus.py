"""Queries over corpus lines: word counts, tokens, stop words, bigrams and features.

A document is a ``doc_name``; a line is (doc_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.operators.text import (
    document_vectors,
    ngrams,
    remove_stop_words,
    term_counts,
    term_frequencies,
    tf_idf,
    tokenize,
    train_word2vec,
    vocabulary,
    word_count as count_words,
    word_count_raw as count_raw_words,
)
from outlierlab.plans import duck_sql as _d
from outlierlab.sources.tables import read_table


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(corpus_lines(spark, data_dir), "value", "words")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive word counts, words split on the space character."""
    return count_words(corpus_lines(spark, data_dir), "value")


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word counts that also count the empty word."""
    return count_raw_words(corpus_lines(spark, data_dir), "value")


def stop_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line, and the tokens without English stop words."""
    out = remove_stop_words(_tokens(spark, data_dir), "words", "filtered")
    return out.select("doc_name", "line_no", "words", "filtered")


def content_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies without English stop words."""
    filtered = remove_stop_words(_tokens(spark, data_dir), "words", "filtered")
    return term_counts(filtered, "filtered").withColumnRenamed("__t", "word")


def token_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs of each line."""
    return ngrams(_tokens(spark, data_dir), "words", 2, "bigrams").select("doc_name", "line_no", "bigrams")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of adjacent word pairs over all lines."""
    bigrams = ngrams(_tokens(spark, data_dir), "words", 2, "bigrams")
    return term_counts(bigrams, "bigrams").withColumnRenamed("__t", "bigram")


def hashed_term_frequencies(spark: SparkSession, data_dir: str, num_features: int = 20) -> DataFrame:
    """Hashed term-count vectors of ``num_features`` slots for every line."""
    return term_frequencies(_tokens(spark, data_dir), "words", num_features, "tf").select("doc_name", "line_no", "tf")


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every term of every document."""
    return tf_idf(_tokens(spark, data_dir), "doc_name", "words")


def document_frequency_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term with its document frequency and IDF."""
    return vocabulary(_tokens(spark, data_dir), "doc_name", "words").select("term", "df", "idf")


def word_vectors(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each line as the mean of its words' 10-dimensional vectors, trained on all lines.

    With ``model_path`` the trained model is saved there for reuse."""
    lines = _tokens(spark, data_dir)
    model = train_word2vec(lines, "words", size=10, min_count=0, seed=42)
    if model_path:
        model.write().overwrite().save(model_path)
    return document_vectors(model, lines, "words", "vector").select("doc_name", "line_no", "vector")


# Reference statements (DuckDB, tables registered as views under their names) -----------

_WORDS = "list_filter(regexp_split_to_array(lower(value), '\\s+'), lambda x: x <> '')"
_SPACE_WORDS = "list_filter(string_split(lower(value), ' '), lambda x: x <> '')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_SPACE_WORDS}) AS word FROM corpus_lines) GROUP BY word
"""

WORD_COUNT_RAW_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM corpus_lines) GROUP BY word
"""

STOP_WORDS_REMOVED_SQL = f"""
SELECT doc_name, line_no, words, list_filter(words, lambda x: NOT list_contains({_d.STOPS}, x)) AS filtered
FROM (SELECT doc_name, line_no, {_WORDS} AS words FROM corpus_lines)
"""

CONTENT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WORDS}) AS word FROM corpus_lines)
WHERE NOT list_contains({_d.STOPS}, word) GROUP BY word
"""

TOKEN_BIGRAMS_SQL = f"""
SELECT doc_name, line_no,
       CASE WHEN len(words) < 2 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) END AS bigrams
FROM (SELECT doc_name, line_no, {_WORDS} AS words FROM corpus_lines)
"""

BIGRAM_COUNTS_SQL = f"""
SELECT bigram, count(*) AS count FROM (SELECT unnest(bigrams) AS bigram FROM ({TOKEN_BIGRAMS_SQL})) GROUP BY bigram
"""

TF_IDF_WEIGHTS_SQL = f"""
WITH t AS (SELECT doc_name, unnest({_WORDS}) AS term FROM corpus_lines),
tf AS (SELECT doc_name, term, count(*) AS tf FROM t GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT doc_name) AS n FROM corpus_lines)
SELECT tf.doc_name, tf.term, tf.tf, ln((n.n + 1) / (d.df + 1)) AS idf, tf.tf * ln((n.n + 1) / (d.df + 1)) AS weight
FROM tf JOIN d USING (term), n
"""

DOCUMENT_FREQUENCY_VOCABULARY_SQL = f"""
WITH t AS (SELECT DISTINCT doc_name, unnest({_WORDS}) AS term FROM corpus_lines),
d AS (SELECT term, count(DISTINCT doc_name) AS df FROM t GROUP BY term),
n AS (SELECT count(DISTINCT doc_name) AS n FROM corpus_lines)
SELECT term, df, ln((n.n + 1) / (df + 1)) AS idf FROM d, n
"""
