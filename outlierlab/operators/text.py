"""Text jobs over a column of lines: word counts, tokens, stop words, n-grams, hashed
term frequencies, TF-IDF and word vectors.

Counting jobs explode tokens and aggregate (partial aggregation before the shuffle).
Feature jobs use Spark ML transformers where they define the feature (HashingTF's
hash, Word2Vec's model); vectors come back as ``array<double>``.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlierlab.functions.text import space_words, whitespace_tokens


#: Rows that one task trains word vectors on.
W2V_TASK_ROWS = 5_000


def explode_words(df: DataFrame, col: str, out: str = "word") -> DataFrame:
    """One row per lower-cased, non-empty, space-separated word (punctuation kept)."""
    return df.select(F.explode(space_words(col)).alias(out))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Case-insensitive counts of space-separated words."""
    return explode_words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def raw_space_tokens(c: Column | str) -> Column:
    """Tokens split on the space character as stored, with the empty tokens at the end
    of a line dropped (leading and inner ones kept); an empty line is one empty token."""
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.rtrim(col)
    return F.when((col != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(F.split(stripped, " "))


def word_count_raw(df: DataFrame, col: str) -> DataFrame:
    """Case-sensitive counts of space-separated tokens, the empty word included."""
    words = df.select(F.explode(raw_space_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize(df: DataFrame, col: str, out: str = "words") -> DataFrame:
    """Add lower-cased tokens split on runs of white space, without empty tokens."""
    return df.withColumn(out, whitespace_tokens(col))


def remove_stop_words(df: DataFrame, col: str, out: str = "filtered") -> DataFrame:
    """Drop Spark ML's default English stop words (case-insensitive), keeping order and repeats."""
    return StopWordsRemover(inputCol=col, outputCol=out).transform(df)


def ngrams(df: DataFrame, col: str, n: int = 2, out: str = "ngrams") -> DataFrame:
    """Space-joined runs of ``n`` adjacent tokens; fewer than ``n`` tokens give []."""
    return NGram(n=n, inputCol=col, outputCol=out).transform(df)


def term_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Occurrences of every element of an array column over all rows."""
    return df.select(F.explode(col).alias("__t")).groupBy("__t").agg(F.count(F.lit(1)).alias(out))


def term_frequencies(df: DataFrame, col: str, num_features: int = 20, out: str = "tf") -> DataFrame:
    """Hashed term counts: slot = non-negative MurmurHash3 (seed 42) of the term mod
    ``num_features``, as ``array<double>``."""
    tf = HashingTF(numFeatures=num_features, inputCol=col, outputCol="__tfv").transform(df)
    return tf.withColumn(out, vector_to_array("__tfv")).drop("__tfv")


def tf_idf(df: DataFrame, doc: str, terms: str) -> DataFrame:
    """TF-IDF per (document, term): ``tf`` occurrences in the document, ``idf =
    ln((N + 1) / (df + 1))`` with N documents, ``weight = tf * idf``.

    ``df`` holds rows of (doc, array of terms); a document may span many rows.
    Computed by aggregation, so the vocabulary is not capped and never collected.
    """
    n_docs = df.select(F.count_distinct(doc)).scalar()
    tf = df.select(doc, F.explode(terms).alias("term")).groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf"))
    dfreq = document_frequencies(tf, doc, n_docs)
    out = tf.join(dfreq.select("term", "idf"), "term")
    return out.select(doc, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def document_frequencies(tf: DataFrame, doc: str, n_docs: Column) -> DataFrame:
    """``df`` and ``idf`` per term from (doc, term) rows."""
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return dfreq.withColumn("idf", F.log((n_docs + 1) / (F.col("df") + 1)))


def vocabulary(df: DataFrame, doc: str, terms: str) -> DataFrame:
    """Every term with its document frequency and inverse document frequency."""
    n_docs = df.select(F.count_distinct(doc)).scalar()
    pairs = df.select(doc, F.explode(terms).alias("term")).distinct()
    return document_frequencies(pairs, doc, n_docs)


def train_word2vec(df: DataFrame, col: str, size: int = 10, min_count: int = 0, seed: int = 42) -> Word2VecModel:
    """Train skip-gram word vectors on an array-of-tokens column. The number of tasks and
    the longest sentence follow from the data, so no row is cut."""
    rows, longest = df.agg(F.count("*"), F.max(F.size(col))).first()
    trainer = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol=col, outputCol="__w2v")
    trainer.setNumPartitions(1 + rows // W2V_TASK_ROWS).setMaxSentenceLength(max(1, longest or 1))
    return trainer.fit(df)


def document_vectors(model: Word2VecModel, df: DataFrame, col: str, out: str = "vector") -> DataFrame:
    """Each row's tokens as the mean of their vectors (repeats count again; no tokens
    give zeros), as ``array<double>``."""
    m = model.copy()
    m.setInputCol(col).setOutputCol("__w2v")
    return m.transform(df).withColumn(out, vector_to_array("__w2v")).drop("__w2v")
