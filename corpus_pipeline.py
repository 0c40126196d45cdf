"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents:

1. ``language``: texts without a recognizable language go; if no document has a language
   label, those without a letter.
2. ``near_duplicates``: one document of each group of near-duplicates stays.
3. ``secrets``: secrets are masked in the texts.
4. ``mixing``: documents are repeated or left out so that sources meet their weights.
5. ``packing``: documents become pieces of token sequences.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.llm import language, mixing, packing, secrets, simhash
from outlierlab.operators.lineage import checkpointed, remove_tables, temporary_tables
from outlierlab.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without any labelled text to learn from, all texts with a letter stay."""
    model = language.sample_languages(docs)
    if not model:
        return language.with_letters(docs)
    found = language.predict_languages(docs, model)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id stays."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``. A stage's input is removed
    once its output is written, and so are the tables it used on the way."""
    docs, before = read_table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        with temporary_tables(spark) as made:
            docs = checkpointed(stage(spark, docs, sf_dir))
            output = [made.pop()]
        remove_tables(spark, before)
        before = output
    return docs
