"""The operators applied to whole tables, with their production parameters.

Each function takes (spark, folder of Parquet tables) and returns one row per row of the
table, or per match or piece, with compact columns that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierlab.llm import (
    benchmark_text,
    hard_negatives,
    inner_products,
    language,
    main_text,
    merkle,
    mixing,
    packing,
    repeats,
    secrets,
    simhash,
    url_filter,
    vector_forest,
)
from outlierlab.operators.lineage import checkpointed
from outlierlab.sources.tables import read_table

#: Hosts and path prefixes that the crawl keeps or drops.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more. The one with the
    smallest id is kept."""
    found = vector_forest.near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur twice."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"), min_length=200)
    return cut.select(
        "doc_id",
        F.col("text_bytes").alias("n_bytes"),
        (F.col("text_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.greatest(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, over
    components quantized to floor(256 * x)."""
    vectors = read_table(spark, folder, "embeddings").filter(vector_forest.finite("embedding"))
    vectors = vectors.select("vec_id", inner_products.quantized("embedding").alias("vector"))
    found = inner_products.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", F.col("vector_id").alias("vec_id"), "score")


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl keeps each page, by rules for its address and its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), rules)
    return judged.select(
        "page_id",
        F.col("url_host").alias("host"),
        F.col("url_path").alias("path"),
        F.col("url_rule").alias("rule"),
        F.col("url_verdict").alias("verdict"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's target."""
    sized = checkpointed(mixing.sized_rows(read_table(spark, folder, "documents")))
    rates = checkpointed(mixing.mixing_rates(sized))
    taken = mixing.with_copies(sized, rates, "id", "source")
    return taken.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"),
    )


BASE_KINDS = ("assign", "access", "hex")


def secret_spans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: counts and a digest for the base kinds, and all spans. With
    a folder for the ``ledger``, only texts that no earlier run has seen are scanned."""
    documents = read_table(spark, folder, "documents")
    found = secrets.find_with_ledger(documents, ledger) if ledger else secrets.find_secrets(documents)[0]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in BASE_KINDS]
    digest = F.sha2(joined(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"), out_col="text")
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), limit=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document. A quarter of the documents, by a hash of their
    id, is held out from the samples that the model is made of."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = language.sample_languages(documents.filter(~held_out))
    found = language.predict_languages(documents.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding and its five best positives, the five best vectors of
    another label that score 80 to 100 percent of the positive. A seventh of the labels is
    moved on by one, so that labels and neighbourhoods differ."""
    vectors = read_table(spark, folder, "embeddings").filter(vector_forest.finite("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", label.alias("label"), inner_products.quantized("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of the documents, by language, and what it says about a copy in
    which a third of the texts lost their capitals."""
    documents = read_table(spark, folder, "documents")
    fields = lambda text: merkle.row_digest(["doc_id", "source", "lang", "n_chars", text])
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copied = F.when(changed, fields(F.translate("text", benchmark_text.UPPER, benchmark_text.LOWER)))
    rows = documents.select("doc_id", "lang", fields("text").alias("leaf"), copied.alias("copied"))
    rows = rows.withColumn("copied", F.coalesce("copied", "leaf"))
    return merkle.manifest(rows, "doc_id", "lang", "leaf", "copied")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with ten words in a row of a benchmark item, or a whole shorter item."""
    found = benchmark_text.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
