"""Per-file scoring does not depend on how files arrive. All payments here are made up."""

import pytest
from pyspark.sql import functions as F

from outlierlab.spec import ColumnSpec, DatasetSpec
from outlierlab.streaming import arrivals
from outlierlab.streaming.arrivals import _replace_files, read_arrivals, read_landed, start_per_file_scoring, start_running_word_count

SCHEMA = "id string, agency string, vendor string, amount double"


def spec(feature, tolerance=0.0):
    kind = "DOUBLE" if feature == "amount" else "STRING"
    columns = (
        ColumnSpec(name="id", data_type="STRING", identifier=True, standardize=False),
        ColumnSpec(name="vendor", data_type="STRING", categorical=True),
        ColumnSpec(name=feature, data_type=kind, feature=True, similarity_tolerance=tolerance),
    )
    return DatasetSpec(spec_name="t", table_name="t", delimiter="|", time_series=False, static_rules=(), columns=columns)


def run(spark, tmp_path, rules, files_at_once, schema):
    landing, out = str(tmp_path / "landing"), str(tmp_path / f"out{files_at_once}")
    query = start_per_file_scoring(
        read_arrivals(spark, landing, schema, max_files_per_trigger=files_at_once),
        lambda: read_landed(spark, landing, schema),
        rules,
        out,
        str(tmp_path / f"checkpoint{files_at_once}"),
    )
    query.awaitTermination()
    return spark.read.parquet(out)


@pytest.mark.parametrize("files_at_once", [1, 10])
def test_a_file_may_arrive_in_pieces(spark, tmp_path, files_at_once):
    rows = spark.range(10).select(
        F.col("id").cast("string"), F.lit("HARBOR").alias("agency"), F.lit("ACME").alias("vendor"),
        F.col("id").cast("double").alias("amount"), F.lit("day1").alias("source_file"),
    )
    for part in (0, 1):
        rows.filter(F.col("id") % 2 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    scored = run(spark, tmp_path, spec("amount"), files_at_once, rows.schema)
    assert scored.count() == 10
    assert scored.filter("amount = 4").first()["outlier_score"] == pytest.approx(0.5 / (1.4296 * 2.5))


@pytest.mark.parametrize("files_at_once", [1, 10])
def test_spellings_merge_within_a_file_and_names_may_repeat(spark, tmp_path, files_at_once):
    files = {"1": ["HARBOR"] * 3 + ["HARBRO"], "2": ["HARBRO"] * 5 + ["HARBOR"]}
    for day, agencies in files.items():
        rows = spark.createDataFrame([(day + str(i), a, "ACME", 1.0) for i, a in enumerate(agencies)], SCHEMA)
        folder = tmp_path / "landing" / f"day={day}"
        rows.coalesce(1).write.parquet(str(tmp_path / f"made{day}"))
        folder.mkdir(parents=True)
        part = next((tmp_path / f"made{day}").glob("part-*.parquet"))
        (folder / "txn.parquet").write_bytes(part.read_bytes())
    scored = run(spark, tmp_path, spec("agency", 2.0), files_at_once, rows.schema)
    found = {(r["id"][0], r["agency"]) for r in scored.collect()}
    assert scored.count() == 10
    assert found == {("1", "HARBOR"), ("2", "HARBRO")}


def test_arrived_files_are_read_once_for_all_steps_of_a_scorer(spark, tmp_path, monkeypatch):
    rows = spark.range(4).selectExpr("cast(id AS string) id", "'A' agency", "'B' vendor", "cast(id AS double) amount", "'day1' source_file")
    rows.coalesce(1).write.parquet(str(tmp_path / "landing"))
    read = []
    write = lambda scores, *place: (read.extend(scores.inputFiles()), _replace_files(scores, *place))
    monkeypatch.setattr(arrivals, "_replace_files", write)
    assert run(spark, tmp_path, spec("amount"), 10, rows.schema).count() == 4
    assert read and not [f for f in read if "/landing/" in f]


def test_each_file_is_written_by_one_task(spark, tmp_path):
    rows = spark.range(60).select("id", (F.col("id") % 3).cast("string").alias("source_file")).repartition(6)
    _replace_files(rows, "source_file", str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 60
    assert [len(list(d.glob("*.parquet"))) for d in (tmp_path / "out").glob("source_file=*")] == [1, 1, 1]


def test_many_small_files_are_counted_in_one_trigger(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.range(12).select(F.lit("a B b").alias("value")).repartition(12).write.parquet(landing)
    stream = read_arrivals(spark, landing, "value string", max_bytes_per_trigger=1 << 20)
    query = start_running_word_count(stream, "value", out, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == {("a", 12), ("b", 24)}
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [12]
