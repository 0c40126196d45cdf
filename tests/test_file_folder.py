"""Delivered files: exact values, quarantine, latest versions and the stored layout. All
payments here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from outlierlab.plans.file_folder import score_file_folder
from outlierlab.sources.tables import BAD_LINE, read_delimited_folder, write_delimited_folder
from outlierlab.spec import DatasetSpec

TEXTS = [None, "", " a ", '"', 'say "hi"', "back\\slash", 'end\\"', "a\tb", "two\nlines", "\r\n", "\r", "\\N", "null", "é", "#x", "'", ",", '""']
SPEC = DatasetSpec.from_dict(
    {
        "spec_name": "pay", "delimiter": "\t", "static_rules": ["amount IS NOT NULL", "vendor <> 'void'"],
        "record_schema": [
            {"position": 0, "name": "id", "data_type": "BIGINT", "identifier": True},
            {"position": 1, "name": "agency", "data_type": "STRING", "categorical": True},
            {"position": 2, "name": "amount", "data_type": "DOUBLE", "feature": True},
            {"position": 3, "name": "day", "data_type": "DATE"},
        ],
    }
)


def test_every_value_comes_back_as_it_was(spark, tmp_path):
    rows = [(i, a, b, f"f{i % 3}.tsv") for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    table = spark.createDataFrame(rows, "id long, a string, b string, file string")
    write_delimited_folder(table, str(tmp_path / "in"), "\t", "file")
    back = read_delimited_folder(spark, str(tmp_path / "in"), "\t")
    assert {(int(r["id"]), r["a"], r["b"], r["file"], r[BAD_LINE]) for r in back.collect()} == {(*r, None) for r in rows}


@pytest.fixture
def stored(spark, tmp_path):
    harbor = [(i, "Harbor Office", float(a), "2017-02-13", "x") for i, a in enumerate([10, 12, 14, 30, 1.5e7])]
    files = {
        "pay_1.tsv": [*harbor, (7, "Park Board", 5.0, "13/02/2017 10:00:00", "x"), (8, "Park Board", 6.0, "soon", "x"), (9, "Park Board", 1.0, None, "x")],
        "pay_2.tsv": [(0, "office HARBOR", 11.0, None, "x"), (0, "office HARBOR", 11.0, None, "x"), (9, "Park Board", 1.0, None, "void")],
    }
    for name, rows in files.items():
        table = spark.createDataFrame(rows, "id long, agency string, amount double, day string, vendor string")
        write_delimited_folder(table.withColumn("source_file", F.lit(name)), str(tmp_path / "in"), "\t", "source_file")
    # Lines damaged on purpose: a field too few, and an amount that is none.
    (tmp_path / "in" / "source_file=pay_2.tsv" / "more.csv").write_text("id\tagency\tamount\tday\tvendor\n50\tPark Board\t1\n51\tPark Board\tmuch\t\tx\n")
    folders = [str(tmp_path / name) for name in ("in", "scores", "bad")]
    spark.sql("DROP TABLE IF EXISTS pay_scores")
    return score_file_folder(spark, folders[0], SPEC, "pay_scores", *folders[1:]), spark.read.parquet(folders[2])


def test_latest_versions_are_scored_and_bad_lines_kept(spark, stored):
    scores, bad = stored
    found = {r["id"]: (r["source_file"], r["agency"], r["amount"], r["outlier_score"]) for r in scores.collect()}
    mad = 3.0  # amounts 11, 12, 14, 30 and 15 million: distances from 14 are 0, 2, 3, 16 and more
    want = {i: ("pay_1.tsv", "HARBOR OFFICE", a, (abs(a - 14) / (1.4296 * mad))) for i, a in {1: 12.0, 2: 14.0, 3: 30.0, 4: 1.5e7}.items()}
    want |= {0: ("pay_2.tsv", "HARBOR OFFICE", 11.0, 3 / (1.4296 * mad))}
    want |= {i: ("pay_1.tsv", "BOARD PARK", a, 0.5 / (1.4296 * 0.5)) for i, a in {7: 5.0, 8: 6.0}.items()}
    assert found == {i: (*w[:3], pytest.approx(w[3])) for i, w in want.items()} and scores.count() == len(want)
    faults = {(r["source_file"], r["line"], *r["faults"]) for r in bad.collect()}
    assert faults == {
        ("pay_1.tsv", "8\tPark Board\t6.0\tsoon\tx", "day_invalid"),
        ("pay_2.tsv", "50\tPark Board\t1", "field_count"),
        ("pay_2.tsv", "51\tPark Board\tmuch\t\tx", "amount_invalid"),
    }


def test_one_agency_is_read_alone_and_grouping_needs_no_shuffle(spark, stored):
    scores, _ = stored
    plan = lambda df: df._jdf.queryExecution().executedPlan()
    one = plan(scores.filter("agency = 'HARBOR OFFICE'")).collectLeaves().head()
    assert one.optionalBucketSet().get().cardinality() == 1
    assert "Exchange" not in plan(scores.groupBy("agency").agg(F.avg("amount"))).toString()
