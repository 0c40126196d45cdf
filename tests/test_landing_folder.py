"""A landing folder of mixed layouts. All files here are made up for the test."""

import statistics

import pytest
from pyspark.sql import functions as F

from outlierlab.plans.landing_folder import names_in_rules, score_landing_files
from outlierlab.streaming import arrivals

LINES = "file_path string, line_no int, line string"
SPECS = """spec_name string, table_name string, delimiter string, time_series boolean, static_rules array<string>,
record_schema array<struct<position int, name string, data_type string, identifier boolean, categorical boolean,
state boolean, feature boolean, similarity_tolerance double>>"""

PAY = ["Pay ID,Agency,Amount (USD),Paid On", "7,Harbor Office,10.0,2017-02-13", "7,harbor office,12,2017-02-14", "8,HARBOR OFFICE,30,",
       "9,Park Board,5,2017-02-14", "10,harbor office,11,2017-03-01", "10,harbor office,11,2017-03-01", "", "11,harbor office,,2017-03-01"]
FILES = {
    "in/p1/pay.csv": PAY,
    "in/p2/pay.csv": [PAY[0], "1,harbor office,100,2017-02-13", "2,harbor office,300,2017-02-13", "3,harbor office,none,2017-02-13"],
    "in/p3/pay.csv": [PAY[0].replace(",Paid On", ""), "1,harbor office,100", "2,Harbro Office,300"],
    "in/state.txt": ["id;who;at;mode", "a;svc;2017-02-13 10:00:00;idle", "b;svc;2017-02-13 10:05:00;busy", "b;svc;2017-02-13 10:05:00;idle"],
    "in/other.txt": ["x;y", "1;2"],
    "in/empty.txt": [""],
}


def column(position, name, data_type, role=None, tolerance=0.0):
    return (position, name, data_type, *[role == r for r in ("identifier", "categorical", "state", "feature")], tolerance)


@pytest.fixture
def specs(spark):
    amounts = [column(0, "pay_id", "BIGINT", "identifier"), column(1, "agency", "STRING", "categorical"), column(2, "amount_(usd)", "double", "feature")]
    names = [column(0, "pay_id", "STRING", "identifier"), column(1, "agency", "STRING", "feature", 2.0)]
    states = [column(0, "id", "STRING", "identifier"), column(1, "who", "STRING", "categorical"), column(2, "at", "DATE", "feature"), column(3, "mode", "STRING", "state")]
    rows = [
        ("amounts", "pay", ",", False, ["`amount_(usd)` IS NOT NULL"], amounts),
        # The third file has no such date, so that none of its rows pass.
        ("names", "pay", ",", False, ["paid_on >= '2017-01-01' OR paid_on IS NULL AND pay_id = '8'"], names),
        ("states", "state", ";", True, None, states),
    ]
    return spark.createDataFrame(rows, SPECS)


def lines(spark, files):
    return spark.createDataFrame([(f, i + 1, line) for f, text in files.items() for i, line in enumerate(text)], LINES)


def robust(values):
    middle = statistics.median(values)
    mad = statistics.median(abs(v - middle) for v in values)
    return lambda v: abs(v - middle) / (1.4296 * mad) if mad else None if v == middle else float("inf")


def expected():
    first, park = robust([10, 12, 30, 11, 11]), robust([5])
    amounts = {2: ("7", 10), 3: ("7", 12), 4: ("8", 30), 6: ("10", 11), 7: ("10", 11)}
    rows = {("in/p1/pay.csv", "amounts", n, i, "HARBOR OFFICE", first(v)) for n, (i, v) in amounts.items()}
    rows.add(("in/p1/pay.csv", "amounts", 5, "9", "BOARD PARK", park(5)))
    rows |= {("in/p3/pay.csv", "amounts", n, i, "HARBOR OFFICE" if n == 2 else "HARBRO OFFICE", None) for n, i in ((2, "1"), (3, "2"))}
    ids = {2: "7", 3: "7", 4: "8", 6: "10", 7: "10", 9: "11"}
    rows |= {("in/p1/pay.csv", "names", n, i, None, 1 / 6) for n, i in ids.items()}
    rows.add(("in/p1/pay.csv", "names", 5, "9", None, 1.0))
    rows |= {("in/p2/pay.csv", "names", n, str(n - 1), None, 1 / 3) for n in (2, 3, 4)}
    rows |= {("in/state.txt", "states", n, "b", "SVC", 1.0) for n in (3, 4)}
    return rows


def rounded(rows):
    return {(*r[:-1], r[-1] and round(r[-1], 9)) for r in map(tuple, rows)}


def test_each_file_is_scored_with_every_spec_that_fits(spark, specs):
    found = score_landing_files(lines(spark, FILES), specs).collect()
    assert rounded(found) == rounded(expected()) and len(found) == len(expected())
    assert score_landing_files(lines(spark, {}), specs).count() == 0


def test_names_in_rules():
    assert names_in_rules(["length(Vendor) > 2 AND `Posted On` <> 'it''s Big'"]) == ["and", "length", "posted on", "vendor"]


def land(spark, folder, files):
    for name, text in files.items():
        lines(spark, {name: text}).coalesce(1).write.mode("append").partitionBy("file_path").parquet(folder)


def run(spark, tmp_path, specs, files_at_once):
    landing, out = str(tmp_path / "landing"), str(tmp_path / f"out{files_at_once}")
    schema = "line_no int, line string, file_path string"
    stream = arrivals.read_arrivals(spark, landing, schema, file_col="file_path", max_files_per_trigger=files_at_once)
    landed = lambda: arrivals.read_landed(spark, landing, schema, file_col="file_path")
    checkpoint = str(tmp_path / f"checkpoint{files_at_once}")
    arrivals.start_landing_folder_scoring(stream, landed, specs, out, out + "_files", checkpoint).awaitTermination()
    return arrivals.read_landing_scores(spark, out), spark.read.parquet(out + "_files")


def test_arriving_files_are_scored_once_however_they_come(spark, tmp_path, specs):
    names = list(FILES)
    land(spark, str(tmp_path / "landing"), {n: FILES[n] for n in names[:2]})
    run(spark, tmp_path, specs, 1)
    land(spark, str(tmp_path / "landing"), {n: FILES[n] for n in names[2:]})
    for files_at_once in (1, 100):
        scores, files = run(spark, tmp_path, specs, files_at_once)
        assert rounded(scores.collect()) == rounded(expected()) and scores.count() == len(expected())
        fits = {r["file_path"]: r["fits"] for r in files.collect()}
        assert fits == {names[0]: ["amounts", "names"], names[1]: ["names"], names[2]: ["amounts", "names"], names[3]: ["states"], names[4]: []}
    misfit = files.filter("file_path = 'in/p2/pay.csv'").first()["misfits"]
    assert [tuple(m) for m in misfit] == [("amounts", True, [], ["amount_(usd)"])]


def test_a_file_that_no_longer_fits_loses_its_scores(spark, tmp_path, specs):
    land(spark, str(tmp_path / "landing"), {"in/state.txt": FILES["in/state.txt"]})
    assert run(spark, tmp_path, specs, 5)[0].count() == 2
    more = spark.createDataFrame([("in/state.txt", 5, "c;svc;never;busy")], LINES)
    more.write.mode("append").partitionBy("file_path").parquet(str(tmp_path / "landing"))
    assert run(spark, tmp_path, specs, 5)[0].count() == 0


def test_reports_of_many_files_are_written_by_several_tasks(spark, tmp_path, specs, monkeypatch):
    monkeypatch.setattr(arrivals, "REPORTS_PER_TASK", 2, raising=False)
    land(spark, str(tmp_path / "landing"), {f"f{i}": FILES["in/other.txt"] for i in range(8)})
    assert run(spark, tmp_path, specs, 100)[1].count() == 8
    written = list((tmp_path / "out100_files").glob("file_path=*/part-*.parquet"))
    assert len(written) == 8 and len({f.name.split("-")[1] for f in written}) > 1


def test_only_changed_files_are_read(spark, tmp_path):
    land(spark, str(tmp_path / "landing"), {f"f{i}": FILES["in/other.txt"] for i in range(5)})
    landed = arrivals.read_landed(spark, str(tmp_path / "landing"), LINES, file_col="file_path")
    rows = arrivals.rows_of_changed_files(landed.filter("file_path = 'f3'"), landed, "file_path")
    by_path = spark.read.schema("line_no int").parquet(str(tmp_path / "landing")).withColumn("file", F.col("_metadata.file_path"))
    by_path = arrivals.rows_of_changed_files(by_path.filter("file LIKE '%=f2/%'"), by_path, "file")

    def files_read(df):
        df.collect()
        return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value()

    assert files_read(landed) == 5 * files_read(rows) == 5 * files_read(by_path) > 0
