"""Landing-file queries against plain-Python statements and DuckDB statements."""

import pytest

from pyspark.sql import functions as F

from outlierlab.operators.landing import draft_schemas, match_specs
from outlierlab.plans import landing as L
from outlierlab.spec import DatasetSpec
from tests import landing_reference as ref
from tests.compare import compare_rows, duck_rows, spark_rows

SQL_CASES = [
    (L.detect_file_delimiters, L.DETECT_FILE_DELIMITERS_SQL),
    (L.headerless_typed_cells, L.HEADERLESS_TYPED_CELLS_SQL),
    (L.landing_transactions_parsed, L.LANDING_TRANSACTIONS_PARSED_SQL),
    (L.landed_transaction_outlier_report, L.LANDED_TRANSACTION_OUTLIERS_SQL),
]

PY_CASES = [
    (L.detect_file_delimiters, ref.detect),
    (L.profile_column_types, ref.profile),
    (L.split_delimited_cells, ref.cells),
    (L.landing_line_quarantine, ref.quarantine),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert compare_rows(spark_rows(query(spark, folder)), duck_rows(folder, sql)) == []


def _raw(folder):
    return duck_rows(folder, "SELECT file_path, line_no, line FROM raw_files")


@pytest.mark.parametrize("query,fn", PY_CASES, ids=[c[0].__name__ for c in PY_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_python(spark, request, which, query, fn):
    folder = request.getfixturevalue(which)
    assert compare_rows(spark_rows(query(spark, folder)), fn(_raw(folder))) == []


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_draft_schemas(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [(r.file_path, r.delimiter, [tuple(c) for c in r.record_schema]) for r in L.draft_schema_catalog(spark, folder).collect()]
    assert compare_rows(got, ref.drafts(_raw(folder))) == []


def test_quote_aware_split_and_types(spark):
    # Made-up landing lines for the test.
    rows = [
        ("a.csv", 1, 'id;note;flag'),
        ("a.csv", 2, '1;"x; y";TRUE'),
        ("a.csv", 3, ''),
        ("a.csv", 4, '2;"z";false'),
        ("b.txt", 1, "abc"),
        ("b.txt", 2, "def"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    from outlierlab.operators.landing import detect_delimiters, profile_types

    got = {r.file_path: (r.delimiter, r.per_line, r.lines) for r in detect_delimiters(lines).collect()}
    assert got == {"a.csv": (";", 2, 3), "b.txt": (None, None, 2)}
    types = {r.position: r.data_type for r in profile_types(lines).collect()}
    assert types == {0: "BIGINT", 1: "STRING", 2: "BOOLEAN"}


def test_landed_lines_are_scored_by_their_spec(spark):
    # Made-up landing lines for the test.
    rows = [("a.psv", 1, "id;who;amount"), ("b.psv", 1, "id;amount"), ("b.psv", 2, "9;1"), ("c.psv", 1, "id;who;amount;id"), ("c.psv", 2, "1;x;2;3")]
    rows += [("a.psv", 2 + i, line) for i, line in enumerate(["1;x;10", "1;X ;10", "2;x;12", "3;x;40", "4;;5", "5;x;none"])]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    spec = {
        "spec_name": "landed", "delimiter": ";", "static_rules": ["amount > 0"],
        "record_schema": [
            {"position": 0, "name": "id", "data_type": "STRING", "identifier": True},
            {"position": 1, "name": "who", "data_type": "STRING", "categorical": True, "standardize": False},
            {"position": 2, "name": "amount", "data_type": "DOUBLE", "feature": True},
        ],
    }
    found = L.score_landed_lines(lines, DatasetSpec.from_dict(spec)).collect()
    assert sorted((r.line_no, r.id, r.who, r.amount) for r in found if r.who) == [
        (2, "1", "x", "10"), (3, "1", "X ", "10"), (4, "2", "x", "12"), (5, "3", "x", "40")
    ]
    assert {r.who for r in found} == {"x", "X ", None}
    assert {r.line_no: r.outlier_score for r in found}[5] == pytest.approx(28 / (1.4296 * 2))
    # With amounts as text, each value is a bucket of its own.
    spec["record_schema"][2]["data_type"] = "STRING"
    spec["static_rules"] = ["amount IS NOT NULL"]
    changed = {r.line_no: r.outlier_score for r in L.score_landed_lines(lines, DatasetSpec.from_dict(spec)).collect()}
    assert changed[5] == 1.0


def test_specs_that_fit_landed_files(spark):
    # Made-up landing lines for the test.
    rows = [("a.csv", 1, "Pay (id),When,who,who"), ("a.csv", 2, "7,2017-02-13,x,1"), ("b.txt", 1, "WHO"), ("b.txt", 2, "3"), ("c.csv", 1, "other,name")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    specs = spark.createDataFrame(
        [
            ("fits", ",", [(1, "who", "string"), (0, "pay_(ID)", "Double")]),
            ("wrong", "|", [(2, "who", "BIGINT"), (1, "when", "DOUBLE"), (0, "gone", "DATE")]),
        ],
        "spec_name string, delimiter string, record_schema array<struct<position:int,name:string,data_type:string>>",
    )
    found = {(r.file_path, r.spec_name): tuple(r)[2:] for r in match_specs(draft_schemas(lines), specs).collect()}
    assert found == {
        ("a.csv", "fits"): (True, [], [], True),
        ("a.csv", "wrong"): (False, ["gone"], ["when", "who"], False),
        ("b.txt", "fits"): (False, ["pay_(ID)"], [], False),
        ("b.txt", "wrong"): (False, ["gone", "when"], [], False),
    }


def test_files_are_scored_alone_by_their_own_types(spark):
    # Made-up landing lines for the test: amounts of one file are numbers, of the other text.
    files = {
        "1_pay.csv": ["id,who,amount", '1,"Ann, Lee",10.0', '1,"lee ann",10.5', "", "2,Ann Lee,12.0", "3,ann lee,90.0", "4,ann lee,"],
        "2_pay.csv": ["amount,id,who", "ten,1,ann lee", "Ten,2,ann lee", "six,2,ann lee"],
        "3_pay.csv": ["id,who,amount,id", "1,x,2.0,1"],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    found = L.score_drafted_files(lines, L.RoleMarks("_pay.csv", "id", "who", ("amount",))).collect()
    got = {(r.file_path[0], r.line_no): (r.record_id, r.category, r.outlier_score) for r in found}
    # Median 11.25, deviations 1.25, 0.75, 0.75, 78.75: their median is 1.
    robust = {2: 1.25, 3: 0.75, 5: 0.75, 6: 78.75}
    ids = {2: "1", 3: "1", 5: "2", 6: "3"}
    want = {("1", n): (ids[n], "ANN LEE", pytest.approx(d / 1.4296)) for n, d in robust.items()}
    want |= {("1", 7): ("4", "ANN LEE", None)}
    want |= {("2", 2): ("1", "ANN LEE", 0.5), ("2", 3): ("2", "ANN LEE", 0.5), ("2", 4): ("2", "ANN LEE", 1.0)}
    assert got == want and len(found) == len(want)


def test_landed_time_series_pair_by_time_then_number_then_line(spark):
    # Made-up landing lines for the test.
    events = ["10,p,2017-02-13 10:00:00,c", "9,p,2017-02-13 10:00:00,b", "9,p,2017-02-13 10:00:00,a", "1,p,2017-02-13 10:30:00,b"]
    rows = [("x.csv", i + 1, line) for i, line in enumerate(["event,process,time,state", *events])]
    rows += [("y.csv", 1, "event,process,time,state"), ("y.csv", 2, "1,p,never,a"), ("y.csv", 3, "2,p,never,a")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    marks = L.RoleMarks(".csv", "event", "process", ("time",), state="state")
    # Single letters would be dropped by the standard form of text, so states are words.
    words = {"a": "idle", "b": "busy", "c": "full"}
    for short, word in words.items():
        lines = lines.withColumn("line", F.regexp_replace("line", f",{short}$", f",{word}"))
    found = L.score_drafted_files(lines, marks).collect()
    assert sorted((r.line_no, r.record_id, r.outlier_score) for r in found) == [(2, "10", 1.0), (4, "9", 1.0), (5, "1", 1.0)]
