import pytest

import reference_csv as rc
from csvtide.operators import csvfiles as cf


@pytest.fixture(scope="module")
def objects(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(f"{sf001}/store_objects.parquet").collect()]


def csv_any_case(objects):
    return [o for o in objects if o["object_key"].lower().endswith(".csv")]


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", "-2", None], "bigint"),
        (["007", "010"], "string"),
        (["99999999999999999999"], "string"),
        (["1", "2.5", "1e3"], "double"),
        (["true", "FALSE"], "boolean"),
        (["2024-01-02"], "date"),
        (["2024-01-02", "2024-01-02 03:04:05.123456"], "timestamp_ntz"),
        (["2024-01-02T03:04:05+02:00"], "timestamp_ntz"),
        (["03:04:05"], "string"),
        (["1d"], "string"),
        (["2024-02-30"], "string"),
        ([None, None], "string"),
        ([" 1"], "string"),
        ([str(i) for i in range(1000)] + ["x"], "string"),
    ],
)
def test_type_rules(spark, values, expected):
    body = "c\n" + "\n".join('""' if v is None else v for v in values) + "\n"
    df = spark.createDataFrame([("v1", "b", "k.csv", "e", 1, None, body)],
                               "version_id string, bucket string, object_key string, etag string, size bigint, "
                               "last_modified timestamp_ntz, body string")
    got = cf.infer_types(cf.parse_objects(df)).collect()
    assert [r["data_type"] for r in got] == [expected]


def test_offset_timestamps_convert_to_utc(spark):
    body = "t\n2024-01-02T03:04:05+02:00\n"
    df = spark.createDataFrame([("v1", "b", "k.csv", "e", 1, None, body)],
                               "version_id string, bucket string, object_key string, etag string, size bigint, "
                               "last_modified timestamp_ntz, body string")
    typed = cf.with_column_types(cf.parse_objects(df))
    from csvtide.operators import publish as pub
    from pyspark.sql import functions as F
    rows = typed.select(F.explode("rows").alias("fields"))
    out = pub.typed_frame(rows, [("t", "timestamp_ntz")]).collect()
    assert str(out[0]["t"]) == "2024-01-02 01:04:05"


def test_quoting_edge_cases(spark):
    # Made-up CSV text exercising quoting rules.
    body = 'a;b;c\r\n"x;1";"say ""hi""";"line1\nline2"\r\n;"";z'
    df = spark.createDataFrame([("v1", "b", "k.csv", "e", 1, None, body)],
                               "version_id string, bucket string, object_key string, etag string, size bigint, "
                               "last_modified timestamp_ntz, body string")
    cells = {(r["record_no"], r["field_no"]): r["value"] for r in cf.cells(cf.parse_objects(df)).collect()}
    assert cells == {(1, 1): "x;1", (1, 2): 'say "hi"', (1, 3): "line1\nline2", (2, 1): None, (2, 2): None, (2, 3): "z"}


def test_malformed_shapes(spark):
    # Made-up bodies: ragged row, unclosed quote, empty, header only.
    bodies = {"r": "a,b\n1,2\n3\n", "q": 'a,b\n1,"2\n3,4\n', "e": "", "h": "a,b\n"}
    df = spark.createDataFrame([(k, "b", f"{k}.csv", "e", 1, None, v) for k, v in bodies.items()],
                               "version_id string, bucket string, object_key string, etag string, size bigint, "
                               "last_modified timestamp_ntz, body string")
    got = {r["version_id"]: (r["reason"], r["record_no"]) for r in cf.malformed(cf.parse_objects(df)).collect()}
    assert got == {"r": ("field_count", 2), "q": ("unclosed_quote", 1), "e": ("empty", None)}


def test_conformed_types(spark):
    df = spark.sql(
        "SELECT CAST(1 AS TINYINT) a, CAST(2 AS INT) b, CAST(3 AS BIGINT) c, CAST(1.5 AS FLOAT) d, true e, "
        "DATE'2024-01-02' f, TIMESTAMP_NTZ'2024-01-02 03:04:05' g, CAST(12.34 AS DECIMAL(10,2)) h, array(1, 2) i"
    )
    from csvtide.functions import typerules as tr
    out = tr.conformed(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "int", "int", "bigint", "double", "boolean", "date", "timestamp_ntz", "string", "string"]
    row = out.first()
    assert row["h"] == "12.34" and row["i"] == "[1,2]" and row["d"] == 1.5


def test_file_of_only_a_byte_order_mark(spark):
    df = spark.createDataFrame([("v", "b", "v.csv", "e", 3, None, "\ufeff")],
                               "version_id string, bucket string, object_key string, etag string, size bigint, "
                               "last_modified timestamp_ntz, body string")
    parsed = cf.parse_objects(df)
    assert [tuple(r) for r in cf.infer_types(parsed).collect()] == [("v", 1, "", "string")]
    assert cf.dialects(parsed).first()["header_fields"] == 1
