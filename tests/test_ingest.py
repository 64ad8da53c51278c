import datetime as dt
import hashlib
import json
import threading
import uuid

from csvtide.operators import publish as pub
from csvtide.session import new_work_dir, run_tag

OBJECT_SCHEMA = ("version_id string, bucket string, object_key string, etag string, size bigint, "
                 "last_modified timestamp_ntz, content_type string, uploaded_by string, body string")

# Made-up uploads for the tests: keys, contents and times are invented.
ORDERS = "id,Order Date,total (EUR),ok\n1,2024-01-02,1.5,true\n2,2024-01-03,,FALSE\n"
ORDERS_FEB = "id,Order Date,total (EUR),ok\n3,2024-02-02,2.5,true\n"
RAGGED = "a,b\n1,2\n3\n"
CUSTOMERS = "cid;name\n7;Ann\n8;\"Bo; Jr\"\n"


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def objects_frame(spark, rows):
    out = []
    for i, (key, body) in enumerate(rows):
        out.append((f"v{i}", "ingest", key, md5(body), len(body.encode()),
                    dt.datetime(2026, 3, 1) + dt.timedelta(hours=i), "text/csv", "tester", body))
    return spark.createDataFrame(out, OBJECT_SCHEMA)


def catalog_for(spark):
    work = new_work_dir(spark, "test")
    return pub.Catalog(root=f"{work}/catalog", prefix=f"t{run_tag()}_"), work


def test_leftovers_and_nested_folders_do_not_mix(spark):
    """Files of a stopped attempt, or of a table below another's path, stay out of a table."""
    catalog, _ = catalog_for(spark)
    one, two = spark.sql("SELECT 1 AS a"), spark.sql("SELECT 2 AS a")
    two.write.parquet(catalog.new_location("s/orders", "load1"))  # written, never registered
    pub.replace_table(spark, catalog, two, "s.jan", "s/orders/jan", "load2")
    pub.replace_table(spark, catalog, one, "s.orders", "s/orders", "load1")
    assert [tuple(r) for r in spark.table(catalog.identifier("s.orders")).collect()] == [(1,)]
    assert [tuple(r) for r in spark.table(catalog.identifier("s.jan")).collect()] == [(2,)]


def message(i, key, etag):
    """A made-up notification for the tests."""
    record = {"eventName": "s3:ObjectCreated:Put", "eventTime": "2026-03-01T00:00:00.000Z",
              "userIdentity": {"principalId": "tester"},
              "s3": {"bucket": {"name": "ingest"}, "object": {"key": key.replace("/", "%2F"), "eTag": etag, "size": 1}}}
    return (i, "objstore", f"ingest/{key}", dt.datetime(2026, 3, 1), False,
            json.dumps({"Key": f"ingest/{key}", "Records": [record]}))
