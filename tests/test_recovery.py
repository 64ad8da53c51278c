"""What was missed, blocked or stopped is made up for, and logs tell what happened."""

import threading
import time

from pyspark.sql import functions as F

from csvtide.functions import events as json_events
from csvtide.operators import register


def test_only_json_is_admitted(spark):
    """Made-up message bodies: one JSON value with nothing around it, or not."""
    good = ['{"a":1}', '{"a":{"b":[1,2]},"a":3}', "[1]", "null", ' {"a":"it\'s"} ', '{"a":"]}"}', "{}"]
    bad = ['{"a":1}] junk', '{"a":1}} junk', '{"a":1} junk', "{'a':1}", '{"a":1', "", '{"a":1},{"b":2}', '{"a":1}, "y":2', '{"a":1}]}', '{"a":1}}]', "{a:1}"]
    found = spark.createDataFrame([(body,) for body in good + bad], "body string").where(json_events.is_json(F.col("body"))).collect()
    assert sorted(r["body"] for r in found) == sorted(good)
