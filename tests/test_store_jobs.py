from helpers import rows_of
from csvtide.plans import stream_jobs


def test_streaming_dedup_equals_batch(spark, sf001):
    from csvtide.plans import notification_jobs
    cols = ["first_delivery", "copies", "first_received"]
    assert rows_of(stream_jobs.notifications_dedup_stream(spark, sf001), cols) == rows_of(
        notification_jobs.notifications_dedup(spark, sf001), cols)


def test_hourly_stream_equals_batch(spark, sf001):
    from csvtide.plans import notification_jobs
    cols = ["dataset", "window_start", "uploads", "bytes"]
    assert rows_of(stream_jobs.upload_counts_hourly_stream(spark, sf001), cols) == rows_of(
        notification_jobs.upload_counts_hourly(spark, sf001), cols)
