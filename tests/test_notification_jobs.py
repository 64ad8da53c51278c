import pytest

import reference_model as ref
from helpers import expected_rows, rows_of
from csvtide.plans import notification_jobs as nj


@pytest.fixture(scope="module")
def notifications(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(f"{sf001}/notifications.parquet").collect()]


def test_events_decode_matches_reference(spark, sf001, notifications):
    cols = ["delivery_id", "user", "bucket", "etag", "src_file_path", "full_file_path", "reject_reason"]
    expected = []
    for r in notifications:
        d = ref.decode(r)
        if d["reject_reason"] == "bad_json":
            d["full_file_path"] = None
        expected.append(d)
    assert rows_of(nj.events_decode(spark, sf001), cols) == expected_rows(expected, cols)


def test_filter_keeps_rejects(spark, sf001, notifications):
    got = {r["delivery_id"]: (r["admitted"], r["reason"]) for r in nj.events_filter_csv(spark, sf001).collect()}
    assert len(got) == len(notifications)
    for r in notifications:
        reason = ref.decode(r)["reject_reason"]
        assert got[r["delivery_id"]] == (reason is None, reason)


def test_path_parts_and_targets(spark, sf001, notifications):
    parts = {r["delivery_id"]: r.asDict() for r in nj.events_path_parts(spark, sf001).collect()}
    targets = {r["delivery_id"]: r.asDict() for r in nj.route_targets(spark, sf001).collect()}
    admitted = [ref.decode(r) for r in notifications]
    admitted = [d for d in admitted if d["reject_reason"] is None]
    assert set(parts) == {d["delivery_id"] for d in admitted} == set(targets)
    for d in admitted:
        want = ref.route(d)
        for c in ["file_name", "dir_name", "head_path", "filename"]:
            assert parts[d["delivery_id"]][c] == want[c], c
        for c in ["dataset", "table_name", "target_table", "target_path", "namespace_path"]:
            assert targets[d["delivery_id"]][c] == want[c], c


def test_route_validate(spark, sf001, notifications):
    got = {r["delivery_id"]: r.asDict() for r in nj.route_validate(spark, sf001).collect()}
    for r in notifications:
        reason, target = ref.validate(ref.decode(r))
        g = got[r["delivery_id"]]
        assert g["reject_reason"] == reason
        assert g["admitted"] == (reason is None)
        if reason is None:
            assert g["target_table"] == target


def test_full_decode_keys(spark, sf001, notifications):
    got = {r["delivery_id"]: r.asDict() for r in nj.events_full_decode_keys(spark, sf001).collect()}
    for r in notifications:
        j = ref.parse(r["body"])
        r0 = ref.first_record(j) if j else None
        key = ref.dig(r0, "s3", "object", "key") if r0 else None
        if key is None:
            assert r["delivery_id"] not in got
            continue
        want = ref.full_decode(key)
        g = got[r["delivery_id"]]
        assert g["decoded_key"] == want
        tail = j.get("Key").split("/", 1)[1] if isinstance(j.get("Key"), str) and "/" in j.get("Key") else None
        assert g["matches_key"] == (want is not None and want == tail)


def test_upload_sessions(spark, sf001, notifications):
    cols = ["user", "session_start", "session_end", "uploads", "keys"]
    assert rows_of(nj.upload_sessions(spark, sf001), cols) == expected_rows(ref.upload_sessions(notifications), cols)


def test_late_arrivals(spark, sf001, notifications):
    cols = ["delivery_id", "event_time", "routing_key", "behind_ms"]
    assert rows_of(nj.late_arrivals(spark, sf001), cols) == expected_rows(ref.late_arrivals(notifications), cols)


def test_arrival_lag_stats(spark, sf001, notifications):
    cols = ["dataset", "event_date", "deliveries", "late", "max_lag_ms", "avg_lag_ms"]
    assert rows_of(nj.arrival_lag_stats(spark, sf001), cols) == expected_rows(ref.arrival_lag_stats(notifications), cols)


def test_uploads_by_principal(spark, sf001, notifications):
    cols = ["user", "uploads", "bytes", "distinct_keys", "first_upload", "last_upload"]
    assert rows_of(nj.uploads_by_principal(spark, sf001), cols) == expected_rows(
        ref.uploads_by_principal(notifications), cols)


def test_redelivery_report(spark, sf001, notifications):
    cols = ["day", "deliveries", "flagged", "extra_copies"]
    assert rows_of(nj.redelivery_report(spark, sf001), cols) == expected_rows(ref.redelivery_report(notifications), cols)


def test_table_collisions(spark, sf001, notifications):
    cols = ["target_table", "n_sources", "n_keys", "first_delivery"]
    assert rows_of(nj.table_collisions(spark, sf001), cols) == expected_rows(ref.table_collisions(notifications), cols)


def test_rejection_summary(spark, sf001, notifications):
    cols = ["folder", "reason", "deliveries", "distinct_keys"]
    assert rows_of(nj.rejection_summary(spark, sf001), cols) == expected_rows(ref.rejection_summary(notifications), cols)


def test_distinct_etags_within_bounds(spark, sf001, notifications):
    exact = {}
    for u in ref.admitted_uploads(notifications, False):
        if u["event_time"] is not None:
            exact.setdefault((u["dataset"], u["event_time"].date()), set()).add(u["etag"])
    got = {(r["dataset"], r["day"]): r["approx_etags"] for r in nj.distinct_etags_approx(spark, sf001).collect()
           if r["day"] is not None}
    assert set(got) == set(exact)
    for k, v in exact.items():
        n = len(v)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_register_growth_daily(spark, sf001, notifications):
    register = [r["etag"] for r in spark.read.parquet(f"{sf001}/register.parquet").collect()]
    cols = ["day", "new_etags", "register_size"]
    assert rows_of(nj.register_growth_daily(spark, sf001), cols) == expected_rows(
        ref.register_growth_daily(notifications, register), cols)


def test_uploader_rejections(spark, sf001, notifications):
    cols = ["user", "reason", "rejected", "deliveries", "share"]
    assert rows_of(nj.uploader_rejections(spark, sf001), cols) == expected_rows(ref.uploader_rejections(notifications), cols)
