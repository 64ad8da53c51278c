"""The ingestion stream's notices and outcome summary agree with its
per-delivery outcomes, and every notice names a table that exists and holds
the announced number of rows."""

from collections import defaultdict

from csvtide.plans import ingest_jobs as ij


def test_notices_and_summary_follow_outcomes(spark, sf001):
    stream = ij.run_ingest_stream(spark, sf001)
    outcomes = [r.asDict() for r in stream.outcomes().collect()]
    assert len({o["delivery_id"] for o in outcomes}) == len(outcomes)

    published = {o["delivery_id"]: o for o in outcomes if o["status"] == "published"}
    notices = {r["delivery_id"]: r.asDict() for r in stream.notices().collect()}
    assert set(notices) == set(published)
    for delivery_id, n in notices.items():
        o = published[delivery_id]
        assert (n["target_table"], n["bucket"], n["object_key"], n["etag"], n["row_count"]) == (
            o["target_table"], o["bucket"], o["object_key"], o["etag"], o["row_count"])
        dataset, table = n["target_table"].split(".", 1)
        assert n["target_path"] == f"{dataset}/20/{table[: -len('_20')]}"
        assert spark.table(stream.catalog.identifier(n["target_table"])).count() == n["row_count"]

    want = defaultdict(lambda: [0, set(), 0])
    for o in outcomes:
        dataset = o["target_table"].split(".", 1)[0] if o["target_table"] is not None else None
        acc = want[(dataset, o["status"])]
        acc[0] += 1
        if o["target_table"] is not None:
            acc[1].add(o["target_table"].lower())
        acc[2] += o["row_count"] or 0
    got = {(r["dataset"], r["status"]): (r["deliveries"], r["tables"], r["rows"])
           for r in ij.load_outcome_summary(spark, sf001).collect()}
    assert got == {k: (n, len(t), rows) for k, (n, t, rows) in want.items()}
