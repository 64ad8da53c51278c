import reference_csv as rc
import reference_model as ref
from csvtide.plans import ingest_jobs


def sequential_outcomes(notifications, objects, folder_version=False):
    """Apply the ingestion rules one delivery at a time, in delivery order."""
    sources = {}
    for o in objects:
        key = (o["bucket"], o["object_key"], o["etag"])
        best = sources.get(key)
        if best is None or (o["last_modified"], o["version_id"]) > (best["last_modified"], best["version_id"]):
            sources[key] = o
    published_loads, published_tables, out = set(), set(), {}
    for r in sorted(notifications, key=lambda r: r["delivery_id"]):
        d = ref.decode(r)
        reason, target = ref.validate(d)
        if reason:
            out[r["delivery_id"]] = ("rejected", None)
            continue
        load = (d["bucket"], d["src_file_path"], d["etag"])
        if load in published_loads:
            out[r["delivery_id"]] = ("skipped", None)
            continue
        src = sources.get(load)
        if src is None or rc.records(src["body"])[2] is not None:
            out[r["delivery_id"]] = ("failed", None)
            continue
        if target.lower() in published_tables:
            out[r["delivery_id"]] = ("failed", None)
            continue
        published_loads.add(load)
        published_tables.add(target.lower())
        out[r["delivery_id"]] = ("published", len(rc.records(src["body"])[1]))
    return out


def test_stream_ingest_matches_sequential_rules(spark, sf001):
    notifications = [r.asDict() for r in spark.read.parquet(f"{sf001}/notifications.parquet").collect()]
    objects = [r.asDict() for r in spark.read.parquet(f"{sf001}/store_objects.parquet").collect()]
    expected = sequential_outcomes(notifications, objects)
    got = {r["delivery_id"]: (r["status"], r["row_count"]) for r in ingest_jobs.stream_ingest_tables(spark, sf001).collect()}
    assert got == expected


def folder_version_target(d):
    s = d["src_file_path"]
    r = ref.route(d)
    segments = s.split("/")
    version = "_".join(segments[1:-1]) if len(segments) >= 3 else ""
    if version:
        return f"{r['dataset']}.{r['filename']}_{version}", f"{r['dataset']}/{version}/{r['filename']}"
    return f"{r['dataset']}.{r['filename']}", f"{r['dataset']}/{r['filename']}"


def validate_folder_version(d):
    if d["reject_reason"]:
        return d["reject_reason"], None
    target, path = folder_version_target(d)
    s = d["src_file_path"]
    folder = s.rsplit("/", 1)[0] if "/" in s else ""
    if not ref.PATH_RE.fullmatch(folder):
        return "bad_source_path", target
    if not ref.PATH_RE.fullmatch(path):
        return "bad_target_path", target
    if not ref.IDENT_RE.fullmatch(target):
        return "bad_identifier", target
    return None, target


def test_folder_version_stream_matches_sequential_rules(spark, sf001, monkeypatch):
    notifications = [r.asDict() for r in spark.read.parquet(f"{sf001}/notifications.parquet").collect()]
    objects = [r.asDict() for r in spark.read.parquet(f"{sf001}/store_objects.parquet").collect()]
    monkeypatch.setattr(ref, "validate", validate_folder_version)
    expected = sequential_outcomes(notifications, objects)
    got = {r["delivery_id"]: (r["status"], r["row_count"])
           for r in ingest_jobs.stream_ingest_folder_versions(spark, sf001).collect()}
    assert got == expected


def test_backfill_matches_sequential_rules(spark, sf001):
    objects = [r.asDict() for r in spark.read.parquet(f"{sf001}/store_objects.parquet").collect()]
    seen, tables, expected = set(), set(), {}
    for o in sorted(objects, key=lambda o: (o["last_modified"], o["version_id"])):
        if not o["object_key"].endswith(".csv"):
            continue
        d = {"reject_reason": None, "bucket": o["bucket"], "src_file_path": o["object_key"],
             "full_file_path": f"{o['bucket']}/{o['object_key']}", "etag": o["etag"]}
        reason, target = ref.validate(d)
        load = (o["bucket"], o["object_key"], o["etag"])
        if reason:
            expected[o["version_id"]] = ("rejected", None)
        elif load in seen:
            expected[o["version_id"]] = ("skipped", None)
        else:
            seen.add(load)
            header, rows, bad, _ = rc.records(o["body"])
            if bad is not None or target.lower() in tables:
                expected[o["version_id"]] = ("failed", None)
            else:
                tables.add(target.lower())
                expected[o["version_id"]] = ("published", len(rows))
    got = {r["version_id"]: (r["status"], r["row_count"]) for r in ingest_jobs.backfill_ingest_store(spark, sf001).collect()}
    assert got == expected
