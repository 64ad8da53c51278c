"""Changes between versions, applied to the earlier records, give the later ones."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

import reference_csv as model
from csvtide.operators import versions as operators
from csvtide.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def by_key(spark, folder):
    """Per object, its readable versions in order: (version_id, last_modified, lower-case names, records)."""
    bodies = [tuple(r) for r in tables.store_objects(spark, folder).select("version_id", "bucket", "object_key", "last_modified", "body").collect()]
    parts = defaultdict(dict)
    for r in tables.read_table(spark, folder, "large_object_parts").collect():
        parts[r["version_id"]][r["part_no"]] = r["body"]
    for r in tables.read_table(spark, folder, "large_objects").collect():
        body = "".join(text for _, text in sorted(parts[r["version_id"]].items()))
        bodies.append((r["version_id"], r["bucket"], r["object_key"], r["last_modified"], body))
    found = defaultdict(list)
    for version, bucket, key, when, body in sorted(bodies, key=lambda b: (b[3], b[0])):
        header, rows, reason, _ = model.records(body)
        if key.lower().endswith(".csv") and not reason:
            names = [n.lower() for n in model.final_names(header)]
            found[bucket, key].append((version, when, names, [dict(zip(names, map(model.value, row))) for row in rows]))
    return found


def copies(records, columns):
    return Counter(tuple(record.get(c) for c in columns) for record in records)


@pytest.fixture(scope="module")
def made_up(spark):
    """Three versions of one object, made up for the test: a column comes in the second, and records change, repeat and return."""
    records = {"v1": [["1", "a"], ["1", "a"], ["2", "b"]], "v2": [["a", "1", ""], ["c", "3", "x"]], "v3": [["2", "b"], ["1", "a"]]}
    names = {"v1": ["id", "name"], "v2": ["name", "id", "note"], "v3": ["id", "name"]}
    versions = spark.createDataFrame(
        [(v, "b", "k.csv", datetime(2026, 1, i + 1), names[v], len(rows)) for i, (v, rows) in enumerate(records.items())],
        "version_id string, bucket string, object_key string, last_modified timestamp_ntz, own array<string>, row_count bigint")
    return versions, spark.createDataFrame(list(records.items()), "version_id string, records array<array<string>>")


def exchanged_by_record(df):
    return re.search(r"hashpartitioning\([^)]*record#", df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("together", [200_000, 1])
def test_changes_move_each_record_once(made_up, monkeypatch, together):
    monkeypatch.setattr(operators, "TOGETHER", together)
    changes = operators.record_changes(*made_up)
    assert not exchanged_by_record(changes)
    found = {(r["prev_version_id"], r["version_id"], r["change"], tuple(r["record"]), r["copies"]) for r in changes.collect()}
    assert found == {
        ("v1", "v2", "delete", ("1", "a", None), 1), ("v1", "v2", "delete", ("2", "b", None), 1), ("v1", "v2", "insert", ("3", "c", "x"), 1),
        ("v2", "v3", "delete", ("3", "c", "x"), 1), ("v2", "v3", "insert", ("2", "b", None), 1)}


@pytest.mark.parametrize("together", [200_000, 1])
def test_history_moves_each_record_once(made_up, monkeypatch, together):
    monkeypatch.setattr(operators, "TOGETHER", together)
    versions, batches = made_up
    whole = operators.record_history(versions, batches)
    earlier, later = versions.where("version_id != 'v3'"), versions.where("version_id = 'v3'")
    extended = operators.extended_history(operators.record_history(earlier, batches), earlier, later, batches)
    assert not exchanged_by_record(whole) and not exchanged_by_record(extended)
    days = lambda *when: tuple(w and w.day for w in when)
    found = [{(tuple(r["record"]), r["copies"], r["from_version"], *days(r["valid_from"], r["valid_to"])) for r in df.collect()} for df in (whole, extended)]
    assert found[0] == found[1] == {
        (("1", "a", None), 2, "v1", 1, 2), (("1", "a", None), 1, "v2", 2, None), (("2", "b", None), 1, "v1", 1, 2),
        (("3", "c", "x"), 1, "v2", 2, 3), (("2", "b", None), 1, "v3", 3, None)}
