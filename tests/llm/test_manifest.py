"""Proofs of the corpus manifest against a plain computation of the whole trees."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from csvtide.llm import manifest, queries

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def whole_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def beside(levels, at):
    """The siblings on the way up: (left, right) per level, empty where there is none."""
    for level in levels[:-1]:
        yield (level[at - 1], "") if at % 2 else ("", "".join(level[at + 1 : at + 2]))
        at //= 2


def expected(rows):
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row["lang"]].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: whole_tree([leaf(r) for r in sorted(by_lang[lang], key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r)))]) for lang in langs}
    top = whole_tree([trees[lang][-1][0] for lang in langs])
    for place, lang in enumerate(langs):
        for at, row in enumerate(sorted(by_lang[lang], key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf(r)))):
            proof = [*beside(trees[lang], at), *beside(top, place)]
            yield row, trees[lang][0][at], trees[lang][-1][0], top[-1][0], proof


def test_proofs_of_all_documents(spark, tables_dir, documents):
    rows = []
    for row, own, subroot, root, proof in expected(documents):
        changed = row["n_chars"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
        node = leaf(row | {"n_chars": row["n_chars"] + 1}) if changed else own
        for left, right in proof:
            node = digest(left, node, right)
        rows.append((row["doc_id"], own, subroot, root, digest(*[d for pair in proof for d in pair]), node, not changed))
    assert sorted(tuple(r) for r in queries.manifest_proofs(spark, tables_dir).collect()) == sorted(rows)


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_stored_levels_do_not_matter(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    made = [(i if i % 9 else None, f"text {i % 5}", None if i % 3 == 0 else ["", "x"][i % 2], None, i) for i in range(41)] + [(1, "text 1", "x", None, 1)] * 2
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string, n_chars bigint").selectExpr("*", "1 as id", "2 as digest", "3 as at")
    found = manifest.prove_rows(docs, COLUMNS, keep=("n_chars",)).collect()
    want = [(own, subroot, root, [p[0] for p in proof], [p[1] for p in proof]) for _, own, subroot, root, proof in expected([r.asDict() for r in docs.collect()])]
    assert sorted((r["leaf"], r["subroot"], r["root"], r["before"], r["after"]) for r in found) == sorted(want)


def test_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert manifest.prove_rows(docs, COLUMNS).isEmpty()
