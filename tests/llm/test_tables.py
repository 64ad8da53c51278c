"""Every job over the shared tables against a plain computation of its results."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from csvtide.llm import queries
from csvtide.llm.suffixes import LENGTH


def sorted_rows(rows):
    return sorted(rows, key=repr)


def result(df):
    return sorted_rows(tuple(r) for r in df.collect())


def sha(data):
    return hashlib.sha256(data).hexdigest()


def fold(doc_id):
    return -1 if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def test_benchmark_overlap(spark, tables_dir, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda text: word.findall((text or "").translate(lower))
    windows = defaultdict(set)
    for item in pq.read_table(f"{tables_dir}/benchmark.parquet").to_pylist():
        w = words(item["text"])
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows[tuple(w[i : i + n])].add(item["item_id"])
    sizes = {len(w) for w in windows}
    expected = []
    for doc in documents:
        w, hit, items = words(doc["text"]), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        expected.append((doc["doc_id"], len(w), len(hit), len(names), sha(",".join(names).encode()), bool(hit)))
    assert result(queries.benchmark_overlap(spark, tables_dir)) == sorted_rows(expected)


def test_repeated_passages(spark, tables_dir, documents):
    texts = [(d["doc_id"], (d["text"] or "").encode()) for d in documents]
    seen = Counter(t[i : i + LENGTH] for _, t in texts for i in range(len(t) - LENGTH + 1))
    expected = []
    for doc_id, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        kept = np.frombuffer(t, np.uint8)[~gone[:-1]].tobytes()
        spans = int((gone[:-1] & ~np.r_[False, gone[:-1]][:-1]).sum())
        expected.append((doc_id, len(t), int(gone.sum()), spans, sha(kept)))
    assert result(queries.repeated_passages(spark, tables_dir)) == sorted_rows(expected)


def test_quality_statistics(spark, tables_dir, documents):
    expected = []
    for doc in documents:
        text = doc["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected.append((
            doc["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
        ))
    found = queries.quality_verdicts(spark, tables_dir)
    assert result(found.drop("kept")) == sorted_rows(expected)
    assert found.where("base_failed and kept").isEmpty()
    assert found.where("kept").count() > 0.7 * len(documents)


def test_document_languages(spark, tables_dir, documents):
    found = queries.document_languages(spark, tables_dir).collect()
    assert len(found) == len(documents)
    labels = defaultdict(set)
    for doc in documents:
        labels[doc["doc_id"]].add((doc["lang"], bool(re.search(r"[^\W\d_]", doc["text"] or ""))))
    tried = right = 0
    for r in found:
        assert r.held_out == (fold(r.doc_id) == 0) and 0 <= r.score <= 1
        if len(labels[r.doc_id]) == 1:
            (lang, letters), = labels[r.doc_id]
            assert letters or r.lang_pred == "und"
            if r.held_out and lang and letters:
                tried, right = tried + 1, right + (lang == r.lang_pred)
    assert right >= 0.95 * tried


@pytest.fixture(scope="module")
def tokens(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return [(d["doc_id"], tokenizer.encode(d["text"] or "", add_special_tokens=False).ids) for d in documents]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_file_round_trip(spark, tables_dir, tokens):
    found = queries.token_file_round_trip(spark, tables_dir).orderBy("start").collect()
    assert sorted_rows((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == sorted_rows((i, len(ids) + 1, crc([*ids, 2])) for i, ids in tokens)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)


def test_packed_sequences(spark, tables_dir, tokens):
    found = queries.packed_sequences(spark, tables_dir).collect()
    by_id = defaultdict(list)
    for doc_id, ids in tokens:
        by_id[doc_id, len(ids) + 1].append([*ids, 1])
    for r in found:
        assert any(crc(ids[r.start : r.start + r.length]) == r.ids_crc32 for ids in by_id[r.doc_id, r.doc_tokens])
    covered = Counter()
    for r in found:
        covered[r.doc_id, r.doc_tokens] += r.length
    assert covered == {key: key[1] * len(copies) for key, copies in by_id.items()}
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1].tolist()]
        total = sum(n for _, n in pieces)
        assert total <= 2048
        padding += 0 if total & (total - 1) == 0 else 2048 - total
    assert padding <= 0.01 * sum(n for _, n in covered)


def test_near_duplicate_groups(spark, tables_dir, documents):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    prints = []
    for doc in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", (doc["text"] or "").translate(lower))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    values = np.array(prints, np.uint64)
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= 3).tolist():
            group[root(i)] = root(j)
    least = {}
    for i, doc in enumerate(documents):
        if doc["doc_id"] is not None:
            least[root(i)] = min(doc["doc_id"], least.get(root(i), doc["doc_id"]))
    expected = [(d["doc_id"], f"{prints[i]:016x}", least.get(root(i))) for i, d in enumerate(documents)]
    assert result(queries.near_duplicate_groups(spark, tables_dir)) == sorted_rows(expected)


def test_conversation_digests(spark, tables_dir):
    conversations = defaultdict(list)
    for m in pq.read_table(f"{tables_dir}/conversations.parquet").to_pylist():
        conversations[m["conv_id"]].append((m["turn"] is not None, m["turn"] or 0, m["role"] or "", m["text"] or ""))
    found = {r.conv_id: r for r in queries.conversation_digests(spark.read.parquet(f"{tables_dir}/conversations.parquet")).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        r = found[conv_id]
        assert r.n_turns == len(turns)
        places = [t[:2] for t in turns]
        if len(set(places)) == len(places):  # turns in the same place may come in any order
            turns.sort()
            loss = "".join(text for *_, role, text in turns if role == "assistant")
            assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in turns).encode())
            assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss.encode()))


def test_text_scores(spark, tables_dir, documents):
    words = lambda text: re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [b" "]
    counts = Counter(w for d in documents if fold(d["doc_id"]) != 1 for w in words(d["text"]))
    total = sum(counts.values())
    expected = []
    for doc in documents:
        w = words(doc["text"])
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in w)
        expected.append((doc["doc_id"], fold(doc["doc_id"]) == 1, len(w), sum(counts[x] > 0 for x in w), total, round(base, 4)))
    found = queries.text_scores(spark, tables_dir).collect()
    assert sorted_rows((*r[:5], round(r.base_score, 4)) for r in found) == sorted_rows(expected)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
