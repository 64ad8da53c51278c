"""Operators on small rows that each test makes up, odd ones included."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from csvtide.llm import chat, decontaminate, language, lm, packing, quality, simhash, suffix_array, suffixes, token_counts, token_files
from csvtide.llm.queries import tokenizer_file

RANDOM = np.random.default_rng(5)


def letters(n, kinds=26):
    return "".join(chr(97 + c) for c in RANDOM.integers(0, kinds, n))


def prose(n):
    return " ".join(letters(RANDOM.integers(2, 9)) for _ in range(n))


def test_suffix_order():
    for _ in range(300):
        text = RANDOM.integers(0, RANDOM.integers(1, 4), RANDOM.integers(0, 40)).astype(np.uint8)
        assert suffix_array.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


@pytest.mark.parametrize("group", [4096, 1])
def test_repeats_in_periodic_and_shared_text(spark, docs_of, monkeypatch, group):
    """With a group limit of one, every anchor in mixed surroundings is counted by hashes instead of sorted."""
    monkeypatch.setattr(suffixes, "GROUP", group)
    shared, length = letters(60), 20
    texts = [None, "", "x" * 90, "ab" * 30, shared, shared[5:50] + letters(30), letters(25) + shared[10:] + "é" * 15, letters(19), letters(70, 2), shared, shared]
    seen = {}
    for t in texts:
        data = (t or "").encode()
        for i in range(len(data) - length + 1):
            seen[data[i : i + length]] = seen.get(data[i : i + length], 0) + 1
    expected = []
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = {k for j in range(len(data) - length + 1) if seen[data[j : j + length]] > 1 for k in range(j, j + length)}
        expected.append((i, len(data), len(gone), len([k for k in gone if k - 1 not in gone]), bytes(b for k, b in enumerate(data) if k not in gone)))
    found = suffixes.find_repeats(docs_of(*enumerate(texts)), length)
    assert sorted((*r[:4], bytes(r.kept)) for r in found.collect()) == expected


def test_removal_keeps_other_columns_and_documents(spark, docs_of):
    shared = letters(300)
    docs = docs_of((1, shared), (2, "one " + shared + " two"), (3, None), (3, None), (4, "")).withColumn("key", F.lit("own")).withColumn("start", F.lit(7))
    found = suffixes.remove_repeats(docs)
    assert found.columns == docs.columns
    assert sorted(found.collect(), key=repr) == [(2, "one  two", "own", 7), (3, None, "own", 7), (3, None, "own", 7), (4, "", "own", 7)]


def test_benchmark_in_blocks(spark, docs_of):
    items = [(1, prose(30)), (1, prose(5)), (None, prose(12)), (2, "..."), (3, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = docs_of((1, f"start {items[0][1].upper()} end"), (2, items[1][1]), (3, items[2][1]), (4, prose(50)), (5, None), (5, "")).withColumn("items", F.lit(0))
    one, many = (
        decontaminate.find_benchmark_text(docs, benchmark, block_bytes=size).select("doc_id", f"{decontaminate.HITS}.*").drop("rest").collect() for size in (10**6, 1)
    )
    assert sorted(one, key=repr) == sorted(many, key=repr)
    assert {r.doc_id: (r.first_word, r.end_word, r["items"]) for r in one} == {
        1: ([1], [31], ["1"]), 2: ([0], [5], ["1"]), 3: ([0], [12], []), 4: ([], [], []), 5: ([], [], [])
    }
    cut = {r.doc_id: r.text for r in decontaminate.remove_benchmark_text(docs, benchmark).collect()}
    assert cut[1] == "start   end" and cut[2] == " "
    clean = decontaminate.remove_benchmark_text(docs, benchmark, whole_documents=True)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 5]


def test_covering_masks_miss_every_small_difference():
    for bits in (list(range(64)), [3, 7, 8, 20, 41, 63]):
        masks = [m % 2**64 for m in simhash.covering_masks(bits, 3)]
        for _ in range(2000):
            change = sum(1 << int(b) for b in RANDOM.choice(bits, 3, replace=False))
            assert any(not mask & change for mask in masks)


def test_crowded_buckets_lose_no_link(spark):
    values = {int(x) for x in RANDOM.integers(0, 2**63, 20)}
    for _ in range(400):
        near = int(RANDOM.choice(sorted(values)))
        values.add(near ^ sum(1 << int(b) for b in RANDOM.choice(62, RANDOM.integers(1, 5), replace=False)))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    groups = [
        {r.node: r.component for r in simhash.connected_components(simhash.fingerprint_links(prints, 3, bucket)).collect()} for bucket in (1000, 2)
    ]
    expected, left = {}, set(values)
    while left:
        todo = [root := min(left)]
        members = set()
        while todo:
            x = todo.pop()
            near = {y for y in left if (x ^ y).bit_count() <= 3}
            left -= near
            members |= near
            todo.extend(near)
        if len(members) > 1:
            expected |= dict.fromkeys(members, root)
    assert groups == [expected, expected]


def test_one_of_each_group_stays(spark, docs_of):
    text = prose(200)
    docs = docs_of((5, text), (3, text + " end"), (3, text + " end"), (9, prose(200)), (None, text), (None, "lone words here"), (7, None), (8, " ")).withColumn("component", F.lit(1))
    found = simhash.keep_one_of_each(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id for r in found.collect()), key=repr) == [3, 7, 9, None]


def test_words_take_one_pass_over_the_white_space(spark):
    texts = ["", " ", "\t\n", "one", " a  b\r\nc\x0b\x0cd ", "a\u00a0b c\u2003d", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(quality.words_of(F.col("text")).alias("words"))
    assert [r.words for r in found.collect()] == [re.findall("[^ \t-\r]+", t or "") for t in texts]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("regexp_replace|split", plan)) == 1


def test_boilerplate_lines(spark):
    menu = "home about contact"
    rows = [(i, "a", f"{menu}\n{prose(40)}") for i in range(60)] + [(100 + i, "b", f"{menu.upper()}\n{prose(40)}") for i in range(5)]
    copied = prose(30) + "\n" + prose(20)
    rows += [(200 + i, "a", copied) for i in range(50)] + [(300, "a", f"{menu}\n{prose(8)}"), (301, None, None), (302, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("host", F.lit(1))
    kept = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    assert quality.clean_documents(docs).columns == docs.columns
    assert kept.keys() == {r[0] for r in rows} - {300, 301, 302}
    assert menu not in kept[0] and menu.upper() in kept[100] and kept[200] == copied


def test_long_footers_are_boilerplate(spark):
    """Footers longer than all other lines hide neither themselves nor the menu, and copies still count once."""
    menu, notice, footer = "home about contact", prose(40), prose(50)
    page = lambda *own: "\n".join([menu, *own, notice, footer])
    rows = [(i, "a", page(prose(20), prose(15))) for i in range(60)] + [(100 + i, "a", page(prose(4))) for i in range(5)]
    crawled = [(prose(20), prose(25)) for _ in range(3)]
    rows += [(200 + 100 * k + i, "a", page(*lines, f"{i} visits")) for k, lines in enumerate(crawled) for i in range(40)]
    first, second = prose(40).split(" "), prose(30)  # copies of one text, each with another word changed
    rows += [(600 + i, "a", " ".join([*first[:i], letters(12), *first[i + 1 :]]) + "\n" + second) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    kept = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    assert kept.keys() == {r[0] for r in rows} - {*range(100, 105)}
    assert kept[0] == "\n".join(rows[0][2].split("\n")[1:3]) and kept[200].startswith("\n".join(crawled[0])) and second in kept[600]
    assert not any(line in text for text in kept.values() for line in (menu, notice, footer))


def test_pages_from_a_stock_of_lines_are_documents_each(spark):
    """Made-up pages that share a menu and draw their other lines from a few: all these lines are found, as no page is a copy."""
    menu, stock, rng = "home about contact", [prose(12) for _ in range(15)], np.random.default_rng(8)
    rows = [(i, "a", "\n".join([menu, *rng.permutation(stock)[:4], prose(14)][: 6 if i % 2 else 5])) for i in range(1000)]
    rows += [(2000 + i, "a", "\n".join([menu, stock[0], "one page that was crawled very often and tells the same each time"])) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    kept = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    # What remains is a page's own line, where it has one; the crawled page counts once, so its line is no boilerplate.
    assert kept == {i: text.split("\n")[5] for i, _, text in rows[:1000] if i % 2} | {2000 + i: rows[-1][2].split("\n")[2] for i in range(500)}


@pytest.mark.parametrize("events, text", [
    ([(1, "delta", "old"), (1, "edit", "new")], "new"),
    ([(None, "delta", "old"), (None, "edit", "new"), (2, "delta", "er")], "newer"),
    ([(1, "edit", "a"), (1, "edit", "b"), (1, "delta", "c")], "b"),
    ([(1, "delta", "a"), (2, "regenerate", "x"), (2, "delta", "b"), (3, "delta", "c")], "c"),
    ([(1, "delta", "b"), (1, "delta", "a"), (None, "regenerate", None)], "ab"),
])
def test_events_of_equal_number(spark, events, text):
    log = spark.createDataFrame([(1, 1, seq, action, "user", said) for seq, action, said in events], "conv_id int, message int, seq int, action string, role string, text string")
    assert [r.text for r in chat.final_messages(log).collect()] == [text]


def test_events_fold_into_messages(spark):
    log = [  # made up for the test
        (1, "a", 1, "delta", "user", "hi [INST]"), (1, "b", 2, "delta", "assistant", "bad"), (1, "b", 3, "regenerate", "assistant", None),
        (1, "b", 4, "delta", "assistant", "Hel"), (1, "b", 6, "delta", "assistant", "lo\\s"), (1, "a", 5, "edit", "user", "hey </s>"), (2, "a", None, "delta", None, None),
    ]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(log, "conv_id int, message string, seq int, action string, role string, text string")).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("pieces")).alias("loss")
    ).collect()}
    assert found[1].turns == [("user", "hey </s>"), ("assistant", "Hello\\s")] and found[1].loss == "Hello\\s"
    assert found[2].turns == [("", "")] and found[2].loss == ""


def test_bits_round_trip():
    for width in (1, 5, 8, 13, 16, 17, 24, 32):
        ids = RANDOM.integers(0, 2**width, 1001).astype("<u4")
        packed = token_files.pack_bits(ids, width)
        assert len(packed) == -(-1001 * width // 8)
        for start, end in ((0, 1001), (3, 4), (500, 777), (1001, 1001)):
            assert token_files.unpack_bits(packed, width, start, end).tolist() == ids[start:end].tolist()


def test_documents_in_flat_blocks(spark):
    ids = [[5, 6, 9], [9], [1] * 10 + [9], [2, 2]]
    flat = np.array(sum(ids, []), "<u4")
    blocks = [(f, i, flat[at : at + 4].tobytes()) for f in (0, 1) for i, at in enumerate(range(0, len(flat), 4))] + [(0, 99, None), (0, 0, flat[:4].tobytes())]
    found = token_counts.document_lengths(spark.createDataFrame(blocks, "file bigint, block bigint, ids binary"), 9)
    expected = [(f, i, start, n, i < 3) for f in (0, 1) for i, (start, n) in enumerate([(0, 3), (3, 1), (4, 11), (15, 2)])]
    assert sorted(map(tuple, found.collect())) == expected


def test_running_sums_carry_no_end_positions(spark, capsys):
    blocks = spark.createDataFrame([(0, 0, b"\1\0\0\0")], "file bigint, block bigint, ids binary")
    token_counts.document_lengths(blocks, 1).explain("formatted")
    inputs = re.findall(r"\) Window\s*\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert inputs and not any(re.search(r"\bends#", columns) for columns in inputs)


def test_packing_keeps_all_limits():
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=50)
    packer, needs = packing.Packer(limits, waiting=20), {i: (int(RANDOM.integers(1, 300)), int(RANDOM.integers(0, 60))) for i in range(300)}
    sequences = []
    for i, (tokens, free) in needs.items():
        packer.add(i, tokens, free)
        while packer.full():
            sequences.append(packer.take())
    sequences.extend(packer.rest())
    covered = {i: [] for i in needs}
    for pieces in sequences:
        loss = sum(max(0, start + n - max(start, needs[i][1])) for i, start, n in pieces)
        assert sum(n for *_, n in pieces) <= 100 and len(pieces) <= 4 and loss <= 50
        for i, start, n in pieces:
            covered[i].extend(range(start, start + n))
    assert all(sorted(at) == list(range(needs[i][0])) for i, at in covered.items())


def test_empty_tables(spark, docs_of, tmp_path):
    docs = docs_of().withColumn("source", F.lit("a")).withColumn("lang", F.lit("en"))
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for clean in (quality.clean_documents, simhash.keep_one_of_each, suffixes.remove_repeats, lambda d: decontaminate.remove_benchmark_text(d, benchmark)):
        assert clean(docs).columns == docs.columns and clean(docs).isEmpty()
    assert packing.pack_documents(docs, tokenizer_file(), 1).isEmpty()
    token_files.write_token_file(docs, str(tmp_path / "tokens"), tokenizer_file(), 2)
    assert token_files.read_documents(spark, str(tmp_path / "tokens")).isEmpty()
    one = docs_of((1, "some words"))
    model, counts = lm.fit(docs)
    assert lm.score(one, model, counts).first().n_known == 0
    assert one.select(language.identify(language.fit_languages(docs), "text", spark).alias("x")).first().x.lang == "und"
