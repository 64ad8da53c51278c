"""Quality rules: text statistics and lines that many documents of a host share.

A line counts as boilerplate of its host (the ``source`` column) when it
occurs in more than ``LINE_SHARE`` of the host's documents, and in more than
``LINE_DOCS`` of them.  Lines are compared lower-cased with white space
collapsed.  Copies of one document are counted once, so a page that was
crawled often does not make its own lines look like boilerplate: documents are
told apart by the two lines that the fewest documents of the host share, whatever
the length of the others.  A line of which one end is shared counts as shared,
as an edited copy has such lines, and digits are left out, as dates and
counters change from copy to copy.  Boilerplate lines are removed, and a
document that they leave with under ``MIN_WORDS`` words, or with under
``LEFT_SHARE`` of its words, is rejected.

Before that, a document fails on its own with under ``MIN_WORDS`` words or
when over ``REPEAT_PERCENT`` percent of its words lie in word windows that it
repeats.  A null text has no words and no lines.  A null source is a host of
its own.  Repeated documents each get their own result.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvtide.operators.frames import materialize
from csvtide.session import cut_lineage

WINDOW = 5
MIN_WORDS = 10
REPEAT_PERCENT = 20
LINE_SHARE = 0.05
LINE_DOCS = 20
LEFT_SHARE = 0.2
SPREAD_SHARE = 0.01
END_LENGTH = 32
BROADCAST_BYTES = 32 << 20
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def single_spaced(text: Column) -> Column:
    """The text with every run of white space made one blank, and none at its ends.

    The pattern skips blanks that stay as they are, which is nearly all white space."""
    return F.trim(F.regexp_replace(text, "[ \\t-\\r]{2,}|[\\t-\\r]", " "))


def words_of(text: Column) -> Column:
    """The words between white space.  One split finds them all; text that begins or ends with white space adds empty ones."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def lines_of(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^ \\t-\\r]"))


def line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(single_spaced(line)))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the struct column ``__stats`` (see ``STATS``), each statistic taken over the whole text."""
    text = F.coalesce("text", F.lit(""))
    found = materialize(docs, __words=words_of(text), __lines=lines_of(text))
    words, n = F.col("__words"), F.size("__words")
    starts = F.when(n >= WINDOW, F.sequence(F.lit(0), n - WINDOW)).otherwise(F.array().cast("array<int>"))
    found = materialize(found, __hashes=F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))
    # Most texts repeat no window, which is quicker to see than to sort.
    none = F.size(F.array_distinct("__hashes")) == F.size("__hashes")
    sorted_windows = F.sort_array(F.transform("__hashes", lambda window, i: F.struct(window.alias("hash"), i.alias("at"))))
    found = materialize(found, __windows=F.when(none, F.array().cast("array<struct<hash: bigint, at: int>>")).otherwise(sorted_windows))
    # Equal windows now stand side by side; those with an equal neighbour are repeated.
    windows = F.col("__windows")
    near = lambda w, i, step: F.coalesce(F.get(windows, i + step)["hash"] == w["hash"], F.lit(False))
    repeated = F.filter(windows, lambda w, i: near(w, i, 1) | near(w, i, -1))
    # Each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("words")),
        lambda sofar, at: F.struct(at.alias("last"), (sofar["words"] + F.least(at - sofar["last"], F.lit(WINDOW))).alias("words")),
        lambda end: end["words"],
    )
    stats = F.struct(
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )
    return materialize(found, __stats=stats).drop("__windows", "__hashes", "__words")


def marked_lines(text: Column) -> Column:
    """Each line's key, its length without digits, and hashes of its two ends.

    The ends do not overlap, so one edit leaves one of them as it was.  Short lines are taken whole."""
    # White space within lines is evened out as in line_key, but for all lines of a text at once.
    evened = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[ \\t\\x0B-\\r]{2,}|[\\t\\x0B-\\r]", " ")
    lines = F.filter(F.transform(F.split(evened, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    plain = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("key"), F.translate(line, "0123456789", "").alias("text")))
    sized = F.transform(plain, lambda line: F.struct(line["key"].alias("key"), line["text"].alias("text"), F.length(line["text"]).alias("length")))
    end = lambda n: F.when(n < 2 * END_LENGTH, n).otherwise(END_LENGTH)
    return F.transform(sized, lambda line: F.struct(
        line["key"].alias("key"), line["length"].alias("length"),
        F.xxhash64(F.left(line["text"], end(line["length"]))).alias("head"), F.xxhash64(F.right(line["text"], end(line["length"]))).alias("tail"),
    ))


def with_host_list(df: DataFrame, hosts: DataFrame, name: str) -> DataFrame:
    """Add the array ``name`` of each row's host from ``hosts`` (__host, and the array), null where it has none."""
    hosts = cut_lineage(hosts)
    if (hosts.agg(F.sum(64 + 8 * F.size(name))).first()[0] or 0) <= BROADCAST_BYTES:
        hosts = F.broadcast(hosts)  # so that no text is moved
    return df.join(hosts, F.col("source").eqNullSafe(F.col("__host")), "left")


def common_keys(keyed: DataFrame, share: float, at_least: int) -> DataFrame:
    """Per host, the keys in more than ``share`` and more than ``at_least`` of its rows: (__host, key, documents).

    ``keyed`` has a row for each document and key, and one without a key for the document itself."""
    counts = keyed.groupBy("source", "key").agg(F.count(F.lit(1)).alias("documents"))
    hosts = counts.where("key is null").select(F.col("source").alias("__host"), F.col("documents").alias("total"))
    often = counts.where(F.col("key").isNotNull() & (F.col("documents") > at_least)).join(hosts, F.col("source").eqNullSafe(F.col("__host")))
    return often.where(F.col("documents") > share * F.col("total")).select("__host", "key", "documents")


def boilerplate_lines(docs: DataFrame, share: float = LINE_SHARE, at_least: int = LINE_DOCS) -> DataFrame:
    """Per host with boilerplate, the keys of those lines: (__host, __frequent array<bigint>).

    The lists stay short at any size: a line must be in the given share of a
    host's documents, so a host has at most its mean lines per document
    divided by that share.
    """
    each = lambda keys: F.explode(F.array_append(keys, F.lit(None).cast("bigint"))).alias("key")
    marked = cut_lineage(docs.select("source", marked_lines(F.col("text")).alias("lines")))
    ends = marked.select("source", each(F.array_union("lines.head", "lines.tail")))
    # The ends that many documents share, from the least to the most common one.
    ranked = common_keys(ends, SPREAD_SHARE, at_least).groupBy("__host").agg(F.sort_array(F.collect_list(F.struct("documents", "key")))["key"].alias("__ends"))
    place = lambda end: F.coalesce(F.array_position("__ends", end), F.lit(0))
    shared = F.transform(F.filter("lines", lambda line: line["length"] > 0), lambda line: F.struct(
        F.greatest(place(line["head"]), place(line["tail"])).alias("place"), (-line["length"]).alias("shorter"), F.xxhash64(line["head"], line["tail"]).alias("key")))
    # Two lines, as documents of one stock of lines often have one in common; with more, edited copies would seem different.
    told = materialize(with_host_list(marked, ranked, "__ends"), own=F.slice(F.sort_array(F.array_distinct(shared)), 1, 2))
    identity = F.xxhash64(F.transform("own", lambda line: F.when(line["place"] > 0, line["place"]).otherwise(line["key"])))
    seen = told.select("source", identity.alias("identity"), each(F.array_distinct("lines.key"))).distinct()
    return common_keys(seen, share, at_least).groupBy("__host").agg(F.collect_list("key").alias("__frequent"))


def judge(docs: DataFrame) -> DataFrame:
    """Add ``__stats``, ``__kept_lines`` (the lines that are no boilerplate), ``__base_failed`` and ``__kept`` to ``docs``."""
    found = with_host_list(with_text_statistics(docs), boilerplate_lines(docs), "__frequent")
    own = F.filter("__lines", lambda line: ~F.array_contains("__frequent", line_key(line)))
    found = materialize(found, __kept_lines=F.when(F.col("__frequent").isNull(), F.col("__lines")).otherwise(own))
    n = F.col("__stats.n_words")
    left = F.when(F.size("__kept_lines") == F.size("__lines"), n).otherwise(F.size(words_of(F.array_join("__kept_lines", "\n"))))
    failed = (n < MIN_WORDS) | (100 * F.col("__stats.n_repeat_words") > REPEAT_PERCENT * n)
    return found.withColumns({"__base_failed": failed, "__kept": ~failed & (left >= MIN_WORDS) & (left >= LEFT_SHARE * n)})


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; texts without such lines stay as they are."""
    found = judge(docs).where("__kept")
    text = F.when(F.size("__kept_lines") == F.size("__lines"), F.col("text")).otherwise(F.array_join("__kept_lines", "\n"))
    return found.withColumn("text", text).select(docs.columns)
