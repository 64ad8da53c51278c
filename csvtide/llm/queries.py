"""Jobs of ``(spark, tables_dir)`` that apply the training-data operators to the shared tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from csvtide.llm import (
    chat, decontaminate, language, lm, manifest, packing, page_text, quality, simhash, suffixes, token_files, whitening,
)
from csvtide.llm.rows import read
from csvtide.session import new_work_dir


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: str, folds: int = 5) -> Column:
    """A document's fold by its id, for splits that stay the same; -1 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and a digest of the items they come from."""
    found = decontaminate.find_benchmark_text(
        read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark")
    ).select("doc_id", f"{decontaminate.HITS}.*")
    covered = F.aggregate(F.zip_with("first_word", "end_word", lambda a, b: (b - a).cast("bigint")), F.lit(0).cast("bigint"), lambda x, y: x + y)
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"), (covered > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes that repeat elsewhere in the corpus and a digest of what is left without them."""
    found = suffixes.find_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the quality rules keep it."""
    found = quality.judge(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return found.select("doc_id", "__stats.*", F.col("__base_failed").alias("base_failed"), F.col("__kept").alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a label."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id") == 0).alias("held_out"))
    model = language.fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.identify(model, "text", spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file and return each one's place and checksum as read back from it."""
    path = new_work_dir(spark, "token-file")
    token_files.write_token_file(read(spark, tables_dir, "documents"), path, tokenizer_file(), end_id=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; one row per piece."""
    return describe_pieces(packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file(), end_id=1))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text that bears loss, as read back from the formatted text."""
    found = chat.format_conversations(chat.messages_as_events(messages)).select(
        "conv_id", F.length("formatted").alias("formatted_chars"), chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("pieces")).alias("loss_text"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language model's score of every document, learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model, counts = lm.fit(docs.where(fold("doc_id") != 1))
    return lm.score(docs, model, counts).select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the corpus manifest, and whether a copy, of which some were tampered with, still fits it."""
    docs, columns = read(spark, tables_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = manifest.row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    found = manifest.prove_rows(docs.withColumn("copy", F.when(tampered, changed)), columns, keep=("copy",))
    proof = F.zip_with("before", "after", lambda left, right: F.concat(left, right))
    folded = manifest.fold(F.coalesce("copy", "leaf"), F.col("before"), F.col("after"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(proof, "").cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, each different one fitted once."""
    found = whitening.whiten(read(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text.main_text(spark, "html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
