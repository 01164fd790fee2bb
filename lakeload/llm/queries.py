"""Each text operator over the whole of its table, with production settings: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    byte_bpe,
    lexical_search,
    line_frequency,
    line_runs,
    main_text,
    multiset_hash,
    near_duplicates,
    packing,
    passages,
    piece_bpe,
    quality,
)
from lakeload.sources.tables import read_table


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeated passages cover, and a digest of the words that stay."""
    kept = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_run_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without runs of lines that stand earlier in the corpus."""
    return line_runs.remove_repeated_line_runs(read_table(spark, tables_dir, "documents"))


def near_duplicate_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a similarity of 0.85 or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, threshold=(85, 100))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document. Documents whose id hashes to 1 modulo 3 are held out of training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit(docs, labels.where(~held_out).withColumn("label", F.col("quality")))
    scores = docs.withColumn("score", quality.quality_score(F.col("text"), model))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def multiset_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text before and after an edit, and how alike they are."""
    return multiset_hash.edited_fingerprints(read_table(spark, tables_dir, "documents"))


def line_frequency_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    judged = line_frequency.judge_documents(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", F.coalesce("n_frequent_words", F.lit(0)).alias("n_frequent_words"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's token ids, and of the bytes they decode to. The rank file is in the folder TOKENIZER_DIR."""
    vocabulary = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_bpe_tokenizer() -> str:
    """The tokenizer for packing, from the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def neighbour_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, one row for each piece of a document."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), word_bpe_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def lexical_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item by their words, to look for leaked test passages."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def piece_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's token ids, and of the text they decode to. The model file is in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    decoded = piece_bpe.decode_ids(piece_bpe.encode_texts(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
