"""Ready-made jobs over a folder of tables: documents, labels, embeddings and benchmark.

Each takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm import filter_audit, katz, license_scan, line_dedup, mixing, near_dedup, packing, quality_rules, repeated_spans, token_alignment, token_frames, topk_search, toxicity
from serieslake.session import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's text; its folder defaults to TOKENIZER_DIR."""
    return tokenizer_bytes(name, folder).decode()


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base check and the learned rules, with the statistics behind it."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def document_token_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to framed files, read them back and report each document's place and checksum."""
    target = scratch_dir(spark, "token-frames")
    files = token_frames.write_token_frames(_table(spark, folder, "documents"), target, tokenizer_definition(), end_id=2)
    return token_frames.read_token_frames(spark, files)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector, among all others."""
    vectors = topk_search.integer_vectors(_table(spark, folder, "embeddings"), scale=256)
    return topk_search.exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with what its wording changes."""
    return license_scan.scan_licences(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_definition(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after lines that repeat an earlier one, give or take two edits, are removed."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them, by a hash of the id, is held out of training."""
    docs = _table(spark, folder, "documents")
    return katz.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once all 400-byte strings that occur again are gone."""
    cut = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"))
    # a string that is cut out may leave a part of a character, which reads as a replacement mark
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common its pairs of ids are."""
    vocabularies = tokenizer_definition(name=BYTE_LEVEL_FILE), tokenizer_bytes(PIECES_FILE)
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), *vocabularies)
    digests = aligned.withColumn("groups_sha256", F.expr("if(n_a > 0, sha2(groups, 256), '')")).drop("groups")
    counted = token_alignment.with_pair_counts(digests, token_alignment.vocabulary_sizes(*vocabularies))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order that they can run in."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a fifth of them, by a hash of the id, is held out of learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(docs, toxicity.fit_grammar(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "clause")
