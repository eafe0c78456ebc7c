"""Prepare a corpus for language-model training: filter, deduplicate, mix and pack.

STAGES lists (name, function). Each function takes (spark, docs, folder) and
returns a DataFrame, which is written as Parquet and read again as the next
stage's ``docs``. ``folder`` holds the tables beside ``documents``. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.jobs import tokenizer_definition
from serieslake.llm.line_dedup import remove_repeated_lines
from serieslake.llm.mixing import mix_sources
from serieslake.llm.near_dedup import near_duplicate_groups
from serieslake.llm.packing import pack_documents
from serieslake.llm.quality_rules import judge_documents
from serieslake.llm.tables import join_narrow, written
from serieslake.session import scratch_dir


def _with_columns_aside(stage: Callable[[DataFrame], DataFrame], docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Apply ``stage`` while all columns but the ``used`` ones have names that can't clash with its own; they come back after it."""
    aside = {c: f"own_column_{k}" for k, c in enumerate(docs.columns) if c not in used}
    return stage(docs.withColumnsRenamed(aside)).select([F.col(aside.get(c, f"`{c}`")).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base check and the rules learned from ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _with_columns_aside(lambda rows: judge_documents(rows, labels).where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; a document that loses all its words goes."""
    has_words = "n_removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'"
    left = _with_columns_aside(lambda rows: remove_repeated_lines(rows).where(has_words), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates, once."""
    target = scratch_dir(spark, "one-of-each-group")
    groups = written(near_duplicate_groups(docs), f"{target}/groups")
    dropped = written(groups.where("NOT kept").select("doc_id").distinct(), f"{target}/dropped")
    repeated = written(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), f"{target}/repeated")
    kept = join_narrow(docs, dropped, "doc_id", "left_anti")
    once = join_narrow(kept, repeated, "doc_id", "left_anti")
    return once.union(join_narrow(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select([F.col(f"`{c}`") for c in docs.columns])


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less."""
    return _with_columns_aside(mix_sources, docs, ("doc_id", "text", "source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of related documents, as pieces with their places."""
    return pack_documents(docs, tokenizer_definition(), end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("mixing to target weights", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; the result is the last stage's table."""
    target = scratch_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), f"{target}/{number}")
    return docs
