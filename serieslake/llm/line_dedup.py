"""Removing lines that repeat, exactly or within a few edits, anywhere in the corpus.

Two lines within ``edits`` edits of each other, cut into ``edits + 1``
segments, have at least one segment in common, at nearly the same place. So
each line is filed under its own segments, and looked up under the substrings
that can match a segment of a line as long or a little shorter. Only lines that
meet under such a key are compared, by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.llm.tables import join_narrow, ready_for_texts, written
from serieslake.llm.textbytes import Texts, mix, slices
from serieslake.session import scratch_dir

EDITS = 2
LEAST_CHARS = 10
LEAST_CHARS_EDITED = 40


def _places(length: np.ndarray, shorter: int, edits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Where a line of ``length`` characters may hold a segment of a line ``shorter`` by so many: segment, start, size.

    A match of segment i leaves at most i edits before it and the rest after
    it, which bounds how far it can have moved.
    """
    filed = length - shorter
    size, extra = np.divmod(filed, edits + 1)
    for i in range(edits + 1):
        longer = np.maximum(0, i - (edits + 1 - extra))  # the last segments take what the division leaves
        start, own = i * size + longer, size + (i > edits - extra)
        for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
            yield i, start + moved, own


def line_keys(texts: Texts, edits: int) -> dict[str, np.ndarray]:
    """Lines long enough to be compared, one row per key: key, filed (or only looked up), line hash, sketch, document and line number."""
    chars = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    starts, ends, owner = texts.lines()
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    used = last - first >= LEAST_CHARS_EDITED
    first, last, owner, number = first[used], last[used], owner[used], number[used]
    hashed = texts.hasher()
    line = hashed(chars[first], chars[last])
    # one edit changes four pairs of neighbouring characters at most, so similar lines differ in few bits
    code = texts.data[chars[:-1]].astype(np.uint64) * np.uint64(256) + texts.data[chars[1:] - 1]
    bits = np.uint64(1) << (mix(code[:-1] * np.uint64(65536) + code[1:]) & np.uint64(63)) if len(code) > 1 else np.zeros(0, np.uint64)
    parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)]) if len(bits) else np.zeros(1, np.uint64)
    sketch = parity[last - 1] ^ parity[first]
    length, found = last - first, []
    for shorter in range(edits + 1):
        for segment, start, size in _places(length, shorter, edits):
            fits = (start >= 0) & (start + size <= length)
            at = first[fits] + start[fits]
            key = hashed(chars[at], chars[at + size[fits]]) + mix((length[fits] - shorter).astype(np.uint64) * np.uint64(64) + np.uint64(segment))
            own = (start == _own_start(length, segment, edits))[fits] if shorter == 0 else np.zeros(fits.sum(), bool)
            found.append((mix(key), own, np.flatnonzero(fits)))
    rows = np.concatenate([r for *_, r in found])
    return {
        "key": np.concatenate([k for k, *_ in found]).view(np.int64),
        "filed": np.concatenate([o for _, o, _ in found]),
        "line": line[rows].view(np.int64),
        "sketch": sketch[rows].view(np.int64),
        "owner": owner[rows],
        "number": number[rows],
    }


def _own_start(length: np.ndarray, segment: int, edits: int) -> np.ndarray:
    size, extra = np.divmod(length, edits + 1)
    return segment * size + np.maximum(0, segment - (edits + 1 - extra))


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions or replacements turn ``a`` into ``b``.

    Bit i of level e says that the first i characters of ``a`` and the read
    part of ``b`` are within e edits; only bits near the diagonal are kept.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    masks: dict[str, int] = {}
    for i, char in enumerate(a):
        masks[char] = masks.get(char, 0) | 2 << i
    levels = [(2 << e) - 1 for e in range(edits + 1)]
    band = (2 << 2 * edits) - 1
    for j, char in enumerate(b, 1):
        near = band << (j - edits) if j >= edits else band >> (edits - j)
        match, before, below = masks.get(char, 0), 0, 0
        for e, level in enumerate(levels):
            after = (level << 1) & match
            if e:
                after |= before | before << 1 | below << 1
            before, below = level, after & near
            levels[e] = below
        if not below:
            return False
    return bool(levels[-1] >> len(a) & 1)


@F.pandas_udf(T.BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([within_edits(x, y, EDITS) for x, y in zip(a, b)], dtype=bool)


def _keys(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(1)):
                found = line_keys(texts, EDITS)
                found["doc_id"] = ids[texts.first + found.pop("owner")]
                yield pa.RecordBatch.from_pydict(found)

    return docs.mapInArrow(read, "key long, filed boolean, line long, sketch long, number long, doc_id long")


def _line_places(docs: DataFrame) -> DataFrame:
    """Every line with a word and LEAST_CHARS characters: doc_id, number and a 128-bit hash as line and check."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(1)):
                starts, ends, owner = texts.lines()
                number = np.arange(len(starts)) - np.searchsorted(owner, owner)
                continued = np.concatenate([[0], np.cumsum((texts.data & 0xC0) == 0x80)])
                words = texts.words()[0]
                used = (ends - starts - continued[ends] + continued[starts] >= LEAST_CHARS) & (np.searchsorted(words, starts) < np.searchsorted(words, ends))
                starts, ends = starts[used], ends[used]
                line, folded = texts.hashes(starts, ends), texts.hashes(starts + 1, ends)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": ids[texts.first + owner[used]], "number": number[used], "line": line.view(np.int64), "check": folded.view(np.int64)}
                )

    return docs.mapInArrow(read, "doc_id long, number long, line long, check long")


def _similar_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Pairs of different lines within EDITS edits: one, other."""
    keys = _keys(docs)
    shared = keys.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"), F.max("filed").alias("filed"))
    shared = written(shared.where("filed AND low <> high").select("key"), f"{folder}/shared")
    met = join_narrow(keys, shared, "key").groupBy("key", "line", "sketch").agg(
        F.max("filed").alias("filed"), F.min(F.struct("doc_id", "number")).alias("place")
    )
    met = written(met, f"{folder}/met")
    filed = met.where("filed").select("key", *[F.col(c).alias(f"other_{c}") for c in ("line", "sketch", "place")])
    close = (F.col("line") != F.col("other_line")) & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("other_sketch"))) <= 4 * EDITS)
    pairs = met.join(filed, (met["key"] == filed["key"]) & close).select(
        F.least("line", "other_line").alias("one"),
        F.greatest("line", "other_line").alias("other"),
        F.when(F.expr("line < other_line"), F.col("place")).otherwise(F.col("other_place")).alias("one_place"),
        F.when(F.expr("line < other_line"), F.col("other_place")).otherwise(F.col("place")).alias("other_place"),
    )
    pairs = written(pairs.groupBy("one", "other").agg(F.min("one_place").alias("one_place"), F.min("other_place").alias("other_place")), f"{folder}/pairs")
    wanted = pairs.select(F.col("one_place").alias("place")).union(pairs.select("other_place")).distinct()
    wanted = written(wanted.select("place.doc_id", "place.number"), f"{folder}/wanted")
    lines = join_narrow(docs, wanted, "doc_id").select(F.struct("doc_id", "number").alias("place"), F.expr("split(text, '\\n')[int(number)]").alias("text"))
    lines = written(lines.dropDuplicates(["place"]), f"{folder}/lines")
    texts = pairs.join(lines.toDF("one_place", "a"), "one_place").join(lines.toDF("other_place", "b"), "other_place")
    return texts.where(_similar("a", "b")).select("one", "other")


@F.pandas_udf(T.StringType())
def _without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines of the listed numbers."""

    def cut(own: str | None, numbers: np.ndarray) -> str | None:
        gone = set() if own is None else set(numbers.tolist())
        return own if own is None else "\n".join(line for i, line in enumerate(own.split("\n")) if i not in gone)

    return pd.Series([cut(*row) for row in zip(text, removed)], dtype=object)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line kept only where it first stands, by doc_id and line number.

    Adds n_lines and n_removed. Lines under LEAST_CHARS characters or without
    a word stay; lines under LEAST_CHARS_EDITED go only as exact repeats;
    longer ones also within EDITS edits of an earlier line. Null texts stay
    null. Rows that repeat a doc_id lose the same line numbers.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    folder = scratch_dir(spark, "lines")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = written(_line_places(rows), f"{folder}/places")
    firsts = places.groupBy("line", "check").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
    similar = written(_similar_lines(rows, folder), f"{folder}/similar")
    # the later line of a similar pair goes wherever it stands
    ends = written(similar.select(F.col("one").alias("line")).union(similar.select("other")).distinct(), f"{folder}/ends")
    began = written(join_narrow(places, ends, "line").groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("began")), f"{folder}/began")
    dated = similar.join(began.toDF("one", "one_began"), "one").join(began.toDF("other", "other_began"), "other")
    later = written(dated.select(F.when(F.expr("one_began < other_began"), F.col("other")).otherwise(F.col("one")).alias("line")).distinct(), f"{folder}/later")
    repeated = written(firsts.where("n > 1").select("line", "check", "first"), f"{folder}/repeated")
    copies = join_narrow(places, repeated, ["line", "check"]).where("struct(doc_id, number) <> first").select("doc_id", "number")
    removed = copies.union(join_narrow(places, later, "line").select("doc_id", "number"))
    removed = written(removed.groupBy("doc_id").agg(F.collect_set("number").alias("removed")), f"{folder}/removed")
    own = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed", "removed")])
    lines = F.split("text", "\n")
    cut = _without_lines(F.when(F.col("removed").isNotNull(), F.col("text")), F.col("removed"))
    return (
        join_narrow(own, removed, "doc_id", "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("removed"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(cut))
        .select(*own.columns, "n_lines", "n_removed")
    )
