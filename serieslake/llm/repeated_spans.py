"""Removing long byte strings that occur more than once in the corpus.

Only strings of one fixed length matter, so suffixes are never sorted. Hashes of
q-grams, stretches and whole windows are compared instead:

1. Every window of LENGTH bytes is filed under one q-gram inside it, the one
   with the smallest hash. Windows side by side mostly share it, so about one
   entry for fifty bytes stands for all of them. A q-gram found once rules out
   all windows filed under it.
2. Buckets found again are split by the identifiers of the whole stretch that
   their windows span. Equal stretches repeat as they are.
3. Where a bucket holds different stretches, one of each is taken apart into
   its windows, and these are compared, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts, written
from serieslake.llm.textbytes import Texts, mix, slices
from serieslake.session import scratch_dir

LENGTH = 400
GRAM = 300


def stretches(texts: Texts) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows filed under the same q-gram: document, first and last window start, q-gram, stretch hash."""
    size = len(texts.data) - GRAM + 1
    long = np.flatnonzero(np.diff(texts.offsets) >= LENGTH)
    if size <= 0 or not len(long):
        return {k: np.zeros(0, np.int64) for k in ("doc", "low", "high", "gram", "stretch")}
    hashed = texts.hasher()
    gram = hashed(np.arange(size), np.arange(size) + GRAM)
    best, width, reach = np.arange(size), 1, LENGTH - GRAM + 1
    while width < reach:  # the smallest of the next `width` q-grams, the first of equals
        step = min(width, reach - width)
        later = best[step:]
        here = best[: len(later)]
        best = np.where(gram[later] < gram[here], later, here)
        width += step
    count = np.diff(texts.offsets)[long] - LENGTH + 1
    doc = np.repeat(long, count)
    window = np.arange(count.sum()) + np.repeat(texts.offsets[long] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    under = best[window]
    new = np.ones(len(window), bool)
    new[1:] = (under[1:] != under[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window)) - 1
    low, high, at = window[first], window[last], under[first]
    base = texts.offsets[doc[first]]
    stretch = mix(hashed(low, high + LENGTH) + (at - low).astype(np.uint64))
    return {"doc": doc[first], "low": low - base, "high": high - base, "gram": gram[at].view(np.int64), "stretch": stretch.view(np.int64)}


def _stretches(rows: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in slices(batch.column(1)):
                found = stretches(texts)
                found["row"] = keys[texts.first + found.pop("doc")]
                yield pa.RecordBatch.from_pydict(found)

    return rows.mapInArrow(read, "low long, high long, gram long, stretch long, row long")


def _windows(rows: DataFrame) -> DataFrame:
    """Each window of the listed ranges: its hash, how many stretches it stands for, and its place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranges = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for texts in slices(batch.column(1)):
                hashed = texts.hasher()
                for i in range(texts.count):
                    own = np.array([(r["low"], r["high"], r["n"]) for r in ranges[texts.first + i]], np.int64).reshape(-1, 3)
                    size = own[:, 1] - own[:, 0] + 1
                    start = np.arange(size.sum()) + np.repeat(own[:, 0] - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
                    at = start + texts.offsets[i]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "window": hashed(at, at + LENGTH).view(np.int64),
                            "n": np.repeat(own[:, 2], size),
                            "row": np.full(len(start), keys[texts.first + i]),
                            "low": start,
                        }
                    )

    return rows.mapInArrow(read, "window long, n long, row long, low long")


def _repeated_ranges(rows: DataFrame, folder: str) -> DataFrame:
    """row, low and high: runs of windows that occur elsewhere too."""
    filed = _stretches(rows)
    shared = filed.groupBy("gram").agg(F.count("*").alias("size"), F.min("stretch").alias("one"), F.max("stretch").alias("other"))
    shared = written(shared.where("size > 1").select("gram", F.expr("one <> other").alias("mixed")), f"{folder}/shared")
    found = written(filed.join(shared, "gram"), f"{folder}/found")
    mixed = found.where("mixed")
    distinct = mixed.groupBy("gram", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("row", "low", "high")).alias("one"))
    distinct = written(distinct, f"{folder}/distinct")
    listed = distinct.groupBy("one.row").agg(F.collect_list(F.struct("one.low", "one.high", "n")).alias("ranges"))
    asked = rows.join(listed, "row").select("row", "text", "ranges")
    windows = written(_windows(asked), f"{folder}/windows")
    again = windows.groupBy("window").agg(F.count("*").alias("size")).where("size > 1").select("window")
    single = windows.where("n = 1").join(written(again, f"{folder}/again"), "window").select("row", "low", F.col("low").alias("high"))
    copied = mixed.join(distinct.where("n > 1").select("gram", "stretch"), ["gram", "stretch"]).select("row", "low", "high")
    return found.where("NOT mixed").select("row", "low", "high").union(copied).union(single)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without bytes in any LENGTH-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the bytes that are left. All strings are judged on the input, so a
    string goes wherever it stands; matches don't cross documents. Null texts
    count as empty. Rows that repeat another lose all that is long enough.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    folder = scratch_dir(spark, "repeated-spans")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("text"), F.col("doc_id").cast("long").alias("doc_id"))
    ranges = _repeated_ranges(rows.select("row", "text"), folder).distinct()
    listed = ranges.groupBy("row").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows, highs = batch.column(2), batch.column(3)
            for texts in slices(batch.column(1)):
                sizes, removed, spans, kept = np.diff(texts.offsets), [], [], []
                for i in range(texts.count):
                    data, low = texts.data[texts.offsets[i] : texts.offsets[i + 1]], lows[texts.first + i]
                    if low.is_valid:
                        steps = np.zeros(len(data) + 1, np.int64)
                        np.add.at(steps, low.values.to_numpy(), 1)
                        np.add.at(steps, highs[texts.first + i].values.to_numpy() + LENGTH, -1)
                        gone = np.cumsum(steps[:-1]) > 0
                    else:
                        gone = np.zeros(len(data), bool)
                    removed.append(int(gone.sum()))
                    spans.append(int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum()))
                    kept.append(data[~gone].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    joined = rows.join(listed, "row", "left").select("doc_id", "text", "low", "high")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
