"""Near-duplicate documents by SuperMinHash signatures and exact confirmation.

Documents are sets of word shingles. Each shingle gives every signature slot a
rank from its own permutation, so a few ranks fill the whole signature, and
drawing stops once no later rank can win a slot. Bands of slots bring similar
documents together; what they bring together is then compared exactly.

1. Documents with equal sets are one set from here on.
2. In each band bucket, every set meets one member drawn by hash. Those that are
   clearly unlike it are drawn next, until none is left. Pairs whose signatures
   clearly differ are dropped. Connected pairs form zones, which hold all links
   between similar sets.
3. In each zone, sets are compared in full, block against block, as products
   of incidence matrices. A block reports a spanning forest of its links.
4. Components of these links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.llm.components import connected_components
from serieslake.llm.tables import join_narrow, ready_for_texts, runs, written
from serieslake.llm.textbytes import Texts, mix, shingles, slices
from serieslake.session import scratch_dir

SLOTS = 128
#: Slots of a band. There are SLOTS bands, each with slots drawn from all over the signature, so that every slot serves
#: BAND_SLOTS of them. Sets that share one long passage only seldom agree in so many slots; a pair at a similarity of 0.8
#: shares no band at all with a probability of about 3e-7.
BAND_SLOTS = 7
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
_RANK_BITS = np.uint64(56)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 4_000_000


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document: their hashes, sorted within documents, and where each document's begin.

    A document with fewer than ``size`` words has all its words as one shingle, and none without words.
    """
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends, fold_case=True)
    hashes, first = shingles(words, owner, size)
    owners = owner[first]
    count = np.bincount(owner, minlength=texts.count)
    few = np.flatnonzero((count > 0) & (count < size))
    if len(few):
        begin = np.searchsorted(owner, few)
        whole = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            there = count[few] > k
            whole[there] = mix(whole[there] + words[begin[there] + k] + np.uint64(k + 1))
        hashes, owners = np.concatenate([hashes, whole]), np.concatenate([owners, few])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(texts.count + 1))


def signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of SLOTS values per document.

    In step j, each shingle offers j plus a random fraction to the slot that
    its permutation has in place j. A document is finished when all its slots
    hold less than j + 1, since later offers are larger.
    """
    documents = len(begins) - 1
    best = np.full(documents * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(documents), np.diff(begins))
    start, stride = mix(hashes + np.uint64(1)), mix(hashes + np.uint64(2)) | np.uint64(1)
    for step in range(SLOTS):
        if not len(hashes):
            break
        slot = (start + stride * np.uint64(step)) & np.uint64(SLOTS - 1)
        offer = (mix(hashes + np.uint64(step + 3)) >> (np.uint64(64) - _RANK_BITS)) | (np.uint64(step) << _RANK_BITS)
        np.minimum.at(best, owner * SLOTS + slot.astype(np.int64), offer)
        unfinished = best.reshape(documents, SLOTS).max(1) >= np.uint64(step + 1) << _RANK_BITS
        live = unfinished[owner]
        hashes, owner, start, stride = hashes[live], owner[live], start[live], stride[live]
    return best.reshape(documents, SLOTS)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set, its band keys, and a byte of each signature slot."""

    drawn = np.random.default_rng(0).permuted(np.tile(np.arange(SLOTS), (BAND_SLOTS, 1)), axis=1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                hashes, begins = shingle_sets(texts, size)
                signed = signatures(hashes, begins)
                bands = np.tile(np.arange(SLOTS, dtype=np.uint64), (texts.count, 1))
                for slots in drawn:
                    bands = mix(bands * _STEP + signed[:, slots])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(k)))]) for k in (11, 12)]
                keys = [mix(s[begins[1:]] - s[begins[:-1]]).view(np.int64) for s in sums]
                width = bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, texts.count),
                        pa.array(np.diff(begins)),
                        pa.array(keys[0]),
                        pa.array(keys[1]),
                        pa.ListArray.from_arrays(np.arange(0, (texts.count + 1) * width, width, dtype=np.int32), bands.ravel().view(np.int64)),
                        pa.array([row.tobytes() for row in signed.astype(np.uint8)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "key1", "key2", "bands", "slots"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, slots binary")


@F.pandas_udf(T.DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal signature slots."""
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SLOTS) for x in (a, b))
    return pd.Series((left == right).mean(1))


def _zones(sets: DataFrame, folder: str) -> DataFrame:
    """id and zone of each set that has a possibly similar one.

    In each bucket all sets meet the one with most company in all its buckets,
    likely the original of the others, and those linked to it share a zone. They need not meet each other, only the sets that are still
    apart. So all further draws are from these, and each drawn set meets
    what is left of the bucket. A set that is very close to a drawn one is
    done, as whatever is similar to it is linked to the drawn one too.
    """
    spark = sets.sparkSession
    slots = sets.select("id", "slots")
    filed = sets.select("id", F.explode("bands").alias("bucket"))
    filed = written(filed.join(filed.groupBy("bucket").count().where("count > 1"), "bucket"), f"{folder}/filed")
    # the original of many copies shares more bands than any copy does
    common = filed.groupBy("id").agg(F.sum("count").alias("common"))
    waiting, links, draws = filed.join(common, "id").select("id", "bucket", "common", F.lit(True).alias("apart")), None, 1
    while True:
        step = f"{folder}/draws-{draws}"
        place = F.xxhash64(F.lit(draws), "bucket", "id")
        sizes = waiting.groupBy("bucket").agg(
            F.min(F.when(F.col("apart"), F.struct(-F.col("common"), place, "id"))).alias("one"), F.count("*").alias("size"), F.count_if("apart").alias("left")
        )
        sizes = sizes.where("size > 1 AND left > 0").select("bucket", "left", F.col("one.id").alias("first"))
        shared = written(waiting.join(sizes, "bucket"), f"{step}/shared")
        if shared.isEmpty():
            break
        # the first is always drawn, and of the others as many as make up the number on average
        more = F.shiftrightunsigned(place, 11) * F.lit(2.0**-53) * F.col("left") < draws - 1
        marked = shared.select("id", "bucket", "common", "apart", (F.col("apart") & ((F.col("id") == F.col("first")) | more)).alias("drawn"))
        if draws == 1:  # every set knows the only one drawn
            met = shared.select("id", "bucket", F.col("first").alias("other")).where("id <> other")
        else:
            met = marked.join(marked.where("drawn").select("bucket", F.col("id").alias("other")), "bucket").where("id <> other")
        pairs = written(met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(), f"{step}/pairs")
        compared = pairs.join(slots.toDF("a", "a_slots"), "a").join(slots.toDF("b", "b_slots"), "b")
        # a pair at the threshold of 0.8 has an agreement of 0.5 at least, by seven standard deviations
        close = written(compared.select("a", "b", _agreement("a_slots", "b_slots").alias("agreement")).where("agreement >= 0.5"), f"{step}/close")
        links = close.select("a", "b") if links is None else links.union(close.select("a", "b"))
        either = close.select(F.col("a").alias("id"), F.col("b").alias("other"), "agreement").union(close.select("b", "a", "agreement"))
        nearest = met.join(either, ["id", "other"]).groupBy("id", "bucket").agg(F.max("agreement").alias("agreement"))
        left = marked.where("NOT drawn").join(nearest, ["id", "bucket"], "left").where("agreement IS NULL OR agreement < 0.8")
        apart = F.col("agreement").isNull() if draws == 1 else F.col("apart")
        waiting = written(left.select("id", "bucket", "common", apart.alias("apart")), f"{step}/waiting")
        draws *= 4
    if links is None:
        links = spark.createDataFrame([], "a long, b long")
    return connected_components(links).toDF("id", "zone")


def _forest(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the similar sets of one block pair: each set and the smallest id it reaches in here."""
    ids = table.column("id").to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
    sizes = np.array([len(s) for s in sets], np.float64)
    values, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(ids)), sizes.astype(int)), seen[place] > 1
    column = (np.cumsum(seen > 1) - 1)[place[shared]]
    row = row[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    width = max(1, _CELLS // len(ids))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [start, start + width]))
        part = np.zeros((len(ids), width), np.float32)
        part[row[own], column[own] - start] = 1
        common += part @ part.T
    inside = common.astype(np.float64)
    linked = 100 * inside >= percent * (sizes[:, None] + sizes - inside)
    np.fill_diagonal(linked, True)
    root = ids.copy()
    while True:  # the smallest id spreads along links; copies of copies need few rounds
        spread = np.where(linked, root, np.iinfo(np.int64).max).min(1)
        if (spread == root).all():
            return ids, root
        root = spread


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked if their shingles in common are at least ``percent``
    of all their shingles (80 or more); A-Z count as a-z. ``component_id`` is
    the smallest doc_id that links lead to, and ``kept`` marks the row that
    has it. Null texts and texts without words are linked with nothing.
    Repeated rows share their id and are kept alike.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    folder = scratch_dir(spark, "near-duplicates")
    sketches = written(_sketches(docs, shingle_words), f"{folder}/sketches")
    alike = sketches.where("n_shingles > 0").groupBy("key1", "key2")
    sets = written(alike.agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("slots").alias("slots")), f"{folder}/sets")
    zones = written(_zones(sets.select("id", "bands", "slots"), folder), f"{folder}/zones")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(2)):
                hashes, begins = shingle_sets(texts, shingle_words)
                own = batch.slice(texts.first, texts.count)
                found = [hashes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(np.diff(begins)), pa.array(found, pa.binary())], names=["id", "zone", "size", "shingles"]
                )

    texts = join_narrow(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), zones, "id").select("id", "zone", "text")
    members = written(texts.mapInArrow(read_sets, "id long, zone long, size long, shingles binary"), f"{folder}/members")
    sizes = members.groupBy("zone").agg(
        F.expr(f"cast(ceil(greatest(count(*) / {BLOCK_SETS}, sum(size) / {BLOCK_SHINGLES})) as int)").alias("blocks")
    )
    blocked = join_narrow(members, written(sizes, f"{folder}/sizes"), "zone").withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    met = blocked.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "zone", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "shingles"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3):
            ids, root = _forest(table, percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root)], names=["a", "b"])

    keys = ["zone", "i", "j"]
    links = met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long").where("a <> b")
    joined = written(connected_components(links), f"{folder}/joined")
    groups = sets.join(joined, "id", "left").select("key1", "key2", F.coalesce("component", "id").alias("component_id"))
    known = sketches.drop("bands", "slots").join(groups, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return known.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.expr("doc_id <=> component_id"))
