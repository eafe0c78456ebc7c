"""Exact top-k inner-product search by histogram selection.

Vectors are cut into blocks, and every block of queries meets every block of
candidates in one matrix product. Rounds of score histograms narrow down each
query's k-th best score: a round counts scores in a few bins of the range that
is left, and the bin with the k-th score becomes the next range. A last pass
keeps the scores from that value up, with ties going to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts
from serieslake.llm.textbytes import mix
from serieslake.session import scratch_dir

BINS = 256
BLOCK_ROWS = 2048
_EXACT_DOUBLE = 2.0**53


def integer_vectors(vectors: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """vec_id and the components times ``scale``, rounded down; vectors that are null or hold null, NaN or infinity are left out."""
    usable = f"""vec_id IS NOT NULL AND {vector} IS NOT NULL AND size({vector}) > 0
        AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"""
    return vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.expr(f"transform({vector}, x -> double(floor({scale} * double(x))))").alias("v")
    )


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Vectors of one length packed into blocks of up to BLOCK_ROWS rows: block, dim, ids and values as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def emit(dim: int) -> pa.RecordBatch:
            ids = np.concatenate([i for i, _ in held[dim]])
            values = np.concatenate([v for _, v in held.pop(dim)])
            key = int(mix(ids[:1].view(np.uint64))[0] >> np.uint64(1))
            return pa.RecordBatch.from_pydict({name: [key], "dim": pa.array([dim], pa.int32()), f"{name}_ids": [ids.tobytes()], f"{name}_values": [values.tobytes()]})

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            column = batch.column(1)
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
            for dim in np.unique(sizes).tolist():
                rows_of = np.flatnonzero(sizes == dim)
                matrix = flat[(ends[rows_of] - dim)[:, None] + np.arange(dim)]
                for k in range(0, len(rows_of), BLOCK_ROWS):
                    held.setdefault(dim, []).append((ids[rows_of[k : k + BLOCK_ROWS]], matrix[k : k + BLOCK_ROWS]))
                    if sum(len(i) for i, _ in held[dim]) >= BLOCK_ROWS:
                        yield emit(dim)
        for dim in list(held):
            yield emit(dim)

    return rows.mapInArrow(pack, f"{name} long, dim int, {name}_ids binary, {name}_values binary")


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer products: by floating point where that is exact, else in 64-bit integers."""
    most = max(1.0, np.abs(queries).max()) * max(1.0, np.abs(candidates).max()) * queries.shape[1]
    if most < _EXACT_DOUBLE:
        return queries @ candidates.T
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def _matrix(data: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(data).reshape(-1, dim)


def _top_rows(scores: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``scores`` that can be among a query's k best: at or over ``least``, best k of this block, ties to smaller ids."""
    row, col = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], col[place < k]


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query by inner product: query_id, rank (from 1), vec_id, score.

    Both inputs hold vec_id and v, whole numbers as doubles, as
    ``integer_vectors`` gives. A query never finds its own id, only vectors
    of its own length are compared, and a query with fewer candidates gets
    all of them. Equal scores rank by the smaller vec_id.
    """
    spark = queries.sparkSession
    ready_for_texts(spark)
    folder = scratch_dir(spark, "top-k")
    _blocks(candidates, "c").write.parquet(f"{folder}/candidates")
    _blocks(queries.repartition(queries.count() // BLOCK_ROWS + 1), "q").write.parquet(f"{folder}/queries")
    cands, asked = spark.read.parquet(f"{folder}/candidates"), spark.read.parquet(f"{folder}/queries")
    # every query block goes to every candidate block of its length, as a stated set of pairs
    targets = cands.groupBy("dim").agg(F.collect_list("c").alias("targets"))
    pairs = asked.join(targets, "dim").withColumn("c", F.explode("targets")).drop("targets")

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids, own = np.frombuffer(b.c_ids, np.int64), np.frombuffer(b.q_ids, np.int64)
                scores = _scores(_matrix(b.q_values, b.dim), _matrix(b.c_values, b.dim)).astype(np.int64)
                low, width = (np.frombuffer(x, np.int64) for x in (b.low, b.width))
                valid = own[:, None] != ids[None, :]
                bins = np.clip((scores - low[:, None]) // width[:, None], -1, BINS)
                bins[~valid] = -1
                keep = bins >= 0
                if scores.shape[1] > k:  # the k-th best of all is no less than the k-th best here
                    keep &= bins >= np.partition(bins, -k, axis=1)[:, -k][:, None]
                row, col = np.nonzero(keep)
                cells, counts = np.unique(row * (BINS + 1) + bins[row, col], return_counts=True)
                yield pd.DataFrame({"q": b.q, "cell": cells, "n": counts})

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids, own = np.frombuffer(b.c_ids, np.int64), np.frombuffer(b.q_ids, np.int64)
                scores = _scores(_matrix(b.q_values, b.dim), _matrix(b.c_values, b.dim)).astype(np.int64)
                low = np.frombuffer(b.low, np.int64)
                scores[own[:, None] == ids[None, :]] = np.iinfo(np.int64).min
                row, col = _top_rows(scores, ids, k, np.maximum(low, np.iinfo(np.int64).min + 1))
                yield pd.DataFrame({"query_id": own[row], "vec_id": ids[col], "score": scores[row, col]})

    def joined(state: DataFrame) -> DataFrame:
        return pairs.join(state, "q").join(cands.drop("dim"), "c")

    state, step = _first_ranges(asked, cands), 0
    while True:
        state.write.parquet(f"{folder}/state-{step}")
        state = spark.read.parquet(f"{folder}/state-{step}")
        if not state.where("open").limit(1).count():
            break
        counts = joined(state.where("open")).mapInPandas(histogram, "q long, cell long, n long").groupBy("q", "cell").agg(F.sum("n").alias("n"))
        found = counts.groupBy("q").agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("counts"))
        state = state.join(found, "q", "left").mapInPandas(_narrowed(k), state.schema)
        step += 1
    best = joined(state).mapInPandas(select, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _first_ranges(asked: DataFrame, cands: DataFrame) -> DataFrame:
    """Per query block, a range for each query that holds all its scores: its norm times the largest candidate norm, both ways."""

    def norms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [np.sqrt((_matrix(v, d) ** 2).sum(1).max()) for v, d in zip(batch["c_values"], batch["dim"])]
            yield pd.DataFrame({"dim": batch["dim"], "norm": values})

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for b in batch.itertuples():
                reach = np.ceil(np.sqrt((_matrix(b.q_values, b.dim) ** 2).sum(1)) * b.norm * (1 + 1e-9)).astype(np.int64) + 1
                rows.append((b.q, (-reach).tobytes(), (2 * reach // BINS + 1).tobytes(), True))
            yield pd.DataFrame(rows, columns=["q", "low", "width", "open"])

    largest = cands.select("dim", "c_values").mapInPandas(norms, "dim int, norm double").groupBy("dim").agg(F.max("norm").alias("norm"))
    return asked.join(largest, "dim").mapInPandas(ranges, "q long, low binary, width binary, open boolean")


def _narrowed(k: int):
    """Moves each query's range to the bin that holds its k-th best score; bins one score wide end the search.

    Scores over the range are counted in one more bin. A query with fewer than k candidates keeps its lowest bound.
    """

    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for b in batch.itertuples():
                if not b.open:
                    rows.append((b.q, b.low, b.width, False))
                    continue
                low, width = np.frombuffer(b.low, np.int64), np.frombuffer(b.width, np.int64)
                counts = np.zeros(len(low) * (BINS + 1), np.int64)
                if b.cells is not None:
                    counts[np.asarray(b.cells, np.int64)] = b.counts
                from_top = np.cumsum(counts.reshape(len(low), -1)[:, ::-1], axis=1)
                reached = from_top[:, -1] >= k
                place = np.where(reached, BINS - np.argmax(from_top >= k, axis=1), 0)
                wide = reached & (width > 1)
                width_next = np.where(wide, (width - 1) // BINS + 1, 1)
                rows.append((b.q, (low + place * width).tobytes(), width_next.tobytes(), bool(wide.any())))
            yield pd.DataFrame(rows, columns=["q", "low", "width", "open"])

    return narrow
