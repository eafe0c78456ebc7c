"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixture over
its share of the input. A document's number of copies is a Poisson draw with
that mean, seeded by a hash of the document, so a rerun draws the same.
Copies get a random place each, which deals them to partitions and orders them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.llm.tables import BROADCAST_ROWS, ready_for_texts, written
from serieslake.llm.textbytes import mix
from serieslake.session import scratch_dir

#: Larger mean numbers of copies are drawn in parts.
LARGE_MEAN = 1000
#: Copies that one row is repeated to at once.
CHUNK_COPIES = 10_000


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 from a hash of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def repetition_rates(
    docs: DataFrame, key: str = "source", weights: dict[str | None, float] | None = None, flatten: float = 0.5
) -> DataFrame:
    """Mean copies per document of each source, as a written table: mix_key, chars and rate.

    ``weights`` are target shares of the mixture's characters; they need not
    add up to 1, and sources without one get none. By default a source's
    share goes with its size to the power ``flatten``: 1 leaves the mixture
    as it is, 0 makes all sources equal. The mixture is as large as the input.
    """
    folder = scratch_dir(docs.sparkSession, "mixing")
    # a document counts one character more than it has, so that a source of empty texts has a size
    sizes = docs.groupBy(F.col(f"`{key}`").alias("mix_key")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    weight = F.pow("chars", F.lit(float(flatten)))
    if weights is not None:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("mix_key").eqNullSafe(F.lit(name)), float(share)).otherwise(weight)
    sizes = written(sizes.withColumn("weight", weight), f"{folder}/sizes")
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    scale = total.chars / total.weight if total.weight else 0.0
    return written(sizes.select("mix_key", "chars", (F.col("weight") * scale / F.col("chars")).alias("rate")), f"{folder}/rates")


def _inverted(mean: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """For each mean, up to LARGE_MEAN, the smallest count whose cumulative probability exceeds ``uniform``."""
    mean, uniform = mean.astype(np.longdouble), uniform.astype(np.longdouble)
    term, count = np.exp(-mean), np.zeros(len(mean), np.int64)
    reached = term.copy()
    below = uniform >= reached
    while below.any():
        count[below] += 1
        term *= mean / np.maximum(count, 1)
        reached += np.where(below, term, 0)
        below &= (uniform >= reached) & (term > 0)
    return count


@F.pandas_udf(T.LongType())
def poisson_count(rate: pd.Series, uniform: pd.Series) -> pd.Series:
    """A Poisson draw for each mean, by inverting its distribution at ``uniform``.

    A mean above LARGE_MEAN is drawn as the sum of several draws with equal
    smaller means, which has the same distribution. Their places are hashed
    from ``uniform``.
    """
    mean, place = rate.to_numpy(float), uniform.to_numpy(float)
    parts = np.maximum(np.ceil(mean / LARGE_MEAN), 1).astype(np.int64)
    row = np.repeat(np.arange(len(mean)), parts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    seeds = (place[row] * 2.0**53).astype(np.uint64)
    places = np.where(nth == 0, place[row], (mix(seeds + mix(nth.astype(np.uint64))) >> np.uint64(11)) * 2.0**-53)
    drawn = _inverted((mean / parts)[row], places)
    return pd.Series(np.bincount(row, drawn, minlength=len(mean)).astype(np.int64))


def mix_sources(docs: DataFrame, key: str = "source", weights: dict[str | None, float] | None = None, flatten: float = 0.5, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated or left out to meet the target weights, in random order.

    Adds ``copy`` (from 0) and ``mix_rate``. Null keys are a source of their
    own, null texts count as empty, and repeated rows draw alike. A rate of
    0 leaves a source out.
    """
    ready_for_texts(docs.sparkSession)
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("copy", "mix_rate")]
    rates = repetition_rates(docs, key, weights, flatten).select("mix_key", F.col("rate").alias("mix_rate"))
    near = F.broadcast(rates) if rates.count() <= BROADCAST_ROWS else rates
    rated = docs.select(*columns).join(near, F.col(f"`{key}`").eqNullSafe(F.col("mix_key"))).drop("mix_key")
    drawn = rated.withColumn("copy", poisson_count("mix_rate", _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))))
    # chunks first, so that no array of copies is long
    chunked = drawn.where("copy > 0").withColumn("mix_chunk", F.explode(F.expr(f"sequence(0L, copy - 1, {CHUNK_COPIES}L)")))
    last = F.least(F.col("copy"), F.col("mix_chunk") + CHUNK_COPIES) - 1
    copies = chunked.withColumn("copy", F.explode(F.sequence("mix_chunk", last))).drop("mix_chunk")
    placed = copies.withColumn("mix_place", F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy"))
    return placed.repartition("mix_place").sortWithinPartitions("mix_place").drop("mix_place")
