"""Connected components of a large graph of links, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.session import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    ``links`` holds pairs of long ids, a and b, in any order; repeats, loops
    and nulls do no harm. An id without a link to another has no row.

    Each round points an id's larger neighbours at its smallest one, then
    does the same with smaller neighbours. Every id soon points at its
    component's smallest, in few rounds even for long chains, and no round
    holds more links than the first. Rounds are written to the shared
    folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")
    smaller, larger = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    pairs, step, before = links.where("a <> b").select(smaller, larger).distinct(), 0, None
    while True:
        pairs.write.parquet(f"{folder}/{step}")
        pairs = spark.read.parquet(f"{folder}/{step}")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                pairs.select("a", "a").distinct().toDF("id", "component")
            )
        before, step = state, step + 1
        lowest = pairs.groupBy(F.col("b").alias("via")).agg(F.min("a").alias("low"))
        # every id links its larger neighbours to the smallest of its neighbours and itself
        raised = pairs.join(lowest, F.col("a") == F.col("via"), "left").select(F.coalesce("low", "a").alias("a"), "b").distinct()
        lowest = raised.groupBy(F.col("b").alias("via")).agg(F.min("a").alias("low"))
        # every id links its smaller neighbours and itself to the smallest of them
        others = raised.join(lowest, F.col("b") == F.col("via")).select(F.col("low").alias("a"), F.col("a").alias("b"))
        pairs = lowest.select(F.col("low").alias("a"), F.col("via").alias("b")).union(others).where("a <> b").distinct()
