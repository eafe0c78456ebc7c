"""How long announced series members wait for their first distribution, as a stream of events.

Events may arrive days late on either side: an earlier announcement makes
older distributions count, and an earlier distribution shortens a wait. So
the times of both sides are kept as a table, and each micro-batch computes
the waits of just the members it touches again. Both tables are written per
batch id; a batch that runs again replaces its own rows and reads only those
of earlier batches, so restarts and the order of arrival change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.functions.dates import parse_event_time
from serieslake.streaming.events import EVENT_SCHEMA, folder_exists, latest_rows, read_stream

MEMBER = ["catalog", "dataset", "series_member"]
ANNOUNCED, DELIVERED = "DatasetSeriesMemberCreated", "DistributionCreated"
#: Parts of the table of times; a batch reads only those that its members fall in.
BUCKETS = 32


def delivery_times(events: DataFrame) -> DataFrame:
    """catalog, dataset, series_member, type and event_time of announcements and distributions that have all of them."""
    rows = events.select(*MEMBER, "type", parse_event_time("timestamp").alias("event_time"))
    return rows.where(F.col("type").isin(ANNOUNCED, DELIVERED)).dropna()


def member_waits(times: DataFrame) -> DataFrame:
    """Per announced member: announced, delivered (first distribution from then on, or null) and wait_seconds.

    Both sides are reduced to single times before they meet, but for the
    distributions themselves, which are compared one by one with their
    member's announcement; no task holds a member's events as a group.
    """
    first = times.where(F.col("type") == ANNOUNCED).groupBy(*MEMBER).agg(F.min("event_time").alias("announced"))
    arrived = times.where(F.col("type") == DELIVERED).select(*MEMBER, "event_time").join(first, MEMBER)
    arrived = arrived.where(F.col("event_time") >= F.col("announced")).groupBy(*MEMBER).agg(F.min("event_time").alias("delivered"))
    seconds = (F.unix_micros(F.col("delivered").cast("timestamp")) - F.unix_micros(F.col("announced").cast("timestamp"))) / F.lit(1e6)
    return first.join(arrived, MEMBER, "left").withColumn("wait_seconds", seconds)


def delivery_round(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """One micro-batch: keep its times, and log the waits of its members anew."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(*MEMBER), F.lit(BUCKETS)).cast("int")
    new = delivery_times(batch).distinct().withColumn("bucket", bucket).persist()
    try:
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        times = new
        if folder_exists(spark, f"{out_dir}/times"):
            kept = spark.read.parquet(f"{out_dir}/times").where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
            times = new.unionByName(kept.join(new.select(*MEMBER).distinct(), MEMBER, "left_semi").select(new.columns))
        for rows, name, parts in ((member_waits(times), "waits", ["batch_id"]), (new, "times", ["bucket", "batch_id"])):
            rows = rows.withColumn("batch_id", F.lit(batch_id))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{out_dir}/{name}")
    finally:
        new.unpersist()


def run_delivery_waits(spark: SparkSession, events_path: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Follow the events table until it is consumed; returns the newest wait of every announced member.

    Running it again with the same ``out_dir`` goes on where it ended.
    """
    stream = read_stream(spark, events_path, T.StructType([*EVENT_SCHEMA.fields, T.StructField("batch_id", T.LongType())]), files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        delivery_round(batch, batch_id, out_dir)

    query = stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(each).trigger(availableNow=True).start()
    query.awaitTermination()
    if not folder_exists(spark, f"{out_dir}/waits"):
        return member_waits(delivery_times(spark.createDataFrame([], EVENT_SCHEMA)))
    return latest_rows(spark, f"{out_dir}/waits", MEMBER).select(*MEMBER, "announced", "delivered", "wait_seconds")
