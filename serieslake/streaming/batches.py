"""Bursts of data notifications per dataset, as a stream of events.

Events of a dataset form one batch as long as each follows the one before
within a quiet time. Every micro-batch logs the bursts among its own events.
Bursts of any subset of events lie within bursts of all of them, so merging
logged bursts that come close enough gives the result, whatever the order of
arrival; a late event can extend a batch or close the gap between two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.functions.dates import parse_event_time
from serieslake.streaming.events import EVENT_SCHEMA, folder_exists, read_stream

DATA_EVENTS = ("DatasetSeriesMemberCreated", "DistributionCreated", "DistributionUpdated")
DATASET = ["catalog", "dataset"]


def _together(rows: DataFrame, group: list[str]) -> DataFrame:
    """Bursts of the same group as one."""
    return rows.groupBy(*DATASET, *group).agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("events").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("members")))).alias("members"),
    )


def merge_bursts(bursts: DataFrame, quiet_seconds: int) -> DataFrame:
    """Bursts of a dataset that are less than ``quiet_seconds`` apart as one: first_event, last_event, events, members."""
    by_time = Window.partitionBy(*DATASET).orderBy("first_event", "last_event")
    end = F.max("last_event").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("first_event") - F.unix_micros("_end")
    starts = F.when(F.col("_end").isNull() | (gap >= quiet_seconds * 1_000_000), 1).otherwise(0)
    numbered = bursts.withColumn("_end", end).withColumn("_starts", starts).withColumn("_batch", F.sum("_starts").over(by_time))
    return _together(numbered, ["_batch"]).drop("_batch")


def event_bursts(events: DataFrame, quiet_seconds: int) -> DataFrame:
    """The bursts among ``events``.

    Events within one slot of the quiet time's length always belong together,
    so they are reduced to one row before a dataset's slots are put in order.
    """
    rows = events.where(F.col("type").isin(*DATA_EVENTS)).select(*DATASET, "series_member", parse_event_time("timestamp").alias("at"))
    rows = rows.where("at IS NOT NULL AND catalog IS NOT NULL AND dataset IS NOT NULL")
    slots = rows.groupBy(*DATASET, F.floor(F.unix_micros("at") / (quiet_seconds * 1_000_000)).alias("_slot")).agg(
        F.min("at").alias("first_event"), F.max("at").alias("last_event"), F.count("*").alias("events"), F.collect_set("series_member").alias("members")
    )
    return merge_bursts(slots.drop("_slot"), quiet_seconds)


def run_update_batches(spark: SparkSession, events_path: str, out_dir: str, quiet_seconds: int = 6 * 3600, files_per_trigger: int | None = None) -> DataFrame:
    """Follow the events table until it is consumed; returns all batches of every dataset.

    Running it again with the same ``out_dir`` and quiet time goes on where it
    ended. A micro-batch that runs again replaces its own bursts.
    """
    stream = read_stream(spark, events_path, T.StructType([*EVENT_SCHEMA.fields, T.StructField("batch_id", T.LongType())]), files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        event_bursts(batch, quiet_seconds).write.mode("overwrite").parquet(f"{out_dir}/bursts/batch_id={batch_id}")

    query = stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(each).trigger(availableNow=True).start()
    query.awaitTermination()
    none = event_bursts(spark.createDataFrame([], EVENT_SCHEMA), quiet_seconds)
    if not folder_exists(spark, f"{out_dir}/bursts"):
        return none
    return merge_bursts(spark.read.schema(none.schema).parquet(f"{out_dir}/bursts"), quiet_seconds)
