"""Tables between the steps of a job, and joins that look at their size first."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.session import ship_package

#: Rows of a few numbers that a join may send to every executor: about 30 MB.
BROADCAST_ROWS = 1_000_000


#: Bytes of texts that Spark hands to a Python worker at once; each task holds several copies of a batch.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ready_for_texts(spark: SparkSession) -> None:
    """Ship this package to the executors and keep batches of long texts small."""
    ship_package(spark)
    if int(spark.conf.get(_BATCH_SETTING).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, f"{BATCH_BYTES}b")


def written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a table in the shared folder, so that later steps and lost executors don't compute them again."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_narrow(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``left`` with a written table of few, narrow columns.

    Up to BROADCAST_ROWS rows go to every executor, so ``left`` stays where it
    is. A larger table meets it in a shuffled join.
    """
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first ``keys`` columns, from batches sorted by them, one table per run."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in range(keys)]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
