"""Writing file bytes to a store from the executors.

Each row carries a target path and the bytes to write. A task writes to a
temporary name next to the target and renames it when the write is
complete, so a failed or retried task never leaves a partial file and a
retry rewrites the same bytes. Stores are addressed by URI through
``pyarrow.fs`` (local folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.session import checkpoint_root, ship_package

#: Rows of keys and target paths that are sent to every executor: about 100 MB at a kilobyte each.
BROADCAST_ROWS = 100_000

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def store_of(root: str):
    """(pyarrow filesystem, base path) of a folder URI or local path."""
    from pyarrow import fs

    if root.startswith("file:") and not root.startswith("file://"):
        root = root[len("file:") :]
    if "://" not in root:
        return fs.LocalFileSystem(), root.rstrip("/")
    filesystem, base = fs.FileSystem.from_uri(root)
    return filesystem, base.rstrip("/")


def write_beside(filesystem, final: str, content: bytes) -> str:
    """Write ``content`` under a temporary name next to ``final`` and return that name; a failed write leaves nothing."""
    beside = f"{final}.tmp-{uuid.uuid4().hex}"
    filesystem.create_dir(final.rsplit("/", 1)[0], recursive=True)
    try:
        with filesystem.open_output_stream(beside) as out:
            out.write(content)
    except BaseException:
        if filesystem.get_file_info(beside).is_file:
            filesystem.delete_file(beside)
        raise
    return beside


def replace_file(filesystem, written: str, final: str) -> None:
    """Move a complete file to its final name.

    Some stores refuse to replace a file. The old one is then set aside, and
    comes back if the new one can't be moved.
    """
    try:
        filesystem.move(written, final)
        return
    except OSError:
        if not filesystem.get_file_info(final).is_file:
            raise
    aside = f"{written}.old"
    filesystem.move(final, aside)
    try:
        filesystem.move(written, final)
    except BaseException:
        filesystem.move(aside, final)
        raise
    filesystem.delete_file(aside)


def with_content(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Add the bytes of ``source`` (key, content) to each row whose ``key`` it holds.

    The rows are stored and counted first. Up to ``BROADCAST_ROWS`` of them go
    to the tasks that read the files, so the bytes are not moved; more rows
    than that are joined by a shuffle.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    few = rows.count() <= BROADCAST_ROWS
    return source.select("key", "content").join(F.broadcast(rows) if few else rows, "key")


def write_files(rows: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``root/target``; one status row per input row.

    Input columns: key (any text identifying the row), target (path under
    root) and content (binary; null means the source could not be read).
    """
    ship_package(rows.sparkSession)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = store_of(root)
        for batch in batches:
            keys, targets, oks, errors = [], [], [], []
            for key, target, content in zip(
                batch.column("key").to_pylist(), batch.column("target").to_pylist(), batch.column("content").to_pylist()
            ):
                keys.append(key)
                targets.append(target)
                if content is None:
                    oks.append(False)
                    errors.append("source not found")
                    continue
                final = f"{base}/{target}"
                try:
                    replace_file(filesystem, write_beside(filesystem, final, content), final)
                    oks.append(True)
                    errors.append(None)
                except Exception as exc:  # the status row reports any failure of this one file
                    oks.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(targets, pa.string()), pa.array(oks, pa.bool_()), pa.array(errors, pa.string())],
                names=["key", "target", "success", "error"],
            )

    return rows.select("key", "target", "content").mapInArrow(copy, STATUS_SCHEMA)
