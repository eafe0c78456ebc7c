"""Downloads into a mirror that keep only files whose bytes pass their checksum.

The task that holds a file's bytes checks them, writes them under a temporary
name and renames the file, so no bytes are shuffled and a file that fails
never touches the one in place. Whether a file without a checksum may be kept
depends on its dataset's record. Such files are staged, and moved into place
or removed once the records were joined to their names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.checksums import crc32c, crc64nvme
from serieslake.plans.transfer import replace_file, store_of, write_beside
from serieslake.session import limit_batches, scratch_dir, ship_package

DIGESTS = {
    "SHA-256": lambda b: hashlib.sha256(b).digest(),
    "SHA-1": lambda b: hashlib.sha1(b).digest(),
    "MD5": lambda b: hashlib.md5(b).digest(),
    "CRC32": lambda b: zlib.crc32(b).to_bytes(4, "big"),
    "CRC32C": crc32c,
    "CRC64NVME": crc64nvme,
}
_URL = re.compile(r"([^/]+)/datasets/([^/]+)/datasetseries/([^/]+)/distributions/([^/]+)")


def mirror_path(url: str) -> str | None:
    """Where a distribution's file lies in the mirror; None for a URL of another form."""
    parts = _URL.fullmatch(url)
    if not parts or {".", ".."} & set(parts.groups()):
        return None
    catalog, dataset, member, fmt = parts.groups()
    return f"{catalog}/{dataset}/{member}/{dataset}__{catalog}__{member}.{fmt}"


def check(content: bytes, checksum: str | None, algorithm: str | None) -> str:
    """'none' without any checksum, 'missing', 'unsupported', 'ok' or 'mismatch'.

    A checksum that ends in '-' and a number of parts is the digest of the digest.
    """
    if not checksum and not algorithm:
        return "none"
    if not checksum or not algorithm:
        return "missing"
    if algorithm not in DIGESTS:
        return "unsupported"
    digest = DIGESTS[algorithm](content)
    expected, parts = re.fullmatch(r"(.*?)(-[0-9]+)?", checksum, re.DOTALL).groups()
    return "ok" if base64.b64encode(DIGESTS[algorithm](digest) if parts else digest).decode() == expected else "mismatch"


def _unchecked_datasets(cat_datasets: DataFrame) -> DataFrame:
    """Datasets delivered through glue, whose files may lack a checksum."""
    through_glue = F.exists("delivery_channel", lambda c: F.lower(F.trim(c)) == "glue")
    return cat_datasets.where(through_glue).select("catalog", F.col("identifier").alias("dataset")).distinct()


def verified_download(remote: DataFrame, cat_datasets: DataFrame, root: str) -> DataFrame:
    """Write every distribution of ``remote`` that passes its check under ``root``: url, path, status, saved.

    ``remote`` holds url, content, checksum and checksum_algorithm. Status is
    'bad_url', 'unchecked' (no checksum, but a dataset that needs none),
    'missing', 'unsupported', 'ok' or 'mismatch'. Only 'ok' and 'unchecked'
    files are saved; any other leaves the file in place as it was. Running it
    again writes the same files. A store that can't be written to fails the job.
    """
    spark = remote.sparkSession
    ship_package(spark)
    limit_batches(spark)
    work = scratch_dir(spark, "download")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = store_of(root)
        for batch in batches:
            rows = []
            for url, content, checksum, algorithm in zip(*(batch.column(c) for c in ("url", "content", "checksum", "checksum_algorithm"))):
                path, staged = mirror_path(url.as_py()), None
                status = check(content.as_py(), checksum.as_py(), algorithm.as_py()) if path else "bad_url"
                if status in ("ok", "none"):
                    staged = write_beside(filesystem, f"{base}/{path}", content.as_py())
                if status == "ok":
                    replace_file(filesystem, staged, f"{base}/{path}")
                rows.append((url.as_py(), path, status, staged))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * 4, names=names)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = store_of(root)
        for batch in batches:
            for path, status, staged in zip(*(batch.column(c).to_pylist() for c in ("path", "status", "staged"))):
                # a task that runs again finds the file already moved or removed
                if filesystem.get_file_info(staged).is_file:
                    if status == "unchecked":
                        replace_file(filesystem, staged, f"{base}/{path}")
                    else:
                        filesystem.delete_file(staged)
            yield batch

    names = ["url", "path", "status", "staged"]
    schema = "url string, path string, status string, staged string"
    remote.select("url", "content", "checksum", "checksum_algorithm").mapInArrow(fetch, schema).write.parquet(f"{work}/fetched")
    fetched = spark.read.schema(schema).parquet(f"{work}/fetched")
    parts = F.split("path", "/")
    unsure = fetched.where("status = 'none'").withColumns({"catalog": parts[0], "dataset": parts[1]})
    known = _unchecked_datasets(cat_datasets).withColumn("known", F.lit(True))
    unsure = unsure.join(known, ["catalog", "dataset"], "left")
    status = F.when(F.col("known"), "unchecked").otherwise("missing").alias("status")
    unsure.select("url", "path", status, "staged").mapInArrow(settle, schema).write.parquet(f"{work}/settled")
    result = fetched.where("status <> 'none'").unionByName(spark.read.schema(schema).parquet(f"{work}/settled"))
    return result.select("url", "path", "status", F.col("status").isin("ok", "unchecked").alias("saved"))
