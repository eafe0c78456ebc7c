"""Checked downloads into a folder that already holds files. All contents are made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import zlib
from pathlib import Path

import pytest
from pyarrow import fs

from serieslake.plans.download import verified_download
from serieslake.plans.transfer import replace_file, write_beside

URL = "common/datasets/{}/datasetseries/20240101/distributions/csv"
PATH = "common/{0}/20240101/{0}__common__20240101.csv"


def b64(digest: bytes) -> str:
    return base64.b64encode(digest).decode()


def test_only_files_that_pass_are_written(spark, scratch):
    sha = hashlib.sha256
    data = b"date,fx_rate\n20240101,1.5\n"
    rows = {
        "GOOD": (data, b64(sha(data).digest()), "SHA-256"),
        "PARTS": (data, b64(sha(sha(data).digest()).digest()) + "-3", "SHA-256"),
        "CRC": (data, b64(zlib.crc32(data).to_bytes(4, "big")), "CRC32"),
        "CUT": (data[:-3], b64(sha(data).digest()), "SHA-256"),
        "GLUE": (b"", None, ""),
        "BARE": (data, None, None),
        "HALF": (data, "", "MD5"),
        "ODD": (data, "x", "SHA-512"),
        "CASE": (data, b64(sha(data).digest()), "sha-256"),
    }
    table = [(URL.format(k), bytearray(c), *v) for k, (c, *v) in rows.items()]
    table += [("common/datasets/GOOD", bytearray(data), None, None), ("../datasets/x/datasetseries/y/distributions/csv", bytearray(data), None, None)]
    remote = spark.createDataFrame(table, "url string, content binary, checksum string, checksum_algorithm string").repartition(3)
    records = [("GLUE", "common", ["API", " Glue "]), ("GLUE", "common", None), ("BARE", "other", ["glue"]), ("HALF", "common", ["glue"])]
    datasets = spark.createDataFrame(records, "identifier string, catalog string, delivery_channel array<string>")
    before = {k: Path(scratch) / PATH.format(k) for k in ("GOOD", "CUT", "BARE", "GLUE")}
    for path in before.values():
        path.parent.mkdir(parents=True)
        path.write_bytes(b"old")

    for _ in range(2):  # a second run gives the same files
        got = {r.url: (r.path, r.status, r.saved) for r in verified_download(remote, datasets, scratch).collect()}
        status = {k: got[URL.format(k)][1] for k in rows}
        assert status == {
            "GOOD": "ok", "PARTS": "ok", "CRC": "ok", "CUT": "mismatch", "GLUE": "unchecked", "BARE": "missing", "HALF": "missing",
            "ODD": "unsupported", "CASE": "unsupported",
        }
        assert [got[r[0]] for r in table[-2:]] == [(None, "bad_url", False)] * 2
        assert all(got[URL.format(k)][::2] == (PATH.format(k), s in ("ok", "unchecked")) for k, s in status.items())
        files = {str(p.relative_to(scratch)): p.read_bytes() for p in Path(scratch).rglob("*") if p.is_file()}
        assert files == {PATH.format(k): data for k in ("GOOD", "PARTS", "CRC")} | {PATH.format(k): b"old" for k in ("CUT", "BARE")} | {PATH.format("GLUE"): b""}


class Refusing:
    """A store that doesn't replace files, and fails to move those whose name holds 'broken'."""

    def __init__(self):
        self.local = fs.LocalFileSystem()

    def __getattr__(self, name):
        return getattr(self.local, name)

    def move(self, source, target):
        if Path(target).exists() or ("broken" in Path(source).name and not source.endswith(".old")):
            raise OSError("refused")
        self.local.move(source, target)


def test_stores_that_refuse_to_replace_files(scratch):
    store = Refusing()
    for name, left in (("fine", b"new"), ("broken", b"old")):
        final = f"{scratch}/{name}"
        Path(final).write_bytes(b"old")
        written = write_beside(store, final, b"new")
        if name == "broken":
            with pytest.raises(OSError):
                replace_file(store, written, final)
        else:
            replace_file(store, written, final)
        assert Path(final).read_bytes() == left
