"""Tokenised texts in files of independent zstandard frames.

A file holds the token ids of documents in ascending id order:

1. data frames, each with the ids of some whole documents as little-endian
   unsigned 32-bit integers;
2. a skippable frame with the document index (ids and token counts);
3. a seek table in zstandard's seekable format: the compressed size, size and
   checksum of each data frame, then a footer.

Any zstandard tool can unpack the ids. A reader that wants a few documents
fetches the tail of the file, then only the frames that hold them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession

from serieslake.llm.tables import ready_for_texts
from serieslake.llm.tokenizer import IDS, encoder, text_groups
from serieslake.plans.transfer import store_of

FRAME_TOKENS = 1 << 16
_SEEK_TABLE = 0x184D2A5E
_INDEX = 0x184D2A50
_FOOTER = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class FrameWriter:
    """Appends documents to an open file; ``close`` adds the index and the seek table."""

    def __init__(self, out, level: int = 1):
        self.out = out
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int | None, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // IDS.itemsize))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= FRAME_TOKENS * IDS.itemsize:
            self._flush()

    def _flush(self) -> None:
        data = b"".join(self.waiting)
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._flush()
        index = np.zeros(len(self.documents), _ENTRY)
        for k, (doc_id, length) in enumerate(self.documents):
            index[k] = (doc_id or 0, doc_id is not None, length)
        packed = self.compressor.compress(index.tobytes())
        self.out.write(struct.pack("<II", _INDEX, len(packed)) + packed)
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), _HAS_CHECKSUMS, _FOOTER)
        self.out.write(struct.pack("<II", _SEEK_TABLE, len(table)) + table)


_ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("length", "<i8")])


class FrameReader:
    """Random access to the documents of one file (any object with seek, read and size)."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        count, flags, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != _FOOTER or flags != _HAS_CHECKSUMS:
            raise ValueError("not a file of token frames")
        table = end - 9 - 12 * count
        self.frames = np.frombuffer(self._at(table, 12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        at = int(self.starts[-1])
        packed = self._at(at + 8, table - 8 - (at + 8))
        self.documents = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed) if packed else b"", _ENTRY)
        self.token_starts = np.concatenate([[0], np.cumsum(self.documents["length"])])

    def _at(self, position: int, size: int) -> bytes:
        self.file.seek(position)
        return self.file.read(size)

    def frame(self, k: int) -> bytes:
        """The checked content of one frame."""
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[k]), int(self.frames[k, 0])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def read(self, rows: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """(row, ids) of the given documents, by their place in the file; each needed frame is unpacked once."""
        frame_starts = np.concatenate([[0], np.cumsum(self.frames[:, 1])])
        held, data = -1, b""
        for row in range(len(self.documents)) if rows is None else sorted(rows):
            first, last = (int(t) * IDS.itemsize for t in self.token_starts[row : row + 2])
            if first == last:
                yield row, b""
                continue
            k = int(np.searchsorted(frame_starts, first, side="right")) - 1
            if k != held:
                held, data = k, self.frame(k)
            base = int(frame_starts[k])
            yield row, data[first - base : last - base]


def write_token_frames(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> list[tuple[str, int]]:
    """Tokenise ``docs`` (doc_id, text) into files below ``folder``, in ascending doc_id order.

    ``tokenizer`` is the definition's JSON text; ``end_id`` closes each
    document. Null texts count as empty, null ids come first, and repeated
    ids are kept side by side. Returns (path, tokens) per file in order: one
    small row per partition. A task that runs again writes a new file, and
    only files of tasks that succeeded are returned.
    """
    ready_for_texts(docs.sparkSession)
    end = np.array([end_id], IDS).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer, tokens = None, 0
        filesystem, base = store_of(folder)
        path = f"{base}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                if writer is None:
                    filesystem.create_dir(base, recursive=True)
                    writer = FrameWriter(filesystem.open_output_stream(path, compression=None))
                doc_ids = batch.column(0).slice(first, len(texts)).to_pylist()
                for doc_id, ids in zip(doc_ids, encoder(tokenizer).encode(texts)):
                    writer.add(doc_id, ids + end)
                    tokens += len(ids) // IDS.itemsize + 1
        if writer:
            writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path.rsplit("/", 1)[1]], "tokens": [tokens]})

    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part long, path string, tokens long").collect()
    return [(f"{folder}/{f.path}", f.tokens) for f in sorted(files)]


def read_token_frames(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """One row per document of ``files``: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the tokens of all documents before it, across files.
    """
    ready_for_texts(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                filesystem, name = store_of(path)
                with filesystem.open_input_file(name) as file:
                    reader = FrameReader(file)
                    sums = [zlib.crc32(ids) for _, ids in reader.read()]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(reader.documents["doc_id"], mask=reader.documents["known"] == 0),
                            pa.array(reader.token_starts[:-1] + start),
                            pa.array(reader.documents["length"]),
                            pa.array(sums, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    starts = accumulate((tokens for _, tokens in files), initial=0)
    rows = spark.createDataFrame([(path, start) for (path, _), start in zip(files, starts)], "path string, start long")
    return rows.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
