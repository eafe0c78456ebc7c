"""Packing documents into training sequences with lexically related neighbours.

A shard is a run of documents that one task reads. Its BM25 index covers all
its documents. A sequence starts with a seed document; the seed's best unused
neighbours in the index fill it, and the last one is cut where the sequence is
full. The rest of a cut document starts the next sequence. What is left at the
end of a task goes into sequences whose lengths are powers of two, so no
sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts
from serieslake.llm.tokenizer import IDS, encoder, text_groups

SHARD_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class LexicalIndex:
    """BM25 weights of one shard's documents by token id."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents)), lengths)
        cells, count = np.unique(np.concatenate(documents).astype(np.int64) * len(documents) + owner, return_counts=True)
        term, self.doc = np.divmod(cells, len(documents))
        terms, self.first, found_in = np.unique(term, return_index=True, return_counts=True)
        # a term in more than half of the documents would count against a match; it counts nothing
        rarity = np.maximum(np.log((len(documents) - found_in + 0.5) / (found_in + 0.5)), 0)
        place = np.repeat(np.arange(len(terms)), found_in)
        self.weight = rarity[place] * count * (k1 + 1) / (count + k1 * (1 - b + b * lengths[self.doc] / lengths.mean()))
        self.end = self.first + found_in
        useful = rarity[place] > 0
        order = np.argsort(self.doc[useful], kind="stable")
        self.terms_of = place[useful][order]
        self.begins = np.searchsorted(self.doc[useful][order], np.arange(len(documents) + 1))
        self.size = len(documents)

    def scores(self, document: int) -> np.ndarray:
        """How well each document matches the words of ``document``."""
        terms = self.terms_of[self.begins[document] : self.begins[document + 1]]
        if not len(terms):
            return np.zeros(self.size)
        first, sizes = self.first[terms], self.end[terms] - self.first[terms]
        at = np.arange(sizes.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        return np.bincount(self.doc[at], weights=self.weight[at], minlength=self.size)


class _Sequences:
    """The open sequence of a task, and the finished pieces that wait to be returned."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int) -> int:
        """Put tokens from ``start`` on into the open sequence; returns where the rest begins."""
        size = min(len(ids) - start, self.length - self.filled)
        self.open.append((doc_id, start, size, ids, self.filled))
        self.filled += size
        if self.filled == self.length:
            self._finish(self.open)
            self.open, self.filled = [], 0
        return start + size

    def _finish(self, pieces: list[tuple]) -> None:
        for doc_id, start, size, ids, offset in pieces:
            self.done.append((doc_id, start, size, ids[start : start + size].tobytes(), len(ids), self.next_id, offset))
        self.next_id += 1

    def close(self) -> None:
        """Cut the open sequence into sequences with lengths of powers of two."""
        pieces = self.open[::-1]
        while self.filled:
            room = 1 << (self.filled.bit_length() - 1)
            self.filled -= room
            part, offset = [], 0
            while offset < room:
                doc_id, start, size, ids, _ = pieces.pop()
                taken = min(size, room - offset)
                part.append((doc_id, start, taken, ids, offset))
                offset += taken
                if taken < size:
                    pieces.append((doc_id, start + taken, size - taken, ids, 0))
            self._finish(part)
        self.open = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done))
        self.done = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in PIECES.split(", ")])


def _pack_shard(doc_ids: list, documents: list[np.ndarray], sequences: _Sequences) -> None:
    index = LexicalIndex(documents)
    unused = np.ones(len(documents), bool)
    seed, rest = 0, 0
    while True:
        unused[seed] = False
        rest = sequences.add(doc_ids[seed], documents[seed], rest)
        while rest < len(documents[seed]):
            rest = sequences.add(doc_ids[seed], documents[seed], rest)
        left = np.flatnonzero(unused)
        if not len(left):
            return
        if not sequences.filled:
            seed, rest = int(left[0]), 0
            continue
        for other in left[np.argsort(-index.scores(seed)[left], kind="stable")].tolist():
            unused[other] = False
            rest = sequences.add(doc_ids[other], documents[other], 0)
            if not sequences.filled:
                break
        if rest < len(documents[other]):
            seed = other
        elif unused.any():
            seed, rest = int(np.argmax(unused)), 0
        else:
            return


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens (a power of two).

    Input: doc_id and text; a null text counts as empty, and each row is
    packed once, also if it repeats another. Every document ends with
    ``end_id``. Returns doc_id, start (the document's tokens before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence. ``tokenizer`` is the definition's JSON text.
    """
    ready_for_texts(docs.sparkSession)
    end = np.array([end_id], IDS).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequences = _Sequences(length, TaskContext.get().partitionId() << 32)
        doc_ids, documents, tokens = [], [], 0
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                doc_ids += batch.column(0).slice(first, len(texts)).to_pylist()
                documents += [np.frombuffer(ids + end, IDS) for ids in encoder(tokenizer).encode(texts)]
                tokens += sum(map(len, documents[-len(texts) :]))
                if tokens >= SHARD_TOKENS:
                    _pack_shard(doc_ids, documents, sequences)
                    doc_ids, documents, tokens = [], [], 0
                    if sequences.done:
                        yield sequences.take()
        if documents:
            _pack_shard(doc_ids, documents, sequences)
        sequences.close()
        if sequences.done:
            yield sequences.take()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)
