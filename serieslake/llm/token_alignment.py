"""Which tokens of two vocabularies cover the same text, and how often each pair of ids does.

Both token sequences of a text cut the same bytes. A token points to the last
token of the other side that overlaps it, as long as that one ends further
right. Doubling these steps takes every token to the last one of its group:
the tokens between two places where both sides end. Numpy does so for many
documents at once.

Pairs of ids are counted over the whole corpus. The most frequent pairs are
looked up in memory, where the text's own pairs are, and the rest in a join.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts, written
from serieslake.llm.textbytes import release_memory
from serieslake.session import scratch_dir

#: Text characters that a task aligns at once.
SLICE_CHARS = 1 << 18
#: Pairs of ids that every task holds in memory, at 17 bytes each.
PAIRS_IN_MEMORY = 1_000_000
#: How byte-level vocabularies that know no other pattern cut texts before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE_MARK = "▁"
_loaded: dict[int, Aligner] = {}

_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, pair_links binary"


def _shown_bytes() -> dict[str, int]:
    """The character by which byte-level vocabularies show each byte: printable Latin-1 as itself, the rest from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


class _Bytes:
    """The bytes of every token of a vocabulary, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def joined(self, ids: np.ndarray) -> bytes:
        data = self.tokens.take(pa.array(ids)).buffers()[2]
        return data.to_pybytes() if data else b""


class ByteLevel(_Bytes):
    """Encodes as the ``tokenizers`` library does with special tokens read as text."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        byte_of = _shown_bytes()
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        super().__init__([tokens.get(i, b"") for i in range(self.library.get_vocab_size())])
        model = json.loads(definition)["model"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        self.quick = None
        if merged == sorted(merged):  # then ids tell which merge comes first, as the quicker library assumes
            self.quick = tiktoken.Encoding("merges", pat_str=_WORDS, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.quick:
            try:
                return self.quick.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
            except ValueError:  # a run of white space too long for its pattern matching
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


class Pieces(_Bytes):
    """Encodes as the ``sentencepiece`` library does."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(n)]
        super().__init__(
            [bytes([int(p[3:-1], 16)]) if self.library.is_byte(i) else p.replace(_SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        )

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, num_threads=1), np.uint32)


def _pair_type(a_size: int, b_size: int) -> np.dtype:
    """The smallest type that holds every pair of ids as one number."""
    return np.dtype("<u4" if a_size * b_size < 1 << 32 else "<u8")


def _owners(sizes: np.ndarray) -> np.ndarray:
    """The token that each byte belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def group_ends(last_a: np.ndarray, last_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every A token, then every B token, the B token that ends its group.

    ``last_a`` holds the last B token that overlaps each A token, ``last_b``
    the last A token that overlaps each B token.
    """
    n = len(last_a)
    further = ends_a[last_b] > ends_b
    to = np.concatenate([n + last_a, np.where(further, last_b, n + np.arange(len(last_b)))])
    while True:
        further_on = to[to]
        if np.array_equal(further_on, to):
            return to - n
        to = further_on


class Aligner:
    """Aligns texts by two vocabularies: A, byte-level, reads a space before the text; B adds its own."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self.pair_type = _pair_type(len(self.a.sizes), len(self.b.sizes))
        most = max(len(self.a.sizes), len(self.b.sizes))
        self.shown = pa.array([f"{i}{end}" for i in range(most) for end in (",", "|", ";", "")], pa.large_string())

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids; none if either side doesn't give the text's own bytes."""
        if text:
            whole = " " + text
            a, b = self.a.encode(whole), self.b.encode(text)
            if self.a.joined(a) == self.b.joined(b) == whole.encode():
                return a, b
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of _ALIGNED, one row per text."""
        ids = [self._ids(text or "") for text in texts]
        n_a, n_b = (np.array([len(own[side]) for own in ids], np.int64) for side in (0, 1))
        a, b = (np.concatenate([own[side] for own in ids]).astype(np.int64) for side in (0, 1))
        size_a, size_b = self.a.sizes[a], self.b.sizes[b]
        ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
        at_a, at_b = _owners(size_a), _owners(size_b)
        first, last = at_b[ends_a - size_a], at_b[ends_a - 1]
        doc_a, doc_b = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))

        group = group_ends(last, at_a[ends_b - 1], ends_a, ends_b)
        closing = group[len(a) :] == np.arange(len(b))
        number = np.cumsum(closing) - closing
        group_a, group_b = number[group[: len(a)]], number[group[len(a) :]]

        links = last - first + 1
        start = np.cumsum(links) - links
        of_a = np.repeat(np.arange(len(a)), links)
        of_b = np.arange(len(of_a)) - start[of_a] + first[of_a]
        pairs, pair_links = self._pairs(doc_a[of_a], a[of_a] * len(self.b.sizes) + b[of_b], len(texts))
        counts = [n_a, n_b, np.bincount(doc_b[closing], minlength=len(texts)), np.bincount(doc_a[of_a], minlength=len(texts))]
        return [*(pa.array(c.astype(np.int64)) for c in counts), self._groups(a, b, group_a, group_b, n_a, n_b), pairs, pair_links]

    def _pairs(self, doc: np.ndarray, pair: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
        """Each document's distinct pairs in order, and how many links hold each, as packed numbers."""
        if self.pair_type.itemsize == 4:
            both = np.sort((doc.astype(np.uint64) << np.uint64(32)) | pair.astype(np.uint64))
            doc, pair = (both >> np.uint64(32)).astype(np.int64), both & np.uint64(0xFFFFFFFF)
        else:
            order = np.lexsort((pair, doc))
            doc, pair = doc[order], pair[order]
        new = np.ones(len(pair), bool)
        new[1:] = (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(new)
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc[at], minlength=n))])
        packed = lambda values: pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), n, [None, pa.py_buffer((ends * values.itemsize).astype(np.int64)), pa.py_buffer(values)]
        ).cast(pa.binary())
        return packed(pair[at].astype(self.pair_type)), packed(np.diff(at, append=len(pair)).astype("<u4"))

    def _groups(self, a, b, group_a, group_b, n_a, n_b) -> pa.Array:
        """Each document's groups as text, such as 5,6|7;8|9,10."""
        groups = int(group_b[-1]) + 1 if len(b) else 0
        of_a, of_b = (np.cumsum(np.bincount(g, minlength=groups)) for g in (group_a, group_b))
        place_a = np.arange(len(a)) + np.concatenate([[0], of_b])[group_a]
        place_b = np.arange(len(b)) + of_a[group_b] if groups else np.zeros(0, np.int64)
        shown = np.zeros(len(a) + len(b), np.int64)
        shown[place_a], shown[place_b] = 4 * a, 4 * b
        if groups:
            shown[place_a[of_a - 1]] += 1
            shown[place_b[of_b - 1]] += 2
        last = np.cumsum(n_a + n_b)
        shown[last[n_b > 0] - 1] += 1
        text = self.shown.take(pa.array(shown))
        ends = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1] if len(text) else np.zeros(1, np.int64)
        ends = np.ascontiguousarray(ends[np.concatenate([[0], last])])
        data = text.buffers()[2] if len(text) else pa.py_buffer(b"")
        return pa.LargeStringArray.from_buffers(len(n_a), pa.py_buffer(ends), data).cast(pa.string())


def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """This worker's aligner for two vocabularies."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash((byte_level, pieces))
    if key not in _loaded:
        _loaded[key] = Aligner(byte_level, pieces)
    return _loaded[key]


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """doc_id and how two vocabularies' tokens of each text line up.

    ``byte_level`` is a definition for the ``tokenizers`` library (side A),
    ``pieces`` a ``sentencepiece`` model (side B). Byte offsets where tokens
    of both sides end cut a text into groups. ``groups`` lists their ids, as
    in ``5,6|7;8|9,10``; ``n_links`` counts overlapping pairs of tokens.
    ``pairs`` and ``pair_links`` pack the distinct pairs of ids and their
    links, for ``with_pair_counts``.

    A text that is null or empty, or that either side doesn't give back byte
    for byte, has no tokens. Repeated rows are aligned alike.
    """
    ready_for_texts(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, pieces)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // SLICE_CHARS)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, stop - start)
                if len(part):
                    columns = own.align(part.column(1).to_pylist())
                    yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *names])
            release_memory()

    names = [c.split()[0] for c in _ALIGNED.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(align, f"doc_id long, {_ALIGNED}")


def _unpack(batch: pa.RecordBatch, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All documents' pairs and links in a batch, end to end, and how many pairs each document has."""
    pairs, links = (batch.column(k).cast(pa.large_binary()) for k in ("pairs", "pair_links"))
    sizes = pc.binary_length(pairs).to_numpy(zero_copy_only=False) // dtype.itemsize
    values = [np.frombuffer(b"".join(c.to_pylist()), t) for c, t in ((pairs, dtype), (links, np.dtype("<u4")))]
    return values[0].astype(np.int64), values[1].astype(np.int64), sizes


def _summed(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs = pairs[order]
    at = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    return pairs[at], np.add.reduceat(links[order], at) if len(at) else links


def count_pairs(aligned: DataFrame, b_size: int, dtype: np.dtype) -> DataFrame:
    """pair, n: links that hold it in all texts, best: no other pair with its B id has more.

    Tasks add up their own texts' pairs before anything is shuffled. The
    highest counts per B id are at most as many as vocabulary B has entries.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        emit = lambda sums: pa.RecordBatch.from_arrays([pa.array(s) for s in sums], names=["pair", "n"])
        for batch in batches:
            held.append(_summed(*_unpack(batch, dtype)[:2]))
            size += len(held[-1][0])
            if size > 2_000_000:
                held = [_summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > 1_000_000:
                    yield emit(held.pop())
                    size = 0
        if held:
            yield emit(_summed(*map(np.concatenate, zip(*held))))

    sums = aligned.select("pairs", "pair_links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    sums = written(sums.withColumn("b", F.col("pair") % b_size), scratch_dir(aligned.sparkSession, "id-pairs") + "/counts")
    highest = sums.groupBy("b").agg(F.max("n").alias("highest"))
    return sums.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _most_frequent(pairs: DataFrame, limit: int) -> tuple[float, list[np.ndarray]]:
    """The lowest count level from which on up to ``limit`` pairs lie, and those pairs in order, with counts and marks."""
    level = F.floor(F.log2("n") * 8)
    levels = sorted(pairs.groupBy(level.alias("level")).count().collect(), reverse=True)
    total = np.cumsum([r["count"] for r in levels])
    fit = int(np.searchsorted(total, limit, side="right"))
    lowest = levels[fit - 1]["level"] if fit else 1 << 20
    rows = pairs.where(level >= lowest).toArrow()
    columns = [rows.column(k).to_numpy() for k in ("pair", "n", "best")]
    order = np.argsort(columns[0])
    return lowest, [c[order] for c in columns]


def vocabulary_sizes(byte_level: str, pieces: bytes) -> tuple[int, int]:
    """How many ids each of the two vocabularies has."""
    own = aligner(byte_level, pieces)
    return len(own.a.sizes), len(own.b.sizes)


def with_pair_counts(aligned: DataFrame, sizes: tuple[int, int], in_memory: int = PAIRS_IN_MEMORY) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its packed pairs.

    A pair's count is the number of links in all texts that hold it.
    ``count_sum`` adds these up over a text's links, and ``n_best`` counts the
    links whose pair has the highest count of its B id. ``sizes`` are those of
    the two vocabularies.

    Up to ``in_memory`` of the most frequent pairs go to every task; links
    with other pairs are joined to the table of counts.
    """
    spark = aligned.sparkSession
    dtype = _pair_type(*sizes)
    folder = scratch_dir(spark, "alignment")
    aligned = written(aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/texts")
    pairs = written(count_pairs(aligned, sizes[1], dtype), f"{folder}/pairs")
    lowest, frequent = _most_frequent(pairs, in_memory)
    shared = spark.sparkContext.broadcast(frequent)

    def known(batch: pa.RecordBatch):
        pair, links, sizes = _unpack(batch, dtype)
        table, n, best = shared.value
        at = np.minimum(np.searchsorted(table, pair), max(len(table) - 1, 0))
        found = table[at] == pair if len(table) else np.zeros(len(pair), bool)
        return pair, links, np.repeat(np.arange(len(sizes)), sizes), found, at, n, best

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, links, doc, found, at, n, best = known(batch)
            doc, links, at = doc[found], links[found], at[found]
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], doc, links * best[at])
            np.add.at(sums[1], doc, links * n[at])
            own = batch.drop_columns(["pairs", "pair_links"])
            yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, sums)], names=[*own.schema.names, "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, links, doc, found, *_ = known(batch)
            row = batch.column("row").to_numpy()[doc[~found]]
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(pair[~found]), pa.array(links[~found])], names=["row", "pair", "links"])

    kept = aligned.drop("pairs", "pair_links")
    texts = aligned.mapInArrow(add_up, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", n_best long, count_sum long")
    rare = (
        aligned.select("row", "pairs", "pair_links")
        .mapInArrow(others, "row long, pair long, links long")
        .join(pairs.where(F.floor(F.log2("n") * 8) < lowest), "pair")
        .groupBy("row")
        .agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("rare_best"), F.sum(F.col("links") * F.col("n")).alias("rare_sum"))
    )
    return texts.join(rare, "row", "left").select(
        *[c for c in kept.columns if c != "row"],
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )
