"""Scoring texts with a Katz back-off model learned from part of the corpus.

A word's probability after the words before it is the Good-Turing discounted
share of that run of words, if training texts have it. Otherwise it is the
probability after one word less, times a back-off weight. The weights share out
exactly what discounting left over, so the probabilities after each context add
up to 1.

Every run of words that occurs in any text counts, however rare. Texts are kept
in blocks of about a million words. For each length of runs, a block sends its
distinct runs to buckets, where all runs with one context meet, and gets their
scores back. A part of the buckets is served at a time, and tables and shuffles
go as soon as they are used, so the disk holds a few bytes a word. Nothing but a
few totals leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts, written
from serieslake.llm.textbytes import Texts, mix, release_memory, slices
from serieslake.session import scratch_dir

DISCOUNTED = 5
#: Tokens of a block, and of a bucket in the mean; each task holds several copies of either.
HELD_TOKENS = 1_000_000
BUCKET_TOKENS = 1_000_000
#: Buckets are served in so many turns, each with LEAST_BUCKETS or more; more turns need less disk and more time.
TURNS = 3
LEAST_BUCKETS = 24
_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BITS = np.uint64(0xFFFF << 48)
_BLOCK = "block long, doc_ids array<long>, held_out array<boolean>, lengths binary, words binary, tokens binary, known array<long>, logs array<double>, scores array<binary>"
_SUMS = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's Good-Turing factor for each count from 0 to DISCOUNTED; higher counts keep nearly all."""
    n = [0.0, *(float(count_of_counts.get(r, 0)) for r in range(1, DISCOUNTED + 2))]
    factor = np.full(DISCOUNTED + 2, 0.999)
    share = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        if n[r] and share < 1:
            found = ((r + 1) * n[r + 1] / (r * n[r]) - share) / (1 - share)
            factor[r] = found if 0 < found < 0.999 else factor[r]
    return factor


def _key(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each run of words, given from the last word to the first."""
    key = words[-1]
    for word in words[-2::-1]:
        key = mix(key * _STEP + word)
    return key


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What np.argsort finds for 64-bit hashes, and the hashes in that order.

    Numbers are sorted many times faster than their indices, so each index takes the place of its hash's low bits.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    joined = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    joined.sort()
    order = (joined & low).astype(np.int64)
    ordered = keys[order]
    wrong = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(wrong):  # these hashes differ in their low bits only
        high = ordered & ~low
        group = np.cumsum(np.concatenate([[False], high[1:] != high[:-1]]))
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[wrong]] = True
        at = np.flatnonzero(mixed[group])
        order[at] = order[at][np.argsort(ordered[at])]
        ordered[at] = keys[order[at]]
    return order, ordered


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of each distinct key, in ascending order of keys as unsigned numbers, and each key's place among them."""
    order, ordered = _sorted(keys.view(np.uint64))
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


def _pack(values: np.ndarray) -> bytes:
    """Numbers with their low bytes first, then all second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Block:
    """The tokens of some texts, as a row of _BLOCK holds them."""

    def __init__(self, row: dict):
        self.row = row
        self.lengths = np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
        self.owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.training = ~np.array(row["held_out"], bool)[self.owner]
        self.vocabulary = np.frombuffer(row["words"], np.uint64)
        self.tokens = _unpack(row["tokens"], np.uint32)
        self.last = self.vocabulary[self.tokens]

    def part(self, size: int, turn: int) -> np.ndarray:
        """The tokens whose runs of ``size`` words are served in a turn.

        The word before a token decides, so all its runs of two or more words share a turn.
        """
        every = np.arange(len(self.last))
        return every if size == 1 else np.flatnonzero((self.words(2, every)[1] >> np.uint64(32)) % np.uint64(TURNS) == turn)

    def words(self, size: int, tokens: np.ndarray) -> list[np.ndarray]:
        """The words 0 to ``size`` - 1 places before each of the tokens; a text begins after ends."""
        first = (np.cumsum(self.lengths) - self.lengths)[self.owner[tokens]]
        return [self.last[tokens], *(np.where(tokens - k >= first, self.last[np.maximum(tokens - k, 0)], _END) for k in range(1, size))]

    def runs(self, size: int, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for the run of ``size`` words that each of the tokens ends, and the hash of the words before the token.

        Numbers begin with bits of that hash, so runs that differ in the last word only are near each other in order.
        """
        words = self.words(size, tokens)
        if size == 1:
            return words[0], words[0]
        context = _key(words[1:])
        return (context & _FIRST_BITS) | (_key([words[0], context]) & ~_FIRST_BITS), context

    def places(self, size: int, tokens: np.ndarray) -> np.ndarray:
        """Where the run that each token ends stands among the distinct runs of its turn, in order; ``tokens`` are all of that turn."""
        if size == 1:
            return _distinct(self.vocabulary)[1][self.tokens[tokens]]
        return _distinct(self.runs(size, tokens)[0])[1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
    release_memory()


_ARROW_BLOCK = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("held_out", pa.list_(pa.bool_())),
        ("lengths", pa.binary()),
        ("words", pa.binary()),
        ("tokens", pa.binary()),
        ("known", pa.list_(pa.int64())),
        ("logs", pa.list_(pa.float64())),
        ("scores", pa.list_(pa.binary())),
    ]
)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the texts (text, doc_id, held_out) of one task."""
    held: list[tuple] = []
    tokens, block = 0, TaskContext.get().partitionId() << 32

    def whole() -> pa.RecordBatch:
        words = np.concatenate([w for w, *_ in held])
        first, place = _distinct(words)
        often = np.argsort(-np.bincount(place, minlength=len(first)), kind="stable")
        rank = np.empty(len(often), np.uint32)
        rank[often] = np.arange(len(often))
        row = {
            "block": block,
            "doc_ids": [i for _, _, ids, _ in held for i in ids],
            "held_out": [h for *_, out in held for h in out],
            "lengths": np.concatenate([n for _, n, *_ in held]).astype(np.uint32).tobytes(),
            "words": words[first[often]].tobytes(),
            "tokens": _pack(rank[place]),
        }
        return pa.RecordBatch.from_pylist([row], _ARROW_BLOCK)

    for batch in batches:
        ids, out = batch.column(1), batch.column(2)
        for texts in slices(batch.column(0)):
            words, lengths = _tokens(texts)
            part = slice(texts.first, texts.first + texts.count)
            held.append((words, lengths, ids[part].to_pylist(), out[part].to_pylist()))
            tokens += len(words)
            if tokens >= HELD_TOKENS:
                yield whole()
                held, tokens, block = [], 0, block + 1
    if held:
        yield whole()


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, with an end after each text's, and the number of tokens of each text."""
    starts, ends, owner = texts.words()
    cuts = np.searchsorted(owner, np.arange(1, texts.count + 1))
    return np.insert(texts.hashes(starts, ends, fold_case=True), cuts, _END), np.diff(cuts, prepend=0) + 1


def context_scores(context: np.ndarray, n: np.ndarray, lower: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The log10 probability of each distinct run's last word after the others.

    ``n`` counts the run in training texts, ``lower`` is the score of the run
    without its first word. All runs with one context must be given together.
    """
    kept = n * factors[np.minimum(n, DISCOUNTED + 1)]
    first, owner = _distinct(context)
    sums = lambda values: np.bincount(owner, values, len(first))
    total = sums(n)
    left = 1 - sums(kept) / np.maximum(total, 1)
    free = 1 - sums(np.where(n > 0, 10.0**lower, 0))
    backoff = np.where(total > 0, np.log10(np.maximum(left, 1e-9) / np.maximum(free, 1e-9)), 0)
    return np.where(n > 0, np.log10(np.maximum(kept, 1e-300) / np.maximum(total, 1)[owner]), lower + backoff[owner])


def _scorer(size: int, counts: dict[int, tuple[int, int]]) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """A function from contexts, counts and shorter runs' scores to those of runs of ``size`` words, given what _count_of_counts found."""
    factors = discounts({times: runs for times, (runs, _) in counts.items()})
    if size > 1:
        return lambda context, n, lower: context_scores(context, n, lower, factors)
    total = max(sum(n for _, n in counts.values()), 1)
    kept = sum(n * factors[min(times, DISCOUNTED + 1)] for times, (_, n) in counts.items())
    # as many unseen words are expected as were seen once
    other = max(1 - kept / total, 1e-9) / (counts.get(1, (0, 0))[0] + 1)
    return lambda context, n, lower: np.log10(np.where(n > 0, n * factors[np.minimum(n, DISCOUNTED + 1)] / total, other))


@contextmanager
def _short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each job that is written in here as soon as it ends."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class _Tables:
    """Tables that one run of the job writes to its own folder, and removes when they are used."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, scratch_dir(spark, "katz")

    def add(self, name: str, rows: DataFrame) -> None:
        # rows are large, so each counts when a file's row groups are cut
        options = {"compression": "zstd", "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
        with _short_shuffles(self.spark):
            rows.write.mode("append").options(**options).parquet(f"{self.folder}/{name}")

    def collect(self, rows: DataFrame) -> list[Row]:
        with _short_shuffles(self.spark):
            return rows.select("*").collect()

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def remove(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


_SENT = "bucket long, block long, contexts binary, runs binary, n binary, lower binary"
_ANSWERS = "block long, bucket long, scores binary, n binary"


def _turns(size: int) -> int:
    """Single words are few enough for one turn."""
    return 1 if size == 1 else TURNS


def _send(blocks: DataFrame, size: int, buckets: int, turn: int | None) -> DataFrame:
    """The distinct runs of each block, one row for each bucket of this turn; without a turn all runs of training texts, to be counted only."""
    names = [c.split()[0] for c in _SENT.split(", ")]
    full = size > 1 and turn is not None
    own = buckets if turn is None else buckets // _turns(size)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            tokens = np.flatnonzero(block.training) if turn is None else block.part(size, turn)
            if not len(tokens):
                continue
            runs, contexts = block.runs(size, tokens)
            first, place = _distinct(runs)
            n = np.bincount(place, block.training[tokens], len(first)).astype(np.uint32)
            runs, contexts = runs[first], contexts[first if full else first[:0]]
            lower = _unpack(row["scores"], np.float32)[block.places(size - 1, tokens)[first]] if full else np.zeros(0, np.float32)
            bucket = ((runs >> np.uint64(48)) * np.uint64(own) >> np.uint64(16)).astype(np.int64) + own * (turn or 0)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            spans = list(zip(cuts[:-1], cuts[1:]))
            columns = [bucket[cuts[:-1]], np.full(len(spans), row["block"])]
            for values in (contexts, runs, n, lower):
                columns.append(pa.array([_pack(values[a:b]) for a, b in spans], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    scores = [F.get("scores", F.lit(turn if size > 2 else 0)).alias("scores")] if full else []
    return blocks.select("block", "held_out", "lengths", "words", "tokens", *scores).mapInArrow(send, _SENT)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(data, kind) for data in column.to_pylist()])


def _count_of_counts(sent: DataFrame) -> DataFrame:
    """How many distinct runs occur 1, 2, ... times in training texts, and how often together; the last row has all higher counts."""

    def count(group: pa.Table) -> pa.Table:
        first, place = _distinct(_joined(group["runs"], np.uint64))
        n = np.bincount(place, _joined(group["n"], np.uint32), len(first)).astype(np.int64)
        times = np.minimum(n, DISCOUNTED + 2)
        return pa.table({"times": np.arange(DISCOUNTED + 3), "runs": np.bincount(times, minlength=DISCOUNTED + 3), "n": np.bincount(times, n, DISCOUNTED + 3).astype(np.int64)})

    found = sent.groupBy("bucket").applyInArrow(count, "times long, runs long, n long")
    return found.groupBy("times").agg(F.sum("runs").alias("runs"), F.sum("n").alias("n"))


def _answers(sent: DataFrame, size: int, counts: dict[int, tuple[int, int]]) -> DataFrame:
    """The scores of all runs in ``sent``, for each block in the order it sent them; for single words their counts, too."""
    score = _scorer(size, counts)

    def answer(group: pa.Table) -> pa.Table:
        first, place = _distinct(_joined(group["runs"], np.uint64))
        n = np.bincount(place, _joined(group["n"], np.uint32), len(first)).astype(np.int64)
        contexts, lower = (_joined(group[c], kind) for c, kind in (("contexts", np.uint64), ("lower", np.float32)))
        scores = score(contexts[first], n, lower[first]) if size > 1 else score(contexts, n, lower)
        ends = np.cumsum([len(k) // 8 for k in group["runs"].to_pylist()])[:-1]
        split = lambda values: pa.array([part.tobytes() for part in np.split(values[place], ends)], pa.binary())
        known = split(n) if size == 1 else pa.nulls(len(group), pa.binary())
        return pa.table({"block": group["block"], "bucket": group["bucket"], "scores": split(scores.astype(np.float32)), "n": known})

    return sent.groupBy("bucket").applyInArrow(answer, _ANSWERS)


def _with_scores(blocks: DataFrame, answers: DataFrame, size: int, buckets: int, turn: int, last: bool) -> DataFrame:
    """A part of the blocks with the scores of their runs of ``size`` words, by turn; at the ``last`` size, their texts' sums instead."""
    mine = F.pmod(F.xxhash64("block"), F.lit(TURNS)) == turn
    found = answers.where(mine).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "scores", "n"))).alias("found"))
    own = buckets // _turns(size)

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = row.pop("found")
            tables = [np.frombuffer(b"".join(f["scores"] for f in found if f["bucket"] // own == k), np.float32) for k in range(_turns(size))]
            block = Block(row) if size == 1 or last else None
            if size == 1:
                n = np.frombuffer(b"".join(f["n"] for f in found), np.int64)[block.places(1, block.part(1, 0))]
                row["known"] = np.bincount(block.owner, n > 0, len(block.lengths)).astype(np.int64)
                row["logs"] = np.bincount(block.owner, np.log10(n + 1), len(block.lengths))
            if not last:
                yield pa.RecordBatch.from_pylist([row | {"scores": [_pack(table) for table in tables]}], _ARROW_BLOCK)
                continue
            scores = np.zeros(len(block.last), np.float32)
            for k, table in enumerate(tables):
                tokens = block.part(size, k)
                scores[tokens] = table[block.places(size, tokens)]
            yield _text_sums(block, scores)

    return blocks.where(mine).drop("scores").join(found, "block").mapInArrow(attach, _SUMS if last else _BLOCK)


def _text_sums(block: Block, scores: np.ndarray) -> pa.RecordBatch:
    """Each text's sums over its tokens, given their scores."""
    columns = {
        "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
        "held_out": pa.array(block.row["held_out"], pa.bool_()),
        "n_tokens": block.lengths,
        "n_known": pa.array(block.row["known"], pa.int64()),
        "logs": pa.array(block.row["logs"], pa.float64()),
        "score": np.bincount(block.owner, scores, len(block.lengths)),
    }
    return pa.RecordBatch.from_pydict(columns)


def _count_runs(rows: DataFrame, order: int) -> DataFrame:
    """size, key, context, shorter and n of each run of up to ``order`` words in any text; n counts training texts only.

    ``context`` stands for the run without its last word, ``shorter`` is the key of that without its first.
    """

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            shorter = np.zeros(len(block.last), np.uint64)
            for size in range(1, order + 1):
                runs, context = block.runs(size, block.part(1, 0))
                first, place = _distinct(runs)
                n = np.bincount(place, block.training, len(first)).astype(np.int64)
                columns = [np.full(len(first), size), *(c[first].view(np.int64) for c in (runs, context, shorter)), n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "key", "context", "shorter", "n"])
                shorter = runs

    blocks = rows.select("text", F.lit(None).cast("long").alias("doc_id"), "held_out").mapInArrow(_to_blocks, _BLOCK)
    found = blocks.mapInArrow(list_runs, "size long, key long, context long, shorter long, n long")
    return found.groupBy("size", "key").agg(F.first("context").alias("context"), F.first("shorter").alias("shorter"), F.sum("n").alias("n"))


def run_scores(runs: DataFrame, order: int, folder: str) -> DataFrame:
    """The model as a table: key, context, score and word_n of each run of ``order`` words in ``runs``, as _count_runs returns them.

    ``score`` is the log10 probability of the last word after the others, and
    ``word_n`` that word's count. Each order takes its scores from the one below.
    """
    own = runs.where(F.col("size") == order)
    times = own.groupBy(F.least("n", F.lit(DISCOUNTED + 2)).alias("times")).agg(F.count("*").alias("runs"), F.sum("n").alias("n"))
    score = _scorer(order, {r.times: (r.runs, r.n) for r in times.collect()})
    if order == 1:
        joined = own.withColumns({"lower": F.lit(0.0), "word_n": F.col("n")})
    else:
        below = run_scores(runs, order - 1, folder).select(F.col("key").alias("shorter"), F.col("score").alias("lower"), "word_n")
        joined = own.join(below, "shorter")

    def add_scores(group: pa.Table) -> pa.Table:
        found = score(*(group[c].to_numpy() for c in ("context", "n", "lower")))
        return group.select(["key", "context"]).append_column("score", pa.array(found)).append_column("word_n", group["word_n"])

    joined = written(joined.select("key", "context", "n", "lower", "word_n"), f"{folder}/runs-{order}")
    return joined.groupBy(F.pmod("context", F.lit(64))).applyInArrow(add_scores, "key long, context long, score double, word_n long")


def score_documents(docs: DataFrame, train: Column, order: int = 3) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) by a model of those where ``train`` holds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. Tokens are words in lower case and one end per text; a null text is
    empty. ``base_score`` is that of single words with one added to each
    count; ``score`` is the log10 probability of the text by a model of runs
    of ``order`` words. Repeated rows are scored alike. Without training texts
    all words are equally likely.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    tables = _Tables(spark)
    rows = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), (~F.coalesce(train, F.lit(False))).alias("held_out"))
    tables.add("blocks-0", rows.mapInArrow(_to_blocks, _BLOCK))
    tokens = tables.read("blocks-0", _BLOCK).agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    buckets = TURNS * min(max(LEAST_BUCKETS, tokens // 4 // BUCKET_TOKENS // TURNS), (1 << 16) // TURNS)
    words = {}
    for size in range(1, order + 1):
        blocks = tables.read(f"blocks-{size - 1}", _BLOCK)
        counts = tables.collect(_count_of_counts(_send(blocks, size, buckets, None)))
        counts = {r.times: (r.runs, r.n) for r in counts}
        words = words or counts
        for turn in range(_turns(size)):
            tables.add(f"scores-{size}", _answers(_send(blocks, size, buckets, turn), size, counts))
        answers = tables.read(f"scores-{size}", _ANSWERS)
        for turn in range(TURNS):
            tables.add(f"blocks-{size}", _with_scores(blocks, answers, size, buckets, turn, last=size == order))
        tables.remove(f"blocks-{size - 1}")
        tables.remove(f"scores-{size}")
    known, types = sum(n for _, n in words.values()), sum(runs for runs, _ in words.values())
    return tables.read(f"blocks-{order}", _SUMS).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(known).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(known + types + 1))).alias("base_score"),
        "score",
    )
