"""Search by keyword relevance (BM25) and vector similarity together.

Statistics of words are aggregates over all documents of a base. Scoring
happens in blocks: documents and questions are packed into blocks of bounded
size, and each pair of blocks of one base is scored with two matrix products.
Only each question's best documents of a block leave it. A first pass finds
each question's greatest text score, which scales the text part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from serieslake.session import checkpoint_root, limit_batches, ship_package

DOCUMENT_BLOCK, QUESTION_BLOCK = 1024, 1024
#: Questions of a block that are scored at once.
SCORED = 128
#: Tasks among which the document blocks of one base are dealt.
SPREAD = 16
#: Scores this much below the k-th best are computed again one by one, as matrix products round differently by place.
_ROUNDING = 1e-9
_BLOCK = "knowledge_base string, block binary"


def words_of(text: Column) -> Column:
    """Longest runs of letters and digits in lower case, in order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def word_weights(documents: DataFrame, asked: DataFrame) -> DataFrame:
    """knowledge_base, doc_uid and ``terms``, a document's (word, weight) for those of its words that are ``asked`` (knowledge_base, word)."""
    texts = documents.select("knowledge_base", "doc_uid", words_of(F.col("content")).alias("words"))
    sizes = texts.groupBy("knowledge_base").agg(F.count("*").alias("all"), F.avg(F.size("words")).alias("mean"))
    found = texts.select("knowledge_base", "doc_uid", F.size("words").alias("length"), F.explode("words").alias("word"))
    found = found.join(asked, ["knowledge_base", "word"], "left_semi").groupBy("knowledge_base", "doc_uid", "length", "word").agg(F.count("*").alias("f"))
    checkpoint_root(documents.sparkSession)
    found = found.checkpoint()
    holders = found.groupBy("knowledge_base", "word").agg(F.count("*").alias("n"))
    rarity = F.log1p((F.col("all") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.col("mean"))
    weighed = found.join(holders.join(sizes, "knowledge_base"), ["knowledge_base", "word"]).select("knowledge_base", "doc_uid", "word", weight.alias("weight"))
    return weighed.groupBy("knowledge_base", "doc_uid").agg(F.collect_list(F.struct("word", "weight")).alias("terms"))


def _blocks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Rows of one base, up to ``size``, as one Arrow table in a binary column; a task that reads more of a base fills its blocks."""

    def sealed(base: str, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        own = pa.Table.from_batches(held).combine_chunks()
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, own.schema) as writer:
            writer.write_table(own)
        return pa.RecordBatch.from_arrays([pa.array([base]), pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["knowledge_base", "block"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room, last = [], size, None
        for batch in batches:
            bases, own, start = batch.column("knowledge_base").to_pylist(), batch.drop_columns(["knowledge_base"]), 0
            while start < len(bases):
                if held and (not room or bases[start] != last):
                    yield sealed(last, held)
                    held, room = [], size
                last = bases[start]
                taken = bases[start : start + room]
                taken = next((k for k, base in enumerate(taken) if base != last), len(taken))
                held.append(own.slice(start, taken))
                start, room = start + taken, room - taken
        if held:
            yield sealed(last, held)

    part = F.pmod(F.xxhash64(key), F.lit(SPREAD))
    return rows.repartition("knowledge_base", part).sortWithinPartitions("knowledge_base").mapInArrow(pack, _BLOCK)


def _unit(column: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Vectors at length 1; those without a direction, or with elements that are no finite numbers, are 0."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), dimension), False)
    x = np.zeros((len(column), dimension))
    values = pc.list_flatten(column.filter(usable)).to_numpy()
    x[usable.to_numpy()] = values.astype(np.float64).reshape(-1, dimension)
    x[~np.isfinite(x).all(axis=1)] = 0
    norm = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return np.divide(x, norm, out=np.zeros_like(x), where=norm > 0)


def _places(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The row of each element of a list column, and the elements."""
    lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)


def _text_matrices(questions: pa.Table, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which words each question holds, and what each word weighs in each document."""
    asker, asked = _places(questions["words"])
    words = asked.unique().sort()
    held, weights = np.zeros((questions.num_rows, len(words))), np.zeros((documents.num_rows, len(words)))
    held[asker, pc.index_in(asked, words).to_numpy()] = 1
    holder, terms = _places(documents["terms"])
    place = pc.index_in(terms.field("word"), words)
    found = place.is_valid().to_numpy(zero_copy_only=False)
    weights[holder[found], place.drop_null().to_numpy()] = terms.field("weight").to_numpy(zero_copy_only=False)[found]
    return held, weights


def hybrid_search(documents: DataFrame, questions: DataFrame, k: int = 10, dimension: int = 64) -> DataFrame:
    """The ``k`` best documents of its own base for each question: query_id, rank, doc_uid, text_score, vector_score, score.

    ``documents`` are as index_embeddings returns them; ``questions`` holds
    query_id, knowledge_base, question and vector. ``score`` is the mean of
    the cosine and of the text score as a share of the question's greatest.
    A vector that is missing or unusable counts as 0, and so does the text
    part when no document holds a word of the question. Ties go to the smaller
    doc_uid. Questions to a base without documents give no row.
    """
    spark = documents.sparkSession
    ship_package(spark)
    limit_batches(spark)
    checkpoint_root(spark)
    asked = questions.select("query_id", "knowledge_base", "vector", F.array_distinct(words_of(F.col("question"))).alias("words"))
    weights = word_weights(documents, asked.select("knowledge_base", F.explode("words").alias("word")).distinct())
    stored = documents.select("knowledge_base", "doc_uid", "vector").join(weights, ["knowledge_base", "doc_uid"], "left")
    part = F.pmod(F.xxhash64("block"), F.lit(SPREAD))
    stored = _blocks(stored, "doc_uid", DOCUMENT_BLOCK).select("knowledge_base", part.alias("part"), F.col("block").alias("documents")).checkpoint()

    def meet(rows: DataFrame) -> DataFrame:
        blocks = _blocks(rows, "query_id", QUESTION_BLOCK).select("knowledge_base", F.explode(F.array(*(F.lit(p).cast("long") for p in range(SPREAD)))).alias("part"), F.col("block").alias("questions"))
        return blocks.join(stored, ["knowledge_base", "part"]).select("questions", "documents")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
        for batch in batches:
            for pair in zip(*batch.columns):
                q, d = (pa.ipc.open_stream(block.as_buffer()).read_all() for block in pair)
                for k in range(0, len(q), SCORED):
                    yield q.slice(k, SCORED), d

    def greatest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, d in opened(batches):
            held, weights = _text_matrices(q, d)
            yield pa.RecordBatch.from_arrays([q["query_id"].combine_chunks(), pa.array((held @ weights.T).max(axis=1))], names=["query_id", "greatest"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, d in opened(batches):
            held, weights = _text_matrices(q, d)
            top = q["greatest"].to_numpy()
            scale = np.divide(1.0, top, out=np.zeros(len(top)), where=top > 0)
            x, y, ids = _unit(q["vector"], dimension), _unit(d["vector"], dimension), d["doc_uid"].to_numpy()
            near = (x @ y.T + (held @ weights.T) * scale[:, None]) / 2
            kth = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(top), -np.inf)
            hits = []
            for one in range(len(top)):
                at = np.flatnonzero(near[one] >= kth[one] - _ROUNDING)
                text, vector = (weights[at] * held[one]).sum(axis=1), (y[at] * x[one]).sum(axis=1)
                total = (vector + text * scale[one]) / 2
                best = np.lexsort((ids[at], -total))[:k]
                hits.append((np.full(len(best), one), ids[at][best], text[best], vector[best], total[best]))
            asker, *columns = map(np.concatenate, zip(*hits))
            columns = [q["query_id"].to_numpy()[asker], *columns]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "doc_uid", "text_score", "vector_score", "score"])

    tops = meet(asked).mapInArrow(greatest, "query_id long, greatest double").groupBy("query_id").agg(F.max("greatest").alias("greatest"))
    hits = meet(asked.join(tops, "query_id")).mapInArrow(score, "query_id long, doc_uid long, text_score double, vector_score double, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_uid")).cast("int")
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_uid", "text_score", "vector_score", "score")
