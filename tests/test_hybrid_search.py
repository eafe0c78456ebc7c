"""Search by words and vectors against a plain computation. All texts are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pyarrow as pa
import pytest

from serieslake.operators import hybrid_search as hybrid

WORDS = ["rate", "bond", "fee", "desk", "été", "x1"]


def cosine(a, b):
    if a is None or len(a) != 4 or None in a or None in b:
        return 0.0
    norm = math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    return sum(x * y for x, y in zip(a, b)) / norm if norm else 0.0


def plain(documents, question, vector, k):
    texts = {d: [w.lower() for w in re.findall(r"[^\W_]+", text)] for d, text, _ in documents}
    mean = sum(map(len, texts.values())) / len(texts)
    scores = dict.fromkeys(texts, 0.0)
    for word in sorted({w.lower() for w in re.findall(r"[^\W_]+", question)}):
        n = sum(word in words for words in texts.values())
        for d, words in texts.items():
            f = words.count(word)
            scores[d] += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * f / (f + 0.3 + 0.9 * len(words) / mean) if f else 0.0
    top = max(scores.values())
    rows = [(d, scores[d], cosine(vector, v), (cosine(vector, v) + (scores[d] / top if top else 0)) / 2) for d, _, v in documents]
    return sorted(rows, key=lambda r: (-round(r[3], 12), r[0]))[:k]


def test_blocks_fill_up_over_arrow_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10")
    try:
        rows = spark.range(2000).selectExpr("id", "if(id % 4 = 0, 'a', 'b') AS knowledge_base")
        blocks = hybrid._blocks(rows.coalesce(1), "id", 100).collect()
    finally:
        spark.conf.set(setting, before)
    held = [(b.knowledge_base, pa.ipc.open_stream(b.block).read_all()["id"].to_pylist()) for b in blocks]
    assert sorted(i for _, ids in held for i in ids) == list(range(2000))
    assert all((i % 4 == 0) == (base == "a") for base, ids in held for i in ids)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(len(ids) for _, ids in held) == 100 and len(held) <= 20 + 2 * partitions
