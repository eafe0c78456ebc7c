"""All stages of the corpus pipeline over a small table. All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from serieslake.llm.line_dedup import remove_repeated_lines

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string, removed int, copy string, n_words string, `odd name.` int, count double"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n))
    shared = " ".join(rng.choices(words, k=14))
    texts = {i: prose(rng.randint(2, 12)) for i in range(60)}
    texts |= {60 + i: texts[i] for i in range(5)} | {70: None, 71: "", 72: "too short", 73: prose(3) + "\n" + shared, 74: prose(3) + "\n" + shared}
    rows = [(i, t, None, f"s{i % 2}" if i % 5 else None, len(t or ""), "mine", 7, "c", None, i, 0.5) for i, t in texts.items()]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return str(root), texts, shared


def test_stages_keep_columns_and_take_effect(spark, folder, tmp_path):
    root, texts, shared = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, seen = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.dtypes == columns
        docs.write.parquet(f"{tmp_path}/{len(seen)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(seen)}")
        seen[name] = docs.collect()
        assert all((r.kept, r.removed, r.copy, r.n_words, r["odd name."], r["count"]) == ("mine", 7, "c", None, r.doc_id, 0.5) for r in seen[name])
    good, lines, once, mixed = seen.values()
    assert {r.doc_id for r in good} == set(texts) - {70, 71, 72}
    left = {r.doc_id: r for r in lines}
    assert set(left) == {r.doc_id for r in good} - set(range(60, 65))
    assert left[73].text.endswith(shared) and shared not in left[74].text and left[74].n_chars == len(left[74].text)
    assert sorted(r.doc_id for r in once) == sorted(left)
    assert {r.doc_id for r in mixed} <= set(left) and len(mixed) > 20


def test_whole_pipeline_packs_what_is_left(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, folder[0])
    assert {r.doc_id for r in packed.collect()} <= set(range(60)) | {73, 74}


def test_lines_of_a_long_text(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefghijklmnop ", k=50)) for _ in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines + lines))], "doc_id long, text string")
    row = remove_repeated_lines(docs).first()
    assert (row.n_lines, row.n_removed, row.text) == (40_000, 20_000, "\n".join(lines))
