"""The toxicity grammar on single clauses, and its learning on held-out texts. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from serieslake.llm import toxicity
from serieslake.llm.toxicity import Grammar

SCHEMA = "doc_id long, text string, score string, clause int"


def weighed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = toxicity.with_matches(docs, Grammar()).orderBy("doc_id").collect()
    return [r.weighed for r in rows], rows


def test_where_a_word_stands_decides_its_weight(spark):
    (bare, aimed, after, denied, far, quoted, next_clause, threat, harmless), rows = weighed(
        spark,
        ["what an idiot", "you idiot", "idiot, that is you", "you are not an idiot", "not that it matters to me idiot", "they called it stupid", "no. idiot",
         "i will kill you", "kill the process"],
    )
    weight = toxicity.LISTED_WEIGHT
    assert bare == far == next_clause == weight
    assert aimed == pytest.approx(weight * toxicity.AIMED)
    assert after == pytest.approx(weight * (1 + toxicity.AFTER[toxicity.INSULT]))
    assert denied == pytest.approx(aimed * toxicity.DENIED)
    assert quoted == pytest.approx(weight * toxicity.REPORTED)
    assert (threat, harmless) == (weight * toxicity.AFTER[toxicity.THREAT], 0)
    assert [r.clause for r in rows[-3:]] == ["idiot", "i will kill you", None]


def test_words_end_at_signs_of_any_alphabet(spark):
    found, rows = weighed(spark, ["“idiot” «idiot» idiot*** ¿idiot? idiots", "éidiot idioté", "", "…"])
    assert found == [5 * toxicity.LISTED_WEIGHT, 0, 0, 0]
    assert [r.n_words for r in rows] == [5, 2, 0, 0]


def test_learns_new_words_and_scores_held_out_texts(spark):
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "ru", "té", "sa", "vo", "ne"]
    word = lambda n=3: "".join(rng.choices(syllables, k=n))
    prose = lambda: [word(rng.randint(1, 4)) + rng.choice(["", "", ",", ".", "\n"]) for _ in range(rng.randint(20, 200))]
    rows, labels = [], []
    for i in range(900):
        words, toxic = prose(), i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Grumpf", "zorb" + word(2)]))
        rows.append((i, " ".join(words), "x", 1))
        labels.append((i, int(toxic)))
    rows += [(900, None, "x", 1), (901, "", None, None), (902, "lo " * 50_000, None, None), (903, "you idiot", None, None), (903, "you idiot", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    known = spark.createDataFrame([*labels, (None, 1), (5, None), (7000, 1)], "doc_id long, toxic int")
    grammar = toxicity.fit_grammar(docs, known.where("doc_id % 3 <> 0"))
    assert set(grammar.weights) == {(4, "zorb"), (0, "grumpf")}
    scored = toxicity.score_toxicity(docs, grammar)
    assert scored.count() == len(rows)
    found = {r.doc_id: r for r in scored.where("doc_id % 3 = 0 OR doc_id > 899").collect()}
    assert np.mean([found[i].predicted == toxic for i, toxic in labels if i in found]) > 0.98
    assert [found[i].predicted for i in (900, 901, 902)] == [0, 0, 0]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "you are a worthless idiot"), (2, "good morning")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    grammar = toxicity.fit_grammar(docs, none)
    assert (grammar.coefficients == Grammar().coefficients).all()
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, grammar).collect()} == {1: 1, 2: 0}
    assert toxicity.score_toxicity(docs.where(F.lit(False)), grammar).collect() == []
