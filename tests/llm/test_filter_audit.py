"""The filter audit against running the filters one after the other. All texts are made up for these tests."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import permutations

from serieslake.llm.filter_audit import audit_filters, shares_of_coalitions

LONG = " ".join(f"word{i}" for i in range(210))
TEXTS = [
    LONG, LONG, LONG + " #1", "short", "", None, " \t\n", "word " * 300, "SHOUTING " * 300, LONG.upper(), "short", LONG + " | x", "a $", "é " * 250,
]


def failures(texts):
    """Per document, the letters of the filters that it fails."""
    found = []
    for i, (doc_id, text) in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, t in texts),
        }
        found.append({k for k, v in fails.items() if v})
    return found


def test_audit_counts(spark):
    docs = [(i, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(TEXTS)]
    docs += [(3, "short", "books"), (3, "short", "web"), (None, LONG, "web"), (None, "short", "web"), (90, LONG, "once")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(12)] + [(1, 0, 1), (5, None, None), (700, 1, 1)]
    quality, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    fails = failures([(i, t) for i, t, _ in docs])
    want, shapley = {}, {}
    for part in {s or "" for *_, s in docs}:
        rows = [(doc_id, f) for (doc_id, _, s), f in zip(docs, fails) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = sum(name in f for _, f in rows)
                lost = [sum(doc_id in of for doc_id, _ in gone) for of in (quality, toxic)]
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in rows), *lost)
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, fails int").repartition(4)
    got = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want
    assert len(got) == len(want)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def test_shares_add_up_to_the_whole():
    """For two players, each gets its own value and half of what both add together."""
    assert shares_of_coalitions(2) == [[0, Fraction(1, 2), Fraction(-1, 2), Fraction(1, 2)], [0, Fraction(-1, 2), Fraction(1, 2), Fraction(1, 2)]]
