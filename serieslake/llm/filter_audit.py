"""What each quality filter removes, alone and after others, in every order.

A document's failures are one number with a bit per filter. Counting these
numbers per part of the corpus tells how many documents any set of filters (a
coalition) removes together. Everything else follows from that table: a step
of an order removes the difference between two coalitions, and a filter's fair
share (its Shapley value) is the solution of a least-squares problem over all
coalitions, solved here in fractions, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORDS = r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')"

#: When a document fails each filter of its own text, as SQL over ``text`` and its ``words``.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": f"100 * (length(text) - length(translate(text, '{_CAPITALS}', ''))) > 2 * length(text)",
    "D": r"text RLIKE '[#$%&*|]'",
}
#: The filter that a text fails if a document with a smaller id has the same text.
REPEATED = "E"
_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def shares_of_coalitions(n: int) -> list[list[Fraction]]:
    """How much each coalition's value adds to each of ``n`` players' Shapley values.

    The values minimise the squared errors of v(S) as a sum of its members'
    shares, weighted by the Shapley kernel, while all shares add up to the
    whole. The normal equations are solved in fractions for each coalition's
    value being 1 and all others 0; as the solution is linear, that is enough.
    """
    whole = (1 << n) - 1
    weight = {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s in range(1, whole) if (k := s.bit_count())}
    # the share's normal equations, and below them the condition on their sum with its multiplier
    left = [[sum((w for s, w in weight.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    left.append([Fraction(1)] * n + [Fraction(0)])
    right = [[weight[s] if s in weight and s >> i & 1 else Fraction(0) for s in range(whole + 1)] for i in range(n)]
    right.append([Fraction(s == whole) for s in range(whole + 1)])
    rows = [a + b for a, b in zip(left, right)]
    for k in range(n + 1):
        pivot = next(i for i in range(k, n + 1) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n + 1):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [row[n + 1 :] for row in rows[:n]]


def failed_filters(docs: DataFrame, filters: dict[str, str]) -> DataFrame:
    """doc_id, part (source, or an empty string), digest of the text, and ``fails``: bit k is set if filter k fails.

    A null text counts as empty.
    """
    bits = " + ".join(f"int({sql}) * {1 << k}" for k, sql in enumerate(filters.values()))
    texts = docs.select(F.col("doc_id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("*", F.expr(_WORDS).alias("words")).select("doc_id", "part", F.sha2("text", 256).alias("digest"), F.expr(bits).alias("fails"))


def _repeated() -> Column:
    """Whether a document with a smaller id has the same digest."""
    return F.coalesce(F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("digest")), F.lit(False))


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, str]) -> DataFrame:
    """part, fails, and how many documents fail just these filters: ``docs``, and of them ``good`` and ``toxic`` ones.

    The last bit of ``fails`` tells that a smaller id has the same text. Only
    the smallest id of a text lacks it, so copies are added up by text, part
    and failures first, and one text's copies never meet in a task as rows.
    """
    judged = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = [F.count("*").alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")]
    rows = failed_filters(docs, filters).join(judged, "doc_id", "left")
    cells = rows.groupBy("digest", "part", "fails", F.col("doc_id").isNull().alias("unnamed"), "doc_id").agg(*counted)
    # per cell: all its documents, and those of its smallest id
    sums = [F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    first = F.min(F.struct("doc_id", "docs", "good", "toxic")).alias("first")
    cells = cells.groupBy("digest", "part", "fails", "unnamed").agg(*sums, first).withColumn("doc_id", F.col("first.doc_id"))
    bit = 1 << len(filters)
    once = F.when(F.col("unnamed"), F.struct("docs", "good", "toxic")).when(~_repeated(), F.struct("first.docs", "first.good", "first.toxic"))
    parts = cells.withColumn("once", once).select(
        "part",
        F.explode(
            F.array(
                F.struct(F.col("fails"), *[F.coalesce(f"once.{c}", F.lit(0)).alias(c) for c in ("docs", "good", "toxic")]),
                F.struct((F.col("fails") + bit).alias("fails"), *[(F.col(c) - F.coalesce(f"once.{c}", F.lit(0))).alias(c) for c in ("docs", "good", "toxic")]),
            )
        ).alias("cell"),
    )
    return parts.select("part", "cell.*").groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = TEXT_FILTERS, repeated: str = REPEATED) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``kept`` counts the documents left after the step, ``removed`` those it
    removes, ``redundant`` those that fail its filter but were gone before,
    and ``unique_fails`` those that fail no other filter. ``good_lost`` and
    ``toxic_lost`` count removed documents that ``labels`` (doc_id, quality,
    toxic) calls good or toxic. ``shapley`` is what the filter removes, added
    up over all orders.

    A part is a value of ``source``; null counts as an empty string, and a
    null text as an empty one. Documents with one id count as neither's copy;
    a document without an id is no copy, and none is a copy of it. Of several
    labels for one id, the highest counts. No documents give no rows.
    """
    ready_for_texts(docs.sparkSession)
    names = [*filters, repeated]
    n = len(names)
    shares = np.array([[int(x * factorial(n)) for x in row] for row in shares_of_coalitions(n)], np.int64)
    masks = np.arange(1 << n)
    hit = (masks[:, None] & masks[None, :]) != 0  # coalition, failures
    steps = [(order, k, sum(1 << i for i in order[:k]), order[k]) for order in permutations(range(n)) for k in range(n)]
    before = np.array([s[2] for s in steps])
    own = np.array([s[3] for s in steps])
    after = before | 1 << own
    labels_of = pd.DataFrame({"filter_order": ["".join(names[i] for i in s[0]) for s in steps], "step": np.array([s[1] + 1 for s in steps], np.int32)})

    def tabulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                counts = np.zeros((3, 1 << n), np.int64)
                for cell in cells:
                    counts[:, cell["fails"]] = cell["docs"], cell["good"], cell["toxic"]
                removed = counts @ hit.T  # by each coalition
                lost = removed[:, after] - removed[:, before]
                rows = labels_of.assign(kept=counts[0].sum() - removed[0, after], removed=lost[0], redundant=removed[0, 1 << own] - lost[0])
                rows = rows.assign(unique_fails=counts[0, 1 << own], good_lost=lost[1], toxic_lost=lost[2], shapley=(shares @ removed[0])[own])
                rows.insert(0, "part", part)
                yield rows

    cells = failure_counts(docs, labels, filters).groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells"))
    return cells.mapInPandas(tabulate, _RESULT)
