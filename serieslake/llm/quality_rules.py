"""Quality filtering by a learned, readable list of rules.

Each document gets a few statistics of its whole text. From labelled
documents, sequential covering learns an ordered list of rules: it grows a
conjunction of thresholds that picks out low-quality documents, prunes it on
rows it hasn't seen, keeps it if it is precise enough, sets the covered rows
aside and starts again. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.llm.tables import ready_for_texts
from serieslake.llm.textbytes import Texts, mix, shingles, slices

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: What rules may test, as SQL over the statistics.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _per_document(texts: Texts, marks: np.ndarray) -> np.ndarray:
    """How many of the marked bytes each document holds."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The statistics of each document, over its whole text."""
    starts, ends, owner = texts.words()
    count = np.bincount(owner, minlength=texts.count)
    in_words = np.bincount(owner, weights=ends - starts, minlength=texts.count).astype(np.int64)
    continued = _per_document(texts, (texts.data & 0xC0) == 0x80)

    windows, first = shingles(texts.hashes(starts, ends), owner, WINDOW)
    twice = first[_repeated(mix(windows + owner[first].astype(np.uint64)))]
    step = np.zeros(len(starts) + 1, np.int64)
    np.add.at(step, twice, 1)
    np.add.at(step, twice + WINDOW, -1)
    repeated = np.bincount(owner[np.cumsum(step[:-1]) > 0], minlength=texts.count)

    line_start, line_end, line_owner = texts.lines()
    has_word = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    line_start, line_end, line_owner = line_start[has_word], line_end[has_word], line_owner[has_word]
    lines = np.bincount(line_owner, minlength=texts.count)
    keys = mix(texts.hashes(line_start, line_end) + line_owner.astype(np.uint64))
    _, kept = np.unique(keys, return_index=True)
    return {
        "n_words": count,
        "word_chars": in_words - continued,
        "n_symbols": _per_document(texts, _IS_SYMBOL[texts.data]),
        "n_dup_lines": lines - np.bincount(line_owner[kept], minlength=texts.count),
        "n_repeat_words": repeated,
        "n_lines": lines,
    }


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics as further columns, which replace any of the same names.

    A null text has no words. Every input row gives one output row.
    """
    ready_for_texts(docs.sparkSession)
    kept = [c for c in docs.columns if c not in STATS]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index(text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(at)):
                stats = text_statistics(part)
                own = batch.slice(part.first, part.count)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(stats[s].astype(np.int64)) for s in STATS)], names=[*kept, *STATS]
                )

    return rows.mapInArrow(measure, T.StructType(rows.schema.fields + [T.StructField(s, T.LongType()) for s in STATS]))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains most information about the bad rows, weighed by how many of them it keeps."""
    best: tuple[float, Condition | None] = (0.0, None)
    prior = np.log2(bad.mean())
    for feature in FEATURES:
        values = rows[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        values = values[order]
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        below = np.cumsum(bad[order])[cuts].astype(float)
        for above in (False, True):
            hits = bad.sum() - below if above else below
            size = len(values) - cuts - 1 if above else cuts + 1
            gain = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / size) - prior), 0)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-9:
                best = (float(gain[k]), Condition(feature, above, float(values[cuts[k]] + values[cuts[k] + 1]) / 2))
    return best


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.95, min_rows: int = 5, max_rules: int = 16) -> list[Rule]:
    """Ordered rules that pick out the bad rows; none if nothing in ``rows`` tells them apart.

    A third of the rows is held back to prune each rule and to judge it: it
    must cover ``min_rows`` of them, of which ``min_precision`` are bad.
    """
    held = np.arange(len(rows)) % 3 == 2
    grow, grow_bad, prune, prune_bad = rows[~held], bad[~held], rows[held], bad[held]
    rules: list[Rule] = []
    while len(rules) < max_rules and grow_bad.any():
        rule: Rule = ()
        inside = np.ones(len(grow), bool)
        while not grow_bad[inside].all():
            _, condition = _best_condition(grow[inside], grow_bad[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(grow)
        pruned = [(hit.mean() if len(hit := prune_bad[_covered(rule[:k], prune)]) else 0.0, len(hit), rule[:k]) for k in range(1, len(rule) + 1)]
        if not pruned:
            break
        precision, size, rule = max(pruned, key=lambda x: x[:2])
        if size < min_rows or precision < min_precision:
            break
        rules.append(rule)
        left, held_left = ~_covered(rule, grow), ~_covered(rule, prune)
        grow, grow_bad, prune, prune_bad = grow[left], grow_bad[left], prune[held_left], prune_bad[held_left]
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row, from 1; null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"WHEN {' AND '.join(map(str, rule))} THEN {k}" for k, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END")


def base_failed() -> Column:
    """Too short, or over a fifth of the words in repeated passages."""
    return F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def fit_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality: 1 good, 0 bad) of documents that pass the base check.

    At most ``max_labels`` labelled documents are used, drawn by a hash of
    their ids; this bounds what reaches the driver. Null labels don't count.
    """
    drawn = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = (
        with_statistics(sample)
        .where(~base_failed())
        .select("doc_id", "quality", *[F.expr(sql).alias(name) for name, sql in FEATURES.items()])
        .toPandas()
    )
    rows = rows.assign(order=mix(rows["doc_id"].to_numpy(np.int64).view(np.uint64)) if len(rows) else [])
    rows = rows.sort_values(["order", *FEATURES], ignore_index=True)
    return learn_rules(rows, rows["quality"].to_numpy() == 0)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its statistics, ``base_failed``, ``rejected_by`` (rule number) and ``kept``.

    Null texts count as empty and fail the base check; repeated rows are
    judged alike. Without usable labels only the base check rejects.
    """
    rules = fit_rules(docs, labels)
    judged = with_statistics(docs).withColumn("base_failed", base_failed()).withColumn("rejected_by", rules_column(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
