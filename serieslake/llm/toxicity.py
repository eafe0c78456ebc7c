"""Toxicity scores from a weighted grammar of insults, threats and whom they are aimed at.

Small finite-state machines follow each clause: what abuse has been seen,
whether someone is addressed, whether a negation is still in force, and
whether speech is being reported. Composed into one machine, they decide how
much of a word's weight counts where it stands: an insult aimed at the reader
counts more than a bare one, a denied or quoted one less.

The word lists below start the grammar. Labelled texts add the words and word
beginnings that mark toxic ones, in any language, and calibrate the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts, written
from serieslake.llm.textbytes import Texts, mix, slices
from serieslake.session import scratch_dir

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, CLAUSE_END = range(7)

#: English, German, French and Spanish words that start the grammar.
WORDS = {
    INSULT: """idiot idiots moron morons stupid dumb fool loser losers scum trash garbage worthless pathetic disgusting clown jerk
        bastard imbecile creep pig idioten dumm dummkopf trottel depp abschaum arschloch drecksau widerlich wertlos idiote imbécile
        crétin connard salaud ordure minable débile dégoûtant idiota imbécil estúpido estúpida tonto basura escoria asqueroso inútil""",
    THREAT: """kill hurt destroy stab shoot strangle töten umbringen verprügeln erschießen erstechen tuer frapper détruire étrangler
        poignarder matar golpear destruir disparar apuñalar""",
    TARGET: "you your yourself u du dich dir dein deine euch ihr tu te toi vous votre ton tú ti usted ustedes vosotros",
    NEGATION: "not no never without nicht kein keine nie ne pas jamais sans nunca jamás sin",
    REPORT: "said says called calls wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: Weight of a listed insult or threat; learned words get the logarithm of how much more often toxic texts use them.
LISTED_WEIGHT = 3.0
#: Sightings in labelled texts that count as much as being listed.
LISTED_SIGHTINGS = 5
#: Shares of a word's weight: of one aimed at somebody, of one within three words after a negation, of reported speech.
AIMED, DENIED, REPORTED = 1.5, 0.2, 0.4
#: Shares of an addressed person's weight when an insult or a threat came before.
AFTER = {INSULT: 0.5, THREAT: 2.0}
_SCOPE = 3

#: Characters of word beginnings that may be learned; 0 stands for whole words.
BEGINNINGS = (0, 3, 4, 5, 6, 7, 8)
_MOST_USES = 8
#: Coefficients of _FEATURES before any label is seen.
_START = np.array([-3.0, 2.5, 0.0, 0.0, 0.0, 0.0])
_FEATURES = ("1D", "ln(1 + weighed)", "ln(1 + plain)", "10 * plain / (n_words + 20)", "ln(1 + n_words) / 5", "sqrt(n_words) / 20")

_ends_clause = np.zeros(256, np.int64)
_ends_clause[list(b".!?;:\n")] = 1
_in_word = np.zeros(256, bool)
_in_word[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def compose() -> tuple[np.ndarray, np.ndarray]:
    """One machine out of four: the next state, and the share of the word's weight that counts, by state and symbol."""
    states = list(product((0, INSULT, THREAT), (False, True), range(_SCOPE + 1), (False, True)))
    number = {s: i for i, s in enumerate(states)}
    step = np.zeros((len(states), CLAUSE_END + 1), np.int64)
    share = np.zeros((len(states), CLAUSE_END + 1))
    for (abuse, aimed, denied, reported), symbol in product(states, range(CLAUSE_END + 1)):
        at = number[abuse, aimed, denied, reported]
        if symbol in (INSULT, THREAT):
            # a threat says nothing until somebody is addressed
            share[at, symbol] = (AIMED if aimed else 1.0) if symbol == INSULT else float(aimed)
        elif symbol == TARGET and abuse and not aimed:
            share[at, symbol] = AFTER[abuse]
        share[at, symbol] *= (DENIED if denied else 1.0) * (REPORTED if reported else 1.0)
        following = (
            symbol if symbol in (INSULT, THREAT) else abuse,
            aimed or symbol == TARGET,
            _SCOPE if symbol == NEGATION else max(denied - 1, 0),
            reported or symbol == REPORT,
        )
        step[at, symbol] = number[(0, False, 0, False) if symbol == CLAUSE_END else following]
    return step, share


def _words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of letters and digits. Latin-1 signs and general punctuation end a word."""
    data = texts.data
    solid = _in_word[data]
    for lead in (np.flatnonzero(data == 0xC2), np.flatnonzero((data[:-1] == 0xE2) & ((data[1:] == 0x80) | (data[1:] == 0x81)))):
        for k in range(3 if len(lead) and data[lead[0]] == 0xE2 else 2):
            solid[lead + k] = False
    solid = np.concatenate([[False], solid, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge) & np.append(solid[1:-1], False))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge) & np.append(False, solid[1:-1]))
    return starts, ends, texts.owner(starts)


def _spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(characters or 0, words, starts, ends): whole words, then the beginnings of those that are long enough."""
    yield 0, np.arange(len(starts)), starts, ends
    letters = np.flatnonzero((texts.data & 0xC0) != 0x80)
    first = np.searchsorted(letters, starts)
    size = np.searchsorted(letters, ends) - first
    letters = np.append(letters, len(texts.data))
    for n in BEGINNINGS[1:]:
        long = np.flatnonzero(size >= n)
        yield n, long, starts[long], letters[first[long] + n]


@dataclass
class Grammar:
    """Weights by (characters, word or beginning), with 0 characters for whole words, and the scores' coefficients."""

    weights: dict[tuple[int, str], float] = field(default_factory=dict)
    coefficients: np.ndarray = field(default_factory=lambda: _START.copy())

    def entries(self) -> dict[tuple[int, str], tuple[int, float]]:
        """Symbol and weight of all words and beginnings; listed meanings come first."""
        known = {(0, w): (symbol, LISTED_WEIGHT) for symbol, words in WORDS.items() for w in words.split()}
        for key, weight in self.weights.items():
            known[key] = (known.get(key, (INSULT, 0))[0], weight)
        return known

    def score(self) -> Column:
        """The probability of being toxic, from the columns weighed, plain and n_words."""
        total = " + ".join(f"{float(c)!r}D * {f}" for c, f in zip(self.coefficients, _FEATURES))
        return F.expr(f"1 / (1 + exp(-({total})))")


def _hashes(words: list[str]) -> np.ndarray:
    encoded = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in encoded], dtype=np.int64)
    texts = Texts(np.frombuffer(b"".join(encoded), np.uint8), np.concatenate([[0], ends]), 0)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


class _Lookup:
    """Finds words and beginnings among a set of them."""

    def __init__(self, keys: list[tuple[int, str]]):
        self.tables = {}
        for n in {n for n, _ in keys}:
            at = np.array([i for i, k in enumerate(keys) if k[0] == n])
            hashes = _hashes([keys[i][1] for i in at])
            order = np.argsort(hashes)
            self.tables[n] = hashes[order], at[order]

    def find(self, n: int, hashes: np.ndarray) -> np.ndarray:
        """The number of the key that each hash belongs to, or -1."""
        if n not in self.tables:
            return np.full(len(hashes), -1)
        table, at = self.tables[n]
        place = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
        return np.where(table[place] == hashes, at[place], -1)


def _count_spans(rows: DataFrame, wanted: list[tuple[int, str]] | None = None) -> DataFrame:
    """n, span, docs and uses for whole words and beginnings in ``rows`` (text), or for the ``wanted`` ones only.

    A document counts _MOST_USES uses at most. The empty span counts all
    documents and words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None if wanted is None else _Lookup(wanted)
        for batch in batches:
            for texts in slices(batch.column(0)):
                starts, ends, owner = _words_of(texts)
                hasher = texts.hasher()
                out = [(0, "", texts.count, len(starts))]
                for n, words, first, last in _spans(texts, starts, ends):
                    hashes = hasher(first, last)
                    if lookup:
                        held = lookup.find(n, hashes) >= 0
                        words, first, last, hashes = words[held], first[held], last[held], hashes[held]
                    _, at, uses = np.unique(mix(hashes + owner[words].astype(np.uint64)), return_index=True, return_counts=True)
                    _, one, of = np.unique(hashes[at], return_index=True, return_inverse=True)
                    docs, total = np.bincount(of), np.bincount(of, weights=np.minimum(uses, _MOST_USES)).astype(np.int64)
                    out += [
                        (n, texts.data[a:b].tobytes().decode(errors="replace"), d, u)
                        for a, b, d, u in zip(first[at[one]].tolist(), last[at[one]].tolist(), docs.tolist(), total.tolist())
                    ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["n", "span", "docs", "uses"])

    counted = rows.select("text").mapInArrow(count, "n long, span string, docs long, uses long")
    return counted.groupBy("n", "span").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))


def _evidence(hits: np.ndarray, others: np.ndarray, all_hits: float, all_others: float) -> np.ndarray:
    """How surprising it is that toxic texts hold so many of the sightings (log-likelihood ratio)."""
    total = hits + others
    expected = total * all_hits / (all_hits + all_others)
    part = lambda n, e: np.where(n > 0, n * np.log(np.maximum(n, 1e-9) / e), 0)
    return 2 * (part(hits, expected) + part(others, total - expected))


def learn_weights(toxic: pd.DataFrame, clean: pd.DataFrame, min_ratio: float = 4.0, min_evidence: float = 25.0) -> dict[tuple[int, str], float]:
    """Weights of the words and beginnings that mark toxic texts, from counts as _count_spans gives them.

    Of a word and its beginnings, the one with the strongest evidence stands
    for all, and the longest one if several have the same.
    """
    listed = {(0, w) for symbol in (INSULT, THREAT) for w in WORDS[symbol].split()}
    rows = toxic.merge(clean, on=["n", "span"], how="outer", suffixes=("_toxic", "_clean")).fillna(0)
    whole = rows[rows["span"] == ""]
    if len(whole) != 1 or not whole.iloc[0, 2:].astype(bool).all():
        return {}
    docs_toxic, uses_toxic, docs_clean, uses_clean = whole.iloc[0, 2:]
    rows = rows[rows["span"] != ""].copy()
    rows["ratio"] = (rows["uses_toxic"] + 0.5) / uses_toxic / ((rows["uses_clean"] + 0.5) / uses_clean)
    weights = {}
    for row in rows.itertuples():
        if (row.n, row.span) in listed:
            seen = row.uses_toxic + row.uses_clean
            weights[row.n, row.span] = max(0.0, (LISTED_WEIGHT * LISTED_SIGHTINGS + np.log(row.ratio) * seen) / (LISTED_SIGHTINGS + seen))
    rows["evidence"] = _evidence(rows["uses_toxic"], rows["uses_clean"], uses_toxic, uses_clean)
    by_docs = _evidence(rows["docs_toxic"], rows["docs_clean"], docs_toxic, docs_clean)
    often = rows["docs_toxic"] >= max(4, docs_toxic / 200)
    rows = rows[often & (rows["ratio"] >= min_ratio) & (np.minimum(rows["evidence"], by_docs) >= min_evidence)]
    taken, beginnings = set(weights), set()
    rows["size"] = rows["span"].str.len()
    for row in rows.sort_values(["evidence", "size", "span", "n"], ascending=[False, False, True, True]).itertuples():
        own = {(n, row.span[:n]) for n in BEGINNINGS[1:] if n <= len(row.span)}
        key = (row.n, row.span)
        if key not in taken and key not in beginnings and not own & taken:
            taken.add(key)
            beginnings |= own
            weights[key] = float(np.log(row.ratio))
    return weights


def fit_coefficients(rows: pd.DataFrame, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression over _FEATURES, held near _START; without rows it stays there."""
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows["weighed"]), np.log1p(rows["plain"]), 10 * rows["plain"] / (rows["n_words"] + 20)])
    x = np.column_stack([x, np.log1p(rows["n_words"]) / 5, np.sqrt(rows["n_words"]) / 20])
    found = _START.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (toxic - p) - 0.3 * (found - _START)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(len(found)), slope)
        found = found + move / max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-6:
            break
    return found


def with_matches(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` (any columns, with ``text`` last) plus what the grammar finds in each whole text.

    ``n_words``; ``weighed``: the weights of all matches as the grammar shares
    them out; ``plain``: the same without the grammar; ``clause``: the text of
    the clause that weighs most, lower-cased, or null.
    """
    ready_for_texts(docs.sparkSession)
    entries = grammar.entries()
    kept = docs.columns[:-1]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, share = (table.tolist() for table in compose())
        lookup = _Lookup(list(entries))
        symbol_of = np.array([s for s, _ in entries.values()] + [OTHER])
        weight_of = np.array([w for _, w in entries.values()] + [0.0])
        for batch in batches:
            for texts in slices(batch.column(len(kept))):
                starts, ends, owner = _words_of(texts)
                hasher = texts.hasher()
                entry = np.full(len(starts), -1)
                for n, words, first, last in _spans(texts, starts, ends):
                    if n in lookup.tables:
                        found = lookup.find(n, hasher(first, last))
                        new = (found >= 0) & (entry[words] < 0)
                        entry[words[new]] = found[new]
                symbols, weights = symbol_of[entry], weight_of[entry]
                clause = np.concatenate([[0], np.cumsum(_ends_clause[texts.data])])[starts] + owner
                abuse = (symbols == INSULT) | (symbols == THREAT)
                plain = np.bincount(owner[abuse], weights=weights[abuse], minlength=texts.count)
                weighed, best, shown = np.zeros(texts.count), np.zeros(texts.count), [None] * texts.count
                for low, high in zip(*(np.searchsorted(clause, np.unique(clause[abuse]), side=s).tolist() for s in ("left", "right"))):
                    state, total = 0, 0.0
                    for symbol, weight in zip(symbols[low:high].tolist(), weights[low:high].tolist()):
                        total += weight * share[state][symbol]
                        state = step[state][symbol]
                    doc = owner[low]
                    weighed[doc] += total
                    if total > best[doc]:
                        best[doc] = total
                        shown[doc] = texts.data[starts[low] : ends[high - 1]].tobytes().decode(errors="replace")
                own = batch.slice(texts.first, texts.count)
                columns = [np.bincount(owner, minlength=texts.count).astype(np.int64), weighed, plain.astype(float)]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[: len(kept)], *map(pa.array, columns), pa.array(shown, pa.string())],
                    names=[*kept, "n_words", "weighed", "plain", "clause"],
                )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]]
    return docs.mapInArrow(match, ", ".join([*fields, "n_words long", "weighed double", "plain double", "clause string"]))


def fit_grammar(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> Grammar:
    """Learn words, beginnings and coefficients from ``labels`` (doc_id, toxic: 1 or 0) of ``docs``.

    At most ``max_labels`` labelled documents are used, drawn by a hash of
    their ids. Equal texts count once, as toxic if any copy is. Without usable
    labels the listed words and starting coefficients stand.
    """
    ready_for_texts(docs.sparkSession)
    drawn = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    sample = docs.select("doc_id", F.lower("text").alias("text")).where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
    sample = written(sample.groupBy("text").agg(F.max("toxic").alias("toxic")), scratch_dir(docs.sparkSession, "toxicity") + "/sample")
    toxic = _count_spans(sample.where("toxic = 1")).where("docs >= 4 OR span = ''").toPandas()
    listed = {(0, w) for symbol in (INSULT, THREAT) for w in WORDS[symbol].split()}
    wanted = sorted(listed | set(zip(toxic["n"].tolist(), toxic["span"])) - {(0, "")})
    clean = _count_spans(sample.where("toxic = 0"), wanted).toPandas()
    grammar = Grammar(learn_weights(toxic, clean))
    rows = with_matches(sample.select("toxic", "text"), grammar).select("toxic", "n_words", "weighed", "plain").toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    grammar.coefficients = fit_coefficients(rows, rows["toxic"].to_numpy(float))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """doc_id, ``score`` from 0 to 1, ``predicted`` (1 from 0.5 up), n_words and the ``clause`` that weighs most.

    Every row of ``docs`` gives one row; repeated rows score alike. A null
    text counts as empty and scores by the coefficients alone.
    """
    found = with_matches(docs.select("doc_id", F.lower("text").alias("text")), grammar).withColumn("score", grammar.score())
    return found.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_words", "clause")
