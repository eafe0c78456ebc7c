"""The text operators against plain Python versions, over small tables with odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import time
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from serieslake.llm import jobs, katz, license_scan, line_dedup, mixing, near_dedup, packing, quality_rules, repeated_spans, token_frames, topk_search
from serieslake.llm.tokenizer import IDS, encoder
from serieslake.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, copy string"


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages, nulls and empty texts, by id."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))
    rows = {i: prose(rng.randint(1, 250)) for i in range(60)}
    passage = prose(90)
    for i in range(60, 90):
        words = rows[i % 12].split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "Changed"
        rows[i] = " ".join(words)
    rows |= {i: prose(40) + passage + prose(40) for i in range(90, 96)}
    return rows | {96: None, 97: "", 98: " \n\t ", 99: "one", 100: "One", 101: "same line here\nsame line here\nsame line here", 102: prose(6000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table with further columns, some named like the operators' own."""
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, len(t or ""), None, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_definition()


def test_statistics_and_rules(spark, docs, texts):
    labels = spark.createDataFrame([(i, int(i % 2)) for i in texts] + [(None, 1), (1, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert (found[i].n_dup_lines, found[i].n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_rules_find_what_marks_bad_rows():
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({name: rng.random(3000) for name in quality_rules.FEATURES})
    bad = ((rows["symbols_per_word"] > 0.8) & (rows["n_words"] <= 0.5)).to_numpy()
    rules = quality_rules.learn_rules(rows, bad)
    hit = np.any([quality_rules._covered(rule, rows) for rule in rules], axis=0)
    assert (hit == bad).mean() > 0.99
    assert quality_rules.learn_rules(rows, np.zeros(3000, bool)) == []


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            linked = [j for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0]
            group[i] = min([group[i], *(group[j] for j in linked)])
    rows = near_dedup.near_duplicate_groups(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert sum(r.kept for r in rows) < len(rows)


def test_similar_sets_meet_among_unlike_ones(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = []
    for bucket in range(40):
        slots = [rng.integers(0, 256, near_dedup.SLOTS, np.uint8).tobytes() for _ in range(12)]
        rows += [(bucket * 100 + k, [bucket], s) for k, s in enumerate([*slots, slots[0]])]
    sets = spark.createDataFrame(rows, "id long, bands array<long>, slots binary")
    zones = near_dedup._zones(sets, f"file://{tmp_path}").collect()
    assert sorted((r.id, r.zone) for r in zones) == sorted((b * 100 + k, b * 100) for b in range(40) for k in (0, 12))


def test_repeated_spans(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(d[k : k + 400] for d in data.values() for k in range(len(d) - 399))
    for row in repeated_spans.remove_repeated_spans(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 399):
            if starts[own[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(own), gone.sum())


def test_lines(docs, texts):
    seen, want = [], {}
    for i, text in sorted(texts.items()):
        left = []
        for line in (text or "").split("\n"):
            if len(line) >= 10 and WORD.search(line):
                near = [s for s in seen if s == line or (min(len(s), len(line)) >= 40 and line_dedup.within_edits(s, line, 2))]
                seen.append(line)
                if near:
                    continue
            left.append(line)
        want[i] = None if text is None else "\n".join(left)
    result = line_dedup.remove_repeated_lines(docs)
    assert {r.doc_id: r.text for r in result.collect()} == want
    assert set(docs.columns) <= set(result.columns)


@pytest.mark.parametrize(("a", "b", "edits"), [("", "", 0), ("abc", "abd", 1), ("kitten", "sitting", 3), ("ab", "ba", 2), ("abcd", "", 4)])
def test_edit_distance(a, b, edits):
    assert line_dedup.within_edits(a, b, edits)
    assert edits == 0 or not line_dedup.within_edits(a, b, edits - 1)


def test_scores(docs, texts):
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    every = sum(counts.values()) + len(counts) + 1
    for row in katz.score_documents(docs, F.col("doc_id") % 5 != 0).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), sum(counts.values()))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / every) for w in own), rel_tol=1e-9)
        assert row.score < 0


def test_backoff_probabilities_add_up_to_one(spark, tmp_path):
    rng = random.Random(8)
    learned = " ".join(rng.choices("abcde", [9, 5, 3, 1, 1], k=300)) + " once"
    every = [" ".join(w) for w in itertools.product([*"abcde", "once", "unseen"], repeat=3)]
    rows = spark.createDataFrame([(learned, False), *((t, True) for t in every)], "text string, held_out boolean")
    runs = katz._count_runs(rows, 3).cache()
    seen_once = runs.where("size = 1 AND n = 1").count()
    for order in (2, 3):
        found = katz.run_scores(runs, order, f"file://{tmp_path}/{order}").toPandas()
        share = 10 ** found["score"] * np.where(found["word_n"] > 0, 1, seen_once + 1)
        whole = share.groupby(found["context"]).agg(["sum", "size"])
        # after these contexts the held-out texts have every word and the end
        assert whole.loc[whole["size"] == 8, "sum"].tolist() == pytest.approx([1] * (7 if order == 2 else 49))


def test_rare_runs_are_learned(spark):
    rows = [(0, "red green blue " * 20 + "rare pair here"), (1, "green blue red " * 20), (2, "rare pair here"), (3, "rare here pair"), (2, "rare pair here")]
    scores = {r.doc_id: r.score for r in katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 2).collect()}
    assert scores[2] > scores[3] + 1


@pytest.mark.parametrize("kept_bits", [0, 3, 24, 64])
def test_places_of_hashes_that_share_their_first_or_last_bits(kept_bits):
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 5000, dtype=np.uint64) % np.uint64(min(1 << kept_bits, (1 << 64) - 1))
    for keys in (hashes, hashes << np.uint64(64 - kept_bits) if kept_bits else hashes, np.append(hashes, ~hashes[:9]), hashes[:1], hashes[:0]):
        first, place = katz._distinct(keys)
        distinct, places = np.unique(keys, return_inverse=True)
        assert keys[first].tolist() == distinct.tolist()
        assert place.tolist() == places.tolist()


def test_runs_of_a_block_are_placed_faster_than_by_search():
    keys = katz.mix(np.random.default_rng(4).integers(0, 400_000, 1_000_000).astype(np.uint64))
    words, tokens = np.unique(keys, return_inverse=True)
    row = {"lengths": np.uint32([len(keys)]).tobytes(), "held_out": [False], "words": words.tobytes(), "tokens": katz._pack(tokens.astype(np.uint32))}
    block = katz.Block(row)

    def seconds(work):
        begun = time.process_time()
        work()
        return time.process_time() - begun

    every = np.arange(len(keys))
    for size in (1, 2):
        runs = block.runs(size, every)[0]
        assert min(seconds(lambda: block.places(size, every)) for _ in range(3)) < min(seconds(lambda: np.searchsorted(np.unique(runs), runs)) for _ in range(3))


def test_scores_leave_little_on_disk(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(str(rng.randrange(5000)) for _ in range(1000))) for i in range(60)]
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "serieslake"
    before = set(folder.glob("katz-*"))
    scored = katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0)
    assert scored.count() == 60
    (own,) = set(folder.glob("katz-*")) - before
    # tables of runs take many bytes a word, and are gone
    assert sum(f.stat().st_size for f in own.rglob("*") if f.is_file()) < 60_000


def test_packing(docs, texts, tokenizer):
    want = {i: np.frombuffer(ids, IDS).tolist() + [1] for i, ids in zip(texts, encoder(tokenizer).encode([(t or "").encode() for t in texts.values()]))}
    pieces = packing.pack_documents(docs, tokenizer, end_id=1).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own["ids"]), IDS).tolist() == want.pop(doc_id)
    assert not want
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum().bit_count() == 1


def test_token_frames(spark, docs, texts, tokenizer, tmp_path):
    files = token_frames.write_token_frames(docs, f"file://{tmp_path}/frames", tokenizer, end_id=2)
    rows = token_frames.read_token_frames(spark, files).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


def test_one_document_is_read_alone(tmp_path):
    path = tmp_path / "one.zst"
    with path.open("wb") as out:
        writer = token_frames.FrameWriter(out)
        for k in range(50):
            writer.add(k, np.full(k * 200, k, IDS).tobytes())
        writer.close()

    class Counted:
        def __init__(self, file):
            self.file, self.size, self.seek, self.got = file, lambda: path.stat().st_size, file.seek, []

        def read(self, n):
            self.got.append(n)
            return self.file.read(n)

    with path.open("rb") as file:
        reader = token_frames.FrameReader(counted := Counted(file))
        counted.got.clear()
        assert dict(reader.read([7])) == {7: np.full(1400, 7, IDS).tobytes()}
        assert len(counted.got) == 1


def test_top_k(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(120)] + [(i, [0.5] * 4) for i in range(120, 160)]
    odd = [(200, None), (201, [None, 1.0, 1.0, 1.0]), (202, [math.nan, 1.0, 1.0, 1.0]), (203, [math.inf] * 4)]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 256)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for q in range(0, 160, 10):
        best = sorted((-sum(map(lambda a, b: a * b, whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = topk_search.exact_top_k(vectors.where("vec_id % 10 = 0"), vectors, 5)
    assert sorted(map(tuple, found.collect())) == want


def test_mixing(spark, docs):
    many = spark.range(6000).selectExpr("id doc_id", "'some words' text", "if(id % 3 = 0, 'a', 'b') source")
    sizes = {r.source: r["count"] for r in mixing.mix_sources(many, weights={"a": 3, "b": 1}).groupBy("source").count().collect()}
    assert sizes["a"] / sizes["b"] == pytest.approx(3, rel=0.15)
    first, again = (mixing.mix_sources(docs).select("doc_id", "copy").collect() for _ in range(2))
    assert sorted(first) == sorted(again)


def test_a_tiny_source_is_repeated_as_often_as_it_takes(spark):
    rows = spark.range(1).selectExpr("id doc_id", "'' text", "'tiny' source").union(spark.range(1, 41).selectExpr("id", "repeat('word ', 2000)", "'large'"))
    mixed = mixing.mix_sources(rows, weights={"tiny": 1, "large": 1}).where("source = 'tiny'")
    copies = mixed.agg(F.count("*").alias("n"), F.countDistinct("copy").alias("distinct"), F.max("copy").alias("last"), F.max("mix_rate").alias("rate")).first()
    assert copies.n == copies.distinct == copies.last + 1
    assert copies.rate > 200_000
    assert abs(copies.n - copies.rate) < 5 * math.sqrt(copies.rate)


def test_licences(spark):
    rows = [
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0."),
        (2, "Released under the MIT License. Then a long paragraph goes on about other things."),
        (3, "She has a driving licence and likes it."),
        (4, None),
        (5, "This work is licensed under the GNU General Public License, version 3."),
        (6, "Licensed under the Apache License, Version 1.1."),
    ]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence) for r in sorted(found)] == [(1, "Apache-2.0"), (2, "MIT"), (5, "GPL-3.0")]


def test_wrapped_and_neighbouring_licences(spark):
    wrap = lambda text, mark: "\n".join(mark + line for line in textwrap.wrap(text, 70))
    long = {name: max(wordings, key=len) for name, wordings in license_scan.TEMPLATES.items()}
    texts = [(f"{mark}Copyright 2020 A. Nobody\n{mark}\n{wrap(text, mark)}\n\nint main;", [name]) for name, text in long.items() for mark in ("", " * ", "# ")]
    texts += [
        ("MIT License\n\n" + wrap(long["MIT"], "") + "\n\n" + wrap(long["Apache-2.0"], "// "), ["MIT", "Apache-2.0"]),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("Licensed under the Apache License, Version 2.0. Released under the MIT License.", ["Apache-2.0", "MIT"]),
        ("This work is licensed under the GNU General Public License, version 2. More follows.", ["GPL-2.0"]),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in sorted(license_scan.scan_licences(rows).collect()):
        found[r.doc_id].append(r.licence)
    assert found == {i: names for i, (_, names) in enumerate(texts)}


def test_empty_tables(spark, docs, tokenizer, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        quality_rules.judge_documents(none, labels),
        near_dedup.near_duplicate_groups(none),
        repeated_spans.remove_repeated_spans(none),
        line_dedup.remove_repeated_lines(none),
        katz.score_documents(none, F.lit(True)),
        packing.pack_documents(none, tokenizer, end_id=1),
        mixing.mix_sources(none),
        license_scan.scan_licences(none),
        token_frames.read_token_frames(spark, token_frames.write_token_frames(none, f"file://{tmp_path}/none", tokenizer, end_id=2)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
