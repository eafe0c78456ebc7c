"""Alignment of two vocabularies' tokens against a token-by-token version. All texts are made up for these tests."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest

from serieslake.llm import jobs
from serieslake.llm.token_alignment import align_tokens, vocabulary_sizes, with_pair_counts

TEXTS = [
    None, "", "a", " ", "  two  spaces ", "Ein längerer Satz, über Umlaute.\nUnd mehr!", "中文字符测试 ok", "🎉🎉 party", "a▁b", "<|endoftext|> </s>",
    "\0x\r\n\ty", "unbelievable internationalisation", "unbelievable internationalisation", "word " * 400, "x" * 5000, " " * 200_000 + "end",
]


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_definition(name=jobs.BYTE_LEVEL_FILE), jobs.tokenizer_bytes(jobs.PIECES_FILE)


def expected(texts, byte_level, pieces):
    """Per text: tokens, groups, links, group text, and its links' pairs."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    a_side.encode_special_tokens = True
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        encoded = a_side.encode(" " + (text or ""), add_special_tokens=False)
        a, b = encoded.ids, b_side.encode(text or "")
        shown = [b_side.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, shown)]
        if not text or b"".join(b_bytes) != whole:
            found.append((0, 0, 0, 0, "", []))
            continue
        # a byte-level token shows one character for each byte
        spans = []
        for sizes in ([len(t) for t in encoded.tokens], [len(t) for t in b_bytes]):
            spans.append([(e - s, e) for s, e in zip(sizes, accumulate(sizes))])
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, (_, e) in zip(ids, own) if low < e <= high) for ids, own in zip((a, b), spans))
            for low, high in zip([0, *cuts], cuts)
        ]
        links, first = [], 0
        for i, (s, e) in zip(a, spans[0]):
            while spans[1][first][1] <= s:
                first += 1
            k = first
            while k < len(b) and spans[1][k][0] < e:
                links.append((i, b[k]))
                k += 1
        found.append((len(a), len(b), len(groups), len(links), ";".join(groups), links))
    return found


@pytest.mark.parametrize("in_memory", [0, 12, 1_000_000])
def test_alignment_and_pair_counts(spark, vocabularies, in_memory):
    texts = TEXTS[:-1]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, pairs int").repartition(3)
    want = expected(texts, *vocabularies)
    counts = Counter(pair for own in want for pair in own[5])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    aligned = align_tokens(docs, *vocabularies)
    got = {r.doc_id: r for r in with_pair_counts(aligned, vocabulary_sizes(*vocabularies), in_memory).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, n_groups, n_links, groups, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, n_links, groups)
        assert r.n_best == sum(counts[pair] == best[pair[1]] for pair in links)
        assert r.count_sum == sum(counts[pair] for pair in links)


def test_long_white_space_and_empty_tables(spark, vocabularies):
    docs = spark.createDataFrame([(None, TEXTS[-1]), (None, TEXTS[-1])], "doc_id long, text string")
    first, second = align_tokens(docs, *vocabularies).collect()
    assert first == second and first.n_a > 0
    sizes = vocabulary_sizes(*vocabularies)
    assert with_pair_counts(align_tokens(docs.limit(0), *vocabularies), sizes).collect() == []
