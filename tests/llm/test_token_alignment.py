"""Tokenizer alignment against a plain version that goes through all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeworks.llm import token_alignment
from lakeworks.llm.token_alignment import BYTE_LEVEL, PIECES


@pytest.fixture(scope="module")
def models():
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in (BYTE_LEVEL, PIECES)]


def made_up():
    """Random words and odd texts, made up for the test."""
    rng = random.Random(7)
    words = ["the", "quick", "Fox", "überall", "naïve", "мир", "東京", "x1y2", "don't", "  ", "\n", "<|endoftext|>", "</s>", "42", "aa", "aaaa", "🙂", "€"]
    texts = ["".join(rng.choice(["", " "]) + rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [texts[0], None, "", " ", "a", "▁ changed by a tokenizer", "nul\x00byte", "\t tab", "x" * 3000, " " * 3000, "é" * 500]
    return [*enumerate(texts), (3, texts[3])]


def plainly(rows, models):
    first = Tokenizer.from_buffer(models[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    found = []
    for _, text in rows:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)] if text else []
        data = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
            found.append(([], [], [], []))
            continue
        spans = []
        for tokens in (a, b):
            at, out = 0, []
            for i, t in tokens:
                out.append((i, at, at + len(t)))
                at += len(t)
            spans.append(out)
        a, b = spans
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, since = [], 0
        for e in ends:
            groups.append("|".join(",".join(str(i) for i, s, f in t if since <= s and f <= e) for t in (a, b)))
            since = e
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        found.append((a, b, groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return sorted((doc, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
                  for (doc, _), (a, b, groups, links) in zip(rows, found)), counts


@pytest.mark.parametrize("common", [1 << 18, 300, 1])
def test_equals_all_pairs_of_tokens(spark, models, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rows = made_up()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, pairs string, row int")
    got, pairs = token_alignment.align_corpus(docs, *models)
    want, counts = plainly(rows, models)
    assert sorted(map(tuple, got.collect())) == want
    assert {(r.a, r.b): r.documents for r in pairs.collect()} == counts


def test_no_documents(spark, models):
    got, pairs = token_alignment.align_corpus(spark.createDataFrame([], "doc_id string, text string"), *models)
    assert got.collect() == [] and pairs.collect() == []


def test_endless_words_and_spaces(models):
    aligner = token_alignment.Aligner(*models)
    for text in ("x" * 1_000_000, " " * 1_000_000):
        found = aligner.align(text)
        assert len(found.a) and len(found.links[0]) == len(found.a) + len(found.b) - len(found.a_upto)
