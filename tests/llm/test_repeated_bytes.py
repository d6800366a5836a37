"""Removal of repeated strings, and the sorting under it, against plain versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lakeworks.llm import repeated_bytes, suffix_order


@pytest.mark.parametrize("shallow", [0, 1, 4, 99])
def test_suffix_order_equals_sorted(shallow):
    rng = random.Random(shallow)
    for letters, n in ((b"ab", 300), (bytes(range(256)), 200), (b"a", 20), (b"\x00\x01", 100), (b"", 0)):
        rows = [(rng.randint(0, 5), bytes(rng.choice(letters) for _ in range(48))) for _ in range(n)]
        rows += [(g, s[:40] + s[:8]) for g, s in rows] + rows[:9]
        rows.sort(key=lambda r: r[0])
        groups = np.array([g for g, _ in rows], np.int64)
        strings = np.frombuffer(b"".join(s for _, s in rows), np.uint8).reshape(-1, 48)
        order, shared = suffix_order.sort_suffixes(groups, strings, shallow)
        got = [rows[i] for i in order]
        assert got == sorted(rows) and sorted(order) == list(range(len(rows)))
        for i, (group, s) in enumerate(got):
            same = i and got[i - 1][0] == group
            assert shared[i] == (next((k for k in range(48) if s[k] != got[i - 1][1][k]), 48) if same else -1)


def plainly(rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_up(seed):
    """Random texts that share passages of all lengths around the limit, in equal and different surroundings."""
    rng = random.Random(seed)
    text = lambda n, letters="abcdefgh é": "".join(rng.choice(letters) for _ in range(n))
    passages = [text(n) for n in (150, 185, 190, 199, 200, 201, 230, 400, 900)]
    line = text(90)
    rows = []
    for i in range(120):
        parts = [text(rng.randint(0, 300), rng.choice(["ab", "abcdefgh é"]))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            at = rng.choice([0, 0, rng.randint(0, 60)])
            parts += [p[at:], rng.choice(["", "x", "xy", text(rng.randint(0, 250))])]
        rows.append((i, "".join(parts) + (line + text(3, "ab") + line if i % 3 == 0 else "")))
    rows += [(200 + i, rows[0][1]) for i in range(5)] + [rows[1], (300, None), (301, ""), (302, "short"), (None, rows[2][1]), (None, "a" * 199)]
    return rows + [(303, "a" * 450), (304, "abc" * 150), (305, text(3000) * 2), (306, "\x00" * 300)]


@pytest.mark.parametrize("group", [4096, 3, 1])
def test_equals_all_strings(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_bytes, "GROUP", group)
    rows = made_up(group)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, spans string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeated_bytes.remove_repeated(docs).collect()]
    assert sorted(got, key=repr) == plainly(rows)


def test_long_texts_are_cut_without_losing_a_window(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CHUNK", 700)
    texts = [(t or "").encode() for _, t in made_up(1)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
    windows = []
    for row, upto, begin, end in repeated_bytes._chunks(offsets):
        assert end - begin <= 900
        first, n, *_ = repeated_bytes.find_pieces(data[begin:end], np.clip(offsets[row:upto + 1], begin, end) - begin)
        windows += [begin + a + i for a, k in zip(first.tolist(), n.tolist()) for i in range(k)]
    assert windows == [at + i for at, t in zip(offsets.tolist(), texts) for i in range(len(t) - 199)]


def test_no_documents(spark):
    assert repeated_bytes.remove_repeated(spark.createDataFrame([], "doc_id string, text string")).collect() == []
