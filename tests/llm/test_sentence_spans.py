"""Removal of repeated sentences against a plain version, on random texts made up here."""

import random
import re

from lakeworks.llm import sentence_spans

STOPS = {".": ". ", "!": "! ", "line end": "\n", "。": "。", "؟": "؟ ", "quote": '." '}


def sentences(rng, n):
    """Random sentences, each with its stop."""
    words = ["Ab", "Cde", "Fghi", "Überall", "Мир", "東京", "Xyz"]
    return [" ".join([rng.choice(words), *[rng.choice(words).lower() + rng.choice(["", "", ",", " Boston"]) for _ in range(rng.randint(0, 9))]])
            + rng.choice(list(STOPS.values())) for _ in range(n)]


def plainly(docs):
    """Sentences left of each text: those in no run that an earlier place has too."""
    runs = {}
    for doc, parts in sorted(docs.items()):
        sizes = [len(re.findall(r"\w+", p)) for p in parts]
        found = set()
        for i in range(len(parts)):
            j = next((j for j in range(i + 2, len(parts) + 1) if sum(sizes[i:j]) >= 12), None)
            k = next((k for k in range(i - 1, -1, -1) if sum(sizes[k:i + 1]) >= 12), None)
            found |= {(i, j)} if j else set()
            found |= {(k, i + 1)} if k is not None else set()
        for i, j in sorted(found):
            runs.setdefault(tuple(re.findall(r"\w+", "".join(parts[i:j]).lower())), []).append((doc, i, j))
    gone = {(doc, n) for places in runs.values() for doc, i, j in places[1:] for n in range(i, j)}
    return {doc: "".join(p for n, p in enumerate(parts) if (doc, n) not in gone) for doc, parts in docs.items()}


def test_equals_plain_version(spark):
    rng = random.Random(11)
    shared = [sentences(rng, n) for n in (1, 2, 3, 6, 9)]
    docs = {}
    for i in range(150):
        parts = sentences(rng, rng.randint(0, 8))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            parts += passage[rng.randint(0, 1):] + sentences(rng, rng.randint(0, 4))
        docs[i] = parts
    docs |= {200: docs[5], 201: docs[5]}
    frame = spark.createDataFrame([(i, "".join(p), "x") for i, p in docs.items()], "doc_id long, text string, version string")
    want = plainly(docs)
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeats(frame).collect()}
    assert sum(want[i] != "".join(docs[i]) for i in docs) > 20
    assert got == want


def test_sentences_begin_only_after_stops():
    import pyarrow as pa

    text = 'The old mayor of Boston said that the River Thames froze. "It did!" Dr. Smith, e.g. here, paid 3.50 to J. Doe. Then? 東京。それ\nNew line'
    w, begins = sentence_spans.split(pa.array([text, None, "Another text"]))
    assert [w.word(i) for i in begins] == ["The", "It", "Dr", "Then", "東京", "それ", "New", "Another"]


def test_long_passages_need_no_whole_sentences(spark):
    """Passages of 51 words made up for the test: without stops, from within a sentence to within the next, one word only."""
    rng = random.Random(5)
    some = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passages = [some(51), f"{some(25)}. So {some(25)}", " ".join(["of"] * 51), f"{some(17)}. The {some(15)}. So {some(17)}"]
    docs = [f"{some(30)} {p} {some(30)}" for p in passages for _ in range(2)] + [some(111), " ".join(["on"] * 200)]
    found = sentence_spans.remove_repeats(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).orderBy("doc_id").collect()
    removed = [r.n_removed for r in found]
    assert removed[::2] == [0] * 5 and removed[9] == 0  # first occurrences, and what no other document has
    assert all(36 <= n <= 51 for n in removed[1:7:2]) and removed[7] == 16  # the last has a whole sentence, which goes alone
    for r, text in zip(found, docs):
        assert len(r.text.split()) == len(text.split()) - r.n_removed
        assert r.text.split()[:30] == text.split()[:30] and r.text.split()[-30:] == text.split()[-30:]
