"""Removal of passages that other documents have already had.

Texts are taken apart into sentences.  Every run of several consecutive sentences
(the shortest of at least two sentences and twelve words) is hashed, the hashes are joined over the whole corpus, and of each run that
occurs more than once all but the first occurrence (by doc_id, then position) are
cut out, sentence by sentence.

A long passage may recur without two whole sentences: from within one to within the
next, or in text that has no stops at all.  So runs of many words are hashed as well,
wherever they begin, but only some of them, chosen by their hashes and thus alike in
every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import words
from lakeworks.llm.tables import read_table, stored

SENTENCES = 2  # of a run ...
RUN_WORDS = 12  # ... with so many words together at least: shorter ones recur by chance
LONG = 36  # words of a run that begins anywhere
CHOICE = 16  # one is chosen of so many neighbours: passages of LONG + CHOICE - 1 words always have one in common

_stops = np.isin(np.arange(256), [ord(c) for c in ".!?"])
# What may stand after a stop: white space, closing quotes and brackets (those beyond ASCII begin with these bytes).
_after_stop = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), *b"\"')]}*_", 0xC2, 0xE2])
# Stops of other scripts, and ASCII of the same length for them.
_other_stops = {"。": ".  ", "！": "!  ", "？": "?  ", "।": ".  ", "؟": "? ", "۔": ". "}
# Words that a full stop belongs to.
_abbreviations = np.unique(words.words_of(pa.array(["mr mrs ms dr prof st vs no nr bzw ca etc sr sra mme jr"])).hashes)


def split(texts: pa.Array) -> tuple[words.Words, np.ndarray]:
    """Words of the texts, and which of them begin a sentence, as numbers.

    A sentence begins with its text, after a line end, and after a stop that is
    followed by a space or closing quote; not after an abbreviation or initial,
    nor where the text goes on in small letters or digits.
    """
    texts = texts.fill_null("")
    for stop, plain in _other_stops.items():
        texts = pc.replace_substring(texts, stop, plain)
    w = words.words_of(texts)
    if not len(w.starts):
        return w, np.zeros(0, np.int64)
    count = lambda marks: np.append(0, np.cumsum(marks, dtype=np.int64))
    follows = np.append(w.data[1:], 0x20)
    between = lambda marks: marks[w.starts[1:]] > marks[w.ends[:-1]]
    stop = between(count(_stops[w.data] & _after_stop[follows]))
    first, letters = w.data[w.starts[1:]], np.diff(np.stack([w.starts, w.ends]), axis=0)[0][:-1]
    goes_on = ((first >= 97) & (first <= 122)) | ((first >= 48) & (first <= 57))
    abbreviated = (letters == 1) & (w.data[w.starts[:-1]] < 0x80) | np.isin(w.hashes[:-1], _abbreviations)
    new = np.append(True, between(count(w.data == 0x0A)) | (stop & ~goes_on & ~abbreviated))
    new[w.rows[:-1][w.rows[:-1] < len(new)]] = True
    return w, np.flatnonzero(new)


def _runs(w: words.Words, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, last word + 1 (both counted in the row) and hash of the shortest runs from and up to each sentence."""
    edges = np.append(begins, len(w.hashes))
    at = np.arange(len(begins))
    upto = np.maximum(at + SENTENCES, np.searchsorted(edges, begins + RUN_WORDS))
    since = np.minimum(at + 1 - SENTENCES, np.searchsorted(edges, edges[1:] - RUN_WORDS, "right") - 1)
    pairs = np.concatenate([np.stack([at, upto]), np.stack([since, at + 1])], axis=1)
    pairs = pairs[:, (pairs[0] >= 0) & (pairs[1] < len(edges))]
    codes = np.unique(pairs[0] << 32 | pairs[1])
    a, b = edges[codes >> 32], edges[codes & 0xFFFFFFFF]
    row = np.searchsorted(w.rows, a, "right") - 1
    inside = b <= w.rows[row + 1]
    a, b, row = a[inside], b[inside], row[inside]
    return row, a - w.rows[row], b - w.rows[row], _hashes(w, a, b)


def _hashes(w: words.Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of the words from each ``a`` up to each ``b``."""
    up, down = words.powers(len(w.hashes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(w.hashes * up[:len(w.hashes)], dtype=np.uint64))
    return words.mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)).view(np.int64)


def _long_runs(w: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_runs``: of every ``CHOICE`` neighbouring runs of ``LONG`` words in a row, that with the least hash."""
    a = np.arange(max(0, len(w.hashes) - LONG + 1))
    if len(a) < CHOICE:
        return (np.zeros(0, np.int64),) * 4
    hashes = _hashes(w, a, a + LONG)
    chosen = np.lib.stride_tricks.sliding_window_view(hashes, CHOICE).argmin(axis=1)
    first = a[:len(chosen)]
    row = np.searchsorted(w.rows, first, "right") - 1
    inside = first + CHOICE - 1 + LONG <= w.rows[row + 1]
    a, at = np.unique((first + chosen)[inside], return_index=True)
    row, hashes = row[inside][at], hashes[a]
    # one word said over and over has equal runs everywhere: some are enough
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]) | (a[1:] // CHOICE != a[:-1] // CHOICE))[:len(a)]
    a, row = a[new], row[new]
    return row, a - w.rows[row], a + LONG - w.rows[row], hashes[new]


def _gone(spans: list[dict], begins: np.ndarray, n: int) -> np.ndarray:
    """Which of a text's ``n`` words go: the whole sentences in ``spans``, and parts of sentences that are long or all there is."""
    marks = np.zeros(n + 1, np.int64)
    for s in spans:
        marks[s["a"]] += 1
        marks[s["b"]] -= 1
    covered = np.cumsum(marks)[:-1] > 0
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    gone = np.zeros(n, bool)
    stops = np.append(begins, n)
    for a, b in zip(edges[::2], edges[1::2]):
        cuts = np.unique(np.concatenate([[a, b], stops[(stops > a) & (stops < b)]]))
        whole = np.isin(cuts, stops)
        goes = (whole[:-1] & whole[1:]) | (np.diff(cuts) >= LONG)
        gone[a:b] = np.repeat(goes, np.diff(cuts)) if goes.any() else True
    return gone


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, and n_removed (words cut) for every row of ``documents`` (doc_id, text).

    Null stays null; a text that is all repeats becomes empty.  Rows equal in doc_id
    and text count as one document and are treated alike.  Spaces and punctuation
    after a cut sentence go with it; the rest of the text is untouched.  Passages of
    over 50 words that other documents have are always found, whatever their stops; a
    sentence is cut apart only where a passage has no whole one, or many words of it.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                w, begins = split(part.column("text"))
                found = _runs(w, begins), _long_runs(w)
                row, a, b, h = (np.concatenate(x) for x in zip(*found))
                whole = np.arange(len(row)) < len(found[0][0])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("version").take(pa.array(row)),
                     pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(h), pa.array(whole)],
                    ["doc_id", "version", "a", "b", "h", "whole"])

    runs = stored(rows.mapInArrow(spans, f"doc_id {id_type}, version long, a int, b int, h long, whole boolean"), "sentence-runs")
    place = F.struct("doc_id", "version", "a")
    again = stored(runs.groupBy("h").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first <> last").select("h", "first"), "repeated-runs")
    elsewhere = F.struct("doc_id", "version") != F.struct("first.doc_id", "first.version")
    cuts = (runs.join(again, "h").where((place != F.col("first")) & (F.col("whole") | elsewhere))
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("a", "b"))).alias("cuts")))  # of one text
    cuts = stored(cuts, "sentence-cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("cuts")):
                text, spans = text.as_py(), spans.as_py()
                if spans:
                    (w, begins), data = split(pa.array([text])), text.encode()
                    edges = np.append(w.starts, len(data))
                    gone = _gone(spans, begins, len(w.starts))
                    keep = np.ones(len(data), bool)
                    for i in np.flatnonzero(gone):
                        keep[edges[i]:edges[i + 1]] = False
                    text = np.frombuffer(data, np.uint8)[keep].tobytes().decode()
                texts.append(text)
                removed.append(int(gone.sum()) if spans else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                             ["doc_id", "text", "n_removed"])

    return rows.join(cuts, ["doc_id", "version"], "left").select("doc_id", "text", "cuts").mapInArrow(
        cut, f"doc_id {id_type}, text string, n_removed long")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
