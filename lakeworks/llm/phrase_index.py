"""Positional inverted index over a corpus, and the search of benchmark passages in it.

Documents are dealt into shards.  A shard is one row of a stored table: its
distinct words and, for each, the sorted positions where the word stands.  A test
passage is looked up in every shard from its rarest word on: each position of that
word, less the word's offset, is a possible start, and the lists of the other
words, shifted likewise, keep or drop it.  The test set is read in blocks of
bounded size, so neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import words
from lakeworks.llm.tables import read_table, small_side, stored, stored_by_batches

WINDOW = 10  # words of a passage
SHARD_BYTES = 4 << 20  # of text; one document is never split
BLOCK_ITEMS = 20_000  # test items looked up at a time
NEAR = 3  # rarest words of a passage that make a proximity match ...
SLACK = 20  # ... within so many words

_SHARD = "shard string, doc_ids array<{id}>, begins binary, terms binary, lists binary, positions binary"


def build_index(documents: DataFrame) -> DataFrame:
    """The stored index of ``documents`` (doc_id, text): one row for each shard."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(words.text_bytes(batch.column("text"))[1])
            shard = np.cumsum(sizes) // SHARD_BYTES
            cuts = [*np.flatnonzero(np.diff(shard, prepend=-1)), batch.num_rows]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(lo, hi - lo)
                w = words.words_of(part.column("text"))
                order = np.argsort(w.hashes, kind="stable")
                terms, lists = np.unique(w.hashes[order], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "shard": [uuid.uuid4().hex],
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(part.column("doc_id").type)),
                    "begins": [w.rows.astype(np.int64).tobytes()],
                    "terms": [terms.tobytes()],
                    "lists": [np.append(lists, len(order)).astype(np.uint32).tobytes()],
                    "positions": [order.astype(np.uint32).tobytes()],
                })

    return stored_by_batches(documents.select("doc_id", "text").mapInArrow(index, _SHARD.format(id=id_type)), "phrase-index")


class Passages:
    """Runs of ``window`` words of the test items; a shorter item, but not an empty one, is one run."""

    def __init__(self, items: pa.Table, window: int):
        texts = items.column("text").combine_chunks()
        w = words.words_of(texts if isinstance(texts, pa.Array) else texts.chunk(0))
        n = np.diff(w.rows)
        runs = np.where(n >= window, n - window + 1, (n > 0).astype(np.int64))
        self.item = np.repeat(np.arange(len(n)), runs)
        first = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(w.rows[:-1], runs)
        self.length = np.minimum(n, window)[self.item]
        self.vocabulary, at = np.unique(w.hashes, return_inverse=True)
        at = np.append(at, np.zeros(window, at.dtype))
        self.words = at[first[:, None] + np.arange(window)]
        self.inside = np.arange(window) < self.length[:, None]
        self.names = [str(x) for x in items.column("item_id").to_pylist()]
        self.rarest = None

    def order(self, counts: np.ndarray) -> None:
        """Order each passage's words by how often the corpus has them."""
        sizes = np.where(self.inside, counts[self.words], np.iinfo(np.int64).max)
        self.rarest = np.argsort(sizes, axis=1, kind="stable")


class Shard:
    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.begins = np.frombuffer(row["begins"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.lists = np.frombuffer(row["lists"], np.uint32).astype(np.int64)
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        # one sorted array for all lists: the word's number, then the position
        self.postings = (np.repeat(np.arange(len(self.terms)), np.diff(self.lists)) << 32) | self.positions

    def search(self, p: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages and their start positions; (item, document) of proximity matches."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        if not len(self.terms) or not len(p.vocabulary):
            return none
        term = np.searchsorted(self.terms, p.vocabulary)
        known = self.terms[np.minimum(term, len(self.terms) - 1)] == p.vocabulary
        count = np.where(known, np.diff(self.lists, append=0)[np.minimum(term, len(self.terms) - 1)], 0)
        rarest, there = p.rarest, (count > 0)[p.words] | ~p.inside
        run = np.flatnonzero(there.all(axis=1))
        near = self._near(p, np.flatnonzero(np.take_along_axis(there, rarest[:, :NEAR], 1).all(axis=1)), term)
        which, position = self._anchors(p, run, term)
        offset = rarest[run, 0]
        which_run, start = run[which], position - offset[which]
        for k in range(1, p.words.shape[1]):  # shifted lists, in order of their lengths
            at = rarest[which_run, k]
            wanted = (term[p.words[which_run, at]] << 32) | np.maximum(start + at, 0)
            found = np.searchsorted(self.postings, wanted)
            stays = ~p.inside[which_run, at] | (self.postings[np.minimum(found, len(self.postings) - 1)] == wanted)
            which_run, start = which_run[stays], start[stays]
        doc = np.searchsorted(self.begins, start, "right") - 1
        whole = (start >= 0) & (start + p.length[which_run] <= self.begins[np.minimum(doc + 1, len(self.begins) - 1)])
        return which_run[whole], start[whole], near

    def _anchors(self, p: Passages, run: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every position of the rarest word of each passage of ``run``."""
        word = term[p.words[run, p.rarest[run, 0]]]
        times = self.lists[word + 1] - self.lists[word]
        which = np.repeat(np.arange(len(run)), times)
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.lists[word], times)
        return which, self.positions[place]

    def _near(self, p: Passages, run: np.ndarray, term: np.ndarray) -> np.ndarray:
        """(item, document) of passages whose rarest words stand within ``SLACK`` words of the rarest, in any order."""
        which, position = self._anchors(p, run, term)
        rarest = p.rarest
        stays = np.ones(len(which), bool)
        doc = np.searchsorted(self.begins, position, "right") - 1
        for k in range(1, min(NEAR, p.words.shape[1])):
            at = rarest[run[which], k]
            low = np.maximum(position - SLACK, self.begins[doc])
            high = np.minimum(position + SLACK, self.begins[doc + 1] - 1)
            word = term[p.words[run[which], at]] << 32
            first = np.searchsorted(self.postings, word | low)
            close = self.postings[np.minimum(first, len(self.postings) - 1)]
            stays &= p.inside[run[which], at] & (close >= (word | low)) & (close <= (word | high))
        return np.unique(np.stack([p.item[run[which[stays]]], doc[stays]], axis=1), axis=0)


def _word_counts(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often the corpus has each word of a bounded vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, lists in zip(batch.column("terms").to_pylist(), batch.column("lists").to_pylist()):
                terms, n = np.frombuffer(terms, np.uint64), np.diff(np.frombuffer(lists, np.uint32).astype(np.int64))
                _, here, there = np.intersect1d(terms, vocabulary, assume_unique=True, return_indices=True)
                total[there] += n[here]
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], ["word", "n"])

    found = index.select("terms", "lists").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[found.column("word").to_numpy()] = found.column("n").to_numpy()
    return counts


def _spans(start: np.ndarray, length: np.ndarray) -> list[dict]:
    """Sorted runs of words, joined where they overlap."""
    out: list[dict] = []
    for a, b in sorted(zip(start.tolist(), (start + length).tolist())):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Matches of ``items`` (item_id, text) per indexed document with any.

    Returns shard and ``at`` (the document's place in it), doc_id, ``items`` (ids, as
    strings, with an exact match), ``near_items`` (ids with a proximity match) and
    ``spans`` (start and end word of matched runs).  One row for each block of items.
    """
    spark = index.sparkSession
    items = stored(items.select("item_id", "text").where("text IS NOT NULL"), "test-items")
    n_blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (f"shard string, at int, doc_id {id_type}, items array<string>, near_items array<string>, "
              "spans array<struct<start: long, end: long>>")
    out = None
    for block in range(n_blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        passages = Passages(table, window)
        passages.order(_word_counts(index, passages.vocabulary))
        shared = spark.sparkContext.broadcast(passages)  # of bounded size

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    shard = Shard(row)
                    run, start, near = shard.search(passages)
                    doc = np.searchsorted(shard.begins, start, "right") - 1
                    close: dict[int, set] = {}
                    for item, d in near.tolist():
                        close.setdefault(d, set()).add(passages.names[item])
                    order = np.argsort(doc, kind="stable")
                    run, start, doc = run[order], start[order], doc[order]
                    found = []
                    for d in sorted({*doc.tolist(), *close}):
                        lo, hi = np.searchsorted(doc, [d, d + 1])
                        exact = {passages.names[j] for j in np.unique(passages.item[run[lo:hi]])}
                        found.append({
                            "shard": row["shard"], "at": d, "doc_id": shard.doc_ids[d], "items": sorted(exact),
                            "near_items": sorted(close.get(d, set())),
                            "spans": _spans(start[lo:hi] - shard.begins[d], passages.length[run[lo:hi]])})
                    if found:
                        yield pa.RecordBatch.from_pylist(found, _match_schema(batch.schema.field("doc_ids").type.value_type))

        matches = index.mapInArrow(search, schema)
        out = matches if out is None else out.union(matches)
    return out


def _match_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([
        ("shard", pa.string()), ("at", pa.int32()), ("doc_id", id_type), ("items", pa.list_(pa.string())),
        ("near_items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): how much of it stands in the test set.

    ``n_words``, ``n_hit`` (words inside any occurrence of a run of ``window`` item
    words), ``n_items`` and ``items_sha256`` (of the sorted, comma-joined ids of items
    with occurring runs), ``n_near`` (items with a proximity match) and
    ``contaminated``.  Null and empty texts have no words; items without words match
    nothing; equal item_ids count once.
    """
    index = build_index(documents)
    found = find_passages(index, items, window).groupBy("shard", "at").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    # the spans of several blocks may overlap
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    hit = F.aggregate("spans", zero, lambda t, s: F.struct(
        (t["n"] + F.greatest(s["end"] - F.greatest(s["start"], t["to"]), F.lit(0))).alias("n"),
        F.greatest(t["to"], s["end"]).alias("to")))["n"]
    found = found.select("shard", "at", "items", "near_items", hit.alias("n_hit"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.diff(np.frombuffer(row["begins"], np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(n), pa.string()), pa.array(np.arange(len(n)), pa.int32()),
                     pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(n, pa.int64())],
                    ["shard", "at", "doc_id", "n_words"])

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    every = index.select("shard", "doc_ids", "begins").mapInArrow(lengths, f"shard string, at int, doc_id {id_type}, n_words long")
    none = F.array().cast("array<string>")
    return every.join(found, ["shard", "at"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.size(F.coalesce("near_items", none)).cast("long").alias("n_near"))


def keep_clean(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` without a contaminated doc_id, with their own columns."""
    gone = stored(contamination(documents, items, window).where("contaminated").select("doc_id").distinct(), "contaminated")
    return documents.join(small_side(gone), "doc_id", "left_anti").select(documents.columns)


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
