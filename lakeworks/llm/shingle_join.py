"""Exact similarity join on word shingles, down to classes of linked documents.

Documents are sets of 4-word shingles; two link when their Jaccard similarity
reaches a threshold.  The steps:

1. Equal sets are one set from here on.  Each set gives away the smallest part of
   its hashed shingles, long enough that two linked sets must share a known number
   of them.  Sets that share too few with any other are done.
2. Of these shingles the rarest ones (again as many as linked sets must share one
   of) tie the rest into clusters: no link leaves its cluster.
3. In a cluster, every set is compared with one leader, row by row.
4. Sets that aren't like their leader search their cluster, in pairs of parts of
   bounded size: a T-occurrence search that merges the short inverted lists and probes the
   long ones (DivideSkip).
5. Links become classes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import words
from lakeworks.llm.components import components
from lakeworks.llm.tables import read_table, small_side, stored, stored_by_batches

SHINGLE = 4
SIMILARITY = 85  # per cent
BLOCK = 2_000  # sets in one searched part of a cluster, on average
SKIP = 0.03  # cost of a probe against that of a merged entry, for the number of long lists


def needed(size: int, other: int, similarity: int) -> int:
    """Least common shingles of two linked sets."""
    return -(-similarity * (size + other) // (100 + similarity))


def spare(size, similarity: int):
    """Shingles that a set may have beyond those of a linked one."""
    return size * (100 - similarity) // 100


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    hashes, rows = words.shingles(words.words_of(texts, words.SPACED), k)
    signed = hashes.view(np.int64)
    for lo, hi in zip(rows[:-1], rows[1:]):
        yield np.unique(signed[lo:hi])


def _identity(s: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    if not len(s):
        return 0
    u = s.view(np.uint64)
    whole = words.mix(u).sum(dtype=np.uint64, keepdims=True) + words.mix(np.array([len(s)], np.uint64))
    return int(words.mix(whole).view(np.int64)[0])


def shingle_sets(documents: DataFrame, similarity: int, k: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_id (equal for equal sets) and the smallest shingles, as arrays."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n, ids, low = [], [], []
                for s in _sets(part.column("text"), k):
                    n.append(len(s))
                    ids.append(_identity(s))
                    low.append(s[:spare(len(s), similarity) + 1 + len(s) // 10])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(low, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "low"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles long, set_id long, low array<long>")


def clusters(sets: DataFrame, similarity: int) -> DataFrame:
    """set_id and cluster of the sets that may have a link; ``odd``: their shingles that no other set has."""
    shingle = sets.select("set_id", F.explode("low").alias("h")).groupBy("h").agg(
        F.min("set_id").alias("lo"), F.max("set_id").alias("hi"), F.count("*").alias("n"))
    shingle = stored(
        # of shingles in one set only their number is wanted
        shingle.withColumn("own", F.expr("lo = hi")).groupBy(
            F.expr("IF(own, lo, NULL)").alias("set_id"), F.expr("IF(own, NULL, h)").alias("h"),
        ).agg(F.sum(F.expr("IF(own, 1, n)")).alias("n")), "shingles")
    odd = shingle.where("set_id IS NOT NULL").select("set_id", F.col("n").alias("odd"))
    # linked sets have this many of their smallest shingles in common, at least
    shared = F.floor(F.floor(F.col("n_shingles") * similarity / 100) / 10).cast("long") + 1
    left = F.col("n_low") - F.coalesce("odd", F.lit(0))
    alive = stored(  # found by their sizes alone, before any shingles are moved
        sets.where("n_shingles > 0").select("set_id", "n_shingles", F.size("low").alias("n_low")).distinct()
        .join(odd, "set_id", "left").where(left >= shared)
        .select("set_id", F.coalesce("odd", F.lit(0)).alias("odd"), (left - shared + 1).alias("prefix")), "similar-sets")
    rare = (
        sets.select("set_id", "low").join(small_side(alive.select("set_id", "prefix")), "set_id").dropDuplicates(["set_id"])
        .select("set_id", "prefix", F.explode("low").alias("h"))
        .join(shingle.where("set_id IS NULL").select("h", "n"), "h")
        .groupBy("set_id", "prefix").agg(F.sort_array(F.collect_list(F.struct("n", "h"))).alias("by_n"))  # a part of one set
        .select("set_id", F.explode(F.slice("by_n", F.lit(1), F.col("prefix").cast("int"))).alias("x"))
        .select("set_id", F.col("x.h").alias("h")))
    rare = stored(rare, "rare-shingles")
    star = rare.join(rare.groupBy("h").agg(F.min("set_id").alias("b")), "h").select(F.col("set_id").alias("a"), "b")
    of = components(star)
    of = of.union(of.select(F.col("root").alias("node"), "root").distinct())
    return alive.select("set_id", "odd").join(of.select(F.col("node").alias("set_id"), F.col("root").alias("cluster")), "set_id")


class SetIndex:
    """Inverted lists over sets of hashes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        hashes = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(hashes, kind="stable")
        self.owners = owners[order]
        self.terms, begins = np.unique(hashes[order], return_index=True)
        self.begins = np.append(begins, len(hashes))

    def search(self, query: np.ndarray, similarity: int, skip) -> Iterator[int]:
        """Sets with the needed overlap.  ``skip(i)``: i isn't wanted any more."""
        at = np.searchsorted(self.terms, query)
        query_terms = query[at < len(self.terms)]
        at = at[at < len(self.terms)]
        at = at[self.terms[at] == query_terms]  # a missing one's place is that of the next larger term
        least = needed(len(query), -(-similarity * len(query) // 100), similarity)
        if len(at) < least:
            return
        lengths = self.begins[at + 1] - self.begins[at]
        at = at[np.argsort(lengths, kind="stable")]
        n_long = min(least - 1, int(least / (SKIP * np.log2(lengths.max() + 1) + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        merged = np.sort(np.concatenate([self.owners[self.begins[t]:self.begins[t + 1]] for t in short]), kind="stable")
        found, counts = np.unique(merged, return_counts=True)
        must = -(-similarity * (len(query) + self.sizes[found]) // (100 + similarity))
        for i, n, t in zip(found, counts, must):
            if n + n_long < t or skip(i):
                continue
            for k, term in enumerate(long):  # binary probes, until it can't be reached
                if n >= t or n + n_long - k < t:
                    break
                of = self.owners[self.begins[term]:self.begins[term + 1]]
                p = np.searchsorted(of, i)
                n += p < len(of) and of[p] == i
            if n >= t:
                yield int(i)


def _search_block(similarity: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        """Links of a block's queries with its other sets; none between sets already joined by links."""
        block = block.sort_values(["asks", "set_id"], ignore_index=True)
        inside = block[block["stored"]]
        index = SetIndex([np.asarray(x) for x in inside["hashes"]])
        names = inside["set_id"].to_numpy()
        root: dict[int, int] = defaultdict(lambda: None)

        def find(x: int) -> int:
            while (up := root[x]) is not None:
                x = up
            return x

        for x, leader in zip(inside["set_id"], inside["leader"]):
            if not pd.isna(leader):  # linked with it already
                root[int(x)] = ~int(leader)
        links = []
        for x, hashes in block.loc[block["asks"], ["set_id", "hashes"]].itertuples(index=False):
            for i in index.search(np.asarray(hashes), similarity, lambda i: find(int(names[i])) == find(int(x))):
                a, b = find(int(x)), find(int(names[i]))
                root[a] = b
                links.append((int(x), int(names[i])))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return search


def _linked(n: Column, m: Column, common: Column, similarity: int) -> Column:
    return 100 * common >= similarity * (n + m - common)


def search_blocks(compared: DataFrame) -> DataFrame:
    """The sets that don't link with their leader, beside those of their cluster that they ask.

    A search is one (group, asking, asked).  Small clusters share a group, where all
    sets are both.  A large cluster's asking sets and its sets are each cut into parts of
    about ``BLOCK`` sets, and every part of the one meets every part of the other, so a
    search holds about two such parts, however large the cluster.
    """
    ask = ~F.col("linked")
    sizes = compared.where("members > 2").groupBy("cluster").agg(F.count_if(ask).alias("n_ask")).where("n_ask > 0")
    sets = compared.join(small_side(stored(sizes, "asking-clusters")), "cluster").withColumn("leader", F.expr("IF(linked, leader, NULL)"))
    small = F.col("members") <= BLOCK
    n_groups = max(1, sets.where(small).count() // BLOCK)
    none = F.lit(-1).cast("long")
    together = sets.where(small).select(
        F.pmod(F.hash("cluster"), F.lit(n_groups)).cast("long").alias("group"), none.alias("asking"), none.alias("asked"),
        "set_id", "hashes", "leader", ask.alias("asks"), F.lit(True).alias("stored"))

    def parts(n: Column) -> Column:
        return F.ceil(n / BLOCK).cast("long")

    def part(n: Column) -> Column:
        return F.pmod(F.xxhash64("set_id"), parts(n))

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts(n) - 1))

    large, n_ask, members = sets.where(~small), F.col("n_ask"), F.col("members")
    questions = large.where(ask).select(
        F.col("cluster").alias("group"), part(n_ask).alias("asking"), every(members).alias("asked"),
        "set_id", "hashes", "leader", F.lit(True).alias("asks"), F.lit(False).alias("stored"))
    answers = large.select(
        F.col("cluster").alias("group"), every(n_ask).alias("asking"), part(members).alias("asked"),
        "set_id", "hashes", "leader", F.lit(False).alias("asks"), F.lit(True).alias("stored"))
    return together.union(questions).union(answers)


def links(documents: DataFrame, sets: DataFrame, similarity: int, k: int) -> DataFrame:
    """Pairs of set_id (a, b) that link; enough of them to join all that are linked by any path."""
    member = stored(clusters(sets, similarity), "clusters")
    chosen = stored(  # one document for each set
        sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(member, "set_id"), "cluster-members")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = list(_sets(part.column("text"), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), part.column("cluster"), part.column("odd"),
                     pa.array([_identity(s) for s in found], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                    ["set_id", "cluster", "odd", "own_id", "hashes"])

    full = stored(
        documents.select("doc_id", "text").join(small_side(chosen), "doc_id").select("set_id", "cluster", "odd", "text")
        .mapInArrow(whole, "set_id long, cluster long, odd long, own_id long, hashes array<long>")
        .where("set_id = own_id")  # a repeated doc_id also has other texts
        .drop("own_id"), "cluster-sets")
    if not full.groupBy("set_id").count().where("count > 1").isEmpty():  # repeated rows
        full = stored(full.dropDuplicates(["set_id"]), "cluster-sets")
    # the set with the least of its own is the likeliest original
    leader = full.groupBy("cluster").agg(
        F.count("*").alias("members"), F.min(F.struct("odd", "set_id")).getField("set_id").alias("leader"))
    leader = stored(leader.where("members > 1"), "leaders")
    first = full.join(leader, full["set_id"] == leader["leader"], "left_semi").select("cluster", F.col("hashes").alias("like"))
    common = F.size(F.array_intersect("hashes", "like"))
    compared = stored(
        full.join(leader, "cluster").join(first, "cluster")
        .withColumn("linked", _linked(F.size("hashes"), F.size("like"), common, similarity))
        .select("cluster", "members", "set_id", "hashes", "leader", "linked"), "compared-sets")
    near = compared.where("linked AND set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))

    far = search_blocks(compared).groupBy("group", "asking", "asked").applyInPandas(_search_block(similarity), "a long, b long")
    return near.union(far)


def similar_classes(documents: DataFrame, similarity: int = SIMILARITY, k: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents`` (doc_id, text).

    Documents link when ``100 * intersection >= similarity * union`` holds for
    their sets of ``k``-word shingles (lower-cased A-Z, words apart by white
    space; a shorter text is one shingle).  ``component_id`` is the smallest doc_id
    that links reach.  Null and blank texts are empty sets and link with nothing.
    Repeated rows are each returned.  Sets are told apart by 64-bit hashes.
    """
    sets = stored_by_batches(shingle_sets(documents, similarity, k), "shingle-sets")
    of = components(links(documents, sets, similarity, k))
    least = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    rooted = least.join(of.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "least", F.coalesce("root", "set_id").alias("root"))
    rooted = stored(rooted, "set-roots")
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "component_id")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.expr("IF(n_shingles = 0, doc_id, component_id)").alias("component_id"))


def keep_first(documents: DataFrame, similarity: int = SIMILARITY, k: int = SHINGLE) -> DataFrame:
    """One document of each class: that with the smallest doc_id, with its own columns.

    Empty texts are no copies of each other and stay.
    """
    gone = stored(similar_classes(documents, similarity, k).where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return documents.join(small_side(gone), "doc_id", "left_anti").select(documents.columns)


def run_similar_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies over all documents."""
    return similar_classes(read_table(spark, data_dir, "documents", "doc_id", "text"))
