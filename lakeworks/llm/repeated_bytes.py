"""Removal of every long byte string that occurs more than once in a corpus.

Sorting all suffixes of a corpus brings equal strings together, but moves many
times its size.  Here a window of 200 bytes is looked for only at its anchor, the
32 bytes in it with the smallest hash: equal windows have equal anchors at the same
place.  Neighbouring windows mostly share an anchor and form one piece.  Pieces
whose anchor occurs once are done; pieces that are equal throughout repeat
throughout.  The others are sorted by what follows their anchor and by what
precedes it, in groups dealt out by Spark; both orders together tell which windows
of a piece another piece has too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.suffix_order import sort_suffixes
from lakeworks.llm.tables import read_table, stored
from lakeworks.llm.words import mix, powers, text_bytes

LENGTH = 200  # bytes of a repeated string
ANCHOR = 32
CHUNK = 1 << 20  # bytes looked at together
GROUP = 4096  # different pieces of one anchor that one task may get; more are dealt out by finer keys
FINER = 8  # windows that pieces are then cut into

_codes = np.random.Generator(np.random.PCG64(20250301)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest key of every ``width`` neighbours."""
    n = len(keys) - width + 1
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    rows[:len(keys)] = keys
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def find_pieces(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows, bytes before the anchor, anchor hash and piece hash of all pieces.

    No window crosses one of the ``edges`` (text ends, the first of them 0).
    """
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes[data] * up[:len(data)], out=sums[1:])
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
    # Of equal hashes the first one counts, so that only the window's bytes decide.
    keys = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_least(keys, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(edges[:-1], edges[1:] - LENGTH + 1), 1)
    np.add.at(crossing, edges[1:], -1)
    inside = np.cumsum(crossing)[:windows] == 0
    joined = np.zeros(windows + 1, bool)  # window i continues the piece of window i - 1
    joined[1:-1] = inside[1:] & inside[:-1] & (anchor[1:] == anchor[:-1])
    first = np.flatnonzero(inside & ~joined[:-1])
    n = np.flatnonzero(inside & ~joined[1:]) - first + 1
    piece = mix((sums[first + n + LENGTH - 1] - sums[first]) * down[first] + n.astype(np.uint64))
    return first, n, anchor[first] - first, grams[anchor[first]].view(np.int64), piece.view(np.int64)


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Rows from, to, and bytes from, to: several whole texts, or a part of a long one that overlaps the next part."""
    row = 0
    while row < len(offsets) - 1:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        begin, end = int(offsets[row]), int(offsets[upto])
        for at in range(begin, max(end - LENGTH, begin) + 1, CHUNK):
            yield row, upto, at, min(end, at + CHUNK + LENGTH - 1) if upto == row + 1 else end
            if upto > row + 1:
                break
        row = upto


def repeated_windows(groups: np.ndarray, left: np.ndarray, n: np.ndarray, times: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For every piece and window (from the piece's first), whether the window occurs in another piece of its group too.

    ``groups`` holds equal numbers side by side; a piece found several ``times`` repeats throughout.
    """
    most = LENGTH - ANCHOR
    before, after = np.zeros((len(left), most), np.uint8), np.zeros((len(left), LENGTH), np.uint8)
    for i, (text, at) in enumerate(zip(texts, left.tolist())):
        text = np.frombuffer(text, np.uint8)
        before[i, :at] = text[:at][::-1]
        after[i, :len(text) - at] = text[at:]
    (order_b, shared_b), (order_a, shared_a) = sort_suffixes(groups, before), sort_suffixes(groups, after)
    found = np.zeros((len(left), most + 1), bool)
    found[:] = (times > 1)[:, None] & (np.arange(most + 1) < n[:, None])
    alike_b, alike_a = np.empty_like(order_b), np.empty_like(order_a)
    for at in range(most + 1):  # windows with their anchor at this byte: equal before it and from it on
        rows = np.flatnonzero((left - n < at) & (at <= left))
        if len(rows) > 1:
            alike_b[order_b], alike_a[order_a] = np.cumsum(shared_b < at), np.cumsum(shared_a < LENGTH - at)
            _, which, count = np.unique(alike_b[rows] * (len(left) + 1) + alike_a[rows], return_inverse=True, return_counts=True)
            again = rows[count[which] > 1]
            found[again, left[again] - at] = True
    return found


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows of pieces that come sorted by group."""
    def runs(table: pa.Table) -> pa.RecordBatch:
        columns = [table[c].to_numpy() for c in ("grp", "bytes_before", "n", "times")]
        found = np.pad(repeated_windows(*columns, table["piece"].to_pylist()).astype(np.int8), ((0, 0), (1, 1)))
        step = np.diff(found, axis=1)
        row, first = np.nonzero(step == 1)
        last = np.nonzero(step == -1)[1]
        return pa.RecordBatch.from_arrays([pa.array(columns[0][row]), table["sub"].combine_chunks().take(pa.array(row)), pa.array(first), pa.array(last)],
                                          ["grp", "sub", "first", "upto"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column("grp").to_numpy()
        if not len(groups):
            continue
        if waiting and groups[-1] != waiting[0].column("grp")[0].as_py() or len(np.unique(groups)) > 1:
            cut = int(np.flatnonzero(groups != groups[-1])[-1]) + 1 if (groups != groups[-1]).any() else 0
            yield runs(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting, batch = [], batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield runs(pa.Table.from_batches(waiting))


def remove_repeated(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept`` (the remaining bytes) for every row of ``documents`` (doc_id, text).

    A byte goes if a string of ``LENGTH`` bytes over it also begins elsewhere, in
    the same text or another; strings never cross texts.  Each row is a text of
    its own, so equal rows repeat each other.  Null counts as empty.  ``kept`` is
    binary: a cut can fall inside a character.  Pieces are told apart by two
    64-bit hashes.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id", F.lit(1)).alias("k2"))
    keys = ["k1", "k2"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for row, upto, begin, end in _chunks(offsets):
                edges = np.clip(offsets[row:upto + 1], begin, end) - begin
                first, *facts = find_pieces(data[begin:end], edges)
                of = row + np.searchsorted(edges, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).take(pa.array(of)) for k in keys], *map(pa.array, (first + begin - offsets[of], *facts))],
                    [*keys, "start", "n", "bytes_before", "anchor", "hash"])

    pieces = stored(texts.mapInArrow(cut, "k1 long, k2 long, start long, n long, bytes_before long, anchor long, hash long"), "pieces")
    again = (pieces.groupBy("anchor").agg(F.count("*").alias("c"), F.min("hash").alias("least"), F.max("hash").alias("most"))
             .where("c > 1").select("anchor", (F.col("least") != F.col("most")).alias("mixed")))
    # Stored first: a frequent anchor's pieces can then be dealt out to several tasks of the join.
    again = stored(pieces.join(stored(again, "anchor-counts"), "anchor"), "repeated-anchors")

    different = stored(again.where("mixed").groupBy("anchor", "hash").agg(
        F.count("*").alias("times"), F.min(F.struct(*keys, "start", "n", "bytes_before")).alias("p")).select("anchor", "hash", "times", "p.*"), "different-pieces")
    crowded = stored(different.groupBy("anchor").count().where(F.col("count") > GROUP).select("anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    wanted = different.join(crowded, "anchor", "left").groupBy(*keys).agg(
        F.collect_list(F.struct("start", "n", "bytes_before", "anchor", "hash", "times", "crowded")).alias("wanted"))  # of one text

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "hash", "shift", "grp", "sub", "bytes_before", "n", "times", "piece"]
        kinds = [pa.int64()] * 8 + [pa.binary()]
        for batch in batches:
            for text, pieces in zip(batch.column("text"), batch.column("wanted")):
                text, out = text.as_py().encode(), []
                for p in pieces.as_py():
                    piece = text[p["start"]:p["start"] + p["n"] + LENGTH - 1]
                    if p["crowded"]:
                        out += [(p["anchor"], p["hash"], *part, p["times"], text) for *part, text in _finer(piece, p["bytes_before"], p["n"], p["anchor"])]
                    else:
                        out.append((p["anchor"], p["hash"], 0, p["anchor"], p["hash"], p["bytes_before"], p["n"], p["times"], piece))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    parts = stored(texts.join(wanted, keys).select("text", "wanted").mapInArrow(
        fetch, "anchor long, hash long, shift long, grp long, sub long, bytes_before long, n long, times long, piece binary"), "piece-texts")
    groups = parts.groupBy("grp", "sub").agg(
        F.first("bytes_before").alias("bytes_before"), F.first("n").alias("n"), F.sum("times").alias("times"), F.first("piece").alias("piece"))
    judged = groups.repartition("grp").sortWithinPartitions("grp").mapInArrow(_judge, "grp long, sub long, first long, upto long")
    runs = parts.select("anchor", "hash", "shift", "grp", "sub").join(judged, ["grp", "sub"]).select(
        "anchor", "hash", (F.col("first") + F.col("shift")).alias("first"), (F.col("upto") + F.col("shift")).alias("upto"))

    span = lambda first, upto: F.struct((F.col("start") + first).alias("a"), (F.col("start") + upto + LENGTH - 1).alias("b")).alias("span")
    spans = (again.where("not mixed").select(*keys, span(F.lit(0), F.col("n")))
             .union(again.where("mixed").join(runs, ["anchor", "hash"]).select(*keys, span(F.col("first"), F.col("upto")))))
    cuts = stored(spans.groupBy(*keys).agg(F.collect_set("span").alias("spans")), "repeated-spans")  # of one text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            spans = batch.column("spans")
            row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
            a, b = (spans.flatten().field(c).to_numpy() + offsets[row] for c in ("a", "b"))
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, a, 1)
            np.add.at(depth, b, -1)
            gone = np.cumsum(depth)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            whole = np.unique(offsets[:-1][offsets[:-1] < len(data)])
            begins[whole] = gone[whole]
            upto = lambda marks: np.append(0, np.cumsum(marks))[offsets]
            kept = upto(~gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(upto(gone))), pa.array(np.diff(upto(begins))),
                 pa.Array.from_buffers(pa.large_binary(), len(spans), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(cuts, keys, "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def _finer(piece: bytes, before: int, n: int, anchor: int) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """Parts of a piece (shift, group, part hash, bytes before the anchor, windows, bytes) of a few windows each.

    Windows are parted by their anchor's place, so equal ones stay together, and
    the bytes that all windows of a part must share make its group.
    """
    number = lambda *parts: int.from_bytes(hashlib.blake2b(b"".join(parts), digest_size=8).digest(), signed=True)
    for block in range((before - n + 1) // FINER, before // FINER + 1):
        low, high = block * FINER, block * FINER + FINER - 1  # bytes before the anchor
        most, least = min(high, before), max(low, before - n + 1)
        core = piece[before - low:before + LENGTH - high]
        text = piece[before - most:before - least + LENGTH]
        group = number(anchor.to_bytes(8, signed=True), block.to_bytes(8), core)
        yield before - most, group, number(text, most.to_bytes(8)), most, most - least + 1, text


def run_remove_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings, as counts and a digest."""
    found = remove_repeated(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
