"""Alignment of two tokenizers over a corpus: which token ids stand for the same bytes.

Both tokenizers cut a text's bytes; where both cut at the same place, a group of
tokens ends.  Tokens that overlap are linked.  Most links join two ids of the same
bytes: a table made once from the vocabularies knows them, and their documents are
counted in one number per id.  Only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeworks.llm.tables import read_table, stored

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
COMMON_PAIRS = 1 << 18  # at most so many pairs are frequent enough to be sent to every task

# How byte-level vocabularies cut texts into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE vocabulary (JSON); its strings for special tokens are ordinary text."""

    def __init__(self, model: bytes):
        letters, parsed = _byte_letters(), json.loads(model)
        special = {t["content"] for t in parsed["added_tokens"]}
        vocabulary = {bytes(map(letters.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.bytes = [b""] * (1 + max(parsed["model"]["vocab"].values()))
        for token, i in vocabulary.items():
            self.bytes[i] = token
        merged = [parsed["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
        # Ids in merge order are all that the fast encoder needs to know.
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={}) if merged == sorted(merged) else None
        self._model = model
        self._exact = None

    def encode(self, text: str) -> list[int]:
        if self._fast:
            try:
                return self._fast.encode_ordinary(text)
            except BaseException as error:  # the encoder's word pattern gives up on endless white space
                if isinstance(error, (KeyboardInterrupt, SystemExit)):
                    raise
        if self._exact is None:
            self._exact = Tokenizer.from_buffer(self._model)
            self._exact.encode_special_tokens = True
        return self._exact.encode(text, add_special_tokens=False).ids


class Pieces:
    """A SentencePiece model; it puts a space before the text by itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self._model.get_piece_size()
        pieces = self._model.id_to_piece(list(range(n)))
        self.single = np.array([self._model.is_byte(i) for i in range(n)])
        plain = [not (self._model.is_control(i) or self._model.is_unknown(i)) for i in range(n)]
        self.bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() if use else b""
                      for p, byte, use in zip(pieces, self.single, plain)]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@dataclass
class Alignment:
    a: np.ndarray  # token ids of the text
    b: np.ndarray
    a_upto: np.ndarray  # for each group, how many tokens there are up to its end
    b_upto: np.ndarray
    links: np.ndarray  # positions in ``a`` and ``b`` of overlapping tokens


NOTHING = Alignment(*[np.zeros(0, np.int64)] * 4, np.zeros((2, 0), np.int64))


class Aligner:
    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first, self.second = ByteLevel(byte_level), Pieces(pieces)
        self._sizes = [np.array([len(t) for t in v.bytes]) for v in (self.first, self.second)]
        self._labels = [f"{i}{after}" for i in range(len(self.first.bytes)) for after in ",|"]
        self._second_labels = len(self._labels)
        self._labels += [f"{i}{after}" for i in range(len(self.second.bytes)) for after in ",;"]
        ids = {t: i for i, t in enumerate(self.second.bytes) if t and self.second.single[i]}
        ids |= {t: i for i, t in enumerate(self.second.bytes) if t and not self.second.single[i]}
        self.same = np.array([ids.get(t, -1) for t in self.first.bytes])  # B's id for the bytes of each A id

    def align(self, text: str | None) -> Alignment:
        """Tokens, groups and links of a text; nothing where either tokenizer doesn't give its bytes back."""
        if not text:
            return NOTHING
        data = (" " + text).encode()
        a, b = self.first.encode(" " + text), self.second.encode(text)
        if b"".join(map(self.first.bytes.__getitem__, a)) != data or b"".join(map(self.second.bytes.__getitem__, b)) != data:
            return NOTHING
        a, b = np.array(a), np.array(b)
        cuts = np.zeros(len(data) + 1, np.uint8)  # at each byte: whether a token of either side ends there
        cuts[np.cumsum(self._sizes[0][a])] = 1
        cuts[np.cumsum(self._sizes[1][b])] |= 2
        cuts = cuts[np.flatnonzero(cuts)]  # every link ends where one of its tokens does
        a_upto, b_upto = np.cumsum(cuts & 1, dtype=np.int64), np.cumsum(cuts >> 1, dtype=np.int64)
        both = cuts == 3
        return Alignment(a, b, a_upto[both], b_upto[both], np.stack([a_upto - (cuts & 1), b_upto - (cuts >> 1)]))

    def groups(self, found: Alignment) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group."""
        a_before, b_before = np.append(0, found.a_upto), np.append(0, found.b_upto)
        labels = np.empty(len(found.a) + len(found.b), np.int64)
        a, b = 2 * found.a, 2 * found.b + self._second_labels
        a[found.a_upto - 1] += 1  # the last of its group
        b[found.b_upto - 1] += 1
        labels[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))] = a
        labels[np.arange(len(b)) + np.repeat(found.a_upto, np.diff(b_before))] = b
        return "".join(map(self._labels.__getitem__, labels.tolist()))[:-1]


@lru_cache(1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _lists(rows: list[np.ndarray], kind) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, kind)]).astype(kind)))


def _column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column, and the row that each is in."""
    lists = batch.column(name)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def align_corpus(documents: DataFrame, byte_level: bytes, pieces: bytes) -> tuple[DataFrame, DataFrame]:
    """What two tokenizers (their model files' bytes) make of ``documents`` (doc_id, text).

    First, per row: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose pair is in as many documents as any pair of its A id), count_sum (the
    documents of each link's pair, summed over links) and groups_sha256 (of
    :meth:`Aligner.groups`; empty without tokens).  Second: a, b and documents for
    every pair of linked ids.

    Every row counts as a document of its own, equal ones too.  A null or empty
    text, and one that a tokenizer changes, has no tokens.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    facts = ["n_a", "n_b", "n_groups", "n_links"]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts, digests, same, same_n, pairs, pairs_n = [], [], [], [], [], []
                for text in part.column("text"):
                    found = aligner.align(text.as_py())
                    a, b = found.a[found.links[0]], found.b[found.links[1]]
                    counts.append((len(found.a), len(found.b), len(found.a_upto), len(a)))
                    digests.append(hashlib.sha256(aligner.groups(found).encode()).hexdigest() if len(a) else "")
                    pair, n = np.unique(a << 32 | b, return_counts=True)
                    alike = aligner.same[pair >> 32] == pair & 0xFFFFFFFF
                    same.append(pair[alike] >> 32)
                    same_n.append(n[alike])
                    pairs.append(pair[~alike])
                    pairs_n.append(n[~alike])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(c, pa.int64()) for c in zip(*counts)], pa.array(digests),
                     _lists(same, np.int32), _lists(same_n, np.int32), _lists(pairs, np.int64), _lists(pairs_n, np.int32)],
                    ["doc_id", *facts, "groups_sha256", "same", "same_n", "pairs", "pairs_n"])

    rows = documents.select("doc_id", "text").mapInArrow(
        tokens, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "same array<int>, same_n array<int>, pairs array<long>, pairs_n array<int>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")

    vocabulary = len(json.loads(byte_level)["model"]["vocab"])

    def same_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(_column(batch, "same")[0], minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["a", "documents"])

    same = rows.select("same").mapInArrow(same_documents, "a int, documents long").groupBy("a").agg(F.sum("documents").alias("documents"))
    other = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    a_of = F.shiftright("pair", 32).cast("int").alias("a")

    def vector(counts: DataFrame) -> np.ndarray:  # one number per id of the vocabulary
        table, out = counts.toArrow(), np.zeros(vocabulary, np.int64)
        out[table["a"].to_numpy()] = table["documents"].to_numpy()
        return out

    same_counts = vector(same)
    best = np.maximum(same_counts, vector(other.groupBy(a_of).agg(F.max("documents").alias("documents"))))
    # Counts add up to ``total``, so no more than COMMON_PAIRS pairs reach this share of it.
    total = other.agg(F.sum("documents")).first()[0] or 0
    often = other.where(F.col("documents") * COMMON_PAIRS >= total).toArrow().sort_by("pair")
    common, common_counts = np.append(often["pair"].to_numpy(), -1), np.append(often["documents"].to_numpy(), 0)

    def look_up(pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(common[:-1], pair)
        return common[at] == pair, common_counts[at]

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)
            for ids, times in (("same", "same_n"), ("pairs", "pairs_n")):
                id_, row = _column(batch, ids)
                n = _column(batch, times)[0].astype(np.int64)
                found, count, a = (True, same_counts[id_], id_) if ids == "same" else (*look_up(id_), id_ >> 32)
                np.add.at(sums[0], row, n * (found & (count == best[a])))
                np.add.at(sums[1], row, n * found * count)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("row", "doc_id", *facts, "groups_sha256")], pa.array(sums[0]), pa.array(sums[1])],
                ["row", "doc_id", *facts, "groups_sha256", "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, row = _column(batch, "pairs")
            left = ~look_up(pair)[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(row[left])), pa.array(pair[left]),
                 pa.array(_column(batch, "pairs_n")[0][left].astype(np.int64)), pa.array(best[pair[left] >> 32])],
                ["row", "pair", "n", "best"])

    found = rows.mapInArrow(
        known, f"row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    left = (rows.select("row", "pairs", "pairs_n").mapInArrow(rare, "row long, pair long, n long, best long")
            .join(other.where(F.col("documents") * COMMON_PAIRS < total), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("documents") == F.col("best"), F.col("n")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("n") * F.col("documents")).alias("more_sum")))
    per_row = found.join(left, "row", "left").select(
        "doc_id", *facts, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")

    used = np.flatnonzero(same_counts)
    alike = documents.sparkSession.createDataFrame(pa.table({
        "a": used.astype(np.int32), "b": _aligner(byte_level, pieces).same[used].astype(np.int32), "documents": same_counts[used]}))
    return per_row, alike.union(other.select(a_of, F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "documents"))


def run_align(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, groups and links between the two tokenizers of a folder (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    models = []
    for name in (BYTE_LEVEL, PIECES):
        with open(os.path.join(folder, name), "rb") as file:
            models.append(file.read())
    return align_corpus(read_table(spark, data_dir, "documents", "doc_id", "text"), *models)[0]
