"""The main text of web pages, by a linear-chain conditional random field.

A page is taken apart into its leaf blocks of text.  Each block has features of its
ancestors (elements, classes, ids) and of its text; the model labels all blocks of a
page together, as main text or not, and the best labelling is found by Viterbi.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm.labelled_pages import PAGES
from lakeworks.llm.tables import read_table

STEM = 6  # letters of a class or id that count, so that "comments" and "commentlist" are alike
# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead title tr ul".split())
# Elements whose content is no text of the page.
SELF_CLOSING = ("svg", "math")
HIDDEN_TAGS = ("script", "style", "template", "noscript", "iframe", "textarea", "svg", "math", "object", "canvas")

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_OPEN_VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|=\s*(["'])""")
_HIDDEN_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN_TAGS}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    text: str
    features: tuple[str, ...]
    main: bool  # as marked in a labelled page


@dataclass
class _Open:
    tag: str
    features: tuple[str, ...]
    main: bool


@dataclass
class _Reader:
    stack: list[_Open] = field(default_factory=lambda: [_Open("", (), False)])
    parts: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links
    in_link: bool = False
    blocks: list[Block] = field(default_factory=list)
    tags: Counter = field(default_factory=Counter)  # how many of each are open

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(unescape(raw) if "&" in raw else raw)
            self.linked += len(raw) if self.in_link else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.stack[-1]
            self.blocks.append(Block(text, top.features + _text_features(text, self.linked), top.main))
        self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if self.stack[-1].tag == "p" or (tag == self.stack[-1].tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option")):
            self.tags[self.stack.pop().tag] -= 1
        up = self.stack[-1]
        names = {w[:STEM] for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w} if attributes else ()
        new = (f"in {tag}", *(f"named {w}" for w in sorted(names)))
        self.tags[tag] += 1
        main = (up.main or "data-main" in attributes) and "data-other" not in attributes
        self.stack.append(_Open(tag, tuple(dict.fromkeys(up.features + new)), main))

    def close(self, tag: str) -> None:
        while self.tags[tag]:
            closed = self.stack.pop().tag
            self.tags[closed] -= 1
            if closed == tag:
                break


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    found = ["any", f"length {min(len(text).bit_length(), 10) // 2}"]
    if 2 * linked > len(text):
        found.append("links")
    if text[-1] in ".!?:\"”":
        found.append("stop")
    if "©" in text or "copyright" in text.lower():
        found.append("rights")
    return tuple(found)


def _tag_end(page: str, m: re.Match, last: dict[str, int]) -> int:
    """Where a tag ends: not at a ``>`` inside a quoted value."""
    end, since = m.end(), m.start(3)
    while quote := next((v for v in _OPEN_VALUE.finditer(page, since, end - 1) if v[1]), None):
        since = page.find(quote[1], end) + 1 if last[quote[1]] >= end else 0
        upto = page.find(">", since) + 1 if since and last[">"] >= since else 0
        if not upto:  # the quote or the tag never ends
            break
        end = upto
    return end


def blocks_of(page: str) -> list[Block]:
    """All leaf blocks with text, in page order, white space folded and references decoded."""
    r, at = _Reader(), 0
    last = {c: page.rfind(c) for c in "\"'>"}  # nothing is looked for beyond its last place
    while m := _TAG.search(page, at, last[">"] + 1):
        r.text(page[at:m.start()])
        at = m.end() if "=" not in (m[3] or "") else _tag_end(page, m, last)
        if not m[2]:
            continue
        tag, closing, attributes = m[2].lower(), bool(m[1]), page[m.start(3):at - 1]
        if tag in SELF_CLOSING and attributes.endswith("/"):
            continue
        if tag in _HIDDEN_END and not closing:
            end = _HIDDEN_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag in BLOCK_TAGS:
            r.end_block()
            if closing:
                r.close(tag)
            elif tag != "hr":
                r.open(tag, attributes)
        elif tag == "br":
            r.parts.append(" ")
        elif tag == "a":
            r.in_link = not closing
    r.text(page[at:])
    r.end_block()
    return r.blocks


class ChainModel:
    """A conditional random field with two labels: 1 is main text."""

    def __init__(self, weights: dict[str, float], moves: list[list[float]]):
        self.weights, self.moves = weights, moves  # of a feature for label 1; of a label after another

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely labels (Viterbi)."""
        weights, ((a, b), (c, d)) = self.weights, self.moves
        scores, back = (0.0, 0.0), []
        for i, block in enumerate(blocks):
            one = sum(weights.get(f, 0.0) for f in block.features)
            if i:
                zero_from, one_from = int(scores[1] + c > scores[0] + a), int(scores[1] + d > scores[0] + b)
                back.append((zero_from, one_from))
                scores = (max(scores[0] + a, scores[1] + c), max(scores[0] + b, scores[1] + d) + one)
            else:
                scores = (0.0, one)
        at = int(scores[1] > scores[0])
        labels = [at]
        for step in reversed(back):
            at = step[at]
            labels.append(at)
        return labels[::-1] if blocks else []


def train(pages: list[str], rounds: int = 300, rate: float = 0.3, decay: float = 0.01) -> ChainModel:
    """Fit the model to marked pages by gradient ascent on the penalised conditional likelihood."""
    chains = [blocks_of(p) for p in pages]
    names = sorted({f for chain in chains for b in chain for f in b.features})
    at = {name: i for i, name in enumerate(names)}
    inputs = []
    for chain in filter(None, chains):
        x = np.zeros((len(chain), len(names)))
        for i, b in enumerate(chain):
            x[i, [at[f] for f in b.features]] = 1
        inputs.append((x, np.array([int(b.main) for b in chain])))
    w, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen_w, seen_m = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        up_w, up_m = -decay * w, -decay * moves
        for x, y in inputs:
            state = np.stack([np.zeros(len(x)), x @ w], axis=1)
            forth, back = state.copy(), np.zeros_like(state)
            for i in range(1, len(x)):
                forth[i] += np.logaddexp.reduce(forth[i - 1][:, None] + moves, axis=0)
            for i in range(len(x) - 2, -1, -1):
                back[i] = np.logaddexp.reduce(moves + state[i + 1] + back[i + 1], axis=1)
            total = np.logaddexp.reduce(forth[-1])
            up_w += x.T @ (y - np.exp(forth[:, 1] + back[:, 1] - total))
            for i in range(1, len(x)):
                up_m -= np.exp(forth[i - 1][:, None] + moves + state[i] + back[i] - total)
                up_m[y[i - 1], y[i]] += 1
        seen_w += up_w**2
        seen_m += up_m**2
        w += rate * up_w / np.sqrt(seen_w)
        moves += rate * up_m / np.sqrt(seen_m)
    return ChainModel(dict(zip(names, w.tolist())), moves.tolist())


@lru_cache(1)
def default_model() -> ChainModel:
    return train(PAGES)


def main_text(page: str | None, model: ChainModel) -> str:
    """The article's blocks, one a line."""
    blocks = blocks_of(page or "")
    return "\n".join(b.text for b, label in zip(blocks, model.label(blocks)) if label)


def extract_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without main text, has an empty text.  Nothing is
    cut short; every row is handled alone.
    """
    model = model or default_model()
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page, model) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
