"""Licence notices found by templates with optional and replaceable regions.

A template is plain wording with markup: ``[[optional words]]`` may be missing and
``{{n}}`` stands for up to n words of any kind.  It is compiled into an automaton
over words, and a text has the licence where the automaton accepts: all other
wording must be there exactly, in order.  Case, spacing and punctuation don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm import words
from lakeworks.llm.tables import read_table

# Short notices whose every place is counted.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Wording of further notices and licence texts.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files [[(the "Software")]], to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice [[(including the next paragraph)]] shall be included in all copies or substantial portions of the
        Software.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: {{2}} Redistributions of source code must retain the above copyright notice, this list of conditions
        and the following disclaimer. {{2}} Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "gpl-2": "GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 2",
    "gpl-3": "GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 3",
    "apache-2": "Licensed under the Apache License, Version 2.0 [[(the License)]]",
    "cc-by": "licensed under [[a]] Creative Commons Attribution {{3}} License",
    "mpl-2": "subject to the terms of the Mozilla Public License, v. 2.0",
}
LEAD = 2  # fixed words that every template begins with


@dataclass
class Automaton:
    """States 0..n over words; ``steps[s]`` has the wanted word's hash (None: any word) and ``skips[s]`` the states reached for free."""

    label: str
    counted: bool
    steps: list[int | None]
    skips: list[list[int]]

    def accept(self, text: np.ndarray, start: int, end: int) -> int:
        """End of the shortest match from ``start``, or -1."""
        states = self._free({0})
        for i in range(start, end):
            states = self._free({s + 1 for s in states if s < len(self.steps) and self.steps[s] in (None, int(text[i]))})
            if len(self.steps) in states:
                return i + 1
            if not states:
                break
        return -1

    def _free(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states


def compile_template(label: str, template: str, counted: bool = False) -> Automaton:
    """Raises ValueError for markup that isn't closed or a template that doesn't begin with fixed words."""
    steps: list[int | None] = []
    skips: list[list[int]] = [[]]
    opened: list[int] = []

    def step(word: int | None) -> None:
        steps.append(word)
        skips.append([])

    for part in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", template):
        if part == "[[":
            opened.append(len(steps))
        elif part == "]]":
            if not opened:
                raise ValueError(f"{label}: a region is closed that wasn't opened")
            skips[opened.pop()].append(len(steps))
        elif part.startswith("{{"):
            for _ in range(int(part[2:-2])):
                skips[len(steps)].append(len(steps) + 1)
                step(None)
        else:
            for h in words.words_of(pa.array([part])).hashes.tolist():
                step(h)
    if opened:
        raise ValueError(f"{label}: a region isn't closed")
    if len(steps) < LEAD or None in steps[:LEAD] or any(skips[:LEAD]):
        raise ValueError(f"{label}: a template begins with {LEAD} fixed words at least")
    return Automaton(label, counted, steps, skips)


def _scan(text: np.ndarray, rows: np.ndarray, automata: list[Automaton]) -> Iterator[tuple[int, Automaton, int, int]]:
    """Row, automaton, first word and end of every match."""
    for a in automata:
        at = np.flatnonzero(text[:-1] == np.uint64(a.steps[0]))
        at = at[text[at + 1] == np.uint64(a.steps[1])]
        for i, row in zip(at.tolist(), (np.searchsorted(rows, at, "right") - 1).tolist()):
            end = a.accept(text, i, int(rows[row + 1]))
            if end > 0:
                yield row, a, i, end


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licences named or quoted in each row of ``documents`` (doc_id, text).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the places
    of ``phrases``; ``labels`` has those of ``templates`` too.  ``score`` is the share of
    the text's words inside any match.  A null or empty text has no words, no
    labels and score 0; every row is handled alone.
    """
    automata = [compile_template(k, t, True) for k, t in phrases.items()] + [compile_template(k, t) for k, t in templates.items()]
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                w = words.words_of(part.column("text"))
                found: dict[int, list] = {}
                for row, a, i, end in _scan(w.hashes, w.rows, automata):
                    found.setdefault(row, []).append((a, i - int(w.rows[row]), end - int(w.rows[row])))
                out = []
                for row, n in enumerate(np.diff(w.rows).tolist()):
                    matches = found.get(row, [])
                    base = [(i, a.label) for a, i, _ in matches if a.counted]
                    inside = {k for _, i, end in matches for k in range(i, end)}
                    out.append((n, len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                                ",".join(sorted({label for _, label in base})), ",".join(sorted({a.label for a, _, _ in matches})),
                                len(inside) / max(n, 1)))
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def run_find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents", "doc_id", "text"))
