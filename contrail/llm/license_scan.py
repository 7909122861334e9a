"""Licence notices in documents: which, how complete, and where.

Templates are cut into overlapping runs of words. Of each few neighbouring runs the one
with the smallest hash is kept (winnowing), and an inverted index leads from it to its
places in the templates. Texts are winnowed the same way, so any shared passage of
``RUN + WINDOW - 1`` words has a kept run in common. Where one is found, a sequence
alignment within a narrow band around that place reports the words matched.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import plain, text_blocks

RUN = 4
WINDOW = 2
BAND = 6  # words that may be missing or added between two aligned words

# Opening or complete wording of common licence notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy "
                 "of this software and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-notice": "This program is free software: you can redistribute it and/or modify it "
                  "under the terms of the GNU General Public License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 "
                 "International License",
}


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept runs of a text given as word numbers. Runs with an
    unknown word (-1) are never kept."""
    count = len(words) - RUN + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for i in range(RUN):
        hashes = (hashes ^ words[i:i + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    for i in range(RUN):
        hashes[words[i:i + count] < 0] = np.iinfo(np.uint64).max
    window = min(WINDOW, count)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    kept = np.unique(np.argmin(views, axis=1) + np.arange(len(views)))
    kept = kept[hashes[kept] < np.iinfo(np.uint64).max]
    return kept, hashes[kept]


def align(template: list[int], words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Longest common sequence of a template and the words near ``shift``, where template
    word i may pair with the words within ``BAND`` of i + shift. Returns the number of
    words matched and the first and last position in ``words``; of equally long ones, the
    one that ends first and spans least."""
    best: dict[int, tuple[int, int, int]] = {}  # by last position: (matched, first, last)
    top = (0, 0, 0)
    for i, word in enumerate(template):
        row = dict(best)
        for at in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            if words[at] != word:
                continue
            before = max((b for p, b in best.items() if at - 2 * BAND <= p < at),
                         key=lambda b: (b[0], b[1]), default=(0, at, at))
            found = (before[0] + 1, before[1], at)
            if (found[0], found[1]) > row.get(at, (0, 0, 0))[:2]:
                row[at] = found
            if found[0] > top[0] or found[0] == top[0] and found[1] > top[1] and at <= top[2]:
                top = found
        best = {p: b for p, b in row.items() if p >= i + shift - 3 * BAND}
    return top


class TemplateIndex:
    """Words and kept runs of all templates."""

    def __init__(self, templates: dict[str, str]):
        self.numbers: dict[str, int] = {}
        self.templates: list[tuple[str, list[int]]] = []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for name, text in templates.items():
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in plain(text).split()]
            if len(words) < RUN:
                raise ValueError(f"template {name} has fewer than {RUN} words")
            for position, code in zip(*winnow(np.array(words))):
                self.places[int(code)].append((len(self.templates), int(position)))
            self.templates.append((name, words))

    def scan(self, text: str, min_coverage: float) -> list[tuple]:
        """(template, coverage, matched words, first word, last word) per notice found."""
        words = np.concatenate([np.fromiter(
            (self.numbers.get(w, -1) for w in plain(block).split()), np.int64)
            for block in text_blocks(text)] or [np.zeros(0, np.int64)])
        found: dict[int, list[tuple]] = defaultdict(list)
        for position, code in zip(*winnow(words)):
            for number, offset in self.places.get(int(code), ()):
                name, template = self.templates[number]
                last = found[number][-1] if found[number] else None
                if last and position <= last[4]:
                    continue
                matched, start, end = align(template, words, int(position) - offset)
                coverage = matched / len(template)
                if coverage >= min_coverage:
                    found[number].append((name, coverage, matched, start, end))
        return [hit for hits in found.values() for hit in hits]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text",
                  min_coverage: float = 0.8) -> DataFrame:
    """One row per notice found: id, ``license``, ``coverage`` (matched share of the
    template's words), ``matched_words``, ``first_word`` and ``last_word`` (positions among
    the text's words of letters and digits, from 0).

    Templates with similar wording can match the same place; all are reported. Null and
    blank texts hold none; repeated rows give repeated findings. Templates are few and are
    sent to every task.
    """
    index = TemplateIndex(templates or NOTICES)
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = [id_col, "license", "coverage", "matched_words", "first_word", "last_word"]

    def scan(batches):
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch[id_col], batch[text_col])
                    if text for hit in index.scan(text, min_coverage)]
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col(id_col), F.col(text_col)).mapInPandas(
        scan, f"`{id_col}` {id_type}, license string, coverage double, matched_words int, "
              "first_word long, last_word long")
