"""Benchmark items that occur in documents, exactly or with a few edits.

If a text holds an item with at most ``k`` edits (inserted, dropped or changed
characters), at least one of any ``k + 1`` pieces of the item occurs unchanged. One
automaton of all pieces scans each document once; around every piece found, the
bit-parallel edit distance of Myers checks the whole item. Both sides are compared as
small letters and digits with single blanks between words.

If n neighbouring pieces hold fewer than n edits together and are cut in two, one part
holds fewer edits than it has pieces. So the whole item is halved again and again, and a
piece found by chance fails already with its neighbours; the whole item is compared only
where it nearly fits.

Short items would fit by chance with edits. They are one piece and must occur unchanged,
from one word boundary to another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import free_name, materialise, plain

# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without blanks between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff"
                      "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
                      "\U00020000-\U0003ffff]")
MATCHES = "item_id {item_type}, edits int, match_start long, match_end long"


def word_boundary(text: str, at: int) -> bool:
    """Whether a word can begin or end before character ``at`` of a plain text."""
    around = text[max(0, at - 1):at + 1]
    return len(around) < 2 or " " in around or bool(UNSPACED.search(around))


def edit_ends(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of ``pattern`` to any part of ``text`` and where that part
    ends (the first such end), or None if it is over ``budget``."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, (size, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | ~(horizontal | up) & full
        fall = up & horizontal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if score < best[0]:
            best = (score, end)
    return best if best[0] <= budget else None


@cache
def neighbours(pieces: int) -> list[list[tuple[int, int]]]:
    """For each of ``pieces`` pieces the ranges (first, end) that hold it when all are halved
    down to single ones: the smallest first, without the piece alone and without all."""
    held: list[list[tuple[int, int]]] = [[] for _ in range(pieces)]
    ranges = [(0, pieces)]
    for first, end in ranges:
        if end - first > 1:
            middle = (first + end) // 2
            ranges += [(first, middle), (middle, end)]
            for piece in range(first, end) if end - first < pieces else ():
                held[piece].insert(0, (first, end))
    return held


@dataclass
class Item:
    item_id: object
    text: str
    cuts: list[int]  # where its pieces begin, and its end
    whole_words: bool = False  # must begin and end at word boundaries

    @property
    def pieces(self) -> int:
        return len(self.cuts) - 1

    def near(self, text: str, found_at: int, piece: int, first: int, end: int) -> tuple[int, int]:
        """Where the pieces from ``first`` to before ``end`` could lie in ``text``, given
        that number ``piece`` of the item is found at ``found_at``."""
        edits = end - first - 1
        start = found_at - (self.cuts[piece] - self.cuts[first]) - edits
        stop = found_at + self.cuts[end] - self.cuts[piece] + edits
        return max(0, start), min(stop, len(text))

    def fits(self, text: str, found_at: int, piece: int) -> bool:
        """Whether the pieces around one that was found allow the whole item there."""
        if self.whole_words:
            return word_boundary(text, found_at) and word_boundary(text, found_at + len(self.text))
        for first, end in neighbours(self.pieces)[piece]:
            part = self.text[self.cuts[first]:self.cuts[end]]
            start, stop = self.near(text, found_at, piece, first, end)
            if not edit_ends(part, text[start:stop], end - first - 1):
                return False
        return True


@dataclass
class ItemIndex:
    """A block of items and where each piece of text stands in them."""

    items: list[Item] = field(default_factory=list)
    pieces: dict[str, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    @classmethod
    def of(cls, rows: list[tuple[object, str]], error_rate: float, min_piece: int,
           min_chars: int) -> ItemIndex:
        index = cls()
        for item_id, text in rows:
            text = plain(text or "")
            short = len(text) < min_chars
            if short:
                text = text.strip()
                if not text:
                    continue
            pieces = 1 if short else max(
                1, min(int(len(text) * error_rate) + 1, len(text) // min_piece))
            cuts = [len(text) * i // pieces for i in range(pieces + 1)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                index.pieces[text[start:end]].append((len(index.items), piece))
            index.items.append(Item(item_id, text, cuts, short))
        return index

    def automaton(self):
        words = ahocorasick.Automaton()
        for piece, places in self.pieces.items():
            words.add_word(piece, (len(piece), places))
        words.make_automaton()
        return words

    def matches(self, words, text: str) -> list[tuple]:
        """(item id, edits, start, end) per item found in an already plain text."""
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for end, (length, places) in words.iter(text):
            found_at = end + 1 - length
            for number, piece in places:
                item, spans = self.items[number], windows[number]
                start, stop = item.near(text, found_at, piece, 0, item.pieces)
                if spans and spans[-1][0] <= start and stop <= spans[-1][1]:
                    continue
                if item.fits(text, found_at, piece):
                    if spans and start <= spans[-1][1]:
                        spans[-1] = [min(start, spans[-1][0]), max(stop, spans[-1][1])]
                    else:
                        spans.append([start, stop])
        found = []
        for number, spans in windows.items():
            item = self.items[number]
            hits = [(*hit, start) for start, stop in spans
                    if (hit := edit_ends(item.text, text[start:stop], item.pieces - 1))]
            if hits:
                edits, end, start = min(hits)
                back = edit_ends(item.text[::-1], text[start:start + end][::-1], edits)
                found.append((item.item_id, edits, start + end - back[1], start + end))
        return found


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", error_rate: float = 0.08, min_piece: int = 12,
               min_chars: int = 40, items_per_scan: int = 20_000) -> DataFrame:
    """One row per document and item that occurs in it within the item's edit budget.

    The budget is ``error_rate`` of the item's characters, but so few edits that the item
    can be cut into one piece more, each of ``min_piece`` or more characters.
    ``match_start`` and ``match_end`` count characters of the plain form of the text (see :func:`plain`) at the closest occurrence. Items of
    fewer than ``min_chars`` plain characters match only unchanged and as whole words; an
    item of one common word is thus found in every text that has it. Null and blank items
    and texts match nothing.
    Repeated document rows give repeated matches; equal items are each reported.

    Items are taken in blocks of ``items_per_scan``, with one scan of the documents for
    each block, so that neither the driver nor a task holds more items than that.
    """
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    blocks = -(-items.count() // items_per_scan) or 1
    if blocks > 1:
        items = materialise(items.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))))
    found = None
    for block in range(blocks):
        part = items.filter(F.col("block") == block) if blocks > 1 else items
        index = ItemIndex.of([(r["item_id"], r["text"]) for r in part.collect()],
                             error_rate, min_piece, min_chars)
        matches = _scan(docs.select(F.col(id_col), F.col(text_col)), index, item_type)
        found = matches if found is None else found.union(matches)
    return found


def _scan(docs: DataFrame, index: ItemIndex, item_type: str) -> DataFrame:
    id_col, text_col = docs.columns
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = [id_col, "item_id", "edits", "match_start", "match_end"]

    def scan(batches):
        words = index.automaton()
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch[id_col], batch[text_col])
                    if text and index.items for match in index.matches(words, plain(text))]
            yield pd.DataFrame(rows, columns=columns)

    return docs.mapInPandas(scan, f"`{id_col}` {id_type}, " + MATCHES.format(item_type=item_type))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold an item; options as in
    :func:`find_items`. Rows with a null id always stay."""
    found_id = free_name(docs, "found_id")
    found = find_items(docs, items, id_col, **options).select(
        F.col(id_col).alias(found_id)).distinct()
    return docs.join(found, F.col(id_col) == F.col(found_id), "left_anti")
