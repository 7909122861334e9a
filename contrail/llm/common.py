"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.config import checkpoint_root

# Words are runs of anything but the six ASCII blanks (space, tab, line feed,
# vertical tab, form feed, carriage return).
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"

_BLANK = re.compile(rf"[{BLANKS}]")
_BLANK_BYTES = re.compile(rb"[ \t\n\x0b\f\r]")


def word_count(text: Column) -> Column:
    """Number of words of a text as long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, so later
    steps neither repeat the work before it nor depend on a single executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if it is counted to hold at most ``max_rows`` rows;
    otherwise unchanged, and the join shuffles. Pass a materialised frame of short rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def text_blocks(text, size: int = 1 << 20) -> Iterator:
    """Cut a str or bytes at blanks into pieces of about ``size``, so that a very long
    text is never held as one list of words. Joined, the pieces are the text."""
    blank = _BLANK_BYTES if isinstance(text, bytes) else _BLANK
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            cut = blank.search(text, end)
            end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


@cache
def _plain_chars() -> np.ndarray:
    """Per code point the code point of its small letter or digit, else of a blank."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalnum() else 32 for c in chars),
                       np.uint32, 0x110000)


def plain(text: str) -> str:
    """Small letters and digits, one blank between words and around the text."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    codes = _plain_chars()[codes]
    kept = codes != 32
    kept[1:] |= codes[:-1] != 32
    kept[0] = True
    return codes[kept].tobytes().decode("utf-32-le")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
