"""Tokenising text lines the way Java's ``String.split(" ")`` does.

Rules: split at every U+0020; tabs, no-break spaces and other whitespace belong to
tokens. Leading and inner empty tokens are kept, trailing empty tokens are dropped,
so an empty line gives one empty token and a line of only spaces gives none. No case
folding, trimming or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(value: Column) -> Column:
    """Array of tokens of a line (see module rules)."""
    # rtrim removes only U+0020, which drops exactly the trailing empty tokens; a
    # line of only spaces trims to "" and would split into one empty token.
    only_spaces = value.rlike(r"^ +\z")
    return (F.when(only_spaces, F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(value), " ", -1)))
