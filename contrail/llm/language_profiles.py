"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams of one to three letters, by rank. A
document's own most frequent n-grams are compared with every profile: each adds the
distance between its two ranks, or the largest possible distance if the profile lacks
it. The language with the smallest sum wins.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
LONGEST = 3
CHAR_BITS = 21  # of a code point; three fit into a 64-bit number
BLOCK = 1 << 20  # characters counted at once
ABSENT = 1 << 40  # rank of an n-gram that a profile lacks

GAP = 1  # stands for anything between words

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Per code point its small letter, or ``GAP`` if it is no letter."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else GAP for c in chars),
                       np.int64, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a text as numbers, and how often each occurs. Words are runs of
    letters; an n-gram may include the gap before or after its word, not one inside."""
    found, counts = [], []
    for start in range(0, len(text), BLOCK):
        piece = text[max(0, start - LONGEST + 1):start + BLOCK]
        codes = _letters()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        if start == 0:
            codes = np.concatenate([[GAP], codes])
        if start + BLOCK >= len(text):
            codes = np.concatenate([codes, [GAP]])
        new = 0 if start == 0 else LONGEST - 1  # n-grams that end before it are counted
        one, two = codes[new:], codes[max(0, new - 1):]
        pairs = (two[:-1] << CHAR_BITS | two[1:])[np.maximum(two[:-1], two[1:]) > GAP]
        triples = (codes[:-2] << 2 * CHAR_BITS | codes[1:-1] << CHAR_BITS | codes[2:])[
            codes[1:-1] > GAP]
        unique, count = np.unique(np.concatenate([one[one > GAP], pairs, triples]),
                                  return_counts=True)
        found.append(unique)
        counts.append(count)
    if len(found) < 2:
        return (found[0], counts[0]) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    unique, place = np.unique(np.concatenate(found), return_inverse=True)
    return unique, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams by rank; equal counts by ascending number."""
    if len(grams) > size:  # only those that can reach the list need sorting
        kept = counts >= np.partition(counts, -size)[-size]
        grams, counts = grams[kept], counts[kept]
    return grams[np.lexsort((grams, -counts))][:size]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language over all given documents.
    Rows with a null text or language are ignored; no rows give no profiles."""
    def count(batches):
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, parts in texts.items():
                grams, counts = ngrams(" ".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                     pa.array(counts)], ["lang", "gram", "n"])

    counts = (docs.select(F.col(lang_col), F.col(text_col)).dropna()
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in rows.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Profiles ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.size = size
        self.langs = sorted(profiles)
        self.grams = np.unique([g for grams in profiles.values() for g in grams])
        # Ranks by n-gram and language; the last row is for n-grams that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), ABSENT)
        for column, lang in enumerate(self.langs):
            places = np.searchsorted(self.grams, profiles[lang])
            self.ranks[places, column] = np.arange(len(places))

    def closest(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 at distance 0, 0 at the largest possible distance."""
        own = most_frequent(*ngrams(text or ""), self.size)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        place = np.searchsorted(self.grams, own)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != own] = -1
        out = np.abs(self.ranks[place] - np.arange(len(own))[:, None])
        distances = np.minimum(out, self.size).sum(axis=0)
        best = int(np.argmin(distances))
        return self.langs[best], float(1 - distances[best] / (self.size * len(own)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
                       text_col: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Per row its id, ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as is everything if
    there are no profiles. Languages at equal distance: the first by name. The profiles go
    to every task; their size is ``size`` numbers per language.
    """
    guess_type = "lang_pred string, score double"

    @F.pandas_udf(guess_type)
    def guess(texts: pd.Series) -> pd.DataFrame:
        known = Profiles(profiles, size)
        return pd.DataFrame([known.closest(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.col(id_col), guess(F.col(text_col)).alias("guess")).select(
        id_col, "guess.*")


def identify_from_labelled(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn profiles from ``labelled`` and identify all of ``docs`` with them."""
    return identify_languages(docs, learn_profiles(labelled, text_col, lang_col), id_col, text_col)
