"""Text quality by the votes of similar labelled documents.

A document is described by hashed character trigrams and a few traits of its form. On a
bounded sample of labelled documents these are weighted by rarity and reduced to a few
latent dimensions. Every document's cosine with every sampled one is then computed in
blocks, and its nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import text_blocks

BUCKETS = 2048  # hashed trigrams
TRAITS = 5
TRAIT_LEVELS = 16
TERMS = BUCKETS + TRAITS * TRAIT_LEVELS
TRAIT_WEIGHT = 0.25  # of a document's length that each trait makes up
LATENT = 48
NEIGHBOURS = 25
SAMPLE = 4096
BLOCK = 512  # documents compared at once


def _traits(text: str) -> list[float]:
    """Shares, 0 to 1: length, repeated words, capitals, symbols, words that follow
    themselves."""
    chars = len(text)
    if not chars:
        return [0.0] * TRAITS
    words, doubled, distinct, last = 0, 0, Counter(), None
    for block in text_blocks(text):
        part = block.split()
        words += len(part)
        distinct.update(part)
        doubled += sum(a == b for a, b in zip(part, part[1:])) + (part[:1] == [last])
        last = part[-1] if part else last
    letters = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    capitals = np.count_nonzero((letters >= 65) & (letters <= 90))
    symbols = np.isin(letters, np.frombuffer(b"#*$%&|<>!", np.uint8)).sum()
    return [min(1.0, np.log2(1 + words) / 16), 1 - len(distinct) / max(words, 1) ** 0.9
            if words else 0.0, capitals / chars, min(1.0, 5 * symbols / chars),
            doubled / max(words, 1)]


def describe(text: str | None) -> np.ndarray:
    """Term weights of one text: square roots of trigram counts, scaled to length 1, and
    one term per trait for the level it has."""
    text = text or ""
    weights = np.zeros(TERMS, np.float32)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    if len(codes) > 2:
        mixed = (codes[:-2] * np.uint32(31) + codes[1:-1]) * np.uint32(1009) + codes[2:]
        buckets = (mixed * np.uint32(2654435761)) >> np.uint32(21)
        counts = np.bincount(buckets, minlength=BUCKETS)
        weights[:BUCKETS] = np.sqrt(counts / counts.sum())
    for trait, share in enumerate(_traits(text)):
        level = int(np.sqrt(min(max(share, 0.0), 1.0)) * (TRAIT_LEVELS - 1))
        weights[BUCKETS + trait * TRAIT_LEVELS + level] = TRAIT_WEIGHT
    return weights


@dataclass
class LabelledSpace:
    """Latent vectors of the labelled sample, and how to reach them from terms."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> LabelledSpace:
        rarity = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
        weighted = terms * rarity.astype(np.float32)
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        projection = rarity[:, None].astype(np.float32) * axes[:, -LATENT:].astype(np.float32)
        return cls(projection, cls.unit(terms @ projection), labels.astype(np.float32))

    @staticmethod
    def unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def votes(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by cosine."""
        cosines = self.unit(terms @ self.projection) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(cosines, -count, axis=1)[:, -count:]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6) ** 8
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def fit_space(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality",
              sample: int = SAMPLE) -> LabelledSpace | None:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids. None
    without labels.

    The sample is chosen from ids and labels alone and is broadcast to the texts. The terms of
    its texts, about 8 KB each, come to the driver; the texts don't. Of repeated ids one row
    counts, of contradicting labels the higher one.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("chosen")).agg(
        F.max(F.col(label_col).cast("int")).alias("label"))
    chosen = known.join(docs.select(F.col(id_col).alias("chosen")), "chosen", "left_semi").orderBy(
        F.xxhash64("chosen"), "chosen").limit(sample)

    def terms(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(2)[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(1).slice(row, 1),
                     pa.array([describe(text).tobytes()], pa.binary())], ["id", "label", "terms"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = (docs.select(id_col, text_col)
             .join(F.broadcast(chosen), F.col(id_col) == F.col("chosen"))
             .select("chosen", "label", text_col)
             .mapInArrow(terms, f"id {kind}, label int, terms binary")
             .dropDuplicates(["id"]).toArrow().sort_by("id"))
    if not found.num_rows:
        return None
    matrix = np.frombuffer(b"".join(found["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
    return LabelledSpace.fit(matrix, found["label"].to_numpy())


def score_quality(docs: DataFrame, space: LabelledSpace | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row its id and ``score``, 0 to 1: higher if label 1 is likelier.

    Null texts count as empty ones, which are scored like any other. Without a space every
    score is 0.5. The space is broadcast; at the default sample it takes about 1.2 MB.
    """
    if space is None:
        return docs.select(id_col, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(space)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.votes(np.stack([describe(t) for t in texts[i:i + BLOCK]]))
                 for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.select(F.col(id_col), F.least(F.greatest(score(text_col), F.lit(0.0)), F.lit(1.0))
                       .alias("score"))
