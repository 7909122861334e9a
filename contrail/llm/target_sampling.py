"""Documents that resemble a target text collection, by importance resampling.

Texts are described by hashed runs of words. Each bucket's gain says how much more often its
features occur in the target than in the documents, a document's weight is the sum of its
features' gains, and documents are drawn by weight plus Gumbel noise, which is a weighted
sample without replacement.

Words come from an untrained regular-expression split that returns them with their offsets.
Each distinct part between blanks is split once per worker; the offsets say which part a word
belongs to, and windows over the words of a text give its features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from contrail.llm.common import materialise
from contrail.operators.ranking import rank_within_groups

LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of lower-cased text; all non-ASCII too
BUCKETS = 10_000
MAX_PARTS = 300_000  # distinct parts that a worker remembers
BLOCK_CHARS = 1 << 20


class SplitWords:
    """The words of texts as CRC-32 numbers. Remembers the parts it has split."""

    def __init__(self, pattern: str = LETTERS_AND_DIGITS):
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.parts: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)  # of each part's words in the two rows below
        self.crc = np.zeros(0, np.uint32)
        self.spaced: list[bytes] = []  # each word behind a blank, to go on from a word before

    def _learn(self, parts: list[str]) -> None:
        text = "\n".join(parts)
        found = self.splitter.pre_tokenize_str(text)
        starts = np.fromiter((start for _, (start, _) in found), np.int64, len(found))
        ends = np.cumsum([len(p) + 1 for p in parts])
        n_words = np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(parts))
        words = [word.encode() for word, _ in found]
        self.parts.update(zip(parts, range(len(self.parts), len(self.parts) + len(parts))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_words)])
        self.crc = np.concatenate([self.crc, np.fromiter(map(zlib.crc32, words), np.uint32,
                                                         len(words))])
        self.spaced += [b" " + word for word in words]

    def words(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Per text the numbers of its words, in order."""
        rows = [t.split(" ") for t in texts]
        new = list(set(chain.from_iterable(rows)).difference(self.parts))
        for i in range(0, len(new), 1000):
            self._learn(new[i:i + 1000])
        for row in rows:
            part = np.fromiter(map(self.parts.__getitem__, row), np.int64, len(row))
            count = self.starts[part + 1] - self.starts[part]
            ends = np.cumsum(count)
            yield np.arange(ends[-1]) + np.repeat(self.starts[part] - ends + count, count)

    def features(self, words: np.ndarray, max_words: int) -> np.ndarray:
        """CRC-32 of every run of 1 to ``max_words`` words, joined by one blank."""
        crc = self.crc[words]
        found = [crc]
        if max_words > 1:
            spaced = [self.spaced[w] for w in words.tolist()]
        for more in range(1, min(max_words, len(words))):
            crc = np.fromiter(map(zlib.crc32, spaced[more:], crc.tolist()), np.uint32)
            found.append(crc)
        return np.concatenate(found)


_split: SplitWords | None = None  # kept by a Python worker from one task to the next


def _features(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[tuple]:
    """Ids of some rows, and per row the number of words and the features. Capitals A to Z
    count as small letters; a null text has no words."""
    global _split
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or b"")
            if size >= BLOCK_CHARS or i + 1 == len(texts):
                if _split is None or len(_split.parts) > MAX_PARTS:
                    _split = SplitWords()
                block = [(t or b"").lower().decode() for t in texts[start:i + 1]]
                yield batch.column(0).slice(start, len(block)), (
                    (len(words), _split.features(words, max_words))
                    for words in _split.words(block))
                start, size = i + 1, 0


def feature_counts(texts: DataFrame, text_col: str = "text", max_words: int = 1,
                   buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. One number per bucket comes to
    the driver."""
    def count(batches):
        counts = np.zeros(buckets, np.int64)
        for _, rows in _features(batches, max_words):
            for _, features in rows:
                counts += np.bincount(features % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    found = (texts.select(F.lit(0), text_col).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of how much likelier the target has it, rounded
    down; each bucket counts once more than it was seen."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                       max_words: int = 1, buckets: int = BUCKETS, seed: int = 2024,
                       id_col: str = "doc_id", text_col: str = "text",
                       target_text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_features``, ``weight``, ``score`` and ``rank`` in the sample.

    The sample holds ``percent`` percent, rounded down, of the documents with at least
    ``min_words`` words: those of the highest scores, ties to the smaller id. All others have
    a null rank. The noise depends on the seed and the id alone, so reruns agree, and repeated
    rows have equal scores and ranks of their own. A null id is drawn like an empty one. Null
    texts have no features and weight 0. An empty table gives no rows; with an empty target
    the weights only tell rare features from frequent ones.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        feature_counts(docs, text_col, max_words, buckets),
        feature_counts(target, target_text_col, max_words, buckets)))

    def weigh(batches):
        for ids, rows in _features(batches, max_words):
            found = np.array([(n, len(features), gains.value[features % buckets].sum())
                              for n, features in rows], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.T.copy())],
                                             ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(2 ** 32))))
    scored = materialise(
        docs.select(id_col, text_col)
        .mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise))
    enough = F.col("n_words") >= min_words
    size = scored.filter(enough).count() * percent // 100
    ranked = rank_within_groups(scored.filter(enough), [], [F.desc("score"), "id"])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    return ranked.unionByName(scored.filter(~enough), allowMissingColumns=True).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
