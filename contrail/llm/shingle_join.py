"""Documents that share most of their word shingles: an exact Jaccard self-join.

Two documents are linked when their sets of distinct shingles have at least a given Jaccard
similarity, and a group is everything that links connect.

1. Shingles are dealt out by hash and counted over the distinct sets. A set's partner must
   hold most of its shingles, so a set with too few shared ones has none; most end here.
2. A linked pair also meets at one of the rarest shared shingles of both. Sets that meet there
   form a candidate cluster.
3. In each cluster an inverted index answers a T-occurrence search by DivideSkip: the short
   lists of a set are merged by a heap, the sets found often enough are looked up in the long
   lists by binary search, and those that reach the required overlap are linked.

A link that is still missing has an end outside the largest group found so far. So in a large
cluster a few sets are first compared with all others, and only sets outside the largest group
need a search: many variants of one text cost little.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import materialise, text_blocks
from contrail.llm.graph import components

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MARK_BYTES = 6  # of a shingle's hash that are sent, beside its bucket
BUCKET_BYTES = 32 << 20  # of text whose shingles one bucket holds
CLUSTER_MARKS = 4_000_000  # shingles of a cluster that one search holds
PIVOTS = 16
LONG_LISTS = 0.001  # DivideSkip's weight of looking up against merging


def shingle_set(text: bytes | None, words_per_shingle: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles. Capitals A to Z count as small
    letters; fewer words than a shingle has are one shingle, no words give none."""
    hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, block.split()), np.uint64)
              for block in text_blocks((text or b"").lower())]
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    if not len(words):
        return words
    size = min(words_per_shingle, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = mixed * MULTIPLIER + words[i:i + count]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _set_key(shingles: np.ndarray) -> int:
    """What equal sets have in common."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _describe(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``id``, ``key`` of the shingle set and ``n_shingles`` per row."""
    def describe(batches):
        for batch in batches:
            sets = (shingle_set(t, size) for t in batch.column(1).cast(pa.binary()).to_pylist())
            found = np.array([(_set_key(s), len(s)) for s in sets], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T.copy())],
                                             ["id", "key", "n_shingles"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        describe, f"id {kind}, key long, n_shingles long")


def _deal_out(docs: DataFrame, text_col: str, size: int, buckets: int) -> DataFrame:
    """All shingles by bucket. A row packs those that some documents have in one bucket: per
    document its key, set size and number of shingles there, then the shingles."""
    def deal(batches):
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            step = max(1, len(texts) * (16 << 20) // max(1, texts.nbytes))
            for start in range(0, len(texts), step):
                sets = {}
                for text in texts[start:start + step].to_pylist():
                    shingles = shingle_set(text, size)
                    if len(shingles):
                        sets[_set_key(shingles)] = shingles
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets.values()])
                marks, bucket = np.divmod(np.concatenate(list(sets.values())), np.uint64(buckets))
                owner = np.repeat(np.arange(len(sizes)), sizes)
                keys = np.fromiter(sets, np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                for part in np.split(order, cuts):
                    held, counts = np.unique(owner[part], return_counts=True)
                    packed = marks[part].view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES]
                    about = np.stack([keys[held], sizes[held], counts])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(bucket[part[0]])]), pa.array([about.tobytes()]),
                         pa.array([packed.tobytes()])], ["bucket", "about", "marks"])
    return docs.select(text_col).mapInArrow(deal, "bucket long, about binary, marks binary")


def _shared_in_bucket(bucket: int, rows: list[tuple[bytes, bytes]],
                      buckets: int) -> pa.RecordBatch:
    """The shingles that several sets have, each with the key and size of every such set. The
    top six bits of a shingle's number say how many sets have it, so rarer ones come first."""
    about = np.concatenate([np.frombuffer(a, np.int64).reshape(3, -1) for a, _ in rows], axis=1)
    packed = np.frombuffer(b"".join(m for _, m in rows), np.uint8).reshape(-1, MARK_BYTES)
    marks = np.zeros((len(packed), 8), np.uint8)
    marks[:, :MARK_BYTES] = packed
    marks = marks.view(np.int64).ravel()
    owner = np.repeat(np.arange(about.shape[1]), about[2])
    order = np.argsort(marks)
    again = np.diff(marks[order]) == 0
    order = order[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
    marks, keys, sizes = marks[order], about[0][owner[order]], about[1][owner[order]]
    order = np.lexsort((keys, marks))  # equal sets count once
    marks, keys, sizes = marks[order], keys[order], sizes[order]
    first = np.ones(len(marks), bool)
    first[1:] = (np.diff(marks) != 0) | (np.diff(keys) != 0)
    marks, keys, sizes = marks[first], keys[first], sizes[first]
    _, place, holders = np.unique(marks, return_inverse=True, return_counts=True)
    holders = holders[place]
    number = (marks * buckets + bucket) & ((1 << 57) - 1)
    number |= np.log2(holders).astype(np.int64) << 57
    shared = holders > 1
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[shared]), pa.array(sizes[shared]), pa.array(number[shared])],
        ["key", "n", "mark"])


def _sets_with_partners(docs: DataFrame, text_col: str, size: int, percent: int) -> DataFrame:
    """``key``, ``n`` and the shared shingles ``marks``, rarest first, of every distinct set
    that shares enough shingles with others to have a partner."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def shared(batches):
        rows = ((b, a, m) for batch in batches for b, a, m in zip(
            *(column.to_pylist() for column in batch.columns)))
        for bucket, group in groupby(rows, lambda row: row[0]):
            yield _shared_in_bucket(bucket, [row[1:] for row in group], buckets)

    found = (_deal_out(docs, text_col, size, buckets)
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(shared, "key long, n long, mark long")
             .groupBy("key", "n").agg(F.array_sort(F.collect_list("mark")).alias("marks")))
    return materialise(found.filter(F.size("marks") * 100 >= F.col("n") * percent))


class SetIndex:
    """An inverted index over sets of shingles (``marks`` of all sets in one row)."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, marks: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        self.ends = np.cumsum(counts)
        _, self.marks = np.unique(marks, return_inverse=True)
        owner = np.repeat(np.arange(len(sizes)), counts)
        self.owners = owner[np.argsort(self.marks, kind="stable")]  # lists, one after another
        self.list_ends = np.cumsum(np.bincount(self.marks))

    def _own(self, i: int) -> np.ndarray:
        return self.marks[self.ends[i - 1] if i else 0:self.ends[i]]

    def _enough(self, i: int) -> np.ndarray:
        """Shingles that each set must share with set ``i`` to be linked with it."""
        return -(-self.percent * (self.sizes + self.sizes[i]) // (100 + self.percent))

    def compare_with_all(self, i: int) -> np.ndarray:
        """Sets linked with set ``i``, by its overlap with every set."""
        held = np.zeros(len(self.list_ends), bool)
        held[self._own(i)] = True
        upto = np.concatenate([[0], np.cumsum(held[self.marks])])
        overlap = np.diff(upto[np.concatenate([[0], self.ends])])
        return np.flatnonzero(overlap >= self._enough(i))

    def search(self, i: int) -> np.ndarray:
        """Sets linked with set ``i``, by DivideSkip."""
        need = -(-self.percent * int(self.sizes[i]) // 100)  # whatever the other's size
        lists = sorted((self.owners[self.list_ends[m - 1] if m else 0:self.list_ends[m]]
                        for m in self._own(i)), key=len)
        n_long = min(need - 1, int(need / (LONG_LISTS * np.log2(len(lists[-1])) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        found = np.array([(other, overlap) for other, times in groupby(heapq.merge(
            *(s.tolist() for s in short))) if (overlap := sum(1 for _ in times)) >= need - n_long
            and other != i], np.int64).reshape(-1, 2)
        enough = self._enough(i)[found[:, 0]]
        for left, held in zip(range(len(long), 0, -1), long):
            able = found[:, 1] + left >= enough
            found, enough = found[able], enough[able]
            if not len(found):
                break
            at = np.minimum(np.searchsorted(held, found[:, 0]), len(held) - 1)
            found[:, 1] += held[at] == found[:, 0]
        return found[found[:, 1] >= enough, 0]


def link_sets(sizes: np.ndarray, counts: np.ndarray, marks: np.ndarray,
              percent: int) -> np.ndarray:
    """Per set the number of the first set of its group."""
    index = SetIndex(sizes, counts, marks, percent)
    group = np.arange(len(sizes))

    def join(i: int, others: np.ndarray) -> None:
        joined = np.unique(np.append(group[others], group[i]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]

    if len(sizes) > PIVOTS:
        for _ in range(PIVOTS):
            alone = np.flatnonzero(np.bincount(group, minlength=len(group))[group] == 1)
            if not len(alone):
                break
            join(alone[0], index.compare_with_all(alone[0]))
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero(group != largest):
        join(i, index.search(i))
    return group


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the keys of ``sets`` that connect all linked ones."""
    need = F.ceil(F.col("n") * percent / 100)
    rarest = sets.select("key", F.explode(F.slice(
        "marks", F.lit(1), (F.size("marks") - need + 1).cast("int"))).alias("mark"))
    hubs = rarest.groupBy("mark").agg(F.min("key").alias("hub"), F.count(F.lit(1)).alias("n"))
    meetings = rarest.join(hubs.filter("n > 1"), "mark").select(
        F.col("key").alias("a"), F.col("hub").alias("b"))
    clusters = materialise(components(meetings).withColumnRenamed("node", "key"))
    sets = sets.join(clusters, "key")
    # A cluster too large for one search is cut into blocks, and every two of them meet.
    blocks = sets.groupBy("root").agg(
        F.ceil(F.sum(F.size("marks")) / CLUSTER_MARKS).cast("int").alias("blocks"))
    sets = sets.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), i -> i <> own or blocks = 1)"))
    sets = sets.withColumn("other", other).select(
        "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "key", "n", "marks")

    def search(batches):
        def linked(parts):
            table = pa.Table.from_batches(parts).combine_chunks()
            keys, sizes = table["key"].to_numpy(), table["n"].to_numpy()
            marks = table["marks"].combine_chunks()
            group = link_sets(sizes, marks.value_lengths().to_numpy(),
                              marks.flatten().to_numpy(), percent)
            found = np.flatnonzero(group != np.arange(len(group)))
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[group[found]]), pa.array(keys[found])], ["a", "b"])

        parts, current = [], None
        for batch in batches:
            task = np.stack([batch.column(c).to_numpy() for c in range(3)])
            cuts = np.flatnonzero((np.diff(task) != 0).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                if parts and current != tuple(task[:, start]):
                    yield linked(parts)
                    parts = []
                current = tuple(task[:, start])
                parts.append(batch.slice(start, end - start))
        if parts:
            yield linked(parts)

    return (sets.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
            .mapInArrow(search, "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per row its id, ``n_shingles`` (distinct ones) and ``component_id``: the smallest id
    among all documents that links of at least ``percent`` percent similarity connect with it.

    Null and blank texts have no shingles and are linked with nothing, also not with each
    other; their component is their own id. Repeated rows stay repeated. A null id names a
    component only if no other id is in it. An empty table gives no rows. Shingles are
    compared by 64-bit hashes.
    """
    described = materialise(_describe(docs, id_col, text_col, words_per_shingle))
    some = described.filter("n_shingles > 0")
    links = _links(_sets_with_partners(docs, text_col, words_per_shingle, percent), percent)
    roots = components(links)
    first = some.groupBy("key").agg(F.min("id").alias("first_id"))
    grouped = materialise(first.join(roots, first.key == roots.node, "left").select(
        "key", "first_id", F.coalesce("root", "key").alias("root")))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(named, "root").select("key", "component_id")
    alone = described.filter("n_shingles = 0").withColumn("component_id", F.col("id"))
    return some.join(named, "key").unionByName(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id")
