"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A document's 64-bit fingerprint sets each bit that more than half of its word
shingles' hashes set. Two documents are linked when their fingerprints differ in few
bits, and a group is everything that links connect.

Finding the links: two fingerprints that differ in at most ``2t + 1`` bits differ in at
most ``t`` bits in their low or in their high half. Of each half, 31 bits are covered by
the Hamming code [31, 26], whose 2^26 code words serve as anchors: every value lies
within one bit of exactly one anchor. Each fingerprint goes to every anchor within
``1 + t`` bits, so a linked pair meets at the anchor nearest to either of the two.
Only distinct fingerprints are sent, 31 short rows each for 2 or 3 differing bits, so
exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import free_name, materialise, text_blocks
from contrail.llm.graph import components

SEED = 42
CODE_BITS = 31


def _shingle_hashes(text: bytes, words_per_shingle: int) -> Iterator[np.ndarray]:
    carried: list[bytes] = []
    sent = False
    for block in text_blocks(text.lower()):
        words = carried + block.split()
        count = len(words) - words_per_shingle + 1
        if count > 0:
            sent = True
            shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
                              np.uint64, count)
            carried = words[count:]
        else:
            carried = words
    if carried and not sent:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def text_fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text or b"", words_per_shingle):
        for part in np.array_split(hashes, -(-len(hashes) // 65_536)):
            bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """SimHash of a text column as a long. ASCII capitals count as small letters; a text
    with fewer words than a shingle is one shingle; null and blank texts give 0."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None,
                                          words_per_shingle) for t in texts.cast(pa.binary())],
                        pa.int64())
    return simhash(text)


@cache
def _steps_to_anchors(radius: int) -> list[np.ndarray]:
    """Per syndrome, the bit patterns of at most ``radius`` bits that lead from a value
    with that syndrome to a code word. Bit i has syndrome i + 1."""
    steps: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= b + 1
            steps[syndrome].append(sum(1 << b for b in bits))
    return [np.array(s, np.int64) for s in steps]


def anchors(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For int64 fingerprints, the anchor keys each goes to: (row numbers, keys)."""
    steps = _steps_to_anchors(1 + max_distance // 2)
    rows, keys = [], []
    for half in (0, 1):
        part = (values >> (32 * half)) & (2 ** CODE_BITS - 1)
        syndrome = np.zeros(len(part), np.int64)
        for j in range(5):
            checked = sum(1 << b for b in range(CODE_BITS) if (b + 1) >> j & 1)
            syndrome |= (np.bitwise_count(part & checked).astype(np.int64) & 1) << j
        for s in np.unique(syndrome):
            found = np.flatnonzero(syndrome == s)
            rows.append(np.repeat(found, len(steps[s])))
            keys.append((part[found, None] ^ steps[s]).ravel() | half << CODE_BITS)
    return np.concatenate(rows), np.concatenate(keys)


def _join_labels(labels: np.ndarray, left: list, right: list) -> np.ndarray:
    a, b = np.concatenate(left), np.concatenate(right)
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        labels = labels[labels]


def group_links(keys: np.ndarray, values: np.ndarray,
                max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprints at each anchor (``keys`` sorted) and link every one that
    has near neighbours to the first member of its group there: at most one link per
    row, with the same groups as all near pairs would give."""
    labels, left, right, held = np.arange(len(keys)), [], [], 0
    shift = 1
    live = np.flatnonzero(keys[shift:] == keys[:-shift])
    while len(live):
        differing = (values[live] ^ values[live + shift]).view(np.uint64)
        near = live[np.bitwise_count(differing) <= max_distance]
        if len(near):
            left.append(near)
            right.append(near + shift)
            held += len(near)
        if held > 1 << 20:
            labels, left, right, held = _join_labels(labels, left, right), [], [], 0
        shift += 1
        live = live[live + shift < len(keys)]
        live = live[keys[live + shift] == keys[live]]
    if held:
        labels = _join_labels(labels, left, right)
    while (labels != labels[labels]).any():
        labels = labels[labels]
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return values[labels[linked]], values[linked]


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of the long column ``fingerprint`` that
    differ in at most ``max_distance`` bits, directly or by way of others."""
    def to_anchors(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), 20_000):
                part = values[start:start + 20_000]
                rows, keys = anchors(part, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])],
                                                 ["anchor", "fingerprint"])

    def compare(batches):
        def linked(keys, values):
            a, b = group_links(keys, values, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        keys = values = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False)])
            if len(keys):
                ended = np.searchsorted(keys, keys[-1])  # the last anchor may go on
                yield linked(keys[:ended], values[:ended])
                keys, values = keys[ended:], values[ended:]
        yield linked(keys, values)

    return (fingerprints.select("fingerprint").filter("fingerprint is not null").distinct()
            .mapInArrow(to_anchors, "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Per row its id, ``fingerprint`` (long) and ``component_id``: the smallest id among
    all documents that links of at most ``max_distance`` differing bits connect with it.

    Null and blank texts share the fingerprint 0 and are linked like any other. Repeated
    rows stay repeated. A null id never becomes a component's id unless the whole group
    has no other. An empty table gives an empty table.
    """
    prints = materialise(docs.select(
        F.col(id_col).alias("id"),
        fingerprint(F.col(text_col), words_per_shingle).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = components(fingerprint_links(first, max_distance))
    grouped = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(named, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays.
    If several rows carry that id, one of them stays; rows without an id are dropped only
    where their group has a row with one."""
    kept_id, copy_number = free_name(docs, "kept_id"), free_name(docs, "copy_number")
    groups = near_duplicate_groups(docs, id_col, text_col, words_per_shingle, max_distance)
    kept = groups.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(
        F.col(id_col).alias(kept_id)).distinct()
    one = Window.partitionBy(id_col).orderBy(id_col)
    return (docs.join(kept, F.col(id_col).eqNullSafe(F.col(kept_id)), "left_semi")
            .withColumn(copy_number, F.row_number().over(one))
            .filter(F.col(copy_number) == 1).drop(copy_number))
