"""Shards of equal size whose documents are alike, cut by a k-d tree over metadata.

All documents together are one box. A box is split at the weighted median of its widest
dimension (language, source or text length), weighted by bytes, until every box holds one
shard's bytes. Documents with equal texts are never separated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import free_name, materialise, small_side
from contrail.operators.ranking import rank_within_groups

DIMENSIONS = 3
RANK_BITS, TIE_BITS = 20, 42  # a coordinate: position in its dimension, then a hash
DIGIT = 16  # bits of a coordinate that one pass of the median search settles
CELLS_PER_SHARD = 256  # at least so many cells make up a shard
SORTED_CELLS = 1 << 19  # a box of so many cells, of 48 bytes each, is sorted in one task
LENGTH_CLASSES = 2  # per doubling of the text length
SLOT_BUCKETS = 4096


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _text_key(text: Column) -> Column:
    """What equal texts have in common."""
    return F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("length"))


def _with_position(kinds: DataFrame, name: str, position: str) -> DataFrame:
    """Add the ``position`` of the value in column ``name`` among its distinct values, from 0
    to 1 in equal steps. Null comes before all others."""
    values = rank_within_groups(kinds.select(name).distinct(), [], [F.asc_nulls_first(name)])
    values = values.select(F.col(name).alias("value_"), F.col("rank").alias("rank_"))
    last = values.agg(F.max("rank_")).first()[0] or 1
    return (kinds.join(small_side(values), F.col(name).eqNullSafe(F.col("value_")))
            .withColumn(position, (F.col("rank_") - 1) / max(last - 1, 1)).drop("value_", "rank_"))


def _cells(texts: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """The texts with their ``cell``, and the cells with their ``bytes`` and coordinates.

    Texts of one language, source and length class are a cell, cut by text hash into as many
    as keep each far smaller than a shard."""
    kind = ["lang", "source", "length_class"]
    kinds = materialise(texts.groupBy(kind).agg(F.sum("bytes").alias("bytes")))
    total = kinds.agg(F.sum("bytes")).first()[0] or 1
    kinds = kinds.withColumns({
        "kind": F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in kind)),
        "cuts": F.ceil(F.col("bytes") * (CELLS_PER_SHARD * shards / total))})
    numbered = small_side(kinds.select(*(F.col(c).alias(f"{c}_") for c in kind), "kind", "cuts"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in kind]
    texts = materialise(texts.join(numbered, same).select(
        "key", "bytes", "kind", F.xxhash64("kind", F.pmod(F.xxhash64("key"), "cuts")).alias("cell")))
    kinds = _with_position(_with_position(kinds, "lang", "p0"), "source", "p1")
    ends = kinds.agg(F.min("length_class"), F.max("length_class")).first()
    low, high = (ends[0] or 0), (ends[1] or 0)
    kinds = kinds.withColumn("p2", (F.col("length_class") - low) / max(high - low, 1))
    cells = texts.groupBy("kind", "cell").agg(F.sum("bytes").alias("bytes"))
    tie = F.shiftrightunsigned("cell", 64 - TIE_BITS)
    places = (F.shiftleft(F.round(F.col(f"p{d}") * (2 ** RANK_BITS - 1)).cast("long"), TIE_BITS)
              for d in range(DIMENSIONS))
    return texts, cells.join(small_side(kinds.select("kind", "p0", "p1", "p2")), "kind").select(
        "cell", "bytes", *((place + tie).alias(f"d{d}") for d, place in enumerate(places)))


def _medians(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per box (``box``, ``dimension``, ``goal`` bytes) the ``cut``: the largest coordinate
    prefix such that the points up to it hold about ``goal`` bytes. Each pass sums bytes
    by the next sixteen bits of the coordinate and keeps the value where the goal falls."""
    rows = points.join(small_side(boxes.select("box", "dimension")), "box").select(
        "box", "bytes", _at_dimension().alias("place"))
    found = boxes.select("box", "goal", F.lit(0).cast("long").alias("cut"))
    left = RANK_BITS + TIE_BITS
    while left > 0:
        step = min(DIGIT, left)
        left -= step
        known = small_side(found.select("box", "cut", "goal"))
        digits = (rows.join(known, "box")
                  .filter(F.shiftright("place", left + step) == F.col("cut"))
                  .groupBy("box", "cut", "goal", F.shiftright("place", left).alias("digit"))
                  .agg(F.sum("bytes").alias("bytes")))
        upto = Window.partitionBy("box").orderBy("digit")
        digits = digits.withColumn("before", F.sum("bytes").over(upto) - F.col("bytes"))
        found = materialise(digits.filter(F.col("before") <= F.col("goal")).groupBy("box").agg(
            F.max(F.struct("digit", (F.col("goal") - F.col("before")).alias("goal"), "bytes"))
            .alias("x")).select("box", F.col("x.digit").alias("cut"), "x.goal", "x.bytes"))
    # The point at the cut goes to the side where it leaves the smaller error.
    return found.select("box", (F.col("cut") - (F.col("goal") * 2 < F.col("bytes")).cast("int"))
                        .alias("cut"))


def _at_dimension() -> Column:
    """The coordinate of a cell in its box's ``dimension``."""
    return F.element_at(F.array(*(F.col(f"d{d}") for d in range(DIMENSIONS))), F.col("dimension") + 1)


def _widest(extent: list[Column]) -> Column:
    return (F.array_position(F.array(*extent), F.greatest(*extent)) - 1).cast("int")


def _halve(cells: DataFrame, right: Column) -> DataFrame:
    """Move the cells of the boxes' ``right`` sides to boxes of their own."""
    low = F.floor(F.col("shards") / 2).cast("int")
    return cells.select(
        "cell", "bytes", *(f"d{d}" for d in range(DIMENSIONS)),
        F.when(right, F.col("box") + low).otherwise(F.col("box")).alias("box"),
        F.when(F.col("shards") == 1, 1).when(right, F.col("shards") - low).otherwise(low)
        .alias("shards"))


def _cut_large_boxes(cells: DataFrame) -> DataFrame:
    """Cut each box in two, without bringing the cells of a box together."""
    extent = [F.max(f"d{d}") - F.min(f"d{d}") for d in range(DIMENSIONS)]
    boxes = materialise(
        cells.filter("shards > 1").groupBy("box", "shards")
        .agg(F.sum("bytes").alias("bytes"), _widest(extent).alias("dimension"))
        .select("box", "dimension",
                (F.col("bytes") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("goal")))
    cuts = boxes.join(_medians(cells, boxes), "box").select("box", "dimension", "cut")
    joined = cells.join(small_side(materialise(cuts)), "box", "left")
    return materialise(_halve(joined, _at_dimension() > F.col("cut")))


def _cut_boxes(cells: DataFrame) -> DataFrame:
    """Cut each box in two where :func:`_cut_large_boxes` does, by sums over its sorted cells."""
    box = Window.partitionBy("box")
    extent = [F.max(f"d{d}").over(box) - F.min(f"d{d}").over(box) for d in range(DIMENSIONS)]
    goal = F.sum("bytes").over(box) * F.floor(F.col("shards") / 2) / F.col("shards")
    cells = cells.withColumns({"dimension": _widest(extent), "goal": goal})
    place = box.orderBy("place")
    below = place.rangeBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("place", _at_dimension()).withColumns({
        "upto": F.sum("bytes").over(place),
        "before": F.coalesce(F.sum("bytes").over(below), F.lit(0))})
    # The cells at the cut go to the side where they leave the smaller error.
    nearer = (F.col("goal") - F.col("before")) * 2 < F.col("upto") - F.col("before")
    right = (F.col("before") > F.col("goal")) | ((F.col("upto") > F.col("goal")) & nearer)
    return _halve(cells, (F.col("shards") > 1) & right)


def _place_cells(cells: DataFrame, shards: int) -> DataFrame:
    """Cut the box of all cells in two, level by level, until each box is one shard.
    Returns ``cell`` and ``shard``.

    Boxes of up to ``SORTED_CELLS`` cells are cut in one Spark job for all levels, so that the
    driver does not plan and remember several jobs for each doubling of the shards."""
    cells = materialise(cells.withColumns({"box": F.lit(0), "shards": F.lit(shards)}))
    levels = math.ceil(math.log2(shards)) if shards > 1 else 0
    while levels and (cells.filter("shards > 1").groupBy("box").count()
                      .agg(F.max("count")).first()[0] or 0) > SORTED_CELLS:
        cells, levels = _cut_large_boxes(cells), levels - 1
    for _ in range(levels):
        cells = _cut_boxes(cells)
    return materialise(cells.select("cell", F.col("box").alias("shard")))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard 0 to ``shards`` - 1 per text. ``docs`` has ``key`` (equal for equal texts),
    ``size``, ``lang`` and ``source``; returns ``key`` and ``shard``.

    The tree is built over cells of similar texts, whose number follows the number of shards
    and not that of documents; each text is joined with the finished tree once."""
    texts = docs.groupBy("key").agg(
        F.sum("size").alias("bytes"), F.min("lang").alias("lang"), F.min("source").alias("source"),
        F.floor(F.log2(F.max("size")) * LENGTH_CLASSES).alias("length_class"))
    texts, cells = _cells(materialise(texts), shards)
    return texts.join(small_side(_place_cells(cells, shards)), "cell").select("key", "shard")


def number_slots(rows: DataFrame, id_col: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, in an order that mixes documents.
    Rows are numbered within small buckets, whose sizes then shift them."""
    bucket = free_name(rows, "bucket_")
    rows = rows.withColumn(bucket, F.pmod(F.xxhash64(id_col), F.lit(SLOT_BUCKETS)))
    before = Window.partitionBy("shard").orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", bucket).count().select(
        "shard", bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start_"))
    inside = Window.partitionBy("shard", bucket).orderBy(id_col)
    return (rows.withColumn("slot", F.row_number().over(inside))
            .join(starts, ["shard", bucket])
            .withColumn("slot", (F.col("slot") - 1 + F.col("start_")).cast("long"))
            .drop(bucket, "start_"))


def shards_needed(sizes: DataFrame, target_bytes: int) -> int:
    """How many shards hold at most ``target_bytes`` each on average; at least one."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    return max(1, math.ceil(total / target_bytes))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Per row its id, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and
    ``slot`` (gapless from 0 within the shard).

    Give the number of shards or the bytes that a shard should hold. Shards hold nearly
    equal bytes: each cut is off by half a cell at most, which is a 256th of a shard or one
    text with its copies, as equal texts stay together. Null and empty texts count as one
    text. Null metadata has its own place before all values. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = materialise(docs.select(
        F.col(id_col), text_size(F.col(text_col)).alias("size"),
        F.crc32(text).alias("text_crc32"), _text_key(text).alias("key"),
        F.col(lang_col).alias("lang"), F.col(source_col).alias("source")))
    if shards is None:
        shards = shards_needed(narrow, target_bytes)
    placed = narrow.select(id_col, "size", "text_crc32", "key").join(
        assign_shards(narrow, shards), "key").drop("key")
    return number_slots(placed, id_col)


def documents_in_shards(docs: DataFrame, shards: int | None = None,
                        target_bytes: int | None = None, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with their ``shard``, for writing one folder per shard. Repeated rows share
    a shard. Give the number of shards or the bytes that a shard should hold."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = free_name(docs, "key_")
    keyed = _text_key(text)
    narrow = docs.select(keyed.alias("key"), text_size(F.col(text_col)).alias("size"),
                         F.col("lang"), F.col("source"))
    if shards is None:
        narrow = materialise(narrow)
        shards = shards_needed(narrow, target_bytes)
    placed = assign_shards(narrow, shards).withColumnRenamed("key", key)
    if "shard" in docs.columns:
        docs = docs.drop("shard")
    return docs.withColumn(key, keyed).join(placed, key).drop(key)
