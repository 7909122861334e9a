"""Mixing sources to target sizes by Pareto order sampling.

Each source has a target in words. If it is larger than the source, every document is
taken whole as often as the target holds the source. The rest of the target is filled by
a sample without repeats: each document gets an inclusion probability, higher for longer
documents, and is ranked by the odds of a random number divided by the odds of its
probability. The sample takes the ranking in order until the words are reached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import free_name, materialise, small_side, word_count

BUCKETS = 4096  # by rank, per source; only the one with the cut is ordered


def capped_shares(parts: DataFrame, total: Column, within: list[str] | None = None) -> DataFrame:
    """Share a total by ``weight`` so that no part gets more than its ``cap``.

    What a capped part can't take goes to the others by weight, until none is above its
    cap. Adds ``share``. ``within`` names the columns of separate totals.
    """
    group = Window.partitionBy(*(within or [F.lit(0)]))
    # Parts reach their caps in the order of cap over weight; `free` and `rest` are the
    # weight and the total left if all parts before this one are at their caps.
    before = group.orderBy(F.col("cap") / F.col("weight"), F.col("cap"), "order").rowsBetween(
        Window.unboundedPreceding, -1)
    free = F.sum("weight").over(group) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rest = total - F.coalesce(F.sum("cap").over(before), F.lit(0))
    # Capping a part raises the scale for the others exactly as long as the part would
    # exceed its cap, so the right scale is the largest.
    return (parts.withColumn("scale_", rest / free)
            .withColumn("scale_", F.max("scale_").over(group))
            .withColumn("share", F.least(F.col("cap").cast("double"),
                                         F.col("scale_") * F.col("weight")))
            .drop("scale_"))


@dataclass
class Mix:
    """What a mix takes: one row per source with its target and the cut of its ranking."""

    cuts: DataFrame
    probabilities: DataFrame
    seed: int

    def copies(self, docs: DataFrame, id_col: str, size_col: str, source_col: str) -> DataFrame:
        """``docs`` with ``source_size``, ``target`` and ``copies`` (0 for those left out)."""
        source, span = free_name(docs, "mix_source"), free_name(docs, "mix_span")
        cuts = self.cuts.withColumnRenamed("source", source)
        chances = self.probabilities.select(F.col("source").alias(source),
                                            F.col("span").alias(span), "chance")
        rows = docs.join(small_side(cuts), F.col(source_col).eqNullSafe(F.col(source)),
                         "left").drop(source)
        rows = rows.withColumn(span, length_class(F.col(size_col)))
        rows = rows.join(small_side(chances), F.col(source_col).eqNullSafe(chances[source])
                         & (rows[span] == chances[span]), "left").drop(source).drop(chances[span])
        rank = F.struct(rank_of(F.col(id_col), F.col(size_col), F.col("chance"), self.seed)
                        .alias("rank"), F.col(id_col).alias("id"))
        chosen = F.coalesce(rank <= F.col("last"), F.lit(False)) | F.coalesce(
            F.struct(F.col(id_col).alias("id"), F.col(size_col).alias("size")) == F.col("extra"),
            F.lit(False))
        return rows.withColumn("copies", F.coalesce("whole", F.lit(0)) + chosen.cast("int")).drop(
            span, "whole", "last", "extra", "chance", "rest")


def length_class(size: Column) -> Column:
    """1 for up to 1 word, 2 for up to 3, 3 for up to 7, and so on."""
    return F.floor(F.log2(F.greatest(size, F.lit(0)) + 1.0)).cast("int") + 1


def rank_of(id_: Column, size: Column, chance: Column, seed: int) -> Column:
    """Pareto order: odds of a random number over the odds of inclusion, mapped from
    0..infinity to 0..1. The random number depends on the id, the size and the seed."""
    draw = F.shiftrightunsigned(F.xxhash64(id_, size, F.lit(seed)), 11) / F.lit(2.0 ** 53)
    draw = F.least(F.greatest(draw, F.lit(2.0 ** -53)), F.lit(1 - 2.0 ** -53))
    odds = draw / (1 - draw) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds)).otherwise(1.0)


def plan_mix(sizes: DataFrame, weights: DataFrame, id_col: str, size_col: str, source_col: str,
             max_copies: int = 3, seed: int = 17) -> Mix:
    """Targets and cuts for a mix as large as all documents together.

    ``sizes`` has a row per document (materialise it, as it is read several times) and
    ``weights`` one per source (``source``, ``weight`` above 0). A target is a source's
    share by weight, but no more than ``max_copies`` times its size; the excess is shared
    among the other sources by weight.
    """
    docs = sizes.select(F.col(id_col).alias("id"), F.col(size_col).alias("size"),
                        F.col(source_col).alias("source"),
                        length_class(F.col(size_col)).alias("span"))
    classes = materialise(docs.groupBy("source", "span").agg(F.sum("size").alias("words")))
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source")).select(
        "s.source", "source_size", "weight", (max_copies * F.col("source_size")).alias("cap"),
        F.col("s.source").alias("order"))
    targets = capped_shares(weighted, F.sum("source_size").over(Window.partitionBy(F.lit(0))))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("share") / F.col("source_size") + 1e-9))
    targets = materialise(
        targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int"))
        .select("source", "source_size", F.col("share").alias("target"), "whole",
                F.greatest(F.col("share") - F.col("whole") * F.col("source_size"), F.lit(0.0))
                .alias("rest")))
    # Inclusion probabilities: in proportion to the length class, 1 at most, and such that
    # the expected words are the rest of the target.
    levels = classes.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select(
        "c.source", "span", "rest", F.col("words").alias("cap"),
        (F.col("words") * F.col("span")).alias("weight"), F.col("span").alias("order"))
    chances = materialise(
        capped_shares(levels.filter("cap > 0"), F.col("rest"), ["source"])
        .select("source", "span",
                F.least(F.col("share") / F.col("cap"), F.lit(1.0)).alias("chance")))
    small = small_side(targets.select(F.col("source").alias("of"), "rest"))
    ranked = (docs.filter("size > 0").join(small, F.expr("source <=> of")).drop("of")
              .join(small_side(chances.withColumnsRenamed({"source": "of", "span": "at"})),
                    F.expr("source <=> of and span = at")).drop("of", "at")
              .withColumn("rank", rank_of(F.col("id"), F.col("size"), F.col("chance"), seed)))
    ranked = materialise(ranked.select("id", "size", "source", "rest", "rank",
                                       F.floor(F.col("rank") * BUCKETS).alias("bucket")))
    # The bucket in which the words taken pass the rest of the target, then the row.
    upto = Window.partitionBy("source").orderBy("bucket")
    filled = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(upto) - F.col("words"))
    inside = Window.partitionBy("source", "bucket").orderBy("rank", "id")
    order = (ranked.alias("r").join(filled.alias("f"), F.expr(
        "r.source <=> f.source and r.bucket = f.bucket and f.before < r.rest"))
        .select("r.*", "before").withColumn("taken", F.col("before") + F.sum("size").over(inside)))
    last = materialise(order.filter("taken <= rest").groupBy("source").agg(
        F.max(F.struct("rank", "id")).alias("last"), F.max("taken").alias("taken")))
    # One more document, the one whose size comes nearest to what is still missing.
    missing = small_side(materialise(targets.alias("t").join(
        last.alias("l"), F.expr("t.source <=> l.source"), "left").select(
        F.col("t.source").alias("of"), "last",
        (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("missing"))))
    left_out = F.coalesce(F.struct("rank", "id") > F.col("last"), F.lit(True))
    gap = F.abs(F.col("missing") - F.col("size"))
    extra = (ranked.join(missing, F.expr("source <=> of")).filter(left_out)
             .filter(gap < F.col("missing")).groupBy("source")
             .agg(F.min(F.struct(gap.alias("gap"), "rank", "id", "size")).alias("e"))
             .select("source", F.struct("e.id", "e.size").alias("extra")))
    cuts = targets.alias("t").join(last.alias("l"), F.expr("t.source <=> l.source"), "left").join(
        extra.alias("x"), F.expr("t.source <=> x.source"), "left")
    return Mix(materialise(cuts.select("t.*", "last", "extra")), chances, seed)


def cyclic_weights(sources: DataFrame, source_col: str, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select(F.col(source_col).alias("source")).distinct().withColumn(
        "weight", (F.row_number().over(order) - 1) % cycle + 1)


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: DataFrame | None = None) -> DataFrame:
    """Per row its id, source, ``size`` in words, ``source_size``, ``target``, ``copies``
    and ``taken``, the words that the mix takes of it.

    A source's taken words miss its target by little more than the difference of two
    document sizes. Null texts and texts without words have size 0: they are taken as
    often as their source is taken whole. Rows equal in id and size share one draw. The
    null source is a source like any other. An empty table gives no rows.
    """
    sizes = materialise(docs.select(F.col(id_col), F.col(source_col),
                                    word_count(F.col(text_col)).alias("size")))
    weights = cyclic_weights(sizes, source_col) if weights is None else weights
    mix = plan_mix(sizes, weights, id_col, "size", source_col)
    return mix.copies(sizes, id_col, "size", source_col).withColumn(
        "taken", F.col("copies") * F.col("size"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", weights: DataFrame | None = None) -> DataFrame:
    """``docs`` as mixed: each row as many times as the mix takes it. The texts themselves
    are not shuffled; only ids and sizes are ranked."""
    sizes = materialise(docs.select(F.col(id_col), F.col(source_col),
                                    word_count(F.col(text_col)).alias("size")))
    weights = cyclic_weights(sizes, source_col) if weights is None else weights
    mix = plan_mix(sizes, weights, id_col, "size", source_col)
    row = free_name(docs, "row_")
    rows = docs.select(F.struct("*").alias(row), F.col(id_col).alias("id"),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    taken = mix.copies(rows, "id", "size", "source").filter("copies > 0")
    return taken.select(row, F.explode(F.sequence(F.lit(1), "copies"))).select(f"{row}.*")
