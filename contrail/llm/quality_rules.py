"""Quality rules whose cutoffs are safe for good documents.

Every document is measured: its words, symbols, repeated lines and repeated passages.
A few shares made from these measures rise in bad text. For each share and stratum a
cutoff is chosen on labelled documents, so that with high confidence the rules together
reject at most a stated share of the stratum's good documents. The guarantee comes from
the exact binomial distribution, applied to what all cutoffs of a stratum reject together.

Lowering one cutoff while the others stay never rejects less. In such a series the highest
unsafe cutoff decides: if it fails the test, so do all below it. A series therefore counts
as one test, however many cutoffs it has; the correction is for all series and strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import BLANKS, WORD, free_name, materialise, small_side

SYMBOL = "[#*$%&|<>]"
CAPITAL = "[A-Z]"
BLANK = r"[\x20\x09-\x0D]"
WINDOW = 5  # words of a passage that counts as repeated

MEASURES = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines",
            "n_repeat_words"]
# Shares that rise in bad text: (name, part, whole).
SHARES = [("symbols", "n_symbols", "word_chars"), ("capitals", "n_capitals", "word_chars"),
          ("repeated_lines", "n_dup_lines", "n_lines"),
          ("repeated_words", "n_repeat_words", "n_words")]
STEPS = 50  # cutoffs tried per share: 0.02, 0.04, ... 0.98


def _with_next(left: str, right: str, ahead: int) -> Column:
    """Element by element, the hash of ``left`` with what ``right`` holds ``ahead`` of it."""
    return F.zip_with(left, F.slice(right, 1 + ahead, F.size(right)),
                      lambda a, b: F.xxhash64(a, b))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the given, rising positions."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda a, i: F.struct((i + WINDOW).alias("end"),
                              (a.words + i + WINDOW - F.greatest(a.end, i)).alias("words")),
        lambda a: a.words)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` (long fields, see ``MEASURES``).

    A null text is measured as an empty one. ``word_chars`` counts the characters in
    words, ``n_lines`` the lines with a word, ``n_dup_lines`` those of them equal to an
    earlier line, and ``n_repeat_words`` the words in passages of five words that occur
    twice or more in the text, the first occurrence included.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "measures"]
    text, lines, hashes, pairs, fours, windows, ranked = (
        free_name(docs, n) for n in ("text_", "lines_", "hashes_", "pairs_", "fours_",
                                     "windows_", "ranked_"))
    step = docs.select(*kept, F.coalesce(F.col(text_col), F.lit("")).alias(text))
    step = step.withColumn(hashes, F.transform(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))
    # Hashes of 2, then 4, then 5 neighbouring words.
    step = step.withColumn(pairs, _with_next(hashes, hashes, 1))
    step = step.withColumn(fours, _with_next(pairs, pairs, 2))
    step = step.withColumn(windows, F.slice(_with_next(fours, hashes, 4), 1, F.greatest(
        F.size(hashes) - (WINDOW - 1), F.lit(0))))
    # Only texts in which a window repeats need their windows sorted.
    step = step.withColumn(ranked, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = F.sort_array(F.filter(F.transform(ranked, lambda x, j: F.when(
        (x.h == F.get(ranked, j - 1).h) | (x.h == F.get(ranked, j + 1).h), x.i)),
        lambda i: i.isNotNull()))
    step = step.withColumn(lines, F.filter(F.split(text, "\n"),
                                           lambda x: F.trim(x, F.lit(BLANKS)) != ""))
    values = {
        "n_words": F.size(hashes),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(BLANK)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(CAPITAL)),
        "n_lines": F.size(lines), "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(_covered(starts), F.lit(0))}
    # Optimised plans copy the definition of a column into filters on it, which here would
    # repeat the work for every word. They leave the output of explode alone.
    return step.select(*kept, F.explode(F.array(F.struct(
        *(values[m].cast("long").alias(m) for m in MEASURES)))).alias("measures"))


def base_failed(measures: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated passages."""
    return ((measures.n_words < 10)
            | (100 * measures.n_repeat_words > 20 * measures.n_words))


def _share(measures: Column, part: str, whole: str) -> Column:
    return F.when(measures[whole] > 0, measures[part] / measures[whole]).otherwise(0.0)


def _at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``, summed
    term by term in logarithms. Only called where ``k`` is below the mean."""
    odds = F.lit(p / (1 - p))
    zero = F.struct((n * F.log1p(F.lit(-p))).alias("term"),
                    F.exp(n * F.log1p(F.lit(-p))).alias("total"))

    def add(a: Column, j: Column) -> Column:
        term = a.term + F.log((n - j + 1) / j * odds)
        return F.struct(term.alias("term"), (a.total + F.exp(term)).alias("total"))

    return F.when(k == 0, zero.total).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), zero, add,
                    lambda a: a.total))


def safe_cutoffs(measured: DataFrame, stratum_col: str, good_col: str, risk: float = 0.05,
                 confidence: float = 0.95) -> DataFrame:
    """Per stratum and share the cutoff above which documents are rejected.

    ``measured`` holds labelled documents with ``measures`` and a 0/1 label. The cutoffs of
    a stratum are safe if seeing as few good documents rejected by all of them together
    would be unlikely at a true rate of ``risk``: less likely than ``1 - confidence``
    divided by all series tested. Rules of one cutoff form few series and need few labels
    (140 good ones in each of four strata), rules of more cutoffs need more.

    For each number of cutoffs a rule is built step by step: of the safe cutoffs, that with
    the best balance of further bad over further good documents rejected is added, the
    highest if several are. Each step may use up only its part of the good documents that
    the rule can afford to reject. The rule with the best balance is taken. A stratum with
    too few labels to prove anything, or a share that tells nothing more, gets no row.
    Returns ``stratum``, ``share``, ``cutoff``. Documents without a label are ignored.
    """
    m, good = F.col("measures"), F.col(good_col)
    levels = F.array(*(F.ceil(_share(m, part, whole) * STEPS) for _, part, whole in SHARES))
    counts = materialise(measured.filter(good.isNotNull() & ~base_failed(m)).groupBy(
        F.col(stratum_col).alias("stratum"), levels.alias("levels")).agg(
        F.count_if(good == 1).alias("good"), F.count_if(good == 0).alias("bad")))
    strata = counts.select("stratum").distinct().count() or 1
    sizes = range(1, len(SHARES) + 1)
    # A series: the shares with a cutoff, and where all of these but one stand.
    allowed = F.element_at(F.array(*(
        F.lit((1 - confidence) / (strata * len(sizes) * math.comb(len(SHARES), size)
                                  * STEPS ** (size - 1))) for size in sizes)), F.col("size"))
    # ``n`` good documents in the stratum, ``lost`` of them to the cutoffs so far.
    # Counted before the rows are repeated for each size of rule.
    rows = counts.withColumns({"n": F.sum("good").over(Window.partitionBy("stratum")),
                               "lost": F.lit(0).cast("long")})
    rows = rows.withColumn("size", F.explode(F.array(*map(F.lit, sizes))))
    rule = ["stratum", "size", "n", "lost"]
    above = Window.partitionBy(*rule, "share").orderBy(F.desc("level"))
    chosen = None
    for step in sizes:
        # A cutoff just below a level rejects that level and all above it.
        tests = (rows.filter(F.col("size") >= step)
                 .select(*rule, "good", "bad", F.posexplode("levels").alias("share", "level"))
                 .groupBy(*rule, "share", "level")
                 .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
                 .select(*rule, "share", (F.col("level") - 1).alias("cutoff"),
                         F.sum("good").over(above).alias("k"),
                         F.sum("bad").over(above).alias("caught")))
        used = F.ceil((F.col("lost") + F.col("k")) * F.col("size") / step)
        safe = (tests.filter((F.col("cutoff") > 0) & (F.col("caught") > F.col("k")))
                .filter(used < F.col("n") * risk)
                .filter(_at_most(used, F.col("n"), risk) <= allowed))
        best = materialise(safe.groupBy("stratum", "size").agg(F.max(F.struct(
            (F.col("caught") - F.col("k")).alias("gain"), "cutoff", "share", "k")).alias("best")))
        chosen = best if chosen is None else chosen.union(best)
        added = small_side(best.toDF("stratum_", "size_", "best"))
        rows = (rows.join(added, F.col("stratum").eqNullSafe(F.col("stratum_"))
                          & (F.col("size") == F.col("size_")), "left")
                .filter(F.col("best").isNull()
                        | (F.get("levels", F.col("best.share")) <= F.col("best.cutoff")))
                .withColumn("lost", F.col("lost") + F.coalesce("best.k", F.lit(0)))
                .drop("stratum_", "size_", "best"))
    rules = chosen.groupBy("stratum", "size").agg(
        F.sum("best.gain").alias("gain"), F.collect_list("best").alias("cutoffs"))
    taken = rules.groupBy("stratum").agg(F.max_by("cutoffs", F.struct("gain", -F.col("size")))
                                         .alias("cutoffs"))
    names = F.array(*(F.lit(name) for name, _, _ in SHARES))
    return taken.select("stratum", F.inline("cutoffs")).groupBy(
        "stratum", F.get(names, F.col("share")).alias("share")).agg(
        (F.min("cutoff") / STEPS).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``. A document is kept if it passes the
    base rule and no share exceeds its stratum's cutoff; a stratum without cutoffs
    applies the base rule alone. Null is a stratum of its own."""
    stratum = free_name(measured, "stratum_")
    limits = materialise(cutoffs.groupBy(F.col("stratum").alias(stratum)).agg(
        F.map_from_entries(F.collect_list(F.struct("share", "cutoff"))).alias("limits")))
    m = F.col("measures")
    over = F.lit(False)
    for name, part, whole in SHARES:
        over |= F.coalesce(F.ceil(_share(m, part, whole) * STEPS) / STEPS
                           > F.element_at("limits", name), F.lit(False))
    return (measured.join(small_side(limits), F.col(stratum_col).eqNullSafe(F.col(stratum)), "left")
            .withColumns({"base_failed": base_failed(m), "kept": ~base_failed(m) & ~over})
            .drop(stratum, "limits"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", stratum_col: str = "lang",
                        good_col: str = "quality", risk: float = 0.05,
                        confidence: float = 0.95) -> DataFrame:
    """Per row its id, stratum, ``measures``, ``base_failed`` and ``kept``.

    Cutoffs are learnt from the documents that ``labels`` (id and a 0/1 column) covers.
    Null and blank texts have no words and fail the base rule; repeated rows are judged
    alike; without labels the base rule alone decides; an empty table gives no rows.
    """
    measured = materialise(measure(docs.select(
        F.col(id_col), F.col(stratum_col), F.col(text_col).alias("text")), "text").drop("text"))
    cutoffs = learn_cutoffs(measured, labels, id_col, stratum_col, good_col, risk, confidence)
    return judge(measured, cutoffs, stratum_col)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str, stratum_col: str,
                  good_col: str, risk: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """:func:`safe_cutoffs` on the measured documents that have a label."""
    labelled = measured.join(labels.select(id_col, F.col(good_col).alias("good_")), id_col)
    return safe_cutoffs(labelled, stratum_col, "good_", risk, confidence)


def drop_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", stratum_col: str = "lang",
                  good_col: str = "quality") -> DataFrame:
    """``docs`` without the documents that the rules reject. The texts are measured twice,
    once to learn and once to filter, which spares a shuffle of all texts."""
    narrow = measure(docs.select(id_col, stratum_col, F.col(text_col).alias("text"))).drop("text")
    cutoffs = learn_cutoffs(narrow, labels, id_col, stratum_col, good_col)
    row = free_name(docs, "row_")
    rows = docs.select(F.struct("*").alias(row), F.col(stratum_col).alias("stratum"),
                       F.col(text_col).alias("text"))
    judged = judge(measure(rows, "text"), cutoffs, "stratum")
    return judged.filter("kept").select(f"{row}.*")
