"""Allow or block web pages by address rules and by the templates their paths follow.

Rules of host and path decide first. Their verdicts also label pages, from which the
others are judged: per host, paths form a tree of segments; segments that vary from page
to page become wildcards, and sibling branches whose labels do not differ significantly
are merged. A branch is blocked if most of its labelled pages are, where few labels are
smoothed by what the same template says on other hosts, and that by all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import materialise, small_side

DEPTH = 4  # segments with an own level in the tree; deeper ones are one last segment
PRIOR = 5.0  # labelled pages that the smoothing weighs
DIFFERENT = 1.96  # standard errors between branches that stay apart
WILDCARD = "*"

# (verdict, host and path) of the standing rules.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (capitals A-Z made small) and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits, or null. A rule fits
    its host and all subdomains, on paths that start with its path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """First ``DEPTH`` segments of a path; what follows is one more."""
    return F.split(F.regexp_replace(path, "^/", ""), "/", DEPTH + 1)


def path_templates(pages: DataFrame) -> DataFrame:
    """One row per host and distinct path with its ``template``: the path in which varying
    segments are wildcards. ``pages`` has ``host``, ``path``.

    Below one branch of a host, segments are variable if they hardly repeat: on average
    fewer than three pages share one. Even then a segment is kept if it has more than half
    of the branch's pages, or stands in the same place on three hosts or more.
    """
    rows = materialise(pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
                       .withColumns({"segments": _segments(F.col("path")), "template": F.lit("")}))
    branch, same = ["host", "template"], ["host", "template", "segment"]
    for depth in range(DEPTH + 1):
        rows = rows.withColumn("segment", F.get("segments", F.lit(depth)))
        children = rows.filter("segment is not null").groupBy(*same).agg(F.sum("n").alias("n_here"))
        hosts = children.groupBy("template", "segment").agg(F.count(F.lit(1)).alias("hosts"))
        # A branch may have very many segments, so its sums are joined, not taken in a window.
        # Written out, since Spark splits a skewed join only right after a shuffle.
        branches = small_side(materialise(children.groupBy(*branch).agg(
            F.sum("n_here").alias("n_branch"), F.count(F.lit(1)).alias("n_segments"))))
        varies = ((F.col("n_branch") < 3 * F.col("n_segments"))
                  & (2 * F.col("n_here") <= F.greatest("n_branch", F.lit(3)))
                  & (F.col("hosts") < 3))
        children = children.join(branches, branch).join(hosts, ["template", "segment"])
        children = children.select(*same, F.when(varies, WILDCARD).otherwise(F.col("segment"))
                                   .alias("step"))
        # Written out level by level: each level reads the one before it twice.
        rows = materialise(rows.join(children, same, "left").withColumn(
            "template", F.concat("template", F.when(F.col("step").isNull(), "")
                                 .otherwise(F.concat(F.lit("/"), "step")))).drop("step", "segment"))
    return rows.select("host", "path", "template")


def merge_alike(branches: DataFrame) -> DataFrame:
    """Add ``cluster`` to branches (``host, depth, template, bad, n``): the same for those
    of one host and depth that are merged.

    Clusters are ordered by their share of blocked pages. In each pass every second one is
    merged with its neighbour if the two, each counted as a whole, differ by less than chance
    explains; the passes take turns and end when neither finds a pair."""
    key = ["host", "depth", "cluster"]
    rows, passes, idle = materialise(branches.withColumn("cluster", F.col("template"))), 0, 0
    while idle < 2:
        clusters = rows.groupBy(key).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        clusters = clusters.withColumn("share", (F.col("bad") + 0.5) / (F.col("n") + 1))
        place = F.row_number().over(Window.partitionBy("host", "depth").orderBy("share", "cluster"))
        one = F.struct("share", "cluster", "n")
        pairs = clusters.withColumn("pair", F.floor((place + passes % 2) / 2)).groupBy(
            "host", "depth", "pair").agg(F.min(one).alias("a"), F.max(one).alias("b"))
        n_a, n_b = F.col("a.n"), F.col("b.n")
        pooled = (F.col("a.share") * n_a + F.col("b.share") * n_b) / (n_a + n_b)
        error = F.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b))
        alike = (F.col("a.cluster") != F.col("b.cluster")) & (
            F.col("b.share") - F.col("a.share") <= DIFFERENT * error)
        merged = materialise(pairs.filter(alike).select(
            "host", "depth", F.col("b.cluster").alias("cluster"), F.col("a.cluster").alias("into")))
        passes, idle = passes + 1, idle + 1 if merged.isEmpty() else 0
        if not idle:
            rows = materialise(rows.join(small_side(merged), key, "left").withColumn(
                "cluster", F.coalesce("into", "cluster")).drop("into"))
    return rows


def branch_purity(labelled: DataFrame) -> DataFrame:
    """Per host and template the smoothed share of blocked pages, ``purity``.

    ``labelled`` has ``host``, ``template``, and the counts ``good`` and ``bad``. Branches
    that :func:`merge_alike` puts together are counted together.
    """
    total = labelled.agg(F.sum("bad").alias("b"), F.sum("good").alias("g")).select(
        ((F.col("b") + 1) / (F.col("b") + F.col("g") + 2)).alias("everywhere"))
    everywhere = total.first()[0]
    everywhere = 0.5 if everywhere is None else everywhere
    shared = labelled.groupBy("template").agg(F.sum("bad").alias("all_bad"),
                                              F.sum("good").alias("all_good"))
    shared = shared.select("template", (
        (F.col("all_bad") + PRIOR * everywhere) / (F.col("all_bad") + F.col("all_good") + PRIOR))
        .alias("elsewhere"))
    rows = merge_alike(labelled.withColumns({
        "depth": F.size(F.split("template", "/")), "n": F.col("good") + F.col("bad")}).filter("n > 0"))
    merged = rows.groupBy("host", "depth", "cluster").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    rows = rows.select("host", "depth", "cluster", "template").join(merged, ["host", "depth", "cluster"])
    rows = rows.select("host", "template", "bad", "n")
    own = labelled.select("host", "template").join(rows, ["host", "template"], "left").join(
        shared, "template")
    return own.select("host", "template", (
        (F.coalesce("bad", F.lit(0)) + PRIOR * F.col("elsewhere"))
        / (F.coalesce("n", F.lit(0)) + PRIOR)).alias("purity"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: list[tuple[str, str]] | None = None, max_purity: float = 0.5) -> DataFrame:
    """Per row its id, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``), and ``template`` and ``purity`` of its branch.

    A page that no rule fits is blocked if more than ``max_purity`` of its branch is. A null
    address, or one without ``://``, has an empty host and path and is judged as such;
    repeated rows are judged alike; an empty table gives no rows.
    """
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rows = materialise(rows.withColumn("match", matching_rule(
        F.col("host"), F.col("path"), RULES if rules is None else rules)))
    templates = materialise(path_templates(rows))
    paths = rows.groupBy("host", "path").agg(
        F.count_if(F.col("match.verdict") == "allow").alias("good"),
        F.count_if(F.col("match.verdict") == "block").alias("bad"))
    labelled = materialise(templates.join(paths, ["host", "path"]).groupBy("host", "template").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    judged = templates.join(branch_purity(labelled), ["host", "template"])
    return rows.join(judged, ["host", "path"]).select(
        id_col, "host", "path", "match.rule",
        F.coalesce("match.verdict", F.when(F.col("purity") > max_purity, "block")
                   .otherwise("allow")).alias("verdict"), "template", "purity")
