"""Allowing or blocking web addresses by rules and by path templates learnt per host.

The paths of a host form a tree of segments. Segments that vary become wildcards, branches
whose labelled addresses are alike are merged, and what remains are templates. A template
is rejected when too few of its labelled addresses are good. DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Segments that name one page: numbers, long hexadecimal strings and ids, with any extension.
_VARIABLE = r"^([0-9]+|[0-9a-fA-F-]{12,}|[^.]*[0-9]{4,}[^.]*)(\.[A-Za-z0-9]+)?$"
# Segments told apart; those that follow count as one.
DEPTH = 6
# A page worth reading has a smaller share of signs and digits, and more variety of words.
MOST_SIGNS, LEAST_VARIETY, FEW_WORDS = 0.2, 3.0, 20


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty for null and for addresses without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host_col: Column, path_col: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest of ``rules`` (host, path, verdict) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [
        F.when(
            ((host_col == r[0]) | F.endswith(host_col, F.lit("." + r[0]))) & F.startswith(path_col, F.lit(r[1])),
            F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict")),
        ) for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def segments(path_col: Column) -> Column:
    """Path segments, empty ones left out and variable ones as ``*``."""
    parts = F.filter(F.split(path_col, "/"), lambda s: s != "")
    parts = F.when(F.size(parts) > DEPTH, F.concat(
        F.slice(parts, 1, DEPTH - 1), F.array(F.array_join(F.slice(parts, F.lit(DEPTH), F.size(parts)), "/")))).otherwise(parts)
    return F.transform(parts, lambda s: F.when(s.rlike(_VARIABLE), F.lit("*")).otherwise(s))


def labelled_by_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path, good) of every page with words. ``good`` tells whether its text looks written to be
    read: mostly letters, and not the same few words over and over."""
    text = F.regexp_replace(F.col(html_col), r"(?is)<(script|style|nav|footer|header|aside)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    texts = pages.select(host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"), text.alias("text"))
    counts = texts.select(
        "host", "path", F.filter(F.split("text", r"\s+"), lambda w: w != "").alias("words"),
        F.length(F.regexp_replace("text", r"[\p{L}\p{M}\s]+", "")).alias("signs")).where("size(words) > 0")
    # Distinct words by the square root of all words hardly depend on a text's length.
    variety = F.size(F.array_distinct("words")) / F.sqrt(F.size("words"))
    few_signs = F.col("signs") < MOST_SIGNS * F.length(F.array_join("words", ""))
    return counts.select("host", "path", (few_signs & ((variety > LEAST_VARIETY) | (F.size("words") < FEW_WORDS))).alias("good"))


def templates(paths: DataFrame, alike: float = 1.0) -> DataFrame:
    """``paths`` (host, segments, n, good, bad) with ``template``, from the root downwards.

    A labelled segment becomes a wildcard when its share of bad addresses is within ``alike``
    standard errors of its siblings' together, however many there are. One without labels
    does when it ends its path and so names a page. Sections without labels stay apart, so that no other
    section's labels reach them.
    """
    tree = saved(paths.withColumn("template", F.col("segments")), "paths")
    for depth in range(DEPTH):
        deeper = tree.where(F.size("template") > depth)
        if deeper.isEmpty():
            break
        prefix = F.slice("template", 1, depth) if depth else F.array().cast("array<string>")
        branches = deeper.groupBy("host", prefix.alias("above"), F.col("template")[depth].alias("segment")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad"), (F.max(F.size("template")) > depth + 1).alias("section"))
        parents = branches.groupBy("host", "above").agg(
            F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        own, rest = F.col("good") + F.col("bad"), F.col("all_good") + F.col("all_bad") - F.col("good") - F.col("bad")
        pooled = F.col("all_bad") / (F.col("all_good") + F.col("all_bad"))
        gap = F.abs(F.col("bad") / own - (F.col("all_bad") - F.col("bad")) / rest)
        same = (own > 0) & (rest > 0) & (gap <= F.lit(alike) * F.sqrt(pooled * (1 - pooled) * (1 / own + 1 / rest)))
        wild = branches.join(parents, ["host", "above"]).where(
            ((own == 0) & ~F.col("section")) | F.coalesce(same, F.lit(False))
        ).select("host", "above", "segment", F.lit(True).alias("wild"))
        after = F.slice("template", depth + 2, DEPTH)
        tree = saved(
            tree.withColumn("above", prefix).withColumn("segment", F.get("template", F.lit(depth)))
            .join(wild, ["host", "above", "segment"], "left")
            .withColumn("template", F.when(F.col("wild"), F.concat(prefix, F.array(F.lit("*")), after)).otherwise(F.col("template")))
            .select("host", "segments", "n", "good", "bad", "template"),
            "paths",
        )
    return tree


def judge(
    pages: DataFrame, rules: list[tuple[str, str, str]], labels: DataFrame | None = None, least_good: float = 0.25,
    prior: float = 2.0, id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (``allow`` or ``block``).

    The longest fitting rule decides. Other addresses are judged by their host's path
    template: it is blocked when the share of good addresses among its labelled ones,
    smoothed by ``prior`` addresses of the average share, is below ``least_good``; a
    template without labels is allowed. ``labels`` (host, path, good) are labelled
    addresses; without them the rules' own verdicts are the labels.

    A null address and one without ``://`` have an empty host and path and are allowed
    unless labels speak against them. Repeated rows are judged alike, null ids stay null.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    parts = parts.select(
        "page_id", "host", "path", rule_of(F.col("host"), F.col("path"), rules).alias("found"),
        segments(F.col("path")).alias("segments"))
    if labels is None:
        labels = parts.where("found is not null").select("host", "segments", (F.col("found.verdict") == "allow").alias("good"))
    else:
        labels = labels.select("host", segments(F.col("path")).alias("segments"), "good")
    seen = parts.select("host", "segments", F.lit(1).alias("n"), F.lit(0).alias("good"), F.lit(0).alias("bad"))
    marked = labels.select(
        "host", "segments", F.lit(0).alias("n"), F.col("good").cast("int").alias("good"), (~F.col("good")).cast("int").alias("bad"))
    paths = seen.unionByName(marked).groupBy("host", "segments").agg(*[F.sum(c).alias(c) for c in ("n", "good", "bad")])
    tree = templates(paths)
    total = tree.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    share = (total.good or 0) / max(1, (total.good or 0) + (total.bad or 0))
    purity = (F.sum("good") + F.lit(prior * share)) / (F.sum("good") + F.sum("bad") + F.lit(prior))
    rejected = tree.groupBy("host", "template").agg((purity < least_good).alias("low"), F.sum(F.col("good") + F.col("bad")).alias("marks"))
    rejected = rejected.where("low and marks > 0").select("host", "template", F.lit("block").alias("learnt"))
    verdicts = tree.join(rejected, ["host", "template"]).select("host", "segments", "learnt")
    return parts.join(verdicts, ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "learnt", F.lit("allow")).alias("verdict"))
