"""URL filter: explicit host rules, and path templates learnt from the URLs that the rules judge.

The paths of each host form a tree of segments. Going down, segments that vary (ids,
titles) are generalised into a wildcard, and branches whose labelled URLs are blocked
about equally often are merged. The resulting templates are rejected by their share of
blocked URLs. Where a host has few labelled URLs or none, the share is smoothed towards
that of the same branch on other hosts, and of the branches above it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialise

#: A segment is a wildcard if it has more than this times the square root of the paths in values. The values
#: of a fixed set (languages, sections) fall behind that as a host grows, and those of ids and titles do not.
SPREAD = 3.0
#: Bands of blocked shares; branches in one band are merged.
BANDS = 4
#: Levels of the tree. What is left of a longer path is one segment of the last level, as traps for crawlers
#: have URLs of a thousand segments.
LEVELS = 8
#: Weight of the more general share in a template's, in URLs, and in a branch's over all hosts, in hosts.
PRIOR = 5.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: its host or a subdomain, and a path that starts with the rule's."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at = rule.index("/")
        own = F.lit(rule[:at])
        fits = F.when(((host == own) | host.endswith("." + rule[:at])) & path.startswith(rule[at:]), F.lit(rule)
                      ).otherwise(fits)
    return fits


def judged_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, blocked_share)`` for every row of ``pages``.

    ``rules`` gives ``allow`` or ``block`` for each ``host/path``. URLs that no rule fits are
    blocked if the smoothed share of blocked URLs in their template is over a half. What no
    labelled URL of any host resembles is allowed. Null URLs have an empty host and path.
    """
    judged = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    judged = judged.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    judged = judged.withColumn("ruled", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))

    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rest = F.array_join(F.slice(segments, LEVELS, F.greatest(F.size(segments), F.lit(1))), "/")
    segments = F.when(F.size(segments) > LEVELS, F.concat(F.slice(segments, 1, LEVELS - 1), F.array(rest))
                      ).otherwise(segments)
    blocked = (F.col("ruled") == "block").cast("long")
    # One row per distinct path of a host: a page that is listed a million times is one row from here on.
    paths = (
        judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("ruled").alias("labelled"),
                                           F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"))
        .withColumn("segments", segments).withColumn("template", F.lit("")).withColumn("branch", F.lit(""))
        .withColumn("usual", F.lit(0.0))
    )
    paths = materialise(paths, "paths")
    deepest = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    ended = [paths.where(F.size("segments") == 0)]
    for depth in range(deepest):
        paths = materialise(_descend(paths.where(F.size("segments") > depth), depth), "paths")
        ended.append(paths.where(F.size("segments") == depth + 1))
    paths = reduce(DataFrame.union, ended)
    nodes = paths.groupBy("host", "template").agg(F.sum("labelled").alias("known"), F.sum("blocked").alias("rejected"))
    found = paths.join(nodes, ["host", "template"]).select(
        "host", "path", "template",
        ((F.col("rejected") + PRIOR * F.col("usual")) / (F.col("known") + PRIOR)).alias("blocked_share"))
    return judged.join(found, ["host", "path"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template", "blocked_share")


def _descend(paths: DataFrame, depth: int) -> DataFrame:
    """Extend each path's template by its segment at ``depth``: literal, wildcard, or a band of merged branches.

    ``branch`` is the template without merging, which other hosts may share, and ``usual`` its share over all hosts.
    """
    here = paths.withColumn("segment", F.get("segments", F.lit(depth)))
    values = here.groupBy("host", "template", "branch", "segment", "usual").agg(
        F.count("*").alias("paths"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    nodes = values.groupBy("host", "template").agg(
        (F.count("*") > SPREAD * F.sqrt(F.sum("paths"))).alias("varies"))
    share = (F.col("blocked") + 0.5) / (F.col("labelled") + 1)
    band = F.when(F.col("labelled") == 0, F.col("segment")).otherwise(
        F.concat(F.lit("{"), F.floor(share * BANDS).cast("string"), F.lit("}")))
    steps = values.join(nodes, ["host", "template"]).select(
        "host", "template", "branch", "segment", "usual", "labelled", "blocked", "varies",
        F.when(F.col("varies"), F.lit("*")).otherwise(band).alias("step"),
        F.concat("branch", F.lit("/"), F.when(F.col("varies"), F.lit("*")).otherwise(F.col("segment"))).alias("below"))
    # A host counts once for a branch, however many pages it has there.
    elsewhere = (
        steps.where("labelled > 0").groupBy("below", "host")
        .agg((F.sum("blocked") / F.sum("labelled")).alias("share"))
        .groupBy("below").agg(F.count("*").alias("hosts"), F.sum("share").alias("shares"))
    )
    usual = (F.coalesce("shares", F.lit(0.0)) + PRIOR * F.col("usual")) / (F.coalesce("hosts", F.lit(0)) + PRIOR)
    # All of a branch's paths under a wildcard are the branch again, which has been counted.
    steps = steps.join(elsewhere, "below", "left").select(
        "host", "template", "branch", "segment", "step", "below",
        F.when(F.col("varies"), F.col("usual")).otherwise(usual).alias("usual"))
    return here.drop("usual").join(steps, ["host", "template", "branch", "segment"]).select(
        "host", "path", "n", "labelled", "blocked", "segments", F.concat("template", F.lit("/"), "step").alias("template"),
        F.col("below").alias("branch"), "usual")
