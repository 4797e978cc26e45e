"""Reports on the site's own pages: when they were down, and which links lead to missing ones.

Both go by the lines' own dates, so late lines count at their own time. Requests that do not
name exactly one URL are left out, as in the URL rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.logline import url_for_policy
from ..operators.windows import epoch_bucket
from .logs import classify_lines

#: Referrers of requests that no link led to.
NO_LINK = ("-", "")


def _page_requests(lines: DataFrame) -> DataFrame:
    url = url_for_policy(F.lit(True), F.col("request"), "strict")
    return classify_lines(lines, keep=("seq",)).where("matched").select(
        "seq", "event_time", "ip", url.alias("url"), "status", "referrer").where("url is not null")


def url_outages(lines: DataFrame, slot_seconds: int = 300, threshold: float = 0.5) -> DataFrame:
    """When each URL was down: ``url, down_from, down_until, failures, successes, visitors``.

    In a slot of time with 2xx or 5xx responses a URL is down if the 5xx exceed ``threshold`` times the 2xx.
    Down slots without an up slot between them are one outage, which lasts until the next up slot (null if there
    is none). ``visitors`` counts the addresses that got a 5xx. Lines are added up per slot and address before
    any step puts them in order, so what is ordered for a URL is bounded by the time span.
    """
    good, bad = F.col("status").between(200, 299), F.col("status").between(500, 599)
    answered = _page_requests(lines).where(good | bad).groupBy(
        "url", epoch_bucket(F.col("event_time"), slot_seconds).alias("slot"), "ip").agg(
        F.count_if(bad).alias("failures"), F.count_if(good).alias("successes"))
    up = F.sum("failures") <= threshold * F.sum("successes")
    slots = answered.groupBy("url", "slot").agg(up.alias("up"))

    forward = Window.partitionBy("url").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("url").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, 0)
    down = slots.select(
        "url", "slot", "up", F.sum(F.col("up").cast("long")).over(forward).alias("outage"),
        F.min(F.when(F.col("up"), F.col("slot"))).over(backward).alias("up_again")).where(~F.col("up"))
    return down.join(answered, ["url", "slot"]).groupBy("url", "outage").agg(
        F.timestamp_seconds(F.min("slot") * slot_seconds).alias("down_from"),
        F.timestamp_seconds(F.min("up_again") * slot_seconds).alias("down_until"),
        F.sum("failures").alias("failures"), F.sum("successes").alias("successes"),
        F.count_distinct(F.when(F.col("failures") > 0, F.col("ip"))).alias("visitors"),
    ).drop("outage")


def broken_links(lines: DataFrame) -> DataFrame:
    """Links to pages that are missing now: ``referrer, url, hits, visitors, broken_since``.

    A URL is missing if its last response was a 404, since the first 404 after its last other response. 5xx say
    nothing about whether a page exists. The last other response of a URL is a partial aggregate, so no step
    orders a URL's history. Requests without a referrer count for ``broken_since`` only.
    """
    rows = _page_requests(lines).where(~F.col("status").between(500, 599)).select(
        "url", "referrer", "ip", F.struct("event_time", "seq").alias("at"), (F.col("status") == 404).alias("missing"))
    found = rows.groupBy("url").agg(F.max(F.when(~F.col("missing"), F.col("at"))).alias("found"))
    broken = rows.where("missing").join(found, "url").where("found is null or at > found")
    links = broken.groupBy("url", "referrer").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("visitors"), F.min("at.event_time").alias("first"))
    since = links.groupBy("url").agg(F.min("first").alias("broken_since"))
    return links.where(~F.col("referrer").isin(*NO_LINK)).join(since, "url").select(
        "referrer", "url", "hits", "visitors", "broken_since")
