"""Where traffic comes from: busy networks, and the outside links that bring buyers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.logline import url_for_policy
from ..operators.windows import epoch_bucket
from ..storage import materialise
from .logs import classify_lines


def busy_networks(lines: DataFrame, percent: float = 1) -> DataFrame:
    """Address ranges with at least ``percent`` of all lines: ``network, depth, lines, own_lines``.

    A network is the first one to four numbers of an address (its ``depth``). Going up from single addresses,
    lines of a network that is reported do not count again for those around it, so ``own_lines`` add up to no
    more than all lines. Each level is added up from the one below, not from the lines.
    """
    addresses = materialise(
        classify_lines(lines).where("matched and ip is not null").groupBy(F.col("ip").alias("network")).agg(
            F.count(F.lit(1)).alias("lines")), "addresses")
    least = percent * (addresses.agg(F.sum("lines")).first()[0] or 0)
    busy = 100 * F.col("own_lines") >= least
    level, found = addresses.withColumn("own_lines", F.col("lines")), []
    for depth in (4, 3, 2, 1):
        if depth < 4:
            level = level.groupBy(F.substring_index("network", ".", depth).alias("network")).agg(
                F.sum("lines").alias("lines"), F.sum(F.when(busy, 0).otherwise(F.col("own_lines"))).alias("own_lines"))
        found.append(level.where(busy).select("network", F.lit(depth).alias("depth"), "lines", "own_lines"))
    return reduce(DataFrame.union, found)


def goal_attribution(lines: DataFrame, own_host: str, goal: str, bucket_seconds: int = 300) -> DataFrame:
    """Outside links and landing pages by the goals they bring: ``host, landing_url, arrivals, goals``.

    An arrival is a line whose referrer is a web address of another host than ``own_host``. A goal is a 2xx
    response for a URL that starts with ``goal``. It is credited to the address's latest arrival so far, its own
    line included, or to a row of nulls. Lines are ordered within short stretches of time only; goals before the
    first arrival of a stretch are added up and take the last arrival of the stretches before.
    """
    url = url_for_policy(F.lit(True), F.col("request"), "lenient")
    host = F.lower(F.regexp_extract("referrer", r"(?i)\Ahttps?://([^/?#]*)", 1))
    outside = F.col("referrer").rlike(r"(?i)\Ahttps?://") & (host != F.lower(F.lit(own_host)))
    rows = classify_lines(lines, keep=("seq",)).where("matched and ip is not null").select(
        "ip", epoch_bucket(F.col("_clock"), bucket_seconds).alias("bucket"), F.struct("_clock", "seq").alias("at"),
        F.when(outside, F.struct(host.alias("host"), url.alias("landing_url"))).alias("arrival"),
        (F.col("status").between(200, 299) & url.startswith(goal)).alias("reached"),
    ).where("arrival is not null or reached")

    so_far = Window.partitionBy("ip", "bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("source", F.last("arrival", ignorenulls=True).over(so_far))
    direct = rows.where("source is not null").groupBy("source").agg(
        F.count("arrival").alias("arrivals"), F.count_if("reached").alias("goals"))
    stretches = rows.groupBy("ip", "bucket").agg(
        F.max_by("arrival", F.when(F.col("arrival").isNotNull(), F.col("at"))).alias("arrival"),
        F.count_if(F.col("source").isNull()).alias("goals"))
    before = Window.partitionBy("ip").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select(F.last("arrival", ignorenulls=True).over(before).alias("source"), "goals").where(
        "goals > 0").groupBy("source").agg(F.lit(0).cast("long").alias("arrivals"), F.sum("goals").alias("goals"))
    return direct.union(carried).groupBy("source.host", "source.landing_url").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("goals").alias("goals"))
