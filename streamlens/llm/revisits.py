"""Web captures that only say "not modified", resolved to the response they refer to.

A crawler that asks for a page again may get status 304 and no body. Such a capture
takes the body of the latest earlier full response for the same canonical URL, if
the validators agree, and its own header values where a 304 may update them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Response headers that a 304 may update in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Captures of one URL are ordered in stretches of this many seconds, so a busy URL is spread over tasks.
STRETCH_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment and the path's final slash, host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*(.*)$", 1), r"^([^?]*)/(?=\?|\z)", "$1")
    return F.concat(host, rest)


def resolved_revisits(captures: DataFrame) -> DataFrame:
    """All revisits of ``captures`` with the full response each refers to.

    ``captures`` is ``(record_id, url, captured_at, status, headers map<string,string>)`` with header names
    in lower case, and may have more columns; bodies need not be read, as they are found by record id. A
    revisit has status 304, a full response 200. Returns ``record_id, url, captured_at, refers_to,
    outcome, headers``, with ``outcome``:

    * ``resolved``: the validators that both name (``etag``, else ``last-modified``) are equal, or there are none;
    * ``changed``: they differ, so the body is another one; ``refers_to`` is null and the headers stay the revisit's;
    * ``missing``: there is no earlier full response, or the URL or time is null.

    Responses of the same time count as earlier; of several, the largest record id. Weak etags compare without ``W/``.
    """
    rows = captures.where("status in (200, 304)").select(
        "record_id", "url", "captured_at", "status", "headers", canonical_url(F.col("url")).alias("page"),
        F.floor(F.unix_micros("captured_at") / (STRETCH_SECONDS * 1_000_000)).alias("stretch"))
    whole = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))
    order = F.struct("captured_at", "record_id")

    # The last full response of each stretch, carried on to the later ones.
    last = rows.where("status = 200 and page is not null and captured_at is not null").groupBy("page", "stretch").agg(
        F.max_by(F.struct("captured_at", "record_id", "headers"), order).alias("last"))
    asked = rows.where("status = 304 and page is not null and captured_at is not null")
    stretches = asked.select("page", "stretch").distinct().join(last, ["page", "stretch"], "full")
    before = Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select("page", "stretch", F.last("last", ignorenulls=True).over(before).alias("carried"))

    within = Window.partitionBy("page", "stretch").orderBy("captured_at", "status", "record_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    timed = rows.where("page is not null and captured_at is not null").withColumn(
        "own", F.last(whole, ignorenulls=True).over(within)).where("status = 304")
    found = timed.join(carried, ["page", "stretch"], "left").withColumn("full", F.coalesce("own", "carried")).select(
        "record_id", "url", "captured_at", "headers", "full")
    untimed = rows.where("status = 304 and (page is null or captured_at is null)").select(
        "record_id", "url", "captured_at", "headers", F.lit(None).cast(found.schema["full"].dataType).alias("full"))
    found = found.union(untimed)

    outcome = F.when(F.col("full").isNull(), "missing").when(_same_version("headers", "full.headers"), "resolved"
                                                             ).otherwise("changed")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at",
        F.when(F.col("outcome") == "resolved", F.col("full.record_id")).alias("refers_to"), "outcome",
        F.when(F.col("outcome") == "resolved", _merged("full.headers", "headers")).otherwise(F.col("headers"))
        .alias("headers"))


def _same_version(revisit: str, full: str) -> Column:
    """Whether the first validator that both name is equal; true if there is none."""
    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    def modified(headers: str) -> Column:
        return F.col(headers)["last-modified"]

    return F.coalesce(tag(revisit) == tag(full), modified(revisit) == modified(full), F.lit(True))


def _merged(full: str, revisit: str) -> Column:
    """The full response's headers, with the revisit's values for those it may update."""
    news = F.map_filter(F.coalesce(F.col(revisit), F.create_map().cast("map<string,string>")),
                        lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    kept = F.map_filter(F.coalesce(F.col(full), F.create_map().cast("map<string,string>")),
                        lambda k, v: ~F.map_contains_key(news, k))
    return F.map_concat(kept, news)
