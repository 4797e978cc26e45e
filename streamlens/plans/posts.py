"""Short-post jobs: previews, archives, running length, hashtags, account years, filters, samples."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import hashtags, has_any_keyword, md5_sample, utc_year, utf16_length, words
from ..operators.windows import (
    bucket_start,
    epoch_bucket,
    ranked_sliding_counts,
    running_totals,
    top_k_per_group,
)
from ..storage import materialise

# Keywords of the stock keyword-filter job; callers pass their own list.
DEFAULT_KEYWORDS = ("#glimmerfest", "kalo")


def preview_posts(posts: DataFrame, batch_seconds: int = 1, n: int = 10) -> DataFrame:
    """First ``n`` post texts of each arrival batch, by ``(ts, post_id)``: ``batch_start, position, post_id, text``."""
    batched = posts.select(bucket_start(F.col("ts"), batch_seconds).alias("batch_start"), "ts", "post_id", "text")
    ranked = top_k_per_group(batched, ["batch_start"], [F.col("ts"), F.col("post_id")], n, "position")
    return ranked.select("batch_start", F.col("position").cast("int").alias("position"), "post_id", "text")


def batch_post_stats(posts: DataFrame, batch_seconds: int = 1) -> DataFrame:
    """Posts and UTF-16 characters per arrival batch (not cumulative)."""
    return posts.groupBy(bucket_start(F.col("ts"), batch_seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum(utf16_length(F.col("text"))), F.lit(0)).alias("chars")
    )


def running_post_length(posts: DataFrame, batch_seconds: int = 1) -> DataFrame:
    """Cumulative posts, UTF-16 characters and truncated mean after each non-empty batch."""
    stats = batch_post_stats(posts, batch_seconds)
    totals = running_totals(stats, "batch_start", ["posts", "chars"])
    return totals.select(
        "batch_start",
        F.col("total_posts").cast("bigint").alias("total_posts"),
        F.col("total_chars").cast("bigint").alias("total_chars"),
        (F.col("total_chars") / F.col("total_posts")).cast("bigint").alias("average"),
    )


def archive_plan_from_counts(counts: DataFrame, cap: int | None = 1000) -> DataFrame:
    """Running totals over per-batch post counts (``batch_start, rows``), cut where the cap is passed.

    Batches are kept in time order while the total before them is at most
    ``cap``; the batch that passes the cap is kept whole and nothing after it.
    ``cap=None`` keeps every batch.
    """
    totals = running_totals(counts, "batch_start", ["rows"])
    if cap is not None:
        totals = totals.where(F.col("total_rows") - F.col("rows") <= cap)
    return totals.select(
        "batch_start", F.col("rows").cast("bigint").alias("rows"),
        F.col("total_rows").cast("bigint").alias("running_total"),
    )


def archive_plan(posts: DataFrame, batch_seconds: int = 1, cap: int = 1000) -> DataFrame:
    """Which arrival batches the capped archive keeps: ``batch_start, rows, running_total``."""
    counts = posts.groupBy(bucket_start(F.col("ts"), batch_seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return archive_plan_from_counts(counts, cap)


def archived_posts(posts: DataFrame, plan: DataFrame, batch_seconds: int = 1) -> DataFrame:
    """Posts of the kept batches with the batch time in epoch milliseconds (``batch_ms``).

    The kept batches form a prefix of the timeline, so the plan reduces to a
    single cut-off time: a one-row broadcast instead of a join on batches.
    """
    last = plan.agg(F.max("batch_start").alias("_last"))
    start = bucket_start(F.col("ts"), batch_seconds)
    return (
        posts.crossJoin(F.broadcast(last))
        .where(start <= F.col("_last"))
        .select((epoch_bucket(F.col("ts"), batch_seconds) * (batch_seconds * 1000)).alias("batch_ms"), "post_id",
                "ts", "text")
    )


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per hashtag use: ``ts, tag``."""
    return posts.select("ts", F.explode(hashtags(F.col("hashtag_entities"), F.col("text"))).alias("tag"))


def related_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each tag the ``k`` tags that share most posts with it: ``tag, related_tag, posts, rank``.

    A post carries the tags of all its delivered copies, each once. Every pair of a post's tags is counted once
    in one order, added up within tasks first, and then turned round. Ties are broken by tag.
    """
    tagged = posts.select("post_id", F.array_distinct(hashtags(F.col("hashtag_entities"), F.col("text"))).alias("tags"))
    carried = tagged.where(F.size("tags") > 0).groupBy("post_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"))
    pairs = carried.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "a")).select(
        "a", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("posts"))
    turned = F.array(*[F.struct(F.col(x).alias("tag"), F.col(y).alias("related_tag")) for x, y in ("ab", "ba")])
    both = counts.select(F.inline(turned), "posts")
    ranked = top_k_per_group(both, ["tag"], [F.col("posts").desc(), F.col("related_tag").asc()], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def hashtag_breakouts(posts: DataFrame, slot_seconds: int = 60) -> DataFrame:
    """When each tag was used most beyond its usual share: ``tag, hits, peak_start, peak_end, peak_hits, surplus``.

    Of all stretches of whole minutes, the one whose uses of the tag exceed the tag's share of the stretch's posts
    by most (``surplus``); ties go to the shortest, then to the earliest. With running totals, a stretch's surplus
    is a value at its end minus one before its start, so one ordered pass over a tag's minutes finds the best.
    Surpluses are compared as whole numbers, multiplied by the number of posts.
    """
    slot = epoch_bucket(F.col("ts"), slot_seconds)
    feed = materialise(posts.groupBy(F.timestamp_seconds(slot * slot_seconds).alias("start")).agg(
        F.count(F.lit(1)).alias("posts")), "posts-per-slot")
    every = feed.agg(F.sum("posts")).first()[0] or 0
    feed = running_totals(feed, "start", ["posts"])
    uses = post_tags(posts).groupBy("tag", F.timestamp_seconds(slot * slot_seconds).alias("start")).agg(
        F.count(F.lit(1)).alias("uses"))

    of_tag = Window.partitionBy("tag")
    so_far = of_tag.orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    rows = uses.join(feed, "start").select(
        "tag", F.unix_seconds("start").alias("start"), "uses", "posts", "total_posts",
        F.sum("uses").over(of_tag).alias("hits"), F.sum("uses").over(so_far).alias("total_uses"))

    def balance(used, posted):
        exact = "decimal(18,0)"
        return used.cast(exact) * F.lit(every).cast(exact) - F.col("hits").cast(exact) * posted.cast(exact)

    used_before = F.col("total_uses") - F.col("uses")
    begin = F.struct(balance(used_before, F.col("total_posts") - F.col("posts")).alias("balance"),
                     (-F.col("start")).alias("back"), used_before.alias("used"))
    rows = rows.withColumn("begin", F.min(begin).over(so_far))
    peak = F.struct(
        (balance(F.col("total_uses"), F.col("total_posts")) - F.col("begin.balance")).alias("surplus"),
        (-F.col("start") - F.col("begin.back")).alias("shortness"), F.col("begin.back").alias("back"),
        F.col("start").alias("last"), (F.col("total_uses") - F.col("begin.used")).alias("uses"))
    return rows.groupBy("tag", "hits").agg(F.max(peak).alias("peak")).select(
        "tag", "hits", F.timestamp_seconds(-F.col("peak.back")).alias("peak_start"),
        F.timestamp_seconds(F.col("peak.last") + slot_seconds).alias("peak_end"), F.col("peak.uses").alias("peak_hits"),
        (F.col("peak.surplus").cast("double") / every).alias("surplus"))


def trending_hashtags(posts: DataFrame, window_seconds: int = 300, slide_seconds: int = 5, k: int = 10) -> DataFrame:
    """Ten most used hashtags per sliding arrival window: ``window_end, tag, hits, rank``."""
    return ranked_sliding_counts(post_tags(posts), "ts", "tag", window_seconds, slide_seconds, k)


def top_authors_by_window(posts: DataFrame, window_seconds: int = 300, slide_seconds: int = 5,
                          k: int = 10) -> DataFrame:
    """Ten accounts with most posts per sliding arrival window: ``window_end, user_id, posts, rank``.

    Points at bot accounts and spam bursts as they happen. Every delivery
    counts, as for hashtags; posts without an author are left out; ties go to
    the smaller account id.
    """
    ranked = ranked_sliding_counts(authored_posts(posts), "ts", "user_id", window_seconds, slide_seconds, k)
    return ranked.select("window_end", "user_id", F.col("hits").alias("posts"), "rank")


def authored_posts(posts: DataFrame) -> DataFrame:
    """``ts, user_id`` of every delivered post that has an author."""
    return posts.where(F.col("user_id").isNotNull()).select("ts", "user_id")


def top_hashtags_overall(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags over the whole feed, ties by tag."""
    counts = post_tags(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("hits"))
    return counts.orderBy(F.col("hits").desc(), F.col("tag").asc()).limit(k)


def word_count_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased space-separated words of post texts."""
    counts = posts.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return counts.orderBy(F.col("hits").desc(), F.col("word").asc()).limit(k)


def posts_by_account_year(posts: DataFrame, window_seconds: int = 10, limit: int = 30) -> DataFrame:
    """Posts per author-account creation year (UTC) per tumbling window; the smallest ``limit`` years."""
    counts = posts.groupBy(
        (bucket_start(F.col("ts"), window_seconds) + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias(
            "window_end"),
        utc_year(F.col("user.created_at")).alias("year"),
    ).agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k_per_group(counts, ["window_end"], [F.col("year").asc_nulls_last()], limit, "_n")
    return ranked.select("window_end", "year", "posts")


def filter_posts(posts: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts with a space-separated token equal to a keyword, ignoring case."""
    return posts.where(has_any_keyword(F.col("text"), list(keywords))).select("post_id", "ts", "text")


def sample_posts(posts: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Deterministic sample by the MD5 of ``post_id``; all copies of a post share its fate."""
    return posts.where(md5_sample(F.col("post_id"), fraction)).select("post_id", "ts", "text")


def land_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the earliest delivered copy (a partial aggregate, safe for busy ids)."""
    cols = ["ts", "created_at", "user_id", "text", "hashtag_entities", "lang"]
    first = F.min_by(F.struct(*cols), F.col("ts")).alias("_first")
    return posts.groupBy("post_id").agg(first).select("post_id", *[F.col(f"_first.{c}").alias(c) for c in cols])
