"""Column expressions for post and prose text: tokens, tags, lengths, hashes, samples.

All of these run JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Split on every single U+0020, keeping leading, inner and trailing empty tokens."""
    return F.split(text, " ", -1)


def words(line: Column) -> Column:
    """Lower-cased words of a line, split the way the JVM's ``String.split(" ")`` does.

    Trailing U+0020 spaces are removed and the rest is split on every single
    U+0020: an empty line yields one empty word and an all-space line yields
    none. Tabs, other spaces and punctuation stay inside words. Lower-casing is
    the Unicode full mapping (final sigma included); splitting after lowering is
    the same as lowering each word because no mapping creates or removes U+0020.
    """
    trimmed = F.rtrim(F.lower(line), F.lit(" "))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def hashtags(entities: Column, text: Column) -> Column:
    """Tags of a post: entity strings, then the space-split text, kept when they start with ``#``.

    The tag is the token minus its first character, so an entity stored without
    ``#`` adds nothing, a bare ``#`` is the empty tag, ``##a`` gives ``#a`` and
    ``#a,`` gives ``a,``. Case and repeats are kept; a null entity list is empty.
    """
    tokens = F.concat(F.coalesce(entities, F.array().cast("array<string>")), space_tokens(text))
    tagged = F.filter(tokens, lambda t: t.startswith("#"))
    return F.transform(tagged, lambda t: F.substring(t, 2, 1 << 30))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual Plane count 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")


def java_string_hash(text: Column) -> Column:
    """Decimal text of the JVM ``String.hashCode`` of a string (signed 32-bit fold ``31*h + unit``)."""
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text)


def md5_bucket(value: Column) -> Column:
    """First eight hex digits of the MD5 of the value's decimal text, as an unsigned integer."""
    return F.conv(F.substring(F.md5(value.cast("string")), 1, 8), 16, 10).cast("bigint")


def md5_sample(value: Column, fraction: float) -> Column:
    """Deterministic sample predicate: ``md5_bucket(value) < fraction * 2^32``.

    Reproducible in any engine with MD5, and independent of how rows are split
    into partitions or micro-batches.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return md5_bucket(value) < F.lit(fraction * 4294967296.0)


def has_any_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """True when a space-separated token equals a keyword, both lower-cased (Unicode full mapping)."""
    kws = [k for k in keywords]
    if not kws:
        return F.lit(False)
    wanted = F.array(*[F.lower(F.lit(k)) for k in kws])
    return F.arrays_overlap(space_tokens(F.lower(text)), wanted) == F.lit(True)


def decode_utf8(raw: Column) -> Column:
    """Bytes to text as UTF-8; each maximal invalid byte sequence becomes one U+FFFD. Null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))
