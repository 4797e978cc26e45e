"""Column expressions for combined-format web access-log lines.

Everything here builds JVM-side Catalyst expressions: no Python runs per row.
A log line is

    ip client user [date] "request" status bytes "referrer" "agent"

and it counts as an access-log line only when the whole line matches
``LOG_PATTERN`` (anchored at both ends, so a trailing space or carriage return
fails).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combined log grammar: optional dotted-quad IP, client, user, bracketed date,
# quoted request, three-digit status, bytes, quoted referrer, quoted agent.
LOG_PATTERN = (
    r'\A(\d{1,3}(?:\.\d{1,3}){3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
)

# Date layout inside the brackets, e.g. 29/Nov/2015:03:50:05 -0700.
LOG_DATE_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# URL assigned to requests (or lines) that a policy flags instead of dropping.
ERROR_URL = "[error]"
# Key, URL and agent given to lines that fail the grammar under the sentinel policy.
SENTINEL = "error"

# Match marker and field separator used to pull the match flag and all nine groups
# out of a single regex evaluation.
_MARK = "\u0001"
_SEP = "\u0000"
_PACKED = _MARK + _SEP.join(f"${i}" for i in range(1, 10))

POLICIES = ("strict", "flag_request", "flag_all", "lenient", "sentinel")


def matches_grammar(line: Column) -> Column:
    """True when the whole line is a combined-format access-log line (null for a null line)."""
    return line.rlike(LOG_PATTERN)


def packed_fields(line: Column) -> Column:
    """The line rewritten to a marker and its nine groups joined by NUL; unchanged if it does not match.

    Give this a ``select`` of its own before ``log_match``, which uses it twice: the grammar then runs once per line.
    """
    return F.regexp_replace(line, LOG_PATTERN, _PACKED)


def log_match(line: Column, packed: Column) -> Column:
    """``struct<matched: boolean, groups: array<string>>`` of a line and its ``packed_fields``.

    An unchanged line starts with the marker only if it already did, and then it cannot
    match, as the grammar starts with a digit or a space. Lines containing a NUL
    themselves are matched and extracted group by group, so a field can never shift.
    """
    fast = F.struct(
        (packed.startswith(_MARK) & ~line.startswith(_MARK)).alias("matched"),
        F.split(F.substring(packed, 2, 1 << 30), _SEP, -1).alias("groups"),
    )
    slow = F.struct(
        line.rlike(LOG_PATTERN).alias("matched"),
        F.array(*[F.regexp_extract(line, LOG_PATTERN, i) for i in range(1, 10)]).alias("groups"),
    )
    return F.when(F.instr(line, _SEP) == 0, fast).otherwise(slow)


def _unbracket(bracketed: Column) -> Column:
    return F.regexp_replace(bracketed, r"\A\[|\]\z", "")


def log_date(bracketed: Column) -> Column:
    """Instant of a bracketed log date such as ``[29/Nov/2015:03:50:05 -0700]``, or null.

    The offset is applied, so the result is the UTC instant. Impossible dates
    (30/Feb) and full month names do not parse and give null.
    """
    return F.try_to_timestamp(_unbracket(bracketed), F.lit(LOG_DATE_FORMAT))


def request_tokens(request: Column) -> Column:
    """Tokens of a request: trailing U+0020 removed, then split on every single U+0020.

    Leading and inner empty tokens are kept, so ``GET  /a`` has three tokens.
    """
    return F.split(F.rtrim(request, F.lit(" ")), " ", -1)


def url_for_policy(matched: Column, request: Column, policy: str) -> Column:
    """The URL a bad-input policy assigns to a line, or null where the policy drops it.

    ================  =========  ===========  ==============  ====================
    policy            unmatched  0-1 tokens   exactly three   two, or four or more
    ================  =========  ===========  ==============  ====================
    ``strict``        drop       drop         second token    drop
    ``flag_request``  drop       ``[error]``  second token    ``[error]``
    ``flag_all``      [error]    ``[error]``  second token    ``[error]``
    ``lenient``       drop       ``[error]``  second token    second token
    ``sentinel``      ``error``  ``[error]``  second token    second token
    ================  =========  ===========  ==============  ====================
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown URL policy {policy!r}; expected one of {POLICIES}")
    tokens = request_tokens(request)
    n = F.size(tokens)
    second = F.get(tokens, 1)
    null = F.lit(None).cast("string")
    err = F.lit(ERROR_URL)
    if policy == "strict":
        on_match = F.when(n == 3, second).otherwise(null)
        unmatched = null
    elif policy in ("flag_request", "flag_all"):
        on_match = F.when(n == 3, second).otherwise(err)
        unmatched = null if policy == "flag_request" else err
    else:
        on_match = F.when(n >= 2, second).otherwise(err)
        unmatched = null if policy == "lenient" else F.lit(SENTINEL)
    return F.when(matched, on_match).otherwise(unmatched)


def status_class(matched: Column, status: Column) -> Column:
    """``SUCCESS`` for 2xx, ``FAILURE`` for 5xx, ``OTHER`` otherwise, unmatched lines included."""
    return (
        F.when(matched & status.between(200, 299), F.lit("SUCCESS"))
        .when(matched & status.between(500, 599), F.lit("FAILURE"))
        .otherwise(F.lit("OTHER"))
    )


# Agents that declare themselves automated: "bot", "crawl" or "spider" in any letter
# case (spelled out so every regex engine agrees on the letters), or a "+http" info link.
DECLARED_CRAWLER_PATTERN = r"[Bb][Oo][Tt]|[Cc][Rr][Aa][Ww][Ll]|[Ss][Pp][Ii][Dd][Ee][Rr]|\+https?://"

# Host of an absolute referrer URL: the part after "scheme://" up to a path, query, fragment or port.
REFERRER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)"

# Host given to lines without a usable referrer ("-", empty, or not an absolute URL).
NO_REFERRER = "-"


def declared_crawler(agent: Column) -> Column:
    """True when the user agent says it is a crawler (false for a null agent)."""
    return F.coalesce(agent.rlike(DECLARED_CRAWLER_PATTERN), F.lit(False))


def referrer_host(referrer: Column) -> Column:
    """The referring site's host as written, or ``NO_REFERRER`` when there is none."""
    host = F.regexp_extract(referrer, REFERRER_HOST_PATTERN, 1)
    return F.coalesce(F.nullif(host, F.lit("")), F.lit(NO_REFERRER))
