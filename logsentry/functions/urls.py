"""URL-path features, the traversal signature and referrer user ids.

All are native column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory-traversal signature: two spellings of the dots ('..', '%2e%2e')
# followed by one of four separators ('/', '\', '%2f', '%5c'), plus the two
# double-encoded forms '..%255c' and '%252e%252e%255c'; matched anywhere,
# ignoring case.
TRAVERSAL_SIGNATURE = r"(?i)(?:\.\.|%2e%2e)(?:/|\\|%2f|%5c)|(?:\.\.|%252e%252e)%255c"

# Traversal indicators counted by the model feature: '../', '%2e', '%2f'.
TRAVERSAL_TOKENS = r"(?i)\.\./|%2e|%2f"

# Referrer user id: text after 'cid=' up to the next '&'.
CID_PATTERN = r"cid=([^&]+)"

FEATURES = ["url_length", "num_dots", "num_slashes", "num_traversals", "ends_with_slash"]


def _count_char(u: Column, ch: str) -> Column:
    return F.length(u) - F.length(F.replace(u, F.lit(ch), F.lit("")))


def path_or_empty(path: Column) -> Column:
    """A missing path is read as the empty string."""
    return F.coalesce(path, F.lit(""))


def report_path(url: Column) -> Column:
    """url.path, '' when the url object has no path, null when there is no url."""
    return F.when(url.isNull(), F.lit(None).cast("string")).otherwise(path_or_empty(url.getField("path")))


def url_features(path: Column) -> dict[str, Column]:
    """The five model features of an undecoded path (null read as empty)."""
    u = path_or_empty(path)
    return {
        "url_length": F.length(u).cast("int"),
        "num_dots": _count_char(u, ".").cast("int"),
        "num_slashes": _count_char(u, "/").cast("int"),
        "num_traversals": F.regexp_count(u, F.lit(TRAVERSAL_TOKENS)).cast("int"),
        "ends_with_slash": u.endswith("/").cast("int"),
    }


def traversal_rule(path: Column, pattern: str = TRAVERSAL_SIGNATURE) -> Column:
    """1 when the path (null read as empty) contains a signature match, else 0."""
    return path_or_empty(path).rlike(pattern).cast("int")


def referrer_user_id(referrer: Column) -> Column:
    """Text after the first 'cid=' that has a value, up to '&'; null when none."""
    return F.nullif(F.regexp_extract(referrer, CID_PATTERN, 1), F.lit(""))


def first_host(names: Column) -> Column:
    """First element of the host list; null for a null or empty list."""
    return F.get(names, 0)
