"""Scalar and ordering expressions.

All helpers return `Column` objects built from `pyspark.sql.functions`, so they
stay inside whole-stage codegen and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.config import PROMO_NONE, PROMO_OTHER, PROMO_RULES, TENURE_BUCKETS

# A subscription start parses when, trimmed, it is an ISO date with an optional
# time of day (space or T separator) and an optional fraction of up to 6 digits.
START_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"

MICROS_PER_DAY = 86_400_000_000

# The Unicode White_Space characters, which `(?U)\s` matches: U+0009..U+000D,
# space, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
UNICODE_SPACES = (
    "\t", "\n", "\x0b", "\x0c", "\r", " ", "\x85", "\xa0", "\u1680",
    "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006", "\u2007", "\u2008", "\u2009",
    "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x, places: int) -> Column:
    """Round half to even at `places` decimals the way NumPy does: scale, rint, unscale.

    Adding 0.0 turns a negative zero into a positive one.
    """
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(num, den) -> Column:
    """num / den as a double, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def nan_to_null(c) -> Column:
    """Treat NaN as missing: Spark averages propagate NaN, SQL NULL is skipped."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def by_week(week="date_week", seq="row_seq") -> Column:
    """Chronological sort key: week ascending, null weeks after dated ones, then export order."""
    return F.struct(_col(week).isNull().alias("no_week"), _col(week).alias("week"), _col(seq).alias("seq"))


def earliest(value, order: Column) -> Column:
    """First non-null `value` by `order`; nulls in `value` are skipped (not picked)."""
    value = _col(value)
    return F.min_by(value, F.when(value.isNotNull(), order))


def latest(value, order: Column) -> Column:
    """Last non-null `value` by `order`."""
    value = _col(value)
    return F.max_by(value, F.when(value.isNotNull(), order))


def parse_start(text) -> Column:
    """Parse a subscription start as timestamp_ntz; anything malformed becomes null."""
    raw = _col(text)
    # The Unicode-aware trim is costly per row; run it only when an end character is whitespace.
    padded = F.substring(raw, 1, 1).isin(*UNICODE_SPACES) | F.substring(raw, -1, 1).isin(*UNICODE_SPACES)
    trimmed = F.when(padded, F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")).otherwise(raw)
    return F.when(trimmed.rlike(START_PATTERN), trimmed.try_cast("timestamp_ntz"))


def tenure_days(churn_week, start) -> Column:
    """Whole days from the start to the churn week at midnight, floored (can be negative)."""
    diff = F.timestamp_diff("MICROSECOND", _col(start), _col(churn_week).cast("timestamp_ntz"))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")


def tenure_bucket(days, buckets=TENURE_BUCKETS) -> Column:
    """Right-closed tenure bins; null days stay null."""
    days = _col(days)
    expr = None
    for upper, label in buckets:
        cond = days <= F.lit(upper) if upper != float("inf") else days.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tenure_bucket_order(label, buckets=TENURE_BUCKETS) -> Column:
    """Position 1..len(buckets) of a tenure bucket label in bin order."""
    label = _col(label)
    expr = None
    for i, (_, name) in enumerate(buckets, start=1):
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def promo_family(code, rules=PROMO_RULES) -> Column:
    """Campaign family of a promotion code: the first rule that matches the lowercased code."""
    code = _col(code)
    low = F.lower(code)
    expr = F.when(code.isNull(), F.lit(PROMO_NONE))
    for family, contains, prefixes in rules:
        cond = F.lit(False)
        for token in contains:
            cond = cond | low.contains(token)
        for token in prefixes:
            cond = cond | low.startswith(token)
        expr = expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(PROMO_OTHER))
