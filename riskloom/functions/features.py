"""Column expressions shared by batch features, stream enrichment and scoring.

Every function returns a ``Column``; nothing here triggers a job. Flags are 0/1 integers and are 0
when an input is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes looked for, in this order, after ", " in an address.
ADDRESS_COUNTRY_CODES = ("NG", "PK", "RU", "BR", "GB", "US", "IN")
# Shipping countries treated as high risk.
HIGH_RISK_COUNTRIES = ("NG", "PK", "RU", "BR")
# Payment methods treated as risky (case-sensitive).
RISKY_PAYMENT_METHODS = ("credit_card", "wallet")
# Product categories treated as risky (case-sensitive).
RISKY_CATEGORIES = ("Electronics", "Luxury", "Digital")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column, dtype: str = "bigint") -> Column:
    """0/1 flag that is 0 when the condition is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast(dtype)


def micros(ts) -> Column:
    return F.unix_micros(col_(ts))


# -- calendar -------------------------------------------------------------------------------

def day_of_week(ts) -> Column:
    """Monday 0 … Sunday 6."""
    return F.weekday(col_(ts)).cast("bigint")


def is_weekend(ts, weekend_days: Sequence[int] = (5, 6), dtype: str = "bigint") -> Column:
    return flag(F.weekday(col_(ts)).isin(list(weekend_days)), dtype)


def calendar_features(ts) -> dict[str, Column]:
    t = col_(ts)
    return {
        "tx_dayofweek": day_of_week(t),
        "transaction_day": F.dayofmonth(t).cast("bigint"),
        "transaction_month": F.month(t).cast("bigint"),
        "is_weekend": is_weekend(t),
    }


def night_flag(hour, start: int = 22, end: int = 5, end_inclusive: bool = True,
               dtype: str = "bigint") -> Column:
    """Night is ``hour >= start`` or ``hour <= end`` (``< end`` when not inclusive)."""
    h = col_(hour)
    late = h <= end if end_inclusive else h < end
    return flag((h >= start) | late, dtype)


# -- addresses and text -----------------------------------------------------------------------

def country_from_address(address, codes: Sequence[str] = ADDRESS_COUNTRY_CODES) -> Column:
    """First listed code whose ``", CODE"`` occurs in the address, else its last two characters."""
    a = col_(address)
    expr = F.right(a, F.lit(2))
    for code in reversed(list(codes)):
        expr = F.when(a.contains(f", {code}"), F.lit(code)).otherwise(expr)
    return expr


def last_token(s, sep: str = ",", default: str = "Unknown") -> Column:
    """Trimmed text after the last separator; ``default`` for NULL or empty text."""
    c = col_(s)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(
        F.trim(F.substring_index(c, sep, -1)))


def first_token(s, sep: str = ".", default: str | None = None) -> Column:
    """Text before the first separator, or all of it; ``default`` for NULL or empty text."""
    c = col_(s)
    head = F.substring_index(c, sep, 1)
    if default is None:
        return head
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(head)


def mismatch_flag(a, b, dtype: str = "bigint") -> Column:
    """Both present and different."""
    x, y = col_(a), col_(b)
    return flag(x.isNotNull() & y.isNotNull() & (x != y), dtype)


def membership_flag(x, values: Sequence[str], dtype: str = "bigint") -> Column:
    return flag(col_(x).isin(list(values)), dtype)


# -- numeric helpers ------------------------------------------------------------------------------

def safe_ratio(x, base, default: float = 1.0) -> Column:
    """``x / base`` when base > 0, else ``default``."""
    b = col_(base)
    return F.when(b > 0, col_(x) / b).otherwise(F.lit(default)).cast("double")


def velocity_score(c5, c1h, c24h) -> Column:
    """Ordered thresholds on the 5 min, 1 h and 24 h counts."""
    a, b, c = col_(c5), col_(c1h), col_(c24h)
    return (F.when(a > 5, 1.0).when(a > 3, 0.9)
            .when(b > 20, 0.8).when(b > 10, 0.6)
            .when(c > 50, 0.5).when(c > 30, 0.4)
            .otherwise(a * 0.1)).cast("double")


def risk_level(score) -> Column:
    s = col_(score)
    return (F.when(s >= 0.8, "HIGH").when(s >= 0.5, "MEDIUM").when(s >= 0.3, "LOW")
            .otherwise("MINIMAL"))


def lenient_long(x) -> Column:
    """BIGINT from a number or numeric text, truncating toward zero; NULL when unparsable."""
    d = col_(x).cast("string").try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(9.2e18))
    return F.when(finite, F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("bigint"))


def lenient_double(x) -> Column:
    """DOUBLE from a number or numeric text; NULL when unparsable or not finite."""
    d = col_(x).cast("string").try_cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def normalize_timestamp(x) -> Column:
    """Epoch seconds (a number), ISO 8601 text with ``Z``/offset, or the first 19 characters read as
    ``yyyy-MM-dd HH:mm:ss`` (or with a ``T``); NULL otherwise."""
    text = col_(x).cast("string")
    secs = text.try_cast("double")
    from_secs = F.when(secs.isNotNull() & ~F.isnan(secs) & (F.abs(secs) < F.lit(1e11)),
                       F.timestamp_micros((secs * 1_000_000).cast("bigint")))
    head = F.substring(text, 1, 19)
    return F.coalesce(from_secs, F.try_to_timestamp(text),
                      F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(head, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
