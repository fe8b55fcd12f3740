"""Scalar column expressions.

Each returns a ``Column`` built from ``pyspark.sql.functions`` so that it stays
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens import config

# A plain decimal number: optional minus sign, digits, optional point and digits.
plain_decimal_pattern = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_id(c) -> Column:
    """Identifier as compared everywhere: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def flag(predicate: Column) -> Column:
    """0/1 integer indicator; an unknown predicate counts as 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (0 for the same day)."""
    return F.datediff(_col(later), _col(earlier))


def age_at(birth, day) -> Column:
    """Completed years from ``birth`` to ``day`` (leap-day birthdays handled)."""
    return F.timestamp_diff("YEAR", _col(birth), _col(day)).cast("int")


def mentions(c, word: str) -> Column:
    """Case-insensitive substring match."""
    return _col(c).ilike(f"%{word}%")


def parse_plain_decimal(c, precision: int = 18, scale: int = 6) -> Column:
    """Trimmed text read as a plain decimal number, or null when it is not one."""
    t = F.trim(_col(c))
    return F.when(t.rlike(plain_decimal_pattern), t.try_cast(f"decimal({precision},{scale})"))


def stable_id(*cols) -> Column:
    """Lower-case hex MD5 of the values joined with ':'; stable across rebuilds."""
    return F.md5(F.concat_ws(":", *[_col(c).cast("string") for c in cols]))


def hash_fraction(key, seed: int = config.SPLIT_SEED) -> Column:
    """Value in [0, 1): first 8 hex digits of md5('<seed>:<key>') over 2^32.

    The same arithmetic is portable to any SQL engine with md5, so a split can be
    reproduced outside Spark, and a key's side never depends on other rows.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals with ties to even, as NumPy does on doubles."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def ratio(num, den) -> Column:
    """Division that gives null instead of failing or infinity on a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def risk_tier(p, low: float = config.TIER_LOW_CUTOFF, high: float = config.TIER_HIGH_CUTOFF) -> Column:
    """'Low' below ``low``, 'Medium' below ``high``, else 'High'."""
    p = _col(p)
    return F.when(p < low, "Low").when(p < high, "Medium").when(p.isNotNull(), "High")


def age_band(age, edges=config.AGE_EDGES, labels=config.AGE_LABELS) -> Column:
    """Right-closed bands on ``edges``; the lowest band includes its left edge.

    Values outside the edges, and null, get no band.
    """
    a = _col(age)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (a >= lo) & (a <= hi) if i == 0 else (a > lo) & (a <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def count_with_pct(n, total, places: int = 1) -> Column:
    """Text such as '12 (3.4%)': the count and its share of ``total`` in percent."""
    pct = round_half_even(ratio(_col(n) * F.lit(100.0), total), places)
    return F.format_string(f"%d (%.{places}f%%)", _col(n), pct)


def range_label(lo, hi) -> Column:
    """Text such as '2021-2025'."""
    return F.concat_ws("-", _col(lo).cast("string"), _col(hi).cast("string"))
