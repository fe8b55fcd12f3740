"""Column expressions shared by the jobs. All are native Spark expressions."""

from wardlens.functions.expressions import (
    age_at,
    age_band,
    count_with_pct,
    days_between,
    flag,
    hash_fraction,
    mentions,
    norm_id,
    parse_plain_decimal,
    plain_decimal_pattern,
    range_label,
    ratio,
    risk_tier,
    round_half_even,
    stable_id,
)

__all__ = ["age_at", "age_band", "count_with_pct", "days_between", "flag", "hash_fraction", "mentions", "norm_id",
           "parse_plain_decimal", "plain_decimal_pattern", "range_label", "ratio", "risk_tier", "round_half_even",
           "stable_id"]
