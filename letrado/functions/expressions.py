"""Scalar expressions shared by the indicator tables.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from letrado import config

# Exact sums of scores and weights are taken in decimal, then turned into double.
SCORE_DECIMAL = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Round to two decimals, half to even on ``x * 100``; ``-0.0`` becomes ``0.0``.

    This is what NumPy's ``round(x, 2)`` does: scale by 100, round to the nearest
    integer with ties to even, scale back.  ``F.round`` rounds half up and
    ``F.bround`` rounds the decimal value, so neither matches on ties.
    """
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def exact_mean(decimal_sum: Column | str, count: Column | str) -> Column:
    """Mean from an exact decimal sum and a count; null when the count is 0.

    Summing in decimal makes the mean independent of partitioning and of the
    order rows are added in, which a double ``avg`` is not.
    """
    return F.try_divide(_col(decimal_sum).cast("double"), _col(count))


def rate_pct(hits: Column | str, total: Column | str) -> Column:
    """``round2(100 * mean)`` of a 0/1 flag given its sum and row count."""
    return round2(F.try_divide(_col(hits).cast("double"), _col(total)) * F.lit(100.0))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``round2(100 * part / whole)``; null when ``whole`` is 0."""
    return round2(F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole)))


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, else 0, also when it is null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _known(x: Column | str) -> Column:
    # A NaN is a missing value here: Spark orders NaN above every number, so
    # ``NaN >= 50`` would otherwise hold.
    c = _col(x)
    return F.when(~F.isnan(c), c)


def decode_codes(code: Column | str, mapping: Mapping[int, str]) -> Column:
    """Code to label through a literal map; unknown codes and null become null."""
    pairs = []
    for key, label in mapping.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("bigint"))


def target_gap(rate: Column | str, target: Column | str) -> Column:
    """Computed rate minus a target, rounded; null without a target."""
    return round2(_col(rate) - _col(target))


def risk_flag(rate: Column | str, threshold: float = config.RISK_THRESHOLD) -> Column:
    """1 when the (rounded) rate is strictly below the risk line."""
    return flag(_known(rate) < F.lit(threshold))


def years_remaining(year: Column | str, horizon: int = config.TARGET_HORIZON) -> Column:
    """Years left until the target horizon."""
    return (F.lit(horizon) - _col(year)).cast("bigint")


def required_growth(rate: Column | str, final_target: Column | str, remaining: Column | str) -> Column:
    """Points per year needed to reach the final target; null when no year is left."""
    return round2(F.try_divide(_col(final_target) - _col(rate), _col(remaining)))


def year_change(before: Column | str, after: Column | str) -> Column:
    """Rounded change between two rates; null when either is missing."""
    return round2(_col(after) - _col(before))


def target_met(rate: Column | str, target: Column | str) -> Column:
    """1 when the rate reaches the target; 0 otherwise or when either is missing."""
    return flag(_known(rate) >= _known(target))


def improved_flag(change: Column | str) -> Column:
    """1 when the rounded change is above zero."""
    return flag(_known(change) > F.lit(0.0))


def literacy_flag(score: Column | str, cutoff: float = config.LITERACY_CUTOFF) -> Column:
    """1 when the score reaches the literacy cutoff, else 0 (also for a null score)."""
    return flag(_known(score) >= F.lit(cutoff))


def _as_utc(ts: Column | str) -> Column:
    # Render the instant as UTC wall time whatever the session time zone is.
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def arrival_year(ts: Column | str) -> Column:
    """UTC calendar year of an instant, as int."""
    return F.year(_as_utc(ts)).cast("int")


def arrival_month(ts: Column | str) -> Column:
    """Two-digit UTC month of an instant, ``'01'`` to ``'12'``."""
    return F.date_format(_as_utc(ts), "MM")


def arrival_stamp(ts: Column | str) -> Column:
    """Microsecond UTC stamp of an instant, ``yyyyMMdd_HHmmss_SSSSSS``."""
    return F.date_format(_as_utc(ts), "yyyyMMdd_HHmmss_SSSSSS")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(_as_utc(ts))
