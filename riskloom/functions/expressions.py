"""Column expressions: rounding rules, bins, instalments and the scorecard.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "INCOME_BANDS", "RISK_BANDS", "RISK_TIERS", "SEGMENT_NAMES", "EMPLOYMENT_EFFECT",
    "round_even", "round_half_up_ratio", "clip", "bin_right_closed", "map_values",
    "income_band", "risk_band", "risk_tier", "level_instalment", "scorecard_z",
    "sigmoid", "hash_order_key", "safe_divide", "loan_status",
]

# Income bands over annual income: right-closed edges and their labels.
INCOME_BANDS = ([0.0, 300000.0, 600000.0, 1200000.0, float("inf")],
                ["Low (<3L)", "Mid (3-6L)", "High (6-12L)", "Very High (12L+)"])

# Credit risk bands over the bureau score: right-closed edges and labels.
RISK_BANDS = ([0.0, 600.0, 700.0, 750.0, 900.0],
              ["High Risk", "Moderate Risk", "Low Risk", "Prime"])

# Default-probability tiers: right-closed edges and labels.
RISK_TIERS = ([0.0, 0.1, 0.25, 0.5, 1.0], ["Low", "Medium", "High", "Very High"])

# Segment names, from the lowest to the highest share of defaulters.
SEGMENT_NAMES = ["Prime Customers", "Stable Customers", "Watchlist Customers", "High-Risk Customers"]

# Scorecard shift of the log-odds by employment type; other values shift by 0.
EMPLOYMENT_EFFECT = {"Salaried": -0.3, "Self-Employed": 0.1, "Unemployed": 0.9, "Retired": -0.1}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, on the scaled double.

    ``rint(x * 10^d) / 10^d`` for positive ``d``; for negative ``d`` the value
    is divided first.  This is the rounding of array libraries, which differs
    from SQL ``round`` (1.015 gives 1.01 here, 1.02 there).
    """
    x = _col(x)
    if digits >= 0:
        scale = float(10 ** digits)
        return F.rint(x * F.lit(scale)) / F.lit(scale)
    scale = float(10 ** (-digits))
    return F.rint(x / F.lit(scale)) * F.lit(scale)


def round_half_up_ratio(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Exact ``total / count`` for integers, rounded half away from zero.

    Works in integer arithmetic, so a mean such as 201/200 rounds to 1.01 even
    though the double 1.005 lies just below the tie.  Null when ``count`` is 0
    or null.
    """
    total, count = _col(total).cast("long"), _col(count).cast("long")
    scale = 10 ** digits
    magnitude = (F.abs(total) * F.lit(2 * scale) + count) / (count * F.lit(2))
    rounded = F.floor(magnitude) * F.signum(total) / F.lit(float(scale))
    return F.when(count > 0, rounded)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b``, null when ``b`` is zero or null (no ANSI division error)."""
    return F.try_divide(_col(a), _col(b))


def clip(x: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound ``x`` to ``[lo, hi]``; a missing value stays missing."""
    x = _col(x)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def bin_right_closed(x: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label the interval ``(edges[i], edges[i+1]]`` holding ``x``; outside all of them, null."""
    x = _col(x)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = x > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def map_values(x: Column | str, mapping: dict, default=None) -> Column:
    """Look ``x`` up in ``mapping``; a miss (or null) gives ``default``."""
    x = _col(x)
    out = None
    for key, value in mapping.items():
        cond = x == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default))


def income_band(x: Column | str) -> Column:
    return bin_right_closed(x, *INCOME_BANDS)


def risk_band(x: Column | str) -> Column:
    return bin_right_closed(x, *RISK_BANDS)


def risk_tier(p: Column | str) -> Column:
    return bin_right_closed(p, *RISK_TIERS)


def level_instalment(amount: Column | str, rate: Column | str, months: Column | str) -> Column:
    """Level monthly instalment ``P*r*g/(g-1)``, ``r = rate/1200``, ``g = (1+r)^months``.

    A zero-rate loan pays ``amount / months``.  Rounded to 2 places, ties to even.
    """
    amount, rate, months = _col(amount), _col(rate), _col(months)
    r = rate / F.lit(1200.0)
    g = F.pow(F.lit(1.0) + r, months.cast("double"))
    annuity = F.try_divide(amount * r * g, g - F.lit(1.0))
    flat = F.try_divide(amount, months.cast("double"))
    return round_even(F.when(rate == F.lit(0.0), flat).otherwise(annuity), 2)


def scorecard_z(score: Column | str, dti: Column | str, employment: Column | str,
                rate: Column | str, age: Column | str, *, intercept: float = -2.6,
                score_weight: float = -0.012, score_centre: float = 650.0, missing_score: float = 680.0,
                dti_weight: float = 1.6, dti_cap: float = 3.0, rate_weight: float = 0.02,
                rate_centre: float = 13.0, age_weight: float = -0.008, age_centre: float = 38.0,
                employment_effect: dict | None = None) -> Column:
    """Log-odds of default of the rule-based scorecard.

    ``z = -2.6 - 0.012*(s - 650) + 1.6*clip(dti, 0, 3) + e + 0.02*(rate - 13) - 0.008*(age - 38)``
    with a missing score read as 680 and ``e`` looked up by employment type.
    """
    s = F.coalesce(_col(score), F.lit(missing_score))
    e = map_values(employment, employment_effect or EMPLOYMENT_EFFECT, 0.0)
    return (F.lit(intercept)
            + F.lit(score_weight) * (s - F.lit(score_centre))
            + F.lit(dti_weight) * clip(dti, 0.0, dti_cap)
            + e
            + F.lit(rate_weight) * (_col(rate) - F.lit(rate_centre))
            + F.lit(age_weight) * (_col(age) - F.lit(age_centre)))


def sigmoid(z: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def hash_order_key(seed: str | int, key: Column | str) -> Column:
    """Lowercase hex md5 of ``'<seed>:' || key``: a reproducible pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))


def loan_status(is_default: Column | str, is_closed: Column | str) -> Column:
    """Loan status from the default flag and a closed flag: ``Defaulted`` wins, then ``Closed - Paid``, else ``Active``."""
    return (F.when(_col(is_default) == F.lit(1), F.lit("Defaulted"))
            .when(_col(is_closed).cast("boolean"), F.lit("Closed - Paid"))
            .otherwise(F.lit("Active")))
