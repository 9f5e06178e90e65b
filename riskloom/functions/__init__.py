"""Column expressions shared by the jobs."""

from riskloom.functions.expressions import (
    EMPLOYMENT_EFFECT,
    INCOME_BANDS,
    RISK_BANDS,
    RISK_TIERS,
    SEGMENT_NAMES,
    bin_right_closed,
    clip,
    hash_order_key,
    income_band,
    level_instalment,
    loan_status,
    map_values,
    risk_band,
    risk_tier,
    round_even,
    round_half_up_ratio,
    safe_divide,
    scorecard_z,
    sigmoid,
)

__all__ = ["EMPLOYMENT_EFFECT", "INCOME_BANDS", "RISK_BANDS", "RISK_TIERS", "SEGMENT_NAMES", "bin_right_closed",
           "clip", "hash_order_key", "income_band", "level_instalment", "loan_status", "map_values", "risk_band",
           "risk_tier", "round_even", "round_half_up_ratio", "safe_divide", "scorecard_z", "sigmoid"]
