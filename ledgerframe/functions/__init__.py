"""Column expressions built from Spark's native functions (all run inside codegen)."""

from ledgerframe.functions.columns import (
    class_probability,
    clean_text,
    goal_value,
    hash_normal,
    hash_uniform,
    incentive_tier,
    is_missing,
    kickoff_epoch_seconds,
    match_date,
    normalize_postal_code,
    one_hot_fixed,
    points_for,
    result_letter,
    row_content_key,
)

__all__ = [
    "class_probability",
    "clean_text",
    "goal_value",
    "hash_normal",
    "hash_uniform",
    "incentive_tier",
    "is_missing",
    "kickoff_epoch_seconds",
    "match_date",
    "normalize_postal_code",
    "one_hot_fixed",
    "points_for",
    "result_letter",
    "row_content_key",
]
