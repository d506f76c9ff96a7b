"""Scalar column expressions shared by the operators.

Everything here returns a ``Column`` made of Spark built-ins, so it stays on the JVM
inside whole-stage code generation and is safe under ANSI mode (no expression here
throws on dirty input).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Union

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# Characters removed from both ends of text fields ("surrounding white space").
WHITESPACE = " \t\n\r\f\u000b"

# Fixed region categories and the indicator columns they map to, in order.
REGION_INDICATORS = (("n4_1", "City"), ("n4_2", "Country"), ("n4_3", "Intermediate Area"))

# Incentive tiers by inclusive lower bound of the churn probability, highest first.
INCENTIVE_TIERS = ((0.5, "v05"), (0.4, "v04"), (0.3, "v03"), (0.2, "v02"), (0.1, "v01"))
FALLBACK_TIER = "fallback"

# 2**60: the first 15 hex digits of an MD5 digest, read as an integer, lie below it.
_HASH_SPAN = float(1 << 60)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Text with surrounding white space removed; null stays null."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_missing(c: ColumnOrName) -> Column:
    """True for null or NaN in a floating column."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def goal_value(c: ColumnOrName) -> Column:
    """Goals delivered as text: the value if the trimmed text is decimal digits, else null."""
    t = clean_text(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def match_date(c: ColumnOrName, fmt: str = "dd/MM/yyyy") -> Column:
    """Parses a kick-off date; text that is not a valid calendar date gives null."""
    return F.try_to_date(_col(c), fmt)


def kickoff_epoch_seconds(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Kick-off (``dd/MM/yyyy`` and ``HH:mm`` read as UTC) as seconds since the epoch.

    Computed from the calendar date and clock fields, so the result does not depend
    on the session time zone. Null when either part does not parse.
    """
    d = match_date(date_text)
    t = _col(time_text)
    ok = t.rlike("^[0-9]{2}:[0-9]{2}$")
    hours = F.substring(t, 1, 2).try_cast("int")
    minutes = F.substring(t, 4, 2).try_cast("int")
    valid = ok & (hours < 24) & (minutes < 60) & d.isNotNull()
    seconds = F.unix_date(d).cast("long") * 86400 + hours * 3600 + minutes * 60
    return F.when(valid, seconds)


def result_letter(goals_for: ColumnOrName, goals_against: ColumnOrName,
                  win: str = "H", loss: str = "A", draw: str = "D") -> Column:
    """Result letter from a side's point of view; a missing goal counts as a draw."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, win).when(gf < ga, loss).otherwise(draw)


def points_for(goals_for: ColumnOrName, goals_against: ColumnOrName) -> Column:
    """3 for a win, 0 for a loss, 1 otherwise (a draw or a missing goal)."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, 3).when(gf < ga, 0).otherwise(1)


def normalize_postal_code(c: ColumnOrName, width: int = 4) -> Column:
    """Trimmed code left-padded with zeros to ``width``; longer codes stay whole; null stays null."""
    t = clean_text(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def one_hot_fixed(c: ColumnOrName, categories=REGION_INDICATORS) -> dict[str, Column]:
    """0/1 indicator columns for fixed categories, compared exactly (case and spaces matter)."""
    c = _col(c)
    return {name: F.when(c == F.lit(value), 1).otherwise(0) for name, value in categories}


def incentive_tier(proba: ColumnOrName, tiers=INCENTIVE_TIERS, fallback: str = FALLBACK_TIER) -> Column:
    """Maps a probability to the tier of the highest inclusive lower bound it reaches.

    Bounds are literal doubles compared exactly; null and NaN give the fallback tier
    (Spark orders NaN above every number, so it is tested first).
    """
    p = _col(proba)
    expr = F.when(p.isNull() | F.isnan(p), F.lit(fallback))
    for bound, name in sorted(tiers, key=lambda t: -t[0]):
        expr = expr.when(p >= F.lit(float(bound)), F.lit(name))
    return expr.otherwise(F.lit(fallback))


def class_probability(vector_col: ColumnOrName, index: int = 1) -> Column:
    """One class's probability out of an ML probability vector (0-based class index)."""
    return F.try_element_at(vector_to_array(_col(vector_col)), F.lit(index + 1))


def _hash_key(seed, parts: Sequence[ColumnOrName]) -> Column:
    texts = [F.lit(str(seed))] + [_col(p).cast("string") for p in parts]
    return F.concat_ws(":", *texts)


def hash_uniform(seed, *parts: ColumnOrName) -> Column:
    """A uniform draw in (0, 1) fixed by the seed and the given key columns.

    The draw comes from the MD5 digest of ``"seed:part1:part2..."``, so it depends only
    on the values, never on partitioning, row order, run or machine.
    """
    digits = F.substring(F.md5(_hash_key(seed, parts)), 1, 15)
    return (F.conv(digits, 16, 10).cast("long").cast("double") + 0.5) / _HASH_SPAN


def hash_normal(seed, *parts: ColumnOrName) -> Column:
    """A standard normal draw fixed by the seed and key columns (Box-Muller on two hash draws)."""
    u1 = hash_uniform(seed, F.lit("a"), *parts)
    u2 = hash_uniform(seed, F.lit("b"), *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def row_content_key(cols: Sequence[ColumnOrName]) -> Column:
    """A non-negative 63-bit key derived from the values of ``cols``.

    Each value is written as its length and text, with a separate marker for null,
    so column boundaries and nulls are part of the content. The key is built from the
    first 16 hex digits of the content's MD5 digest.
    """
    fields = []
    for c in cols:
        text = _col(c).cast("string")
        fields.append(F.coalesce(F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text), F.lit("n")))
    digest = F.md5(F.concat_ws("|", *fields))
    high = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    low = F.conv(F.substring(digest, 9, 8), 16, 10).cast("long")
    return F.pmod(high, F.lit(1 << 31)) * F.lit(1 << 32) + low
