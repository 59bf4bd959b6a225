"""General column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.rules import GOLD

# ISO-8601 date-time as sent by producers: 'T' or space, optional fraction, optional UTC suffix.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse producer time text as a UTC timestamp; anything else (or an impossible date) is null."""
    text = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(F.regexp_replace(text, r"(Z|\+00:00)$", ""), " ", "T")
    return F.when(text.rlike(ISO_UTC_PATTERN), body.try_cast("timestamp"))


def normalise_channel(channel: Column | str) -> Column:
    """Lower-case and strip leading and trailing space characters only (tabs etc. stay)."""
    channel = F.col(channel) if isinstance(channel, str) else channel
    return F.lower(F.trim(channel))


def safe_ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """numerator / denominator as double; `default` when the denominator is 0 or missing."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def sum_or_zero(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


def risk_tier_for_rate(rate: Column, rules=GOLD) -> Column:
    """Computed merchant tier from a fraud rate: critical / high / medium / low."""
    expr = None
    for cut, tier in rules.tier_cuts:
        expr = F.when(rate >= cut, tier) if expr is None else expr.when(rate >= cut, tier)
    return expr.otherwise(rules.lowest_tier)
