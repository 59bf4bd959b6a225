"""Column expressions shared by batch and streaming operators. All stay JVM-side."""

from payrisk.functions.columns import (
    normalise_channel, parse_event_time, risk_tier_for_rate, safe_ratio, sum_or_zero,
)

__all__ = [ "normalise_channel", "parse_event_time",
           "risk_tier_for_rate", "safe_ratio", "sum_or_zero"]
