"""Business constants of the fraud platform, kept together so each has one home."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringRules:
    """Additive rule score: tier + channel + amount + history, clamped to [0, 1], 4 decimals."""

    # Weight per merchant risk tier; any other or missing tier weighs `default_tier_weight`.
    tier_weights: tuple = (("low", 0.05), ("medium", 0.15), ("high", 0.25), ("critical", 0.35))
    default_tier_weight: float = 0.15
    # Weight per channel, matched exactly as given; anything else weighs `default_channel_weight`.
    channel_weights: tuple = (("pos", 0.05), ("mobile", 0.08), ("online", 0.18), ("phone", 0.25))
    default_channel_weight: float = 0.10
    # (amount strictly above, weight), checked from the largest band down.
    amount_bands: tuple = ((2000.0, 0.20), (500.0, 0.12), (200.0, 0.05))
    history_multiplier: float = 3.0
    history_cap: float = 0.20
    # Lookup defaults for merchants that are unknown or lack a value.
    default_tier: str = "medium"
    default_history_rate: float = 0.03
    # Decision cut-offs on the rounded score (inclusive).
    decline_at: float = 0.75
    hold_at: float = 0.45
    score_decimals: int = 4


@dataclass(frozen=True)
class GoldRules:
    flag_above: float = 0.45        # kpi_daily: score strictly above this is flagged
    high_risk_above: float = 0.70   # high-risk count: score strictly above this
    # Computed merchant tier: first rate cut (inclusive) that the fraud rate reaches.
    tier_cuts: tuple = ((0.06, "critical"), (0.04, "high"), (0.02, "medium"))
    lowest_tier: str = "low"


@dataclass(frozen=True)
class DashboardRules:
    # Traffic-light colours for the chargeback volume rate: (rate at least, colour).
    band_colors: tuple = ((0.05, "#E24B4A"), (0.02, "#EF9F27"))
    default_band_color: str = "#639922"
    detection_target: float = 0.85
    false_positive_target: float = 0.05
    chargeback_rate_target: float = 0.008
    latency_target_ms: float = 3000.0


@dataclass(frozen=True)
class WarehouseRules:
    overview_days: int = 90         # mv_fraud_overview and mv_daily_kpis keep as_of - 90 onward
    chargeback_days: int = 180      # mv_chargeback_trends keeps as_of - 180 onward
    decision_ttl_days: int = 90     # decision store expiry
    chargeback_lookback_days: int = 45
    # Longest text accepted per staged column.
    text_limits: tuple = (("transaction_id", 36), ("merchant_id", 20), ("card_token", 64),
                          ("currency_code", 3), ("transaction_type", 20), ("channel", 20),
                          ("country_code", 2), ("fraud_decision", 20))
    open_end: str = "9999-12-31"


@dataclass(frozen=True)
class AlarmRule:
    alarm: str
    metric: str
    limit: float
    windows: int


# Scorer alarms: breach when strictly over the limit for this many consecutive 5-minute windows.
DEFAULT_ALARMS = (
    AlarmRule("errors", "errors", 10.0, 2),
    AlarmRule("p95_latency", "p95_latency_ms", 1000.0, 3),
    AlarmRule("lag", "max_lag_s", 300.0, 2),
    AlarmRule("dead_letters", "dead_letters", 100.0, 1),
)

CHANNELS = ("online", "pos", "mobile", "phone")
DECISIONS = ("approved", "held", "declined")
TIERS = ("low", "medium", "high", "critical")

SCORING = ScoringRules()
GOLD = GoldRules()
DASHBOARD = DashboardRules()
WAREHOUSE = WarehouseRules()

