"""Configuration: the business constants the churn jobs depend on."""

from __future__ import annotations

from dataclasses import dataclass, field

# Column-name prefixes added by the warehouse export; removed in this order.
EXPORT_PREFIXES: tuple[str, ...] = ("user_g_a_week__", "user_g_a__")

# Lifecycle actions that get a per-user count column (n_<action>) in the user table.
USER_ACTIONS: tuple[str, ...] = (
    "New", "Renew", "Auto-renew", "Winback", "Reactivation", "Redeem", "Refund", "Migration",
)

# Lifecycle actions counted per week (ev_<action>) in the weekly summary, sorted by raw value.
WEEKLY_ACTIONS: tuple[str, ...] = (
    "Auto-renew", "Churn", "Migration", "New", "Reactivation", "Redeem", "Refund", "Renew", "Winback",
)

# Churn details counted per week in the weekly summary, sorted by raw value.
CHURN_TYPES: tuple[str, ...] = ("Active Churn", "Passive Churn")

# Event details that record an auto-renew switch.
AUTORENEW_DETAILS: tuple[str, ...] = ("Auto renew on", "Auto renew off")

# Tenure buckets at churn: (inclusive upper bound in days, label); the last bucket is open.
TENURE_BUCKETS: tuple[tuple[float, str], ...] = (
    (90, "0-3m"),
    (180, "3-6m"),
    (270, "6-9m"),
    (330, "9-11m"),
    (360, "11-12m"),
    (375, "~12m (renewal)"),
    (400, "12-13m"),
    (550, "13-18m"),
    (730, "18-24m"),
    (1100, "24-36m"),
    (float("inf"), "36m+"),
)

# Promotion-code family rules, tested in order on the lowercased code; first match wins.
# Each rule: (family, substrings that match anywhere, prefixes that match at the start).
PROMO_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("Winback", ("winback", "return2us"), ("wb",)),
    ("January campaign", ("jan",), ()),
    ("Seasonal sale", ("summersale", "singlesday", "cybermonday", "happy"), ()),
    ("Renewal / retention", ("renew", "retain", "preorder"), ()),
)
PROMO_NONE = "No promo recorded"
PROMO_OTHER = "Other campaign"

# Engagement quartile tier labels, lowest first.
TIER_LABELS: tuple[str, ...] = ("Q1 lowest", "Q2", "Q3", "Q4 highest")

# Text that CSV exports use for a missing value.
NULL_TOKENS: tuple[str, ...] = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "")


@dataclass(frozen=True)
class ChurnConfig:
    """Everything the jobs would otherwise hard-code, so a team can tune it."""

    days_per_month: float = 30.44
    # Lookback bands: (first offset, last offset, suffix), weeks before the reference week.
    lookback_bands: tuple[tuple[int, int, str], ...] = ((1, 4, "last4w"), (9, 12, "prior4w"))
    user_actions: tuple[str, ...] = USER_ACTIONS
    weekly_actions: tuple[str, ...] = WEEKLY_ACTIONS
    churn_types: tuple[str, ...] = CHURN_TYPES
    autorenew_details: tuple[str, ...] = AUTORENEW_DETAILS
    tenure_buckets: tuple[tuple[float, str], ...] = TENURE_BUCKETS
    promo_rules: tuple = PROMO_RULES
    tier_labels: tuple[str, ...] = TIER_LABELS
    tier_probs: tuple[float, ...] = (0.25, 0.5, 0.75)
    statuses: dict = field(default_factory=lambda: {"Active": "users_active", "Churn": "users_in_churned_state"})


DEFAULT_CONFIG = ChurnConfig()
