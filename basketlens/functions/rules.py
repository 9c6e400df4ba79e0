"""Segment rules as ``when`` chains: the first matching rule wins.

Comparisons with a null input are not true, so a null falls through to the
next rule, as in SQL.  All rules stay JVM-side and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels of the summed RFM score, highest first.
VIP = "VIP"
LOYAL = "Loyal Customers"
ORDINARY = "Ordinary Buyers"
LOST = "Lost Customers"

# Four-label rule segments.
AT_RISK_LOST = "At Risk/Lost"
NEW_REGULAR = "New/Regular Customers"

# Seven-label scheme for bulk score uploads.
CHAMPIONS = "Champions"
FREQUENT = "Frequent Buyers"
BIG_SPENDERS = "Big Spenders"
AT_RISK = "At Risk"
REGULAR = "Regular"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rfm_tier(score: Column | str) -> Column:
    """Tier from the summed score 3..12: >= 10 VIP, >= 7 loyal, >= 4 ordinary, else lost."""
    s = _c(score)
    return (F.when(s >= 10, VIP).when(s >= 7, LOYAL)
            .when(s >= 4, ORDINARY).otherwise(LOST))


def score_segment(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Four-label segment from 1..4 scores."""
    r, f, m = _c(r), _c(f), _c(m)
    return (F.when((r >= 3) & (f >= 3) & (m == 4), VIP)
            .when((f >= 3) & (r >= 2) & (m >= 2), LOYAL)
            .when((r == 2) & (f <= 1) & (m <= 1), AT_RISK_LOST)
            .otherwise(NEW_REGULAR))


def value_segment(recency: Column | str, frequency: Column | str, monetary: Column | str,
                  r_thresh: float = 90, f_thresh: float = 10, m_thresh: float = 2000) -> Column:
    """Four-label segment from raw values against thresholds (true division)."""
    for name, v in (("r_thresh", r_thresh), ("f_thresh", f_thresh), ("m_thresh", m_thresh)):
        if v < 1:
            raise ValueError(f"{name} must be at least 1, got {v}")
    rec, freq, mon = _c(recency), _c(frequency), _c(monetary)
    rt, ft, mt = float(r_thresh), float(f_thresh), float(m_thresh)
    return (F.when((rec <= rt / 2) & (freq >= ft) & (mon >= 1.5 * mt), VIP)
            .when((rec <= rt) & (freq >= ft / 2), LOYAL)
            .when((rec > 3 * rt) & (freq <= ft / 2) & (mon <= mt / 2), AT_RISK_LOST)
            .otherwise(NEW_REGULAR))


def seven_segment(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Seven-label segment from 1..4 scores."""
    r, f, m = _c(r), _c(f), _c(m)
    return (F.when((r == 4) & (f == 4) & (m == 4), CHAMPIONS)
            .when(r == 1, LOST)
            .when((r >= 3) & (f >= 3), LOYAL)
            .when(f == 4, FREQUENT)
            .when(m == 4, BIG_SPENDERS)
            .when((r == 2) & (f <= 2) & (m <= 2), AT_RISK)
            .otherwise(REGULAR))


# Marketing actions per four-label segment, in order (our own English wording).
SEGMENT_ACTIONS = {
    VIP: [
        "Enrol in the reward programme with exclusive offers",
        "Give early access to new products and sales",
        "Invite to become a brand ambassador",
    ],
    LOYAL: [
        "Send periodic personalised offers",
        "Suggest product bundles",
        "Give personal attention to move them towards VIP",
    ],
    AT_RISK_LOST: [
        "Offer discounts on past favourite products",
        "Ask why they stopped buying with a short survey",
        "Send a special offer to welcome them back",
        "Add time-limited urgency to the offer",
    ],
    NEW_REGULAR: [
        "Run a win-back campaign",
        "Publish content that attracts newcomers",
        "Ask for product reviews",
    ],
}

# Persona and strategy per k-means cluster, numbered by ascending mean spend.
CLUSTER_PERSONAS = ["reactivate", "welcome", "grow with bundles", "VIP"]
CLUSTER_STRATEGIES = [
    "Win back lapsed low spenders with reminders and comeback discounts.",
    "Welcome recent low spenders with onboarding offers and a second-purchase incentive.",
    "Grow regular buyers with bundles and cross-category suggestions.",
    "Retain top spenders with loyalty rewards, early access and personal service.",
]


def segment_actions(segment: Column | str) -> Column:
    """Array of the segment's marketing actions (empty for an unknown segment)."""
    pairs = []
    for seg, actions in SEGMENT_ACTIONS.items():
        pairs += [F.lit(seg), F.array(*[F.lit(a) for a in actions])]
    return F.coalesce(F.create_map(*pairs)[_c(segment)], F.array().cast("array<string>"))


def lookup(index: Column | str, values: list[str]) -> Column:
    """values[index] for a small fixed list; null outside it."""
    return F.try_element_at(F.array(*[F.lit(v) for v in values]), _c(index).cast("int") + 1)
