"""The triage scoring policy: weights, thresholds and term lists, all as parameters.

The defaults are the published rules. A data team changes a rule by passing a different
policy, not by editing code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringPolicy:
    # Offense classes, matched exactly on the lower-cased (untrimmed) offense text.
    severe_offenses: tuple[str, ...] = (
        "murder", "rape", "terror", "kidnapping", "armed robbery", "dacoity", "robbery",
    )
    minor_offenses: tuple[str, ...] = (
        "theft", "petty theft", "hurt", "trespass", "minor assault", "nuisance", "public nuisance",
    )
    severe_index: float = 1.0
    minor_index: float = 0.2
    other_index: float = 0.6

    # Vulnerability: senior at or above, juvenile below; component weights.
    senior_age: int = 60
    juvenile_age: int = 18
    age_weight: float = 0.4
    gender_weight: float = 0.3
    health_weight: float = 0.3

    # Detention pressure: the ratio is clipped to [0, ratio_cap] before the exponential.
    ratio_cap: float = 3.0

    # Offense priority component weights.
    undertrial_weight: float = 0.4
    bail_weight: float = 0.2
    minor_weight: float = 0.2
    severity_weight: float = 0.2

    # Priority score weights.
    overstay_points: float = 50.0
    pressure_points: float = 25.0
    offense_points: float = 15.0
    vulnerability_points: float = 10.0
    stale_points: float = 3.0
    overstay_undertrial_floor: float = 95.0

    # Bucket upper edges (inclusive): Low <= 40 < Medium <= 65 < High <= 85 < Critical.
    low_max: float = 40.0
    medium_max: float = 65.0
    high_max: float = 85.0

    # Urgency training labels (lower edge inclusive): High >= 85, Medium >= 65.
    urgency_high_min: float = 85.0
    urgency_medium_min: float = 65.0

    # The stale-hearing threshold is this quantile of days since the last hearing.
    stale_quantile: float = 0.75

    # Years standing in for a life sentence when a sentence ceiling is needed.
    life_years: float = 25.0


DEFAULT_POLICY = ScoringPolicy()

FLAG_OVERSTAY = "Undertrial overstay beyond statutory/derived sentence limit"
FLAG_STALE = "Undertrial with stale hearing history"
FLAG_HEALTH = "Health/disability vulnerable undertrial"
FLAG_NONE = "No critical flag"

CLUSTER_LABELS = [
    "Cluster-A Critical Backlog",
    "Cluster-B High Priority",
    "Cluster-C Moderate Queue",
    "Cluster-D Routine Queue",
]
