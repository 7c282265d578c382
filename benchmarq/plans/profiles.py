"""Family settings: the rules that differ between MPS, API, OPS and the older
generic tracker, gathered in frozen dataclasses so operators stay generic."""

from __future__ import annotations

from dataclasses import dataclass, field

# Market performance standards in report order (MPS 11 is retired).
MPS_STANDARDS = (
    "MPS 1", "MPS 2", "MPS 3", "MPS 4", "MPS 5", "MPS 6", "MPS 7", "MPS 8", "MPS 9",
    "MPS 10", "MPS 12", "MPS 13", "MPS 14", "MPS 15", "MPS 16", "MPS 17", "MPS 18",
    "MPS 19",
)

# Operational performance standards in report order.
OPS_STANDARDS = (
    "OPS A1a", "OPS A2a", "OPS A2b", "OPS A2c", "OPS A3a", "OPS A3b", "OPS A4a",
    "OPS B1a", "OPS B3a", "OPS B3b", "OPS B5a", "OPS C1a", "OPS C1b", "OPS C2a",
    "OPS C3a", "OPS C4a", "OPS C4b", "OPS C5a", "OPS C6a", "OPS F5a", "OPS F5b",
    "OPS G2a", "OPS G4a", "OPS G4b", "OPS H1a", "OPS I1a", "OPS I1b", "OPS I8a",
    "OPS I8b",
)

# OPS standards no longer monitored; dropped before benchmarking.
RETIRED_OPS_STANDARDS = (
    "OPS G4a", "OPS G4b", "OPS A1a", "OPS A2a", "OPS A2b", "OPS A2c", "OPS A3a",
    "OPS A3b", "OPS A4a",
)

# Additional performance indicators, delivered already benchmarked.
API_STANDARDS = ("UPRN Completeness", "VOA Completeness", "GIS Issues")

# Charge per late completed OPS task, in pounds.
OPS_CHARGE_PER_LATE_TASK = 40

# Queue rows hidden by default for the typed (IPRP/PRP) trackers.
TYPED_HIDDEN = (
    "IPRP: On-track", "PRP: On-track", "IPRP: Above plan", "PRP: Above plan",
    "Normal monitoring",
)

# Queue categories hidden by default for the generic tracker.
GENERIC_HIDDEN = ("IPRP: on-track", "Normal monitoring")

# Review actions that put a series under review.
REVIEW_ACTIONS = ("review", "re-submit", "extend", "escalate")


@dataclass(frozen=True)
class TrackerProfile:
    """How one family's tracker and status table behave."""

    family: str
    series_keys: tuple[str, ...]
    eps: float
    typed_plans: bool
    watch_action: str
    watch_end_actions: tuple[str, ...]
    low_volume_band: bool
    variable_labels: tuple[str, str]
    hidden: tuple[str, ...]
    hide_on_status: bool
    action_case: str  # 'sentence' or 'lower'
    standards: tuple[str, ...] = field(default=())

    @property
    def review_keys(self) -> tuple[str, ...]:
        return ("period",) + self.series_keys


MPS = TrackerProfile(
    family="MPS",
    series_keys=("party_id", "standard"),
    eps=0.01,
    typed_plans=True,
    watch_action="watch: performance",
    watch_end_actions=("de-escalate", "watch: iprp end"),
    low_volume_band=True,
    variable_labels=("Variable", "Highly Variable"),
    hidden=TYPED_HIDDEN,
    hide_on_status=True,
    action_case="sentence",
    standards=MPS_STANDARDS,
)

API = TrackerProfile(
    family="API",
    series_keys=("party_id", "standard"),
    eps=0.01,
    typed_plans=True,
    watch_action="watch: performance",
    watch_end_actions=("de-escalate", "watch: iprp end"),
    low_volume_band=True,
    variable_labels=("Variable", "Highly Variable"),
    hidden=TYPED_HIDDEN,
    hide_on_status=True,
    action_case="sentence",
    standards=API_STANDARDS,
)

OPS = TrackerProfile(
    family="OPS",
    series_keys=("party_id", "standard", "measure"),
    eps=0.0,
    typed_plans=True,
    watch_action="watch: performance",
    watch_end_actions=("de-escalate", "watch: iprp end"),
    low_volume_band=True,
    variable_labels=("Variable", "Highly Variable"),
    hidden=TYPED_HIDDEN,
    hide_on_status=True,
    action_case="sentence",
    standards=OPS_STANDARDS,
)

GENERIC = TrackerProfile(
    family="GENERIC",
    series_keys=("party_id", "standard", "measure"),
    eps=0.0,
    typed_plans=False,
    watch_action="watch",
    watch_end_actions=("de-escalate", "watch_iprpend"),
    low_volume_band=False,
    variable_labels=("Inconsistent", "Very Inconsistent"),
    hidden=GENERIC_HIDDEN,
    hide_on_status=False,
    action_case="lower",
)


@dataclass(frozen=True)
class LeagueProfile:
    """How a family's league table rolls and ranks."""

    family: str
    by_measure: bool
    drop_when_null: tuple[str, ...]
    rank_key_scopes: str  # column ranked in the all, type and sub-type scopes
    rank_key_league: str  # column ranked in the league scope


MPS_LEAGUE = LeagueProfile("MPS", False, ("mean_of_rates", "pooled_rate"), "pooled_rate", "pooled_rate")
API_LEAGUE = LeagueProfile("API", False, ("mean_of_rates", "pooled_rate"), "pooled_rate", "pooled_rate")
OPS_LEAGUE = LeagueProfile("OPS", True, ("mean_of_rates",), "mean_of_rates", "pooled_rate")


def family_of_standard(standard_col):
    """Family of a standard from its name: 'MPS …', 'OPS …' or one of the API
    indicator names; NULL otherwise."""
    from pyspark.sql import functions as F

    s = standard_col
    return (
        F.when(s.startswith("MPS"), F.lit("MPS"))
        .when(s.startswith("OPS"), F.lit("OPS"))
        .when(s.isin(*API_STANDARDS), F.lit("API"))
    )
