"""Immutable business rules and training settings, passed to jobs as arguments."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction


def _require_identifier(name: str) -> None:
    if not (name.isidentifier() and name.isascii()):
        raise ValueError(
            f"{name!r} goes into column names, so it must be a plain identifier"
        )


@dataclass(frozen=True)
class Topic:
    """A content topic, matched by lowercase keywords in page text and exact URL categories."""

    name: str
    keywords: tuple[str, ...]
    categories: tuple[str, ...]

    def __post_init__(self) -> None:
        _require_identifier(self.name)

    @property
    def flag_column(self) -> str:
        return f"is_{self.name}_content"

    @property
    def visits_column(self) -> str:
        return f"{self.name}_content_visits"


@dataclass(frozen=True)
class Condition:
    """A priority diagnosis and its recommended content topic."""

    name: str
    icd_code: str
    topic: Topic

    def __post_init__(self) -> None:
        _require_identifier(self.name)

    @property
    def flag_column(self) -> str:
        return f"has_{self.name}"

    @property
    def gap_column(self) -> str:
        return f"has_{self.name}_no_{self.topic.name}_content"


# The service's three priority conditions: ICD-10 code, topic keywords and topic URL categories.
PRIORITY_CONDITIONS = (
    Condition(
        "diabetes",
        "E11.9",
        Topic(
            "diabetes",
            keywords=("diabetes", "hba1c", "blood glucose", "glycemic", "blood sugar"),
            categories=("diabetes",),
        ),
    ),
    Condition(
        "hypertension",
        "I10",
        Topic(
            "hypertension",
            keywords=("hypertension", "blood pressure"),
            categories=("hypertension",),
        ),
    ),
    Condition(
        "dietary_counsel",
        "Z71.3",
        Topic(
            "nutrition",
            keywords=("nutrition", "mediterranean", "fiber", "diet", "recipes"),
            categories=("nutrition", "recipes", "weight"),
        ),
    ),
)


@dataclass(frozen=True)
class FeatureRules:
    """Configuration for feature engineering.

    The observation window ends at midnight at the start of ``observation_end``.

    By default, ``num_priority_conditions`` is 0 unless a member has every condition. Deployed
    models were trained on that definition. Setting ``count_each_condition`` switches to the actual
    count and requires retraining the model.
    """

    observation_end: date = date(2025, 7, 14)
    own_site: str = "own.example"
    other_health_sites: tuple[str, ...] = (
        "care.example",
        "clinic.example",
        "vitals.example",
    )
    conditions: tuple[Condition, ...] = PRIORITY_CONDITIONS
    new_member_days: int = 30
    mature_member_days: int = 365
    recent_diagnosis_days: int = 30
    low_health_share: float = 0.5
    count_each_condition: bool = False

    @property
    def health_sites(self) -> tuple[str, ...]:
        return (self.own_site, *self.other_health_sites)

    @property
    def topics(self) -> tuple[Topic, ...]:
        return tuple(dict.fromkeys(condition.topic for condition in self.conditions))

    @property
    def priority_codes(self) -> tuple[str, ...]:
        return tuple(condition.icd_code for condition in self.conditions)


@dataclass(frozen=True)
class PriorityWeights:
    """Priority score weights for priority diagnoses, health content engagement and tenure."""

    condition: float = 2.0
    content: float = 1.5
    tenure: float = 1.0


@dataclass(frozen=True)
class TargetingPolicy:
    """Member priority weights and the cost per contact, in units of weighted uplift."""

    weights: PriorityWeights = PriorityWeights()
    cost_per_member: float = 0.0


@dataclass(frozen=True)
class Budget:
    """A contact limit: a ``members`` count, a population ``share``, or the smaller of the two."""

    members: int | None = None
    share: Fraction | float | None = None

    def __post_init__(self) -> None:
        if self.members is None and self.share is None:
            raise ValueError("A budget needs a number of members or a share")
        if (self.members or 0) < 0 or not 0 <= (self.share or 0) <= 1:
            raise ValueError(f"Out of range: {self}")

    def places(self, population_size: int) -> int:
        """Return the list size, rounded up. ``share`` is parsed as text to avoid float error."""
        share = Fraction(1 if self.share is None else str(self.share))
        list_size = math.ceil(population_size * share)
        return list_size if self.members is None else min(list_size, self.members)


@dataclass(frozen=True)
class TrialDesign:
    """Trial settings: the number of rank-based ``strata`` and the ``control_share`` of each."""

    control_share: Fraction | float = Fraction(1, 5)
    seed: int = 42
    strata: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.control_share <= 1 or self.strata < 1:
            raise ValueError(f"Out of range: {self}")


@dataclass(frozen=True)
class TrainingSettings:
    """Validation split and gradient-boosted tree hyperparameters.

    MLlib samples rows within each task, so the task count affects the model, as the seed does.
    It is derived from the row count and ``fit_tasks``, never from the cluster size.

    If ``max_fit_rows`` is set, training uses a seeded sample of approximately that many rows.
    Scoring and evaluation still cover all members.
    """

    trees: int = 300
    max_depth: int = 4
    learning_rate: float = 0.03
    row_sample: float = 0.8
    feature_sample: float = 0.8
    min_child_weight: float = 5.0
    validation_share: float = 0.2
    seed: int = 42
    fit_tasks: int = 64
    max_fit_rows: int | None = None


@dataclass(frozen=True)
class CsvRules:
    """Parsing options for CSV inputs.

    ``null_tokens`` are read as null, whether quoted or not. ``wide_spellings`` also accepts formats
    exported by other tools: IDs such as ``12.0``, and timestamps with a ``T`` separator or up to
    six fractional digits. ``max_record_bytes`` limits the size of each record in a file.
    """

    null_tokens: Sequence[str] = ("", "NA", "N/A", "NULL", "null", "NaN")
    wide_spellings: bool = False
    max_record_bytes: int = 16 * 2**20


DEFAULT_CSV = CsvRules()
DEFAULT_RULES = FeatureRules()
DEFAULT_POLICY = TargetingPolicy()
DEFAULT_TRAINING = TrainingSettings()
DEFAULT_TRIAL = TrialDesign()


def parse_settings(
    toml_text: str,
) -> tuple[FeatureRules, TrainingSettings, TargetingPolicy]:
    """Parse the ``rules``, ``training`` and ``policy`` TOML tables, keyed by dataclass field name.

    Omitted settings use their defaults. Unknown tables or keys raise an error.
    """
    config = tomllib.loads(toml_text)
    rules, training, policy = (
        config.pop(name, {}) for name in ("rules", "training", "policy")
    )
    if config:
        raise ValueError(f"Unknown settings: {sorted(config)}")
    if "other_health_sites" in rules:
        rules["other_health_sites"] = tuple(rules["other_health_sites"])
    if "conditions" in rules:
        rules["conditions"] = tuple(
            _build_condition(**entry) for entry in rules["conditions"]
        )
    policy["weights"] = PriorityWeights(**policy.get("weights", {}))
    return (
        FeatureRules(**rules),
        TrainingSettings(**training),
        TargetingPolicy(**policy),
    )


def _build_condition(
    name: str, icd_code: str, topic: str, keywords: list[str], categories: list[str]
) -> Condition:
    return Condition(name, icd_code, Topic(topic, tuple(keywords), tuple(categories)))
