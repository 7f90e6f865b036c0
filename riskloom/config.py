"""Typed configuration loaded from JSON files.

Every key is required: a missing key fails at load time, before a job has written any output. The
files in ``riskloom/conf`` are the defaults.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, is_dataclass
from datetime import datetime
from importlib import resources
from pathlib import Path
from typing import Any, ClassVar, Self, get_args, get_origin, get_type_hints


class ConfigError(ValueError):
    """A setting is missing, has the wrong type or is out of range."""


def _parse_setting(hint: Any, value: Any, path: str, errors: list[str]) -> Any:
    """Convert parsed JSON to the declared type, collecting all errors instead of failing on the first."""
    base_type = dict if is_dataclass(hint) else get_origin(hint) or hint
    accepted_types = {tuple: (list,), float: (int, float)}.get(base_type, (base_type,))
    if type(value) not in accepted_types:
        errors.append(
            f"{path or 'the file'} must be of type {accepted_types[-1].__name__}"
        )
        return None
    if is_dataclass(hint):
        prior_error_count = len(errors)
        field_hints = get_type_hints(hint)
        values = {}
        for field in fields(hint):
            key = f"{path}.{field.name}".lstrip(".")
            if field.name in value:
                values[field.name] = _parse_setting(
                    field_hints[field.name], value[field.name], key, errors
                )
            else:
                errors.append(f"{key} is absent")
        return hint(**values) if len(errors) == prior_error_count else None
    if get_origin(hint) is dict:
        return {
            key: _parse_setting(get_args(hint)[1], item, f"{path}.{key}", errors)
            for key, item in value.items()
        }
    if get_origin(hint) is tuple:
        return tuple(
            _parse_setting(get_args(hint)[0], item, path, errors) for item in value
        )
    return base_type(value)


class ConfigFile:
    """Base class for a config backed by a single JSON file."""

    packaged_name: ClassVar[str]

    @classmethod
    def load(cls, source: Self | str | Path | None = None) -> Self:
        """Load the file at ``source``, or the packaged default. An already loaded config is returned as is."""
        if isinstance(source, cls):
            return source
        file = (
            Path(source)
            if source
            else resources.files("riskloom") / "conf" / cls.packaged_name
        )
        errors: list[str] = []
        settings = _parse_setting(
            cls, json.loads(file.read_text(encoding="utf-8")), "", errors
        )
        if errors:
            raise ConfigError(f"{file}: {'; '.join(errors)}")
        return settings


@dataclass(frozen=True)
class TablesByRole:
    """Table names for the four source roles."""

    application: str
    previous: str
    bureau: str
    installments: str

    def by_role(self) -> dict[str, str]:
        return asdict(self)

    def names(self) -> list[str]:
        return list(self.by_role().values())


@dataclass(frozen=True)
class CleaningSettings:
    min_category_count: int
    income_cap_level: float
    no_job_sentinel: int


@dataclass(frozen=True)
class DataConfig(ConfigFile):
    """Source and output tables, their lookup keys (client key first) and the cleaning parameters.

    If ``prepared_dir`` is not empty, jobs that use the base table or the population statistics read the versions
    published in that directory instead of recomputing them from the sources.
    """

    packaged_name: ClassVar[str] = "data.json"

    sources: TablesByRole
    clean_tables: TablesByRole
    base_table: str
    statistics_record: str
    base_table_record: str
    prepared_dir: str
    keys: dict[str, tuple[str, ...]]
    cleaning: CleaningSettings

    def __post_init__(self) -> None:
        undeclared = sorted(
            set(self.keys) - {*self.sources.names(), *self.clean_tables.names()}
        )
        if undeclared:
            raise ConfigError(
                f"Keys are given for tables that are not declared: {undeclared}"
            )


@dataclass(frozen=True)
class SplitSettings:
    holdout_share: float
    folds: int
    seed: int

    def __post_init__(self) -> None:
        if not 0 <= self.holdout_share < 1 or self.folds < 2:
            raise ConfigError(
                "A split needs a holdout share in [0, 1) and at least two folds."
            )


@dataclass(frozen=True)
class TreeSettings:
    trees: int
    learning_rate: float
    max_depth: int
    min_leaf_rows: int
    feature_share: float
    row_share: float
    seed: int

    def __post_init__(self) -> None:
        if min(self.trees, self.learning_rate, self.max_depth, self.min_leaf_rows) <= 0:
            raise ConfigError(
                "Tree count, learning rate, depth and leaf size must be positive."
            )
        if not (0 < self.feature_share <= 1 and 0 < self.row_share <= 1):
            raise ConfigError("Feature and row shares must lie in (0, 1].")


@dataclass(frozen=True)
class ModelFamily:
    """A learner and its search space: one distribution, with bounds or choices, per hyperparameter."""

    learner: str
    ranges: dict[str, dict[str, list]]


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search: samples per model family, and the maximum relative drop from training AUC."""

    draws: int
    max_gap: float
    families: dict[str, ModelFamily]


@dataclass(frozen=True)
class ModelConfig(ConfigFile):
    """Features, data split, production model and challenger search.

    ``trial_clients`` caps the number of training clients for a quick trial of new settings; 0 trains on all
    clients. Splitting, scoring and reporting always cover every client.
    """

    packaged_name: ClassVar[str] = "model.json"

    version: str
    numeric_features: tuple[str, ...]
    categorical_features: tuple[str, ...]
    decision_threshold: float
    trial_clients: int
    split: SplitSettings
    boosting: TreeSettings
    search: SearchSettings

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric_features + self.categorical_features


@dataclass(frozen=True)
class CreditPolicy:
    """Score thresholds: approve below the first, send to manual review below the second, otherwise reject."""

    version: str
    approve_max_score: float
    manual_review_max_score: float

    def __post_init__(self) -> None:
        if not 0 <= self.approve_max_score < self.manual_review_max_score <= 1:
            raise ConfigError("Policy limits must satisfy 0 <= approve < review <= 1.")


@dataclass(frozen=True)
class DraftingSettings:
    """Versioned prompt templates (lines with one context placeholder), the active version and concurrency limits."""

    CONTEXT_PLACE: ClassVar[str] = "{context}"

    prompt_version: str
    calling_tasks: int
    calls_per_task: int
    prompts: dict[str, tuple[str, ...]]

    def __post_init__(self) -> None:
        for version, lines in self.prompts.items():
            segments = "\n".join(lines).split(self.CONTEXT_PLACE)
            if len(segments) != 2 or not "".join(segments).strip():
                raise ConfigError(
                    f"Prompt {version} needs instructions and exactly one {self.CONTEXT_PLACE}."
                )
        if (
            self.prompt_version not in self.prompts
            or min(self.calling_tasks, self.calls_per_task) < 1
        ):
            raise ConfigError(
                "Drafting needs a prompt of its prompt_version, and at least one task and call."
            )


@dataclass(frozen=True)
class ServingConfig(ConfigFile):
    """Credit policy, review drafting, and digests of earlier cleaning rules equivalent to the current ones."""

    packaged_name: ClassVar[str] = "serving.json"

    policy: CreditPolicy
    explained_factors: int
    accepted_rule_digests: tuple[str, ...]
    drafting: DraftingSettings


@dataclass(frozen=True)
class OutcomeRules:
    """The loan default definition, observation window and as-of timestamp."""

    as_of: str
    observation_days: int
    default_days_past_due: int

    def __post_init__(self) -> None:
        if datetime.fromisoformat(self.as_of).tzinfo is None:
            raise ConfigError("The as-of time needs a UTC offset.")


@dataclass(frozen=True)
class AlertLimits:
    psi: float
    approval_shift: float
    auc_drop: float
    ks_drop: float
    brier_rise: float
    denial_gap: float
    missing_rise: float
    invalid_rise: float
    new_category_share: float
    average_precision_drop: float
    calibration_shift: float


@dataclass(frozen=True)
class MonitoringConfig(ConfigFile):
    packaged_name: ClassVar[str] = "monitoring.json"

    outcomes: OutcomeRules
    alert_limits: AlertLimits


# Jobs accept a loaded config, a file path, or None for the packaged default.
DataSettings = DataConfig | str | None
ModelSettings = ModelConfig | str | None
ServingSettings = ServingConfig | str | None
MonitoringSettings = MonitoringConfig | str | None
