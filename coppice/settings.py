"""Profile build settings, validated before any data is read."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

# Group classifications: favourable, unfavourable and neutral.
CHANCE = "chance"
RISK = "risk"
INBETWEEN = "inbetween"

# Default minimum number of features in a profile.
MIN_DEPTH = 3

# Maps settings to their JSON keys in a stored parameter set. Keys match already published sets.
STORED_KEYS = {
    "features": "features_ordered",
    "chance_max_hit": "chance_max_hit_percentage_threshold",
    "chance_max_refusal": "chance_max_refusal_percentage_threshold",
    "risk_min_hit": "risk_min_hit_percentage_threshold",
    "min_group_size": "minimal_groupsize",
}
# The remaining settings are stored as separate columns with these types.
STORED_COLUMNS = {
    "min_depth": "int",
    "hit_column": "string",
    "refusal_column": "string",
    "source_columns": "array<string>",
}

_THRESHOLDS = ("chance_max_hit", "chance_max_refusal", "risk_min_hit")


class SettingsError(ValueError):
    """Raised when profile build settings are invalid."""


@dataclass(frozen=True)
class ProfileSettings:
    """Settings for grouping cases and selecting which groups become profiles.

    A group is classified as *chance* if its rates are at or below both maximums, otherwise as
    *risk* if its hit rate is at or above the minimum, and otherwise as *inbetween*.

    Attributes:
        features: String, integer or boolean columns to split on, ordered from the root down.
        chance_max_hit: Maximum hit percentage for a chance group.
        chance_max_refusal: Maximum refusal percentage for a chance group.
        risk_min_hit: Minimum hit percentage for a risk group.
        min_group_size: Minimum number of cases for a group to become a tree node.
        min_depth: Minimum number of features in a profile.
        hit_column: Boolean or 0/1 column that flags an incident after approval.
        refusal_column: Boolean or 0/1 column that flags a refusal.
        source_columns: Boolean or 0/1 hit columns per source. Counted but not used to classify.
    """

    features: tuple[str, ...]
    chance_max_hit: float
    chance_max_refusal: float
    risk_min_hit: float
    min_group_size: int
    min_depth: int = MIN_DEPTH
    hit_column: str = "hit"
    refusal_column: str = "refused"
    source_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.features:
            raise SettingsError("features must name at least one column")
        for name in ("features", "source_columns"):
            object.__setattr__(
                self, name, _validate_column_names(name, getattr(self, name))
            )
        for name in _THRESHOLDS:
            object.__setattr__(
                self, name, _validate_percentage(name, getattr(self, name))
            )
        for name, minimum in (("min_group_size", 1), ("min_depth", 0)):
            value = getattr(self, name)
            if not isinstance(value, int) or value < minimum:
                raise SettingsError(
                    f"{name} must be a whole number from {minimum}, not {value!r}"
                )

    @classmethod
    def from_stored(cls, provenance: Mapping[str, Any]) -> Self:
        """Load settings from a stored profile's ``parameter_set`` and ``STORED_COLUMNS``."""
        parameters = json.loads(provenance["parameter_set"])
        kwargs = {name: parameters[key] for name, key in STORED_KEYS.items()}
        return cls(**kwargs, **{name: provenance[name] for name in STORED_COLUMNS})

    def without_sources(self) -> Self:
        """Return a copy that builds the same profiles without reading the source columns."""
        return replace(self, source_columns=())

    @property
    def all_depths(self) -> range:
        """All tree depths, including the root."""
        return range(len(self.features) + 1)

    @property
    def profile_depths(self) -> range:
        """Depths that can contain a profile. Shallower levels never affect which profiles exist."""
        return self.all_depths[max(self.min_depth, 1) :]

    @property
    def digest(self) -> str:
        """A short hash of all settings."""
        return hashlib.sha256(json.dumps(asdict(self)).encode()).hexdigest()[:20]

    @property
    def parameter_set(self) -> str:
        """The parameters stored with a profile set, serialized as deterministic JSON."""
        return json.dumps(
            {key: getattr(self, name) for name, key in STORED_KEYS.items()}
        )


def _validate_column_names(setting: str, names: tuple[str, ...]) -> tuple[str, ...]:
    if isinstance(names, str) or not all(isinstance(name, str) for name in names):
        raise SettingsError(f"{setting} must be a list of column names, not {names!r}")
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise SettingsError(f"{setting} repeats {', '.join(duplicates)}")
    return tuple(names)


def _validate_percentage(setting: str, value: float) -> float:
    if not isinstance(value, int | float) or not 0 <= value <= 100:
        raise SettingsError(
            f"{setting} must be a percentage from 0 to 100, not {value!r}"
        )
    return int(value) if value == int(value) else value
