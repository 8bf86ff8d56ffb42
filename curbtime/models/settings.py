"""Model types, their default hyperparameters and the search ranges used for tuning."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import ClassVar


@dataclass(frozen=True)
class RidgeSettings:
    """Ridge regression on unscaled features, with ``penalty`` as the L2 regularization strength."""

    penalty: float = 1.0


@dataclass(frozen=True)
class ForestSettings:
    """Random forest trained on bootstrap samples, considering all features at every split."""

    # A fitted model can be pruned to lower values of these hyperparameters without refitting.
    SIZES: ClassVar = ("trees", "max_depth")

    trees: int = 100
    max_depth: int = 15
    min_split_rows: int = 10
    min_leaf_rows: int = 5
    max_bins: int = 32

    @property
    def smallest_leaf(self) -> int:
        """Minimum leaf size that also enforces ``min_split_rows``, which Spark ML lacks."""
        return max(self.min_leaf_rows, math.ceil(self.min_split_rows / 2))


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted trees with squared loss. Rows are sampled per round, features per split."""

    SIZES: ClassVar = ("rounds",)

    rounds: int
    max_depth: int
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 1.0
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    max_bins: int = 64

    @property
    def depth(self) -> int:
        """Maximum depth that respects ``max_leaves``, since Spark ML grows trees level-wise.

        As a special case, the conventional limit of 31 leaves maps to depth 5.
        """
        if self.max_leaves is None:
            return self.max_depth
        levels = 5 if self.max_leaves == 31 else self.max_leaves.bit_length() - 1
        return min(self.max_depth, levels)


type Settings = RidgeSettings | ForestSettings | BoostingSettings

# Inclusive (min, max) bounds per hyperparameter. Integer bounds produce integer values.
type Ranges = Mapping[str, tuple[int, int] | tuple[float, float]]

DEFAULT_MODEL = "boosting_light"

# Spark ML does not regularize leaf values, so a minimum leaf size limits overfitting instead.
_DEEP = BoostingSettings(rounds=200, max_depth=10, feature_share=0.8, min_leaf_rows=10)
_LIGHT = replace(_DEEP, max_leaves=31, min_leaf_rows=20)

DEFAULT_SETTINGS: dict[str, Settings] = {
    "ridge": RidgeSettings(),
    "random_forest": ForestSettings(),
    "gradient_boosting": BoostingSettings(rounds=100, max_depth=8),
    "boosting_deep": _DEEP,
    "boosting_light": _LIGHT,
}

TREE_SETTINGS = {
    name: params for name, params in DEFAULT_SETTINGS.items() if name != "ridge"
}

# More conservative hyperparameters, used to compare model types by cross-validation.
COMPARISON_SETTINGS: dict[str, Settings] = {
    "ridge": RidgeSettings(penalty=10.0),
    "random_forest": ForestSettings(min_split_rows=2, min_leaf_rows=4),
    "gradient_boosting": BoostingSettings(rounds=100, max_depth=6),
    "boosting_deep": replace(_DEEP, rounds=500, max_depth=8, learning_rate=0.05),
    "boosting_light": replace(_LIGHT, rounds=500, learning_rate=0.05),
}

_BOOSTING_RANGES: Ranges = {
    "rounds": (100, 500),
    "max_depth": (3, 10),
    "learning_rate": (0.01, 0.3),
    "row_share": (0.6, 1.0),
    "feature_share": (0.6, 1.0),
}
SEARCH_RANGES: dict[str, Ranges] = {
    "random_forest": {
        "trees": (50, 300),
        "max_depth": (5, 30),
        "min_split_rows": (2, 20),
        "min_leaf_rows": (1, 10),
    },
    "boosting_deep": {**_BOOSTING_RANGES, "min_leaf_rows": (1, 10)},
    "boosting_light": {
        **_BOOSTING_RANGES,
        "max_leaves": (20, 100),
        "min_leaf_rows": (5, 50),
    },
}


def resolve_settings(model_type: str, settings: Settings | None = None) -> Settings:
    """Validate and return ``settings``, or return the model type's defaults if none are given."""
    if model_type not in DEFAULT_SETTINGS:
        raise ValueError(
            f"unknown model {model_type!r}; expected one of {list(DEFAULT_SETTINGS)}"
        )
    default = DEFAULT_SETTINGS[model_type]
    if settings is not None and not isinstance(settings, type(default)):
        raise ValueError(
            f"{model_type} takes {type(default).__name__}, got {settings!r}"
        )
    return settings or default


def reduce_tree_count(settings: Settings, factor: int) -> Settings:
    """Divide the tree count by ``factor`` for a faster, slightly less accurate fit.

    For boosting, the learning rate is raised so that each round replaces ``factor`` rounds.
    """
    if factor == 1 or isinstance(settings, RidgeSettings):
        return settings
    if isinstance(settings, ForestSettings):
        return replace(settings, trees=math.ceil(settings.trees / factor))
    learning_rate = 1 - (1 - settings.learning_rate) ** factor
    rounds = math.ceil(settings.rounds / factor)
    return replace(settings, rounds=rounds, learning_rate=learning_rate)
