"""Common interface to fit, apply, save and load all model types."""

import time
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from curbtime.city import PROFILES, TRAINING_PROFILE, FeatureProfile
from curbtime.functions.draws import DEFAULT_SEED
from curbtime.models.examples import TrainingSet
from curbtime.models.linear import LinearRegressor
from curbtime.models.settings import (
    DEFAULT_MODEL,
    BoostingSettings,
    ForestSettings,
    RidgeSettings,
    Settings,
    resolve_settings,
)
from curbtime.models.trees import BoostedRegressor, ForestRegressor
from curbtime.operators.features import MODEL_FEATURES, with_model_features
from curbtime.operators.frames import create_local_df, require_columns
from curbtime.operators.ranking import top_features
from curbtime.schema import PREDICTION
from curbtime.session import map_concurrently
from curbtime.sources.outputs import OutputFolder

type Regressor = LinearRegressor | ForestRegressor | BoostedRegressor

REGRESSORS = {
    RidgeSettings: LinearRegressor,
    ForestSettings: ForestRegressor,
    BoostingSettings: BoostedRegressor,
}

# Each jointly fitted model adds its residuals to every block and its aggregates to every task.
_MAX_FITTED_TOGETHER = 4


class DurationModel:
    """A regressor for ln(1 + seconds), with the metadata needed to reuse it."""

    def __init__(
        self,
        model_type: str = DEFAULT_MODEL,
        settings: Settings | None = None,
        seed: int = DEFAULT_SEED,
        profile: FeatureProfile = TRAINING_PROFILE,
    ) -> None:
        self.model_type = model_type
        self.settings = resolve_settings(model_type, settings)
        self.seed = seed
        self.profile = profile
        self.features: tuple[str, ...] = MODEL_FEATURES
        self.cv_scores: dict[str, float] = {}
        self.training_date: str | None = None
        self.fit_seconds: float | None = None
        self._regressor: Regressor | None = None

    @property
    def regressor(self) -> Regressor:
        """The fitted regressor."""
        if self._regressor is None:
            raise ValueError(
                f"the {self.model_type} model has been neither fitted nor loaded"
            )
        return self._regressor

    def unfitted(self) -> Self:
        """Return an unfitted model with the same type, settings, seed and profile."""
        return type(self)(self.model_type, self.settings, self.seed, self.profile)

    def check_profile(self, examples: TrainingSet) -> None:
        """Raise ``ValueError`` if the examples and the model use different feature profiles."""
        if examples.profile != self.profile:
            raise ValueError(
                f"the model reads {self.profile.name} features, "
                f"but the examples have {examples.profile.name} features"
            )

    def fit(
        self, train_set: TrainingSet | DataFrame, stop_on: TrainingSet | None = None
    ) -> Self:
        """Fit on all examples. A DataFrame is wrapped in a ``TrainingSet`` with default options.

        If ``stop_on`` is given, boosting stops early once a round fails to reduce the error on it.
        """
        if isinstance(train_set, DataFrame):
            train_set = TrainingSet(train_set)
        self.check_profile(train_set)
        fit_fn = REGRESSORS[type(self.settings)].fit
        if stop_on is not None:
            if not isinstance(self.settings, BoostingSettings):
                raise ValueError(f"{self.model_type} is not fitted round by round")
            self.check_profile(stop_on)
            fit_fn = partial(fit_fn, stop_on=stop_on)
        start_time = time.perf_counter()
        regressor = fit_fn(train_set, self.settings, self.seed)
        self.fit_seconds = time.perf_counter() - start_time
        return self.adopt(regressor, train_set.features)

    def adopt(
        self, regressor: Regressor, features: tuple[str, ...] = MODEL_FEATURES
    ) -> Self:
        """Attach a regressor just fitted with this model's settings and set the training date."""
        self._regressor, self.features = regressor, features
        self.training_date = datetime.now(UTC).isoformat(timespec="seconds")
        return self

    def predict(
        self, features_df: DataFrame, output_col: str = PREDICTION
    ) -> DataFrame:
        """Add a log-scale prediction column to a DataFrame containing the model's features."""
        require_columns(features_df, self.features)
        return self.regressor.predict(features_df, self.features, output_col)

    def predict_trips(
        self, trips_df: DataFrame, output_col: str = PREDICTION
    ) -> DataFrame:
        """Derive features from raw trips using the model's profile, then predict."""
        return self.predict(with_model_features(trips_df, self.profile), output_col)

    def importances(self, spark: SparkSession, top: int | None = 20) -> DataFrame:
        """Return the ``top`` features by ``importance`` with ``feature_rank`` (all if ``None``)."""
        rows = zip(self.features, self.regressor.importances().tolist(), strict=True)
        return top_features(
            create_local_df(spark, rows, "feature string, importance double"), top
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the model. ``metadata.json`` is written last and acts as the completion marker."""
        regressor = self.regressor
        folder.revoke_summary("metadata")
        regressor.save(folder)
        folder.summary(
            "metadata",
            {
                "model_type": self.model_type,
                "feature_names": self.features,
                "profile": self.profile.name,
                "cv_scores": self.cv_scores,
                "training_date": self.training_date,
                "seed": self.seed,
                "settings": asdict(self.settings),
            },
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a model using only the files written by ``save``."""
        metadata = read_metadata(folder)
        settings_class = type(resolve_settings(metadata["model_type"]))
        model = cls(
            metadata["model_type"],
            settings_class(**metadata["settings"]),
            metadata["seed"],
            PROFILES[metadata["profile"]],
        )
        model.adopt(
            REGRESSORS[settings_class].load(folder), tuple(metadata["feature_names"])
        )
        model.cv_scores, model.training_date = (
            metadata["cv_scores"],
            metadata["training_date"],
        )
        return model


def group_compatible_models(
    models: Sequence[DurationModel],
) -> list[tuple[DurationModel, ...]]:
    """Batch boosting models with the same binning and row sampling; others get their own group."""
    by_key: dict[object, list[DurationModel]] = {}
    for model in models:
        is_boosting = isinstance(settings := model.settings, BoostingSettings)
        key = (
            (model.seed, settings.max_bins, settings.row_share)
            if is_boosting
            else model
        )
        by_key.setdefault(key, []).append(model)
    return [
        batch
        for group in by_key.values()
        for batch in batched(group, _MAX_FITTED_TOGETHER)
    ]


def fit_group(group: Sequence[DurationModel], train_set: TrainingSet) -> None:
    """Fit one group from ``group_compatible_models``, sharing data passes on large datasets."""
    for model in group:
        model.check_profile(train_set)
    settings = [model.settings for model in group]
    start_time = time.perf_counter()
    if isinstance(settings[0], BoostingSettings) and BoostedRegressor.shares_passes(
        train_set
    ):
        regressors = BoostedRegressor.fit_together(train_set, settings, group[0].seed)
        for model, regressor in zip(group, regressors, strict=True):
            model.fit_seconds = time.perf_counter() - start_time
            model.adopt(regressor, train_set.features)
    else:
        map_concurrently(
            train_set.examples.sparkSession, lambda model: model.fit(train_set), group
        )


def model_exists(folder: OutputFolder) -> bool:
    """Return whether the folder contains a complete saved model."""
    return folder.read_summary("metadata") is not None


def read_metadata(folder: OutputFolder) -> dict[str, Any]:
    """Read a saved model's metadata without loading the model."""
    if not model_exists(folder):
        raise FileNotFoundError(f"no complete model is stored in {folder.root}")
    return folder.read_summary("metadata")
