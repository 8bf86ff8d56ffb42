"""Build labelled training examples from cleaned trips, in the formats the regressors expect."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.city import TRAINING_PROFILE, FeatureProfile
from curbtime.operators import cleaning
from curbtime.operators.features import (
    MODEL_FEATURES,
    MODEL_INPUTS,
    with_label,
    with_model_features,
)
from curbtime.operators.frames import (
    repartition_deterministically,
    learner_partitions,
    require_columns,
)
from curbtime.schema import DURATION, LABEL
from curbtime.sources.storage import checkpoint_table

FEATURES_COL = "_features"
TARGET_COL = "_label"


def labelled_examples(
    trips_df: DataFrame,
    profile: FeatureProfile = TRAINING_PROFILE,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Clean batch or streaming trips and return their ``id``, model features and label.

    ``keep`` selects extra expressions over the columns that the features are derived from.
    """
    clean_df = cleaning.clean(trips_df, [*MODEL_INPUTS, DURATION])
    labelled_df = with_label(with_model_features(clean_df, profile))
    return labelled_df.select("id", *MODEL_FEATURES, LABEL, *keep)


def feature_array(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Assemble the array of doubles that all models take, replacing null and NaN with 0."""
    features_sql = ", ".join(
        f"nanvl(coalesce(double(`{name}`), 0D), 0D)" for name in features
    )
    return F.expr(f"array({features_sql})")


def as_vectors(
    examples_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Select the feature vector and label columns required by a Spark ML regressor."""
    return examples_df.select(
        array_to_vector(feature_array(features)).alias(FEATURES_COL),
        F.col(label).cast("double").alias(TARGET_COL),
    )


def vector_values() -> Column:
    """Unwrap the vectors from ``as_vectors`` to arrays. They are dense, so need no conversion."""
    return F.unwrap_udt(F.col(FEATURES_COL))["values"].alias(FEATURES_COL)


class TrainingSet:
    """A thread-safe set of training examples that can be shared across fits.

    The input is read more than once, so it should be materialized or cached. Unlabelled rows
    cannot be used for training and are dropped. ``profile`` records how the features were derived.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        label: str = LABEL,
        key: str = "id",
        profile: FeatureProfile = TRAINING_PROFILE,
    ) -> None:
        require_columns(examples_df, [key, *features, label])
        self.examples = examples_df.dropna(subset=[label])
        self.features = tuple(features)
        self.label = label
        self.key = key
        self.profile = profile
        self._rows: int | None = None
        self._layouts: dict[int, DataFrame] = {}
        self._lock = Lock()

    def over(self, examples_df: DataFrame) -> "TrainingSet":
        """Wrap ``examples_df`` in a training set with the same features, label, key and profile."""
        return TrainingSet(
            examples_df, self.features, self.label, self.key, self.profile
        )

    def vectors(
        self, get_num_partitions: Callable[[int], int] = learner_partitions
    ) -> tuple[DataFrame, int]:
        """Return the repartitioned Spark ML input and its row count, checkpointing on first use."""
        with self._lock:
            self._rows = self._rows or self.examples.count()
            if self._rows == 0:
                raise ValueError("there are no examples to fit a model on")
            num_partitions = get_num_partitions(self._rows)
            if num_partitions not in self._layouts:
                ordered_df = repartition_deterministically(
                    self.examples, [self.key], num_partitions
                )
                vectors_df = as_vectors(ordered_df, self.features, self.label)
                self._layouts[num_partitions] = checkpoint_table(vectors_df)
            return self._layouts[num_partitions], self._rows
