"""Random forests and gradient-boosted trees on categorical predictors, trained with Spark ML.

Estimators that subsample rows or enforce a minimum leaf size train on individual respondents, up to ``most_rows`` per
label. Other estimators train on all respondents, aggregated into weighted cells by label and profile (combination of
predictor levels). Each possible profile is scored once, and respondents get their score through a broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyloom.errors import ModelError
from tallyloom.functions.codes import is_one_of
from tallyloom.models.design import FeatureEncoding
from tallyloom.operators.columns import stack
from tallyloom.operators.joins import broadcast_join
from tallyloom.operators.sampling import fixed_size_sample
from tallyloom.runtime import checkpoint
from tallyloom.sources.store import TableStore

MAX_ROWS_PER_LABEL = 250_000

_MAX_PROFILES = 100_000
_POINTS_PER_TASK = 12_000


@dataclass(frozen=True)
class RandomForestConfig:
    trees: int
    depth: int
    smallest_leaf: int
    most_rows: int = MAX_ROWS_PER_LABEL

    needs_rows = True

    def estimator(self, seed: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.smallest_leaf,
            weightCol="weight",
            seed=seed,
        )


@dataclass(frozen=True)
class GradientBoostingConfig:
    trees: int
    depth: int
    step: float
    row_share: float = 1.0
    feature_share: float = 1.0
    most_rows: int = MAX_ROWS_PER_LABEL

    @property
    def needs_rows(self) -> bool:
        return self.row_share < 1

    def estimator(self, seed: int) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.step,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            weightCol="weight",
            seed=seed,
        )


@dataclass(frozen=True)
class ProfileScores:
    """A lookup table of a fitted ensemble's ``score`` and ``log_odds`` for every combination of predictor levels.

    A null in a profile represents any level unseen during training. Unseen levels are encoded as all zeros.
    """

    levels: Mapping[str, Sequence[str]]
    profiles: DataFrame

    def _known(self) -> dict[str, Column]:
        return {
            name: when(is_one_of(name, levels), col(name))
            for name, levels in self.levels.items()
        }

    @property
    def n_unseen(self) -> Column:
        """The number of predictors in each row whose level was unseen during training."""
        return sum(
            known_level.isNull().cast("int") for known_level in self._known().values()
        )

    def with_output(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``score`` or ``log_odds`` to a DataFrame that contains the predictor columns."""
        join_keys = {name: f"_known_{name}" for name in self.levels}
        keyed_df = df.withColumns(
            {
                join_keys[name]: known_level
                for name, known_level in self._known().items()
            }
        )
        lookup_df = self.profiles.select(*join_keys, output_col).withColumnsRenamed(
            join_keys
        )
        return broadcast_join(keyed_df, lookup_df, list(join_keys.values())).drop(
            *join_keys.values()
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        return self.with_output(df, "score")

    def save(self, store: TableStore, name: str, origin: Mapping | None = None) -> None:
        """Publish the profiles, tagged with the training levels and the model's lineage (``origin``)."""
        store.publish(
            name, self.profiles, tags={"levels": self.levels, "origin": origin}
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> ProfileScores:
        profiles_df = store.read(name)
        return cls(store.current(name).tags["levels"], profiles_df)


def prepare_training_data(
    train_df: DataFrame,
    encoding: FeatureEncoding,
    config: RandomForestConfig | GradientBoostingConfig,
    seed: int,
) -> DataFrame:
    """Build the estimator's ``features``, ``label`` and ``weight`` columns, giving both classes equal total weight."""
    if config.needs_rows:
        keys = ["participant_id"]
        samples = (
            fixed_size_sample(
                train_df.filter(col("label") == y), *keys, config.most_rows, seed
            )
            for y in (0, 1)
        )
        points_df = checkpoint(stack(samples).withColumn("count", lit(1)))
    else:
        keys = [*encoding.levels, "label"]
        points_df = checkpoint(train_df.groupBy(*keys).count())
    n_points, n_rows, n_positives = points_df.selectExpr(
        "count(*)", "sum(count)", "sum(label * count)"
    ).first()
    weight_sql = f"count * {n_rows}D / (2 * IF(label = 1, {n_positives}L, {n_rows - n_positives}L)) AS weight"
    # Seeded sampling depends on row order, so repartition and sort to make it independent of the input order.
    sorted_df = points_df.repartition(
        math.ceil(n_points / _POINTS_PER_TASK), *keys
    ).sortWithinPartitions(*keys)
    return checkpoint(
        sorted_df.select(
            array_to_vector(encoding.features()).alias("features"),
            "label",
            expr(weight_sql),
        )
    )


def fit_trees(
    train_df: DataFrame,
    encoding: FeatureEncoding,
    config: RandomForestConfig | GradientBoostingConfig,
    seed: int,
) -> ProfileScores:
    """Fit a tree ensemble and score every profile. Requires ``participant_id``, ``label`` and the encoding's factors."""
    encoding_with_unseen = FeatureEncoding(
        {name: [*levels, None] for name, levels in encoding.levels.items()}
    )
    n_profiles = math.prod(map(len, encoding_with_unseen.levels.values()))
    if n_profiles > _MAX_PROFILES:
        raise ModelError(
            f"{n_profiles} profiles are too many to look scores up in; merge rare levels first"
        )
    model = config.estimator(seed).fit(
        prepare_training_data(train_df, encoding, config, seed)
    )

    grid_df = encoding_with_unseen.grid(train_df.sparkSession.range(1, numPartitions=1))
    scored_df = model.transform(
        grid_df.withColumn("features", array_to_vector(encoding.features()))
    )
    probabilities_df = scored_df.withColumn("p", vector_to_array("probability"))
    profiles_df = probabilities_df.selectExpr(
        *encoding.levels, "p[1] AS score", "ln(try_divide(p[1], p[0])) AS log_odds"
    )
    return ProfileScores(encoding.levels, checkpoint(profiles_df))
