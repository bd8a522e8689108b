"""Logistic regression for rows with a ``label`` of 1, 0 or null."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from strata.operators.conform import union_all
from strata.plans.concurrency import map_concurrently
from strata.storage.files import HadoopFileSystem

DEFAULT_SCORE = 0.5

_NUM_HASH_FEATURES = 4096


@dataclass(frozen=True, eq=False)
class Classifier:
    """A binary classifier defined by its input features and regularization strength, ``penalty``.

    Features are computed per row, so there is no leakage between rows. Null or non-finite numeric
    values are imputed as 0 and set a missing-value indicator. Categorical features are hashed, so no
    vocabulary is collected and null or unseen values need no special handling.
    """

    numbers: Mapping[str, Column]
    categories: Sequence[str] = ()
    penalty: float = 0.01

    def fit(self, train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Train on the labelled rows and return a function that adds ``score``, the probability of label 1.

        With fewer than two classes, no model is trained and every row gets ``DEFAULT_SCORE``.
        """
        labelled_df = train_df.filter(col("label").isNotNull())
        min_label, max_label = labelled_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lambda df: df.withColumn("score", lit(DEFAULT_SCORE))
        input_columns = self._inputs()
        encoder = (
            FeatureHasher(numFeatures=_NUM_HASH_FEATURES)
            if self.categories
            else VectorAssembler()
        )
        encoder.setParams(inputCols=list(input_columns), outputCol="features")
        model = self._trained(encoder.transform(labelled_df.withColumns(input_columns)))

        def add_score(df: DataFrame) -> DataFrame:
            predictions_df = model.transform(
                encoder.transform(df.withColumns(input_columns))
            )
            return predictions_df.select(
                *df.columns, vector_to_array("probability")[1].alias("score")
            )

        return add_score

    def cross_fitted_scores(self, df: DataFrame, key: str, num_folds: int) -> DataFrame:
        """Return an out-of-fold score for every row.

        Rows are assigned to folds by a hash of ``key``, and each fold is scored by a model trained on the others.
        ``df`` is read several times, so pass a materialized DataFrame.
        """
        fold = pmod(xxhash64(key), lit(num_folds))

        def score_fold(fold_id: int) -> DataFrame:
            return self.fit(df.filter(fold != fold_id))(df.filter(fold == fold_id))

        return union_all(
            map_concurrently(df.sparkSession, score_fold, range(num_folds))
        )

    def _trained(self, train_df: DataFrame) -> LogisticRegressionModel:
        """Fit the model, then save and reload it to drop the training summary.

        The summary references the session, and a session that has observed metrics cannot be
        serialized for executors. A reloaded model has no summary.
        """
        with HadoopFileSystem.temporary_folder(
            train_df.sparkSession, "model"
        ) as temp_dir:
            LogisticRegression(regParam=self.penalty, tol=1e-4).fit(train_df).save(
                f"{temp_dir}/model"
            )
            return LogisticRegressionModel.load(f"{temp_dir}/model")

    def _inputs(self) -> dict[str, Column]:
        input_columns = {
            f"_{name}": coalesce(col(name).cast("string"), lit(""))
            for name in self.categories
        }
        for name, column in self.numbers.items():
            value = column.cast("double")
            is_finite = F.abs(value) < float("inf")
            input_columns[f"_{name}"] = when(is_finite, value).otherwise(0.0)
            input_columns[f"_{name}_is_missing"] = when(is_finite, 0.0).otherwise(1.0)
        return input_columns
