"""Shared logistic regression model and evaluation helpers for the classification jobs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    dayofmonth,
    lit,
    var_pop,
    when,
)

from cuadre import files
from cuadre.session import run_concurrently

TRAIN = "train"
TEST = "test"
UNKNOWN = "unknown"

_NUM_HASHED_FEATURES = 2_048


def split_by_day(label: Column) -> Column:
    """Return ``unknown`` if unlabelled, ``test`` every fifth day of the month, else ``train``."""
    is_holdout = dayofmonth("fecha_emision") % 5 == 0
    return when(label.isNull(), UNKNOWN).when(is_holdout, TEST).otherwise(TRAIN)


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(feature_cols)
    )
    return hasher.setOutputCol("features").transform(df)


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over numeric and categorical (string or boolean) columns.

    Features are hashed, so there is no vocabulary to build, and null or unseen values do not
    contribute to the prediction.
    """

    model: LogisticRegressionModel
    features: Sequence[str]
    classes: Sequence[str | bool]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        feature_cols: Sequence[str],
        classes: Sequence[str | bool] = (False, True),
        penalty: float = 0.001,
    ) -> Classifier:
        """Fit on labelled rows, first aggregating duplicate examples into weighted rows.

        One featureless pseudo-example per class acts as a prior, which also keeps the fit defined
        when a class has no examples.
        """
        label_index = array_position(lit(list(classes)), col(label_col)) - 1
        example_counts = train_df.groupBy(
            label_index.alias("label"), *feature_cols
        ).count()
        prior = train_df.sparkSession.range(len(classes), numPartitions=1)
        weighted = example_counts.unionByName(
            prior.selectExpr("id AS label", "1L AS count"), allowMissingColumns=True
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=penalty, maxIter=50, tol=1e-4
        )
        return cls(
            estimator.fit(_hash_features(weighted, feature_cols)), feature_cols, classes
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model under ``folder``, overwriting any existing one."""
        self.model.write().overwrite().save(f"{folder}/model")
        metadata = {"features": list(self.features), "classes": list(self.classes)}
        files.write_text(spark, f"{folder}/model_inputs.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load a model written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{folder}/model_inputs.json"))
        return cls(LogisticRegressionModel.load(f"{folder}/model"), **metadata)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, an array with the probability of each of the ``classes``."""
        scored = self.model.transform(_hash_features(df, self.features))
        return scored.select(
            *df.columns, vector_to_array(col("probability")).alias("chances")
        )


def binary_metrics(
    test_df: DataFrame, label_col: str, prob_col: str, baseline: str
) -> DataFrame:
    """Return one row with the test size, MSE, label variance, and model and baseline AUC.

    ``test_df`` should already be checkpointed.
    """
    scores = test_df.select(
        *(
            col(name).cast("double").alias(name)
            for name in (label_col, prob_col, baseline)
        )
    )

    def compute_auc(score_col: str) -> Column:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col
        )
        return lit(evaluator.evaluate(scores))

    aucs = [lit(None).cast("double")] * 2
    if not scores.isEmpty():
        aucs = run_concurrently(
            test_df.sparkSession,
            *(partial(compute_auc, c) for c in (prob_col, baseline)),
        )
    return scores.agg(
        count("*").alias("test_rows"),
        avg(F.pow(col(prob_col) - col(label_col), 2)).alias("squared_error"),
        var_pop(label_col).alias("outcome_variance"),
        aucs[0].alias("auc"),
        aucs[1].alias("baseline_auc"),
    )
