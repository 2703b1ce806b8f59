"""Binary classifier shared by the order propensity and ad abuse models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_SLOTS = 1024
REGULARIZATION = 0.02
MAX_ITERATIONS = 500


def with_probability(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit on ``train_df`` and add the ``probability`` of the boolean ``label`` to ``scoring_df``.

    The model is a logistic regression. String features are treated as categorical and hashed, so
    the model size does not depend on the data. If ``train_df`` is empty, every probability is 0.5.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("probability", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=FEATURE_SLOTS
    )
    estimator = LogisticRegression(
        family="binomial", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(
        hasher.transform(train_df).withColumn("label", F.col(label).cast("double"))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The classifier has not converged in {MAX_ITERATIONS} iterations."
        )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(hasher.transform(scoring_df)).select(
        *scoring_df.columns, probability
    )
