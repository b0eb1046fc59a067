"""Logistic regression that handles small or single-class training sets."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carelake.storage.scratch import materialize

# Keeps predicted probabilities strictly between 0 and 1.
MIN_PROBABILITY = 1e-6


def fit_probability_model(
    training_df: DataFrame, output_col: str, fallback: Callable[[int, int], float]
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on `features`, a boolean `label` and a frequency `weight`.

    Returns a scoring function that replaces `features` with a probability in `output_col`.
    If a class is missing from the training data, all rows get `fallback(positives, negatives)`.
    """
    training_df = materialize(
        training_df.select("features", col("label").cast("int"), "weight"), "examples"
    )
    class_counts = dict(training_df.groupBy("label").sum("weight").collect())
    if len(class_counts) < 2:
        constant = lit(fallback(class_counts.get(1, 0), class_counts.get(0, 0)))
        return lambda df: df.withColumn(output_col, constant).drop("features")
    # The L2 penalty is a standard normal prior on each coefficient, so it weakens with more data.
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / sum(class_counts.values()), tol=1e-4
    )
    model = estimator.fit(training_df)

    def score(df: DataFrame) -> DataFrame:
        probability = vector_to_array(col("probability"))[1]
        bounded = MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * probability
        return model.transform(df).select(
            *df.drop("features").columns, bounded.alias(output_col)
        )

    return score
