"""Logistic regression on hashed features, shared by the models that predict a probability or a rate."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fareloom.workspace import checkpoint

N_HASHED_FEATURES = 2**13


def fit_and_score(
    scoring_df: DataFrame,
    training_df: DataFrame,
    feature_cols: Sequence[str],
    penalty: float = 1.0,
) -> DataFrame:
    """Fit on the `outcome` of `training_df` (a boolean or a rate in [0, 1]) and add a `score` to `scoring_df`.

    String features are treated as categorical, and numeric features should be roughly unit scale. The L2 `penalty`
    is divided by the training set size, so it regularizes rare categories and weakens as the data grows. If the
    training data has fewer than two classes, all rows get the same smoothed base rate.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=N_HASHED_FEATURES,
    )
    # Expand each rate into two weighted rows, one per label.
    weighted_labels = expr(
        "stack(2, 1D, double(outcome), 0D, 1 - double(outcome)) AS (label, weight)"
    )
    examples = checkpoint(
        hasher.transform(training_df)
        .select("features", weighted_labels)
        .filter("weight > 0")
    )
    weight_by_label = dict(examples.groupBy("label").sum("weight").collect())
    total_weight = sum(weight_by_label.values())
    if len(weight_by_label) < 2:
        return scoring_df.withColumn(
            "score", lit((weight_by_label.get(1.0, 0) + 1) / (total_weight + 2))
        )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        maxIter=30,
    )
    scored = regression.fit(examples).transform(hasher.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )
