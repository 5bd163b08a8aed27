"""Predict moderator verdicts with a classifier trained on reviewed changesets."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.models.anomalies import ACTIONS
from editpulse.storage.scratch import materialize

VERDICTS = ["fine", "import", "bot", "mass_deletion"]

_SHARES = {f"{name}_share": f"{name} / greatest(elements, 1)" for name in ACTIONS}
_PREDICTORS = [
    *(
        "num_changes",
        "elements",
        "uploads_that_hour",
        "uploads_that_day",
        "hours_that_day",
    ),
    *(f"{name}{suffix}" for name in ACTIONS for suffix in ("", "_share", "_that_hour")),
]


def _with_shares(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in _SHARES.items()}).fillna(
        0
    )


def predict_verdicts(
    reviewed: DataFrame, reviews: DataFrame, unreviewed: DataFrame
) -> DataFrame:
    """Return the predicted ``verdict`` and class probabilities for each unreviewed changeset.

    Both changeset tables come from :func:`~editpulse.models.anomalies.build_activity_features`.
    Moderator labels are noisy, so the model is a random forest of shallow trees that no single
    review can dominate. If there are no reviews with a known verdict, every prediction is ``fine``.
    """
    label = F.array_position(F.lit(VERDICTS), F.col("verdict")) - 1
    labels = reviews.select(
        F.col("changeset").alias("id"), label.alias("label")
    ).distinct()
    train_df = materialize(
        _with_shares(reviewed).join(labels.filter("label >= 0"), "id")
    )

    scored_df = _with_shares(unreviewed)
    probabilities = F.array(F.lit(1.0))
    if not train_df.filter("label > 0").isEmpty():
        stages = [
            VectorAssembler(inputCols=_PREDICTORS, outputCol="features"),
            RandomForestClassifier(
                numTrees=30, maxDepth=6, minInstancesPerNode=3, seed=0
            ),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(scored_df)
        probabilities = vector_to_array(F.col("probability"))
    predicted_index = F.expr("int(array_position(chances, array_max(chances)))")
    return scored_df.withColumn("chances", probabilities).select(
        "id",
        "uid",
        "created_at",
        F.element_at(F.lit(VERDICTS), predicted_index).alias("verdict"),
        *(
            F.zeroifnull(F.get("chances", i)).alias(f"p_{name}")
            for i, name in enumerate(VERDICTS)
        ),
    )
