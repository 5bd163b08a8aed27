"""Predict newcomer retention: who will still be mapping later in their first year."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.storage.scratch import materialize

# In days since the first edit: the feature window, and the window where an edit counts as a return.
OBSERVATION_DAYS = 30
RETURN_WINDOW_DAYS = (90, 364)

# Model features: the volume, frequency and recency of a newcomer's first-month activity.
_PREDICTORS = {
    "days": "count(*)",
    "last_age": "max(age)",
    "places": "sum(places)",
    "changesets": "sum(total_changesets)",
    "changes": "sum(sum_edits)",
    "added": "sum(new_features)",
    "revised": "sum(edited_features)",
}

# All features correlate with effort, so regularize to keep their coefficients from cancelling out.
_REG_PARAM = 0.05


def build_first_month_features(edits: DataFrame) -> DataFrame:
    """Return each mapper's ``first_day``, ``returned`` label and log-transformed features."""
    daily_activity = edits.groupBy("uid", "edit_day").agg(
        F.count("*").alias("places"),
        *sum_columns(
            "total_changesets", "sum_edits", "new_features", "edited_features"
        ),
    )
    age_days = F.datediff("edit_day", F.min("edit_day").over(Window.partitionBy("uid")))
    return (
        daily_activity.withColumn("age", age_days)
        .groupBy("uid")
        .agg(
            F.min("edit_day").alias("first_day"),
            F.bool_or(F.col("age").between(*RETURN_WINDOW_DAYS)).alias("returned"),
            *(
                F.expr(
                    f"log1p({agg_sql} FILTER (WHERE age < {OBSERVATION_DAYS})) AS {name}"
                )
                for name, agg_sql in _PREDICTORS.items()
            ),
        )
    )


def predict_returns(
    edits: DataFrame, cohort_start: date, cohort_end: date
) -> DataFrame:
    """Predict the return probability of mappers whose first edit is in the inclusive date range.

    A logistic regression is trained on mappers who started before ``cohort_start``. If the training
    set is empty or has only one class, every mapper gets its Laplace-smoothed return rate.
    """
    mappers = materialize(build_first_month_features(edits))
    train_df = mappers.filter(F.col("first_day") < cohort_start)
    cohort_df = mappers.filter(F.col("first_day").between(cohort_start, cohort_end))

    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    probability = F.lit((positive_count + 1) / (train_count + 2))
    if 0 < positive_count < train_count:
        stages = [
            VectorAssembler(inputCols=list(_PREDICTORS), outputCol="features"),
            LogisticRegression(regParam=_REG_PARAM, tol=1e-4),
        ]
        labelled_df = train_df.withColumn("label", F.col("returned").cast("int"))
        cohort_df = Pipeline(stages=stages).fit(labelled_df).transform(cohort_df)
        probability = vector_to_array(F.col("probability"))[1]
    return cohort_df.select(
        "uid", "first_day", "returned", probability.alias("probability")
    )
