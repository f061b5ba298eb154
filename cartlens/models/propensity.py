"""Predict order propensity from a session's first actions with logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    floor,
    lag,
    lit,
    log2,
    size,
    sort_array,
    struct,
    when,
)

from cartlens.functions.people import age_band
from cartlens.functions.times import day_start_seconds
from cartlens.sources.actions import (
    is_order,
    is_payment,
    is_product_click,
    group_ordered_sessions,
    read_actions,
)
from cartlens.sources.tables import read_table
from cartlens.workspace import checkpoint, make_unique_path

OPENING_ACTIONS = 5

_NUM_HASHED_FEATURES = 1 << 12
# Precision of the zero-mean normal prior on each weight; the L2 penalty weakens as the training set grows.
_PRIOR_PRECISION = 20.0


def session_opening_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Extract features from each session's first ``OPENING_ACTIONS`` actions, dropping shorter sessions.

    Returns the session ``start``, the features (``traits``) and whether it ``ordered`` after those actions.
    """
    action_type = (
        when(is_order(), "order")
        .when(is_payment(), "pay")
        .when(is_product_click(), "click")
        .otherwise("other")
    )
    steps = range(OPENING_ACTIONS)

    def get_field(step: int, column: str) -> Column:
        return col("opening")[step][column]

    def make_feature(name: str, *values: Column | str) -> Column:
        return concat_ws("=", lit(name), *values)

    def count_preceding_actions(window: WindowSpec) -> dict[str, Column]:
        return {
            "step": sum(
                lag("second", step + 1).over(window).isNotNull().cast("int")
                for step in steps
            )
        }

    is_opening_action = col("step") < OPENING_ACTIONS
    action = struct("step", "second", "user_id", "page_id", "kind", "click_category_id")
    sessions = (
        group_ordered_sessions(
            actions,
            "user_id",
            "page_id",
            "click_category_id",
            action_type.alias("kind"),
        )
        .with_neighbours(count_preceding_actions, reach=OPENING_ACTIONS)
        .rows()
        .groupBy("session_id")
        .agg(
            sort_array(collect_list(when(is_opening_action, action))).alias("opening"),
            bool_or(~is_opening_action & (col("kind") == "order")).alias("ordered"),
        )
        .where(size("opening") == OPENING_ACTIONS)
        .withColumn("user_id", get_field(0, "user_id"))
        .join(users, "user_id", "left")
    )
    features = array(
        *(make_feature(f"page_{step}", get_field(step, "page_id")) for step in steps),
        *(make_feature(f"kind_{step}", get_field(step, "kind")) for step in steps),
        *(make_feature("page", get_field(step, "page_id")) for step in steps),
        *(make_feature("kind", get_field(step, "kind")) for step in steps),
        *(
            make_feature(
                "advances",
                get_field(step, "page_id") - 1 == get_field(step - 1, "page_id"),
            )
            for step in steps[1:]
        ),
        make_feature(
            "pace",
            floor(
                2 * log2(get_field(steps[-1], "second") - get_field(0, "second") + 1)
            ),
        ),
        make_feature("categories", size(array_distinct("opening.click_category_id"))),
        make_feature("age", age_band(col("age"))),
        make_feature("gender", "gender"),
        make_feature("professional", "professional"),
    )
    return sessions.select(
        "session_id",
        get_field(0, "second").alias("start"),
        features.alias("traits"),
        "ordered",
    )


def score_sessions(
    actions: DataFrame, users: DataFrame, from_day: str, model_path: str | None = None
) -> DataFrame:
    """Train on sessions that start before ``from_day`` and predict the order probability of the remaining sessions.

    The model is saved to ``model_path``. If the training set lacks either class, no model is fitted and every
    score is the smoothed training order rate.
    """
    sessions = checkpoint(session_opening_features(actions, users))
    sessions = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(sessions)
    is_training = col("start") < day_start_seconds(from_day)
    train_df = sessions.where(is_training)
    test_df = sessions.where(~is_training)
    n_train, n_positive = train_df.agg(count("*"), count_if("ordered")).first()
    if n_positive in (0, n_train):
        return test_df.select(
            "session_id",
            "ordered",
            lit((n_positive + 1) / (n_train + 2)).alias("score"),
        )

    model_path = model_path or make_unique_path(
        actions.sparkSession, "propensity-model"
    )
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / n_train, standardization=False, maxIter=30, tol=1e-4
    )
    regression.fit(train_df.withColumn("label", col("ordered").cast("double"))).save(
        model_path
    )
    # Reload the model to drop its training summary, which would serialize the SparkSession into every scoring task.
    scored = LogisticRegressionModel.load(model_path).transform(test_df)
    return scored.select(
        "session_id", "ordered", vector_to_array("probability")[1].alias("score")
    )


def session_order_propensity(
    spark: SparkSession, source: str, from_day: str = "2019-07-25"
) -> DataFrame:
    """Return the probability of ordering after the first five actions, and the label, for sessions from ``from_day``."""
    return score_sessions(
        read_actions(spark, source), read_table(spark, source, "user_info"), from_day
    )
