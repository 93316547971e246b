"""A/B test analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    sqrt,
    try_divide,
    when,
)

from matinee.functions.ratings import is_like
from matinee.functions.times import SECONDS_PER_DAY, to_epoch
from matinee.scratch import materialize

CONTROL = "control"
ARM_KEY = ["experiment", "arm"]


def count_conversions(
    assignments: DataFrame, ratings: DataFrame, window_days: int
) -> DataFrame:
    """Count users and conversions per experiment and arm.

    A user converts by liking a movie within ``window_days`` of their first assignment. Users
    assigned to multiple arms of an experiment are excluded from it.
    """
    participants = (
        assignments.dropna()
        .groupBy("experiment", "user_id")
        .agg(
            F.min("arm").alias("arm"),
            F.max("arm").alias("last_arm"),
            F.min("assigned_at").alias("entered"),
        )
        .filter(col("arm") == col("last_arm"))
        .select(
            "experiment",
            "arm",
            "user_id",
            ceil(to_epoch(col("entered"))).cast("bigint").alias("start"),
        )
    )
    participants = materialize(participants)
    # Any conversion window containing a like also contains the first or last like of a time bucket
    # of the same length, so only those two timestamps are needed per user and bucket.
    window_seconds = window_days * SECONDS_PER_DAY
    in_window = (col("ts") >= col("start")) & (
        col("ts") < col("start") + window_seconds
    )
    conversions = (
        ratings.filter(is_like())
        .groupBy("user_id", floor(col("ts") / window_seconds))
        .agg(array(F.min("ts"), F.max("ts")).alias("ends"))
        .join(participants, "user_id")
        .withColumn("ts", explode("ends"))
        .filter(in_window)
        .groupBy(*ARM_KEY)
        .agg(count_distinct("user_id").alias("n_converted"))
    )
    arm_sizes = participants.groupBy(*ARM_KEY).agg(count("*").alias("n_users"))
    return arm_sizes.join(conversions, ARM_KEY, "left").fillna({"n_converted": 0})


def compare_with_control(arms: DataFrame) -> DataFrame:
    """Add each arm's ``rate``, its ``lift`` over the control arm and a pooled ``z_score``."""
    control = (
        arms.filter(col("arm") == CONTROL)
        .drop("arm")
        .toDF("experiment", "control_users", "control_converted")
    )
    users = col("n_users")
    control_users = col("control_users")
    rate = col("n_converted") / users
    lift = when(col("arm") != CONTROL, rate - col("control_converted") / control_users)
    pooled = (col("n_converted") + col("control_converted")) / (users + control_users)
    z_score = try_divide(
        lift, sqrt(pooled * (1 - pooled) * (1 / users + 1 / control_users))
    )
    return arms.join(control, "experiment", "left").select(
        *arms.columns, rate.alias("rate"), lift.alias("lift"), z_score.alias("z_score")
    )
