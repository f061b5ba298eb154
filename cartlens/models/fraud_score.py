"""Unsupervised anomaly scoring of ad clickers for bot-like behaviour.

Higher signal values are more bot-like. A user's surprisal for a signal is -ln of the fraction of clickers who are
at least as extreme, and the score is the sum of the surprisals (ECOD: Li et al., TKDE 2022). The distributions
are estimated from the log itself, and the signal with the largest surprisal explains why a user is an outlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    lag,
    lead,
    ln,
    log2,
    when,
)

from cartlens.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, round_down
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import order_groups
from cartlens.operators.ranking import most_frequent
from cartlens.plans.blacklist import CLICK_LIMIT
from cartlens.sources.actions import is_payment, read_actions
from cartlens.sources.ad_log import read_clicks
from cartlens.workspace import checkpoint

TIMING_SIGNALS = ("peak_minute_clicks", "quick_gaps", "steady_gaps")
SIGNALS = (*TIMING_SIGNALS, "active_hours", "city_count", "clicks_per_shop_action")

# Roughly the top 2% on all three timing signals. Spread signals alone would also flag highly active humans.
PROPOSAL_TIMING_SCORE = 12.0

_QUICK_GAP_MS = 5 * SECOND_MS
_STEADY_TOLERANCE = 0.1
_BINS_PER_DOUBLING = 8


def clicker_signals(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each ad clicker's ``click_count``, ``daily_peak`` on a single ad, ``has_paid`` flag and ``SIGNALS``."""
    shop_activity = actions.groupBy(col("user_id").cast("string").alias("user_id")).agg(
        count("*").alias("shop_actions"), bool_or(is_payment()).alias("has_paid")
    )
    return (
        _spread_signals(clicks)
        .join(_timing_signals(clicks), "user_id")
        .join(shop_activity, "user_id", "left")
        .fillna({"shop_actions": 0, "has_paid": False})
        .withColumn(
            "clicks_per_shop_action", col("click_count") / (col("shop_actions") + 1)
        )
        .select("user_id", "click_count", "daily_peak", "has_paid", *SIGNALS)
    )


def _spread_signals(clicks: DataFrame) -> DataFrame:
    dimensions = {
        "minute": round_down(col("ts_ms"), MINUTE_MS),
        "hour": round_down(col("ts_ms"), HOUR_MS),
        "place": concat_ws(",", "area", "city"),
        "counter": concat_ws(",", "day", "ads_id"),
    }

    def count_by(dimension: str) -> Column:
        return when(col(dimension).isNotNull(), col("count"))

    return (
        clicks.withColumns(dimensions)
        .groupingSets(
            [("user_id", dimension) for dimension in dimensions], "user_id", *dimensions
        )
        .count()
        .groupBy("user_id")
        .agg(
            F.sum(count_by("counter")).alias("click_count"),
            F.max(count_by("counter")).alias("daily_peak"),
            F.max(count_by("minute")).alias("peak_minute_clicks"),
            count("hour").alias("active_hours"),
            count("place").alias("city_count"),
        )
    )


def _timing_signals(clicks: DataFrame) -> DataFrame:
    """Count each user's click intervals that are very short or nearly equal to the previous one. Ignores duplicates."""
    time = col("ts_ms")
    gap_before = col("gap_before")
    gap_after = col("gap_after")
    return (
        order_groups(clicks.select("user_id", time), ["user_id"], ["ts_ms"])
        .with_neighbours(
            lambda window: {
                "gap_before": time - lag(time).over(window),
                "gap_after": lead(time).over(window) - time,
            }
        )
        .rows()
        .groupBy("user_id")
        .agg(
            count_if(gap_after < _QUICK_GAP_MS).alias("quick_gaps"),
            count_if(
                F.abs(gap_after - gap_before) <= _STEADY_TOLERANCE * gap_before
            ).alias("steady_gaps"),
        )
    )


def score_clickers(
    signals: DataFrame,
    click_limit: int = CLICK_LIMIT,
    min_timing_score: float = PROPOSAL_TIMING_SCORE,
) -> DataFrame:
    """Add ``score``, its ``timing_score`` component, ``main_signal`` and the ``proposed`` flag.

    Users are proposed for the blacklist if they have bot-like timing, have never paid and are within the click limit.
    """
    signals = checkpoint(signals)
    binned = signals.unpivot("user_id", SIGNALS, "signal", "value").withColumn(
        "level", floor(_BINS_PER_DOUBLING * log2(1 + col("value")))
    )
    signal_window = Window.partitionBy("signal")
    inv_tail_prob = F.sum("count").over(signal_window) / F.sum("count").over(
        signal_window.orderBy(desc("level"))
    )
    surprisals = (
        binned.groupBy("signal", "level")
        .count()
        .select("signal", "level", ln(inv_tail_prob).alias("surprise"))
    )
    timing_score = F.sum(when(col("signal").isin(*TIMING_SIGNALS), col("surprise")))
    scores = (
        lookup_join(binned, surprisals, ["signal", "level"])
        .groupBy("user_id")
        .agg(
            F.round(F.sum("surprise"), 6).alias("score"),
            F.round(timing_score, 6).alias("timing_score"),
            most_frequent("signal", col("surprise")).alias("main_signal"),
        )
    )
    is_proposed = (
        (col("timing_score") >= min_timing_score)
        & ~col("has_paid")
        & (col("daily_peak") <= click_limit)
    )
    return signals.join(scores, "user_id").withColumn("proposed", is_proposed)


def click_fraud_score(spark: SparkSession, source: str) -> DataFrame:
    """Score each ad clicker for bot-like timing and spread, and flag blacklist candidates."""
    return score_clickers(
        clicker_signals(read_clicks(spark, source), read_actions(spark, source))
    )
