"""Sentiment scores, daily flags and forecast multipliers derived from article polarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.settings import HIGH_SCORE, LOW_SCORE, ClassWeights

# Maps each polarity class to its count column.
POLARITY_COUNT_COLUMNS = {"positive": "n_pos", "neutral": "n_neu", "negative": "n_neg"}
COUNT_COLUMNS = tuple(POLARITY_COUNT_COLUMNS.values())

# Multipliers for a predicted change when news sentiment agrees or disagrees with its direction.
AGREEMENT_GAIN = 1.5
DISAGREEMENT_GAIN = 0.5


def classify_polarity(positive_weight: Column, negative_weight: Column) -> Column:
    """Classify a text as positive or negative by the larger weight, or neutral on a tie."""
    return (
        F.when(positive_weight > negative_weight, "positive")
        .when(negative_weight > positive_weight, "negative")
        .otherwise("neutral")
    )


def count_by_polarity() -> list[Column]:
    """Return aggregates that count rows by ``polarity`` into the three count columns."""
    return [
        F.expr(f"count_if(polarity = '{polarity}') AS {name}")
        for polarity, name in POLARITY_COUNT_COLUMNS.items()
    ]


def sum_polarity_counts() -> list[Column]:
    """Return aggregates that sum each of the three count columns."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def story_total() -> Column:
    """Return the total number of stories across the three count columns."""
    return F.expr(" + ".join(COUNT_COLUMNS))


def polarity_ratio(count: Column, scale: float = 1.0) -> Column:
    """Return ``count`` as a fraction of all stories (percent if ``scale`` is 100), or null if there are none."""
    return F.try_divide(count * scale, story_total())


def sentiment_score(weights: ClassWeights = ClassWeights()) -> Column:
    """Return the mean class weight of the stories in the count columns, or null if there are none."""
    weighted_sum_sql = " + ".join(
        f"{float(weight)}D * {name}" for weight, name in zip(weights, COUNT_COLUMNS)
    )
    return F.try_divide(F.expr(weighted_sum_sql), story_total())


def sentiment_flag(score: Column, threshold: float = HIGH_SCORE) -> Column:
    """Return 1 if the score is at least ``threshold``, otherwise 0, including when there is no news."""
    return F.when(score >= threshold, 1).otherwise(0)


def score_band(score: Column) -> Column:
    """Bucket a score as ``high``, ``middle`` or ``low``, or ``none`` if it is null."""
    return (
        F.when(score >= HIGH_SCORE, "high")
        .when(score >= LOW_SCORE, "middle")
        .when(score.isNotNull(), "low")
        .otherwise("none")
    )


def sentiment_gain(delta: Column, score: Column) -> Column:
    """Return the multiplier for a predicted change: above 1 if sentiment agrees, below 1 if it disagrees, else 1."""
    is_rising = delta >= 0
    return (
        F.when(
            score >= HIGH_SCORE,
            F.when(is_rising, AGREEMENT_GAIN).otherwise(DISAGREEMENT_GAIN),
        )
        .when(
            score < LOW_SCORE,
            F.when(is_rising, DISAGREEMENT_GAIN).otherwise(AGREEMENT_GAIN),
        )
        .otherwise(1.0)
    )
