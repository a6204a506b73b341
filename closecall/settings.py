"""Default dates, window lengths and model presets. Each job accepts overrides for the ones it uses."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

# Default run date and start of the price history used by models. End dates are exclusive.
RUN_DATE = date(2024, 4, 16)
HISTORY_START = date(2010, 1, 16)

# A sentiment study covers one year and ends STUDY_GAP_DAYS before its run date.
STUDY_DAYS = 366
STUDY_GAP_DAYS = 9
SENTIMENT_STUDY_END = RUN_DATE - timedelta(STUDY_GAP_DAYS)
SENTIMENT_STUDY_START = SENTIMENT_STUDY_END - timedelta(STUDY_DAYS)

# Training batches per run. Each is saved separately, so an interruption loses only the current batch.
N_BATCHES = 2

# Window lengths, in calendar days unless the name says otherwise.
MOVING_AVG_BARS = 7
FORECAST_DAYS = 6
NEWS_DAYS = 7
RECENT_DAYS = 30
REPORT_DAYS = 31
STALE_DAYS = 60
SERIES_DAYS = 365

TRAIN_FRACTION = 0.8

# News scores at or above HIGH_SCORE are positive; scores below LOW_SCORE are negative.
HIGH_SCORE = 0.7
LOW_SCORE = 0.3

# Model feature columns, in order.
PRICE_INPUTS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "open_close_change",
    "day_range",
    "daily_change",
    "moving_avg",
    "dividend_flag",
    "split_flag",
)
SENTIMENT_INPUTS = (*PRICE_INPUTS, "sentiment")


class ClassWeights(NamedTuple):
    """Weight of each sentiment class in a news score. Neutral coverage counts as mildly positive."""

    positive: float = 1.0
    neutral: float = 0.25
    negative: float = -1.0


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for a gradient-boosted tree model with squared loss.

    The default label is the same-day close, which is also a feature, so its errors only show how well
    the trees fit the price level. Use the ``next_close`` label to measure forecast accuracy.
    """

    name: str = "quick"
    inputs: tuple[str, ...] = PRICE_INPUTS
    label: str = "close_price"
    n_trees: int = 10
    max_depth: int = 5
    max_bins: int = 64
    step_size: float = 0.25

    def __post_init__(self) -> None:
        if not self.inputs or self.n_trees < 1 or self.max_bins < 2:
            raise ValueError("a model needs an input, a tree and two bins")
        if not 1 <= self.max_depth <= 12 or not 0 < self.step_size <= 1:
            raise ValueError("max_depth must lie in 1..12 and step_size in (0, 1]")


QUICK_MODEL = ModelSpec()
SLOW_MODEL = ModelSpec("slow", n_trees=20, max_bins=32, step_size=0.1)
SENTIMENT_MODEL = ModelSpec("sentiment", inputs=SENTIMENT_INPUTS)
NEXT_CLOSE_MODEL = ModelSpec("next_close", label="next_close")
