"""Match search hits to fetches of the same link within a time window."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HOURS_BEFORE = 168
HOURS_AFTER = 1

_HOUR_BUCKET_KEY = ["link", "day", "hour"]

# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_ENTERS, _SEEN, _LEAVES = -1, 0, 1


def match_pages(hits: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the fetch count and latest fetch in each distinct hit's window. ``fetches`` must be deduplicated.

    A link can have very many hits and fetches, so this avoids a range join. Hits are unioned with events
    marking when each fetch enters and leaves the window, and the result is a running count over them.
    """
    enter_event = f"fetched_at - INTERVAL {HOURS_AFTER} HOURS, {_ENTERS}, 1L, struct(fetched_at, fetch_id)"
    leave_event = f"fetched_at + INTERVAL {HOURS_BEFORE} HOURS, {_LEAVES}, -1L, NULL"
    fetch_events = fetches.selectExpr(
        "link", f"stack(2, {enter_event}, {leave_event}) AS (at, event, change, page)"
    )
    hit_events = hits.selectExpr(
        "hit_id", "symbol", "link", "seen_at AS at", f"{_SEEN} AS event", "0L AS change"
    )
    return (
        _with_window_page_counts(
            hit_events.unionByName(fetch_events, allowMissingColumns=True).dropna(
                subset=["link", "at"]
            )
        )
        .filter(f"event = {_SEEN}")
        .selectExpr(
            "hit_id",
            "symbol",
            *_HOUR_BUCKET_KEY,
            "at",
            "n_pages",
            "if(n_pages > 0, latest, NULL) AS latest",
        )
        .distinct()
        .selectExpr(
            *("hit_id", "symbol", "link", "n_pages", "latest.fetch_id"),
            "double(CAST(latest.fetched_at - at AS decimal(18, 6))) AS wait_seconds",
        )
    )


def _with_window_page_counts(events: DataFrame) -> DataFrame:
    """Add the number of the link's pages in the window at each event, and the latest page to enter it.

    Events are bucketed by hour and summed per bucket, so only hourly totals are partitioned by link alone.
    The carry-over from earlier hours is added as an extra event with a null timestamp, which sorts first.
    """

    def build_running_aggs(window: WindowSpec) -> tuple[Column, Column]:
        return F.sum("change").over(window), F.max("page").over(window)

    events = events.selectExpr("*", "date(at) AS day", "extract(HOUR FROM at) AS hour")
    prior_hours = (
        Window.partitionBy("link")
        .orderBy("day", "hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = events.groupBy(_HOUR_BUCKET_KEY).agg(
        F.sum("change").alias("change"), F.max("page").alias("page")
    )
    carryover = (
        totals.select(*_HOUR_BUCKET_KEY, *build_running_aggs(prior_hours))
        .toDF(*totals.columns)
        .filter("change > 0")
    )
    hour_window = (
        Window.partitionBy(_HOUR_BUCKET_KEY)
        .orderBy("at", "event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_pages, latest = build_running_aggs(hour_window)
    return events.unionByName(carryover, allowMissingColumns=True).withColumns(
        {"n_pages": n_pages, "latest": latest}
    )
