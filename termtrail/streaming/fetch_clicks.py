"""Click attribution: count the clicks a URL receives in the 24 hours after each fetch."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrail.functions.times import DAY, HOUR, is_on_time, shift_timestamp, utc_day
from termtrail.operators.clicks import count_clicks_by, filter_complete_clicks
from termtrail.storage.scratch import checkpoint_with_metrics
from termtrail.storage.store import Store, Table
from termtrail.streaming.feeds import write_to_store

CLICK_TIMES = Table(
    "click_times", "url string, at timestamp, clicks long, day date", partition_by="day"
)
FETCHES = Table(
    "fetches",
    "fetch_id long, gone boolean, url string, at timestamp, clicks long, "
    "first_click_at timestamp, day date",
    key=("fetch_id",),
    partition_by="day",
)


def attribute_clicks_to_fetches(
    fetches: DataFrame, click_counts: DataFrame
) -> DataFrame:
    """Add ``clicks`` and ``first_click_at`` for the 24-hour window starting at each fetch.

    Both inputs have ``url`` and ``at``; ``click_counts`` also has the ``clicks`` at that timestamp.
    A direct join would pair every fetch of a hot URL with every click on it. Instead, each window
    is split into the rest of the fetch's UTC day and the start of the next. Both counts come from
    running sums per URL and day, over at most 86,400 timestamps at one-second precision.
    """
    is_start = F.col("at") == F.col("start")
    window_bounds = (
        fetches.select("url", F.col("at").alias("start"))
        .distinct()
        .withColumn("at", F.explode(F.array("start", shift_timestamp("start", DAY))))
    )
    day_window = Window.partitionBy("url", "day")
    rest_of_day_window = day_window.orderBy(F.desc("at"))
    suffix_sum = F.zeroifnull(F.sum("clicks").over(rest_of_day_window))
    prefix_sum = F.zeroifnull(F.sum("clicks").over(day_window)) - suffix_sum
    first_click = F.when(is_start, F.min("clicked_at").over(rest_of_day_window)).when(
        prefix_sum > 0, F.min("clicked_at").over(day_window)
    )
    totals = (
        click_counts.select("url", "at", "clicks", F.col("at").alias("clicked_at"))
        .unionByName(window_bounds, allowMissingColumns=True)
        .withColumn("day", utc_day("at"))
        .withColumns(
            {
                "half": F.when(is_start, suffix_sum).otherwise(prefix_sum),
                "first": first_click,
            }
        )
        .filter(F.col("start").isNotNull())
        .groupBy("url", F.col("start").alias("at"))
        .agg(F.sum("half").alias("clicks"), F.min("first").alias("first_click_at"))
    )
    return fetches.join(totals, ["url", "at"], "left").fillna({"clicks": 0})


def _with_adjacent_days(days: Iterable[str], offset: timedelta) -> set[str]:
    return {
        name
        for day in days
        for name in (day, (date.fromisoformat(day) + offset).isoformat())
    }


def match_clicks_to_fetches(
    fetches: DataFrame,
    clicks: DataFrame,
    store_path: str,
    interval: str | None = None,
    max_delay: timedelta = HOUR,
) -> StreamingQuery:
    """Update ``FETCHES`` from on-time ``FETCH_FEED_SCHEMA`` and ``CLICK_FEED_SCHEMA`` events.

    Either stream may lag the other by any amount. Each micro-batch recomputes attribution for its
    own fetches and any stored fetches its clicks may affect, reading only nearby day partitions.
    """
    fetch_columns = ["fetch_id", "gone", "url", "at"]

    def update_attribution(store: Store, batch_df: DataFrame) -> None:
        is_fetch = F.col("fetch_id").isNotNull()
        day = utc_day("at")
        new_counts = count_clicks_by(batch_df.filter(~is_fetch), "url", "at")
        new_part = store.append(CLICK_TIMES, new_counts.withColumn("day", day))

        fetch_days = _with_adjacent_days(new_part.partitions, -DAY)
        stored_fetches = store.read(
            FETCHES, fetch_days, matching=new_part.rows.select("url")
        )
        affected, (days,) = checkpoint_with_metrics(
            batch_df.filter(is_fetch)
            .unionByName(stored_fetches.select(*fetch_columns))
            .distinct(),
            F.collect_set(day.cast("string")),
        )
        counts = store.read(
            CLICK_TIMES, _with_adjacent_days(days, DAY), matching=affected.select("url")
        )
        store.upsert(
            FETCHES,
            attribute_clicks_to_fetches(affected, counts).withColumn("day", day),
        )

    def filter_on_time(df: DataFrame, event_time: str) -> DataFrame:
        return df.filter(is_on_time(event_time, max_delay)).withColumnRenamed(
            event_time, "at"
        )

    click_events = filter_on_time(filter_complete_clicks(clicks), "clicked_at").select(
        "url", "at"
    )
    fetch_events = filter_on_time(fetches, "fetched_at").select(*fetch_columns)
    events = fetch_events.unionByName(click_events, allowMissingColumns=True)
    return write_to_store(events, store_path, update_attribution, interval)


def read_fetch_clicks(store: Store) -> DataFrame:
    """Return ``(fetch_id, gone, clicks, first_click_at)`` for every stored fetch."""
    return store.read(FETCHES).select("fetch_id", "gone", "clicks", "first_click_at")
