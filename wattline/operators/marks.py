"""High-water marks and incremental load windows for each series."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, least, lit, struct, when

from wattline.functions.numeric import pieces
from wattline.functions.times import day_of, inclusive_days
from wattline.operators.requests import last_published
from wattline.operators.versions import get_latest_rows, drop_null_keys, latest_versions
from wattline.schemas import MARKETS, PRICE_KEY, REAL_TIME, SERIES
from wattline.settings import ExtractionSettings


def latest_timestamps(raw_df: DataFrame) -> DataFrame:
    """Return the latest stored timestamp of each series, regardless of its price values."""
    return drop_null_keys(raw_df).groupBy(*SERIES).agg(F.max("ts").alias("last_ts"))


def high_water_marks(latest_ts_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compare each series' `latest_timestamps` row with its latest entry in the state log."""
    latest_entry = F.max(struct("corrida", "ultima_fecha_extraida"))
    state_marks_df = state_df.groupBy(*SERIES).agg(
        latest_entry["ultima_fecha_extraida"].alias("state_mark")
    )
    data_mark = day_of("last_ts")
    state_mark = col("state_mark")
    status = (
        when(data_mark.isNull(), "no_data")
        .when(state_mark.isNull(), "no_state")
        .when(state_mark > data_mark, "state_ahead")
        .when(state_mark < data_mark, "state_behind")
        .otherwise("agree")
    )
    return latest_ts_df.join(state_marks_df, list(SERIES), "full").select(
        "process",
        "node_id",
        "last_ts",
        data_mark.alias("mark"),
        state_mark,
        status.alias("status"),
    )


def overlap_windows(
    latest_ts_df: DataFrame,
    zone_nodes_df: DataFrame,
    today: date,
    settings: ExtractionSettings,
) -> DataFrame:
    """Return the next date range to load for every configured node in both markets.

    The range overlaps days that are already loaded, to pick up late-arriving and corrected
    prices.
    """
    last_date = day_of("last_ts")
    realtime_from = least(
        last_date, date_sub(lit(today), settings.realtime_overlap_days)
    )
    from_date = (
        when(last_date.isNull(), lit(settings.default_start))
        .when(col("process") == REAL_TIME, realtime_from)
        .otherwise(date_sub(last_date, settings.day_ahead_overlap_days))
    )
    to_date = last_published(lit(today), settings)
    n_days = inclusive_days(from_date, to_date)
    return (
        zone_nodes_df.select("node_id")
        .distinct()
        .withColumn("process", explode(lit(list(MARKETS))))
        .join(latest_ts_df, list(SERIES), "left")
        .select(
            "process",
            "node_id",
            last_date.alias("last_date"),
            from_date.alias("from_date"),
            to_date.alias("to_date"),
            n_days.alias("n_days"),
            pieces(n_days, settings.chunk_days).alias("n_chunks"),
        )
    )


def filter_to_overlap_windows(prices_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the latest rows among those whose operating date is in their series' overlap window.

    Versions are deduplicated before the join to avoid skew from frequently fetched nodes.
    """
    return get_latest_rows(
        latest_versions(prices_df, (*PRICE_KEY, "fecha"))
        .join(windows_df, list(SERIES))
        .filter(day_of("fecha").between(col("from_date"), col("to_date")))
        .select(*prices_df.columns)
    )


def find_failed_series(parsed_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the series affected by a failed response. Their state must not advance."""
    failed_df = (
        parsed_df.filter(col("outcome") == "failed")
        .select("request_id", "process")
        .distinct()
    )
    return (
        failed_df.join(requests_df.select("request_id", "nodes"), "request_id")
        .select(explode("nodes").alias("node_id"), "process")
        .distinct()
    )
