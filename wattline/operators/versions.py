"""Deduplicate versioned hourly node prices and track revisions between versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from wattline.functions.numeric import all_of, all_not_null, finite_or_null
from wattline.functions.times import day_of, minute_label
from wattline.operators.partitioning import (
    repartition_by_keys,
    repartition_by_node,
    estimate_partition_count,
)
from wattline.schemas import COMPONENTS, PRICE_KEY, PRICES, REAL_TIME, SERIES
from wattline.settings import ExtractionSettings
from wattline.sources.folders import materialize

# The latest fetch takes precedence. The other columns are tie-breakers that keep deduplication
# deterministic regardless of arrival order.
VERSION_ORDER_COLUMNS = ("fecha_extraccion", "fecha", "hora", *PRICES)

# Version count above which a node skews its task, and the cap on skewed nodes handled separately.
CROWDED_VERSIONS = 250_000
MAX_CROWDED_NODES = 1000


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Drop rows with a null node ID or timestamp."""
    return raw.filter(all_not_null(["node_id", "ts"]))


def get_null_key_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a null node ID or timestamp, with a rejection `reason`."""
    reason = when(col("node_id").isNull(), "missing node").otherwise("missing time")
    return raw.filter(~all_not_null(["node_id", "ts"])).withColumn("reason", reason)


def nullify_non_finite_prices(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return raw.withColumns(
        {name: finite_or_null(col(name)) for name in PRICES if name in raw.columns}
    )


def latest_versions(
    raw: DataFrame, keys: Sequence[str], n_parts: int | None = None
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest version.

    Including the hour in the key distributes skewed nodes across all partitions. Spark uses a sort
    aggregate for the max of a struct, so rows are shuffled first and sorted once. Map-side
    aggregation would sort and spill each scan task's entire input (~20M rows) to drop only ~20%.
    """
    return greatest_versions(
        repartition_by_keys(drop_null_keys(raw), keys, n_parts), keys
    )


def greatest_versions(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `latest_versions` without a shuffle, for rows partitioned by a subset of `keys`."""
    order_cols = [
        name
        for name in VERSION_ORDER_COLUMNS
        if name in raw.columns and name not in keys
    ]
    return (
        nullify_non_finite_prices(drop_null_keys(raw))
        .groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("winner"))
        .select(*(name if name in keys else f"winner.{name}" for name in raw.columns))
    )


def get_latest_rows(raw: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Return the latest row per market, node and hour, with non-finite prices set to null."""
    return latest_versions(raw, PRICE_KEY, n_parts)


def current_of_stored(raw: DataFrame) -> DataFrame:
    """Run `get_latest_rows` with partitions sized by row count; `raw` should be cheap to count."""
    return get_latest_rows(raw, estimate_partition_count(raw.sparkSession, raw.count()))


def get_latest_rows_by_node(raw: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Return the latest rows partitioned by node, shuffling most rows once instead of twice.

    Versions are first counted per node, which costs an extra scan of `raw`. Skewed nodes are
    deduplicated by hour across all tasks; the rest are deduplicated within their node's partition.
    """
    valid_rows = drop_null_keys(raw)
    skewed_counts = (
        valid_rows.groupBy("node_id").count().filter(col("count") > CROWDED_VERSIONS)
    )
    skewed_nodes = dict(skewed_counts.limit(MAX_CROWDED_NODES + 1).collect())
    if len(skewed_nodes) > MAX_CROWDED_NODES:
        return repartition_by_node(get_latest_rows(valid_rows, n_parts), n_parts)
    if skewed_nodes:
        is_skewed = col("node_id").isin(list(skewed_nodes))
        n_skewed_parts = estimate_partition_count(
            raw.sparkSession, sum(skewed_nodes.values())
        )
        valid_rows = valid_rows.filter(~is_skewed).union(
            get_latest_rows(valid_rows.filter(is_skewed), n_skewed_parts)
        )
    return greatest_versions(repartition_by_node(valid_rows, n_parts), PRICE_KEY)


def get_latest_prices(raw: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Return the latest total price per key, pruning the component columns from the scan."""
    return get_latest_rows(raw.drop(*COMPONENTS), n_parts).select(
        "process", "node_id", "ts", "pml"
    )


def _prices_differ(left: Column, right: Column) -> Column:
    return ~all_of(left[name].eqNullSafe(right[name]) for name in PRICES)


def merge_effects(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each deduplicated incoming row as `inserted`, `changed` or `unchanged`.

    `before` and `after` hold that hour's version before and after the merge.
    """
    version = struct(*VERSION_ORDER_COLUMNS)
    before = col("before")
    after = greatest("before", "offered")
    effect = (
        when(before.isNull(), "inserted")
        .when(_prices_differ(before, after), "changed")
        .otherwise("unchanged")
    )
    return (
        incoming.select(*PRICE_KEY, version.alias("offered"))
        .join(
            stored.select(*PRICE_KEY, version.alias("before")), list(PRICE_KEY), "left"
        )
        .select(*PRICE_KEY, effect.alias("effect"), before, after.alias("after"))
    )


def daily_revisions(raw: DataFrame) -> DataFrame:
    """Count rewrites of hourly records, and those that changed a price, per series and day.

    Versions per hour are unbounded, so they are not loaded into a single window partition. They
    are compared within each fetch minute first, then across consecutive fetch minutes.
    """
    minute_revisions = _get_revisions_by_fetch_minute(raw)
    prev_closing = lag("closing").over(Window.partitionBy(*PRICE_KEY).orderBy("minute"))
    diff = _compare_versions(col("earlier"), col("opening"))
    hourly_revisions = (
        minute_revisions.withColumn("earlier", prev_closing)
        .groupBy(*PRICE_KEY)
        .agg(
            (F.sum("n_versions") - 1).alias("n_rewrites"),
            F.sum(col("n_changes") + diff["changed"].cast("long")).alias("n_changes"),
            F.max(greatest("max_change", diff["size"])).alias("max_change"),
        )
        .filter(col("n_rewrites") > 0)
    )
    return hourly_revisions.groupBy(
        "process", "node_id", day_of().alias("op_date")
    ).agg(
        F.sum("n_rewrites").alias("n_rewrites"),
        F.sum("n_changes").alias("n_changes"),
        count_if(col("n_changes") > 0).alias("n_hours_changed"),
        F.max("max_change").alias("max_change"),
    )


def correction_ages(raw: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Count corrected hours by market and `age_days`, from operating date to last correction.

    `share_caught` is the fraction of the market's corrected hours whose final value is captured by
    a lookback of that many days; `within_overlap` flags ages covered by the configured overlap.
    `max_change` is the largest single price change among those hours. A correction is dated by the
    first fetch that contained it, even if it reverts to earlier prices. Rows with a null fetch
    timestamp are excluded.
    """
    minute_revisions = _get_revisions_by_fetch_minute(
        raw.filter(col("fecha_extraccion").isNotNull())
    )
    prev_closing = lag("closing").over(Window.partitionBy(*PRICE_KEY).orderBy("minute"))
    diff = _compare_versions(col("earlier"), col("opening"))
    corrected_hours = (
        minute_revisions.withColumn("earlier", prev_closing)
        .filter(diff["changed"] | (col("n_changes") > 0))
        .groupBy(*PRICE_KEY)
        .agg(
            F.max(datediff("fetch_date", day_of())).alias("age_days"),
            F.max(greatest("max_change", diff["size"])).alias("max_change"),
        )
    )
    age_counts = corrected_hours.groupBy("process", "age_days").agg(
        count("*").alias("n_hours"), F.max("max_change").alias("max_change")
    )
    market_window = Window.partitionBy("process")
    n_hours = F.sum("n_hours")
    overlap_days = when(
        col("process") == REAL_TIME, settings.realtime_overlap_days
    ).otherwise(settings.day_ahead_overlap_days)
    return age_counts.select(
        "*",
        (
            n_hours.over(market_window.orderBy("age_days"))
            / n_hours.over(market_window)
        ).alias("share_caught"),
        (col("age_days") <= overlap_days).alias("within_overlap"),
    )


def _get_revisions_by_fetch_minute(raw: DataFrame) -> DataFrame:
    """Aggregate revisions per price key and fetch minute, with partitions sized by row count."""
    refetched = _materialize_refetched_rows(raw)
    keys = (*PRICE_KEY, "fecha_extraccion")
    n_parts = estimate_partition_count(raw.sparkSession, refetched.count())
    if n_parts is None:
        return _revisions_within_minutes(latest_versions(refetched, keys))
    minute_revisions = _revisions_within_minutes(
        latest_versions(refetched, keys, n_parts), n_parts
    )
    return repartition_by_keys(minute_revisions, PRICE_KEY, n_parts)


def _materialize_refetched_rows(raw: DataFrame) -> DataFrame:
    """Materialize the rows of series-days fetched more than once to a scratch table.

    Only these can contain revisions, so most rows skip the comparison shuffles. Series-days are
    keyed by a hash; collisions only add harmless extra rows. `raw` is scanned twice.
    """
    valid_rows = drop_null_keys(raw)
    fetch_ts = col("fecha_extraccion")
    valid_rows = valid_rows.withColumn("series_day", xxhash64(*SERIES, day_of()))
    is_refetched = (F.min(fetch_ts) < F.max(fetch_ts)) | (count(fetch_ts) < count("*"))
    refetched_days = (
        valid_rows.groupBy("series_day")
        .agg(is_refetched.alias("differ"))
        .filter("differ")
    )
    refetched_days = materialize(refetched_days.select("series_day"), "refetched-days")
    return materialize(
        valid_rows.join(refetched_days, "series_day", "semi").select(*raw.columns),
        "refetched",
    )


def _compare_versions(previous: Column, current: Column) -> dict[str, Column]:
    return {
        "changed": previous.isNotNull() & _prices_differ(previous, current),
        "size": F.abs(current["pml"] - previous["pml"]),
    }


def _revisions_within_minutes(
    versions: DataFrame, n_parts: int | None = None
) -> DataFrame:
    fetch_ts = col("fecha_extraccion")
    minute_window = Window.partitionBy(*PRICE_KEY, "minute").orderBy(fetch_ts)
    diff = _compare_versions(col("earlier"), col("prices"))
    rows = versions.withColumn("minute", minute_label(fetch_ts))
    return (
        (
            repartition_by_keys(rows, (*PRICE_KEY, "minute"), n_parts)
            if n_parts
            else rows
        )
        .withColumn("prices", struct(*PRICES))
        .withColumn("earlier", lag("prices").over(minute_window))
        .groupBy(*PRICE_KEY, "minute")
        .agg(
            count("*").alias("n_versions"),
            F.max(day_of("fecha_extraccion")).alias("fetch_date"),
            count_if(diff["changed"]).alias("n_changes"),
            F.max(diff["size"]).alias("max_change"),
            min_by("prices", fetch_ts).alias("opening"),
            max_by("prices", fetch_ts).alias("closing"),
        )
    )
