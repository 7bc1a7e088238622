"""Compute per-node score thresholds, flag the hours that exceed them, and aggregate alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    percentile,
    struct,
    try_divide,
    when,
)

from wattline.functions.numeric import TOLERANCE, exceeds
from wattline.functions.times import (
    calendar_features,
    month_label,
    month_of,
    quarter_label,
)
from wattline.schemas import ALERTS
from wattline.sources.folders import materialize

_ROLLUP_TOTAL_LABEL = "ALL"


def node_threshold(score: Column | str, alert_rate: float) -> Column:
    """Return the `1 - alert_rate` quantile of each node's non-null scores."""
    return percentile(score, 1 - alert_rate).over(Window.partitionBy("node_id"))


def flag_alerts(
    scores: DataFrame, alert_rate: float, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add each node's `threshold`, computed over its full history, and an hourly `alert` flag."""
    return scores.withColumn(
        "threshold", node_threshold("score", alert_rate)
    ).withColumn("alert", exceeds(col("score"), col("threshold"), tolerance))


def alert_table(flags: DataFrame) -> DataFrame:
    """Return the alert rows, with `excess` as the ratio of score to threshold."""
    excess = bround(try_divide("score", "threshold"), 2)
    alerts = flags.filter("alert").withColumns(
        {**calendar_features(), "excess": excess}
    )
    return alerts.select(*ALERTS.names)


def noteworthy(flags: DataFrame) -> DataFrame:
    """Select the rows to store: alerts and each node's top-scoring rows, with `n_scored` added."""
    window = Window.partitionBy("node_id")
    stats = {
        "n_scored": count("score").over(window),
        "highest": F.max("score").over(window),
    }
    return flags.withColumns(stats).filter("alert OR score = highest").drop("highest")


def node_totals(flags: DataFrame) -> DataFrame:
    """Aggregate `noteworthy` output into each node's threshold, scored hours and alert count."""
    return flags.groupBy("node_id", "threshold", "n_scored").agg(
        count_if("alert").alias("n_alerts")
    )


def rollup_alerts(flags: DataFrame) -> DataFrame:
    """Count scored hours and alerts overall, by node, by month, and by node and quarter."""
    monthly_counts = (
        flags.filter(col("score").isNotNull())
        .groupBy("node_id", month_of().alias("start"))
        .agg(count("*").alias("n_scored"), count_if("alert").alias("n_alerts"))
        .withColumn("month", month_label(col("start")))
        .withColumn("quarter", quarter_label(col("start")))
    )
    grain = (
        when(col("quarter").isNotNull(), "node_quarter")
        .when(col("month").isNotNull(), "month")
        .when(col("node_id").isNotNull(), "node")
        .otherwise("total")
    )
    grouping_sets = [[], ["node_id"], ["month"], ["node_id", "quarter"]]
    return (
        monthly_counts.groupingSets(grouping_sets, "node_id", "month", "quarter")
        .agg(F.sum("n_scored").alias("n_scored"), F.sum("n_alerts").alias("n_alerts"))
        .select(
            grain.alias("grain"),
            coalesce("node_id", lit(_ROLLUP_TOTAL_LABEL)).alias("node_id"),
            coalesce("month", "quarter", lit(_ROLLUP_TOTAL_LABEL)).alias("bucket"),
            "n_scored",
            "n_alerts",
            bround(col("n_alerts") / col("n_scored"), 5).alias("alert_rate"),
        )
    )


def peak_months(alerts: DataFrame, zone_members: DataFrame) -> DataFrame:
    """Return the month with the most alerts for each zone, breaking ties by earliest month."""
    monthly_counts = alerts.groupBy("node_id", month_of().alias("month_start")).count()
    # Materialize so adaptive query execution can split the skewed join of the hub to its zones.
    monthly_counts = materialize(monthly_counts, "monthly-alerts")
    sort_key = struct(-col("n_alerts"), "month_start")
    return (
        monthly_counts.join(zone_members, "node_id")
        .groupBy("zone_id", "month_start")
        .agg(F.sum("count").alias("n_alerts"))
        .groupBy("zone_id")
        .agg(
            min_by("month_start", sort_key).alias("month_start"),
            F.max("n_alerts").alias("n_alerts"),
            F.sum("n_alerts").alias("zone_alerts"),
        )
    )
