"""Real-time alerts against fixed thresholds, updated incrementally as responses arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.numeric import exceeds
from wattline.operators.alerts import flag_alerts
from wattline.operators.detectors import seasonal_naive_scores
from wattline.operators.partitioning import time_ordered_window, join_summary
from wattline.operators.versions import latest_versions
from wattline.plans.extraction import merge
from wattline.plans.run import Run, exclusive
from wattline.schemas import (
    BOOLEAN,
    DOUBLE,
    PRICE_KEY,
    REAL_TIME,
    TEXT,
    TIMESTAMP,
    struct,
)
from wattline.sources.file_index import FileIndex
from wattline.sources.folders import Location, read_or_empty, scratch_table
from wattline.sources.market_table import MarketTable
from wattline.streaming.batches import extracted, merging_each_batch

_THRESHOLDS_SCHEMA = struct(node_id=TEXT, threshold=DOUBLE)
_ALERT_LOG_SCHEMA = struct(
    process=TEXT,
    node_id=TEXT,
    ts=TIMESTAMP,
    pml=DOUBLE,
    resid=DOUBLE,
    score=DOUBLE,
    threshold=DOUBLE,
    alert=BOOLEAN,
)


def _thresholds_folder(run: Run) -> Location:
    return run.workspace / "live_thresholds"


def _history_index(run: Run) -> FileIndex:
    return FileIndex(run.prices, REAL_TIME, run.workspace / "live_row_counts")


def _lookback_row_count(run: Run) -> int:
    """Return the number of preceding rows needed to compute a score."""
    return run.settings.anomaly.scale.window + run.settings.anomaly.seasonal_lag


def alert_log_table(run: Run) -> MarketTable:
    """Return the log of all hours ever flagged. `alert` is false if a correction retracted it."""
    folder = run.workspace / "live_alerts"
    return MarketTable(
        folder, _ALERT_LOG_SCHEMA, "ts", run.settings.storage, run.lock.confirm
    )


def get_active_alerts(run: Run) -> DataFrame:
    """Return the alerts that have not been retracted by a correction."""
    return alert_log_table(run).read().filter("alert").drop("process", "alert")


@exclusive
def calibrate(run: Run) -> None:
    """Compute per-node thresholds from the history and log past alerts. No-op if already done."""
    if _thresholds_folder(run).is_committed():
        return
    _history_index(run).refresh()
    settings = run.settings.anomaly
    scores = seasonal_naive_scores(run.prices.read(REAL_TIME), settings, "process")
    with scratch_table(
        flag_alerts(scores, settings.alert_rate), "calibration", run.spark
    ) as flags:
        alert_log_table(run).write(flags.filter("alert"))
        thresholds = flags.select(*_THRESHOLDS_SCHEMA.names).dropna().distinct()
        thresholds.write.mode("overwrite").parquet(_thresholds_folder(run).path)


def maintain_alerts(
    run: Run, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert real-time responses into the price history and rescore the rows they may affect."""
    calibrate(run)
    thresholds = read_or_empty(_thresholds_folder(run), _THRESHOLDS_SCHEMA)
    index = _history_index(run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with extracted(run, "alerts", batch, batch_id) as prices:
            merge(run, prices)
            index.refresh()
            affected = prices.groupBy("node_id").agg(F.min("ts").alias("since"))
            affected = index.with_starts(
                affected.join(thresholds, "node_id"), _lookback_row_count(run)
            )
            with scratch_table(affected, "touched", run.spark) as nodes:
                if earliest_ts := nodes.agg(F.min("since")).first()[0]:
                    _update_alert_log(
                        run, _rescore_affected_nodes(run, nodes), earliest_ts
                    )

    realtime = landed.filter(col("process") == REAL_TIME)
    return merging_each_batch(run, "alerts", realtime, process_batch, every)


def _rescore_affected_nodes(run: Run, nodes: DataFrame) -> DataFrame:
    """Recompute scores for `nodes` from `since` onward, using only the required lookback rows."""
    versions = join_summary(_history_index(run).versions_for(nodes), nodes, ["node_id"])
    versions_in_range = versions.filter("start IS NULL OR ts >= start").drop("start")
    prices_with_lookback = (
        latest_versions(versions_in_range, (*PRICE_KEY, "since", "threshold"))
        .withColumn(
            "last_reached",
            lead("ts", _lookback_row_count(run)).over(time_ordered_window()),
        )
        .filter("last_reached IS NULL OR last_reached >= since")
    )
    return (
        seasonal_naive_scores(
            prices_with_lookback, run.settings.anomaly, "process", "since", "threshold"
        )
        .filter("ts >= since")
        .withColumn("alert", exceeds(col("score"), col("threshold")))
    )


def _update_alert_log(run: Run, rescored: DataFrame, earliest_ts: datetime) -> None:
    """Upsert the hours that now alert and update the status of previously logged alerts."""
    key = list(PRICE_KEY)
    logged = (
        alert_log_table(run)
        .read(start=earliest_ts)
        .select(*key, lit(True).alias("logged"))
    )
    changes = (
        rescored.join(logged, key, "left")
        .filter("alert OR logged")
        .select(*_ALERT_LOG_SCHEMA.names)
    )
    with scratch_table(changes, "alert-changes", run.spark) as updates:
        alert_log_table(run).update(
            updates,
            lambda existing: existing.join(updates, key, "anti").unionByName(updates),
        )
