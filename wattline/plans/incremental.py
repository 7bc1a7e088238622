"""Incremental loading of overlap windows, with a state log reconciled against the stored data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from wattline.functions.times import day_of
from wattline.operators import events, marks, versions
from wattline.plans import extraction
from wattline.plans.run import Run, exclusive
from wattline.schemas import LOAD_STATE, SERIES
from wattline.sources.folders import materialize, read_or_empty
from wattline.sources.responses import valid_prices

STAGE = "load_state"
_MERGE_OUTCOMES = ("inserted", "changed", "unchanged")


def read_load_state(run: Run) -> DataFrame:
    """Read the workspace's state log across all runs."""
    return read_or_empty(run.workspace / "state", LOAD_STATE)


def reconcile_load_state(
    run: Run, latest_timestamps: DataFrame, state: DataFrame
) -> DataFrame:
    """Reconcile the state log with the data's `latest_timestamps`, warning on any mismatch."""
    watermarks = materialize(marks.high_water_marks(latest_timestamps, state), "marks")
    run.log_events(STAGE, events.state_events(watermarks))
    return watermarks


def write_state(run: Run, watermarks: DataFrame, rows_added: Column) -> None:
    """Record each series' high-water mark (`mark`) in the state log."""
    entries = watermarks.select(
        "node_id",
        "process",
        col("mark").alias("ultima_fecha_extraida"),
        lit(run.run_id).alias("corrida"),
        rows_added.cast("long").alias("filas"),
    )
    run.save("state", entries)


@exclusive
def load(
    run: Run,
    landed: DataFrame,
    load_requests: DataFrame,
    zone_nodes: DataFrame,
    state: DataFrame,
    today: date,
) -> DataFrame:
    """Merge landed prices within each series' overlap window and return a per-series summary.

    Hours whose prices changed are saved. A series with a failed chunk is flagged `held`: its rows
    are merged, but its high-water mark does not advance. State is written last, so an interrupted
    run never records data that it did not store.
    """
    watermarks = reconcile_load_state(
        run, marks.latest_timestamps(run.prices.read()), state
    )
    latest_timestamps = watermarks.select(*SERIES, "last_ts")
    windows = marks.overlap_windows(
        latest_timestamps, zone_nodes, today, run.settings.extraction
    )

    parsed = extraction.checkpoint_responses(run, landed)
    incoming = materialize(
        marks.filter_to_overlap_windows(valid_prices(parsed), windows), "incoming"
    )
    effects = versions.merge_effects(run.prices.read_matching(incoming), incoming)
    effects = materialize(effects, "merge-effects")
    # A restart after the merge would detect no changes, so it must not overwrite committed output.
    if not run.output("changed_prices").is_committed():
        run.save(
            "changed_prices", effects.filter(col("effect") == "changed").drop("effect")
        )
    extraction.merge(run, incoming)

    failed_series = marks.find_failed_series(parsed, load_requests)
    summary = run.save(
        "load_account",
        _summarize_load(windows, effects, run.prices.read(), failed_series),
    )
    write_state(run, summary, col("n_inserted"))
    return summary


def _summarize_load(
    windows: DataFrame, effects: DataFrame, stored: DataFrame, held: DataFrame
) -> DataFrame:
    count_cols = [f"n_{effect}" for effect in _MERGE_OUTCOMES]
    merge_counts = effects.groupBy(*SERIES).agg(
        *(
            count_if(col("effect") == effect).alias(f"n_{effect}")
            for effect in _MERGE_OUTCOMES
        )
    )
    series_stats = stored.groupBy(*SERIES).agg(
        count("*").alias("n_rows"), F.max("ts").alias("last_ts")
    )
    watermark = when(col("held"), col("last_date")).otherwise(day_of("last_ts"))
    return (
        windows.join(merge_counts, list(SERIES), "left")
        .join(series_stats, list(SERIES), "left")
        .join(held.withColumn("held", lit(True)), list(SERIES), "left")
        .fillna({**dict.fromkeys([*count_cols, "n_rows"], 0), "held": False})
        .withColumn("mark", watermark)
        .select(
            "process",
            "node_id",
            "from_date",
            "to_date",
            *count_cols,
            "n_rows",
            "held",
            "mark",
        )
    )
