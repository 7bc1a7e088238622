"""Data quality events: expected issues and how each was handled.

Every event DataFrame has the columns `node_id`, `event`, `quantity`, `resolution` and `detail`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    sort_array,
    when,
)

from wattline.schemas import DAY_AHEAD

ALL_NODES = "ALL"

# Maps each response outcome to its quality log event name (without market prefix) and resolution.
_RESPONSE_EVENTS = {
    "no_data": ("sin_datos", "chunk skipped"),
    "no_content": ("sin_contenido", "chunk skipped"),
    "rejected": ("peticion_rechazada", "chunk skipped; the request needs correcting"),
    "failed": (
        "chunks_fallidos",
        "response quarantined; its days must be loaded again",
    ),
}

# Maps each request status to its event name and resolution.
_REQUEST_EVENTS = {
    "unpublished": ("fuera_de_ventana", "request skipped until its days are published"),
    "clipped": ("rango_recortado", "loaded up to the last published day"),
}


def _build_events(
    df: DataFrame,
    event: Column | str,
    quantity: Column,
    resolution: Column | str,
    detail: Column,
) -> DataFrame:
    return df.select(
        "node_id",
        lit(event).alias("event"),
        quantity.cast("long").alias("quantity"),
        lit(resolution).alias("resolution"),
        detail.alias("detail"),
    )


def _with_market_prefix(name: Column | str) -> Column:
    return concat_ws("_", "process", lit(name))


def _as_string(name: str) -> Column:
    return col(name).cast("string")


def _market_events(
    df: DataFrame,
    status_col: str,
    event_map: dict[str, tuple[str, str]],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return one event per market and status in `event_map`, with its row count and time range."""
    counts = (
        df.filter(col(status_col).isin(*event_map))
        .groupBy("process", status_col)
        .agg(
            count("*").alias("n"),
            F.min(start_col).alias("first"),
            F.max(end_col).alias("last"),
        )
        .withColumn("node_id", lit(ALL_NODES))
    )
    event_fields = coalesce(
        *(
            when(col(status_col) == status, lit(list(fields)))
            for status, fields in event_map.items()
        )
    )
    time_range = format_string("from %s to %s", _as_string("first"), _as_string("last"))
    return _build_events(
        counts,
        _with_market_prefix(event_fields[0]),
        col("n"),
        event_fields[1],
        time_range,
    )


def response_events(outcomes: DataFrame) -> DataFrame:
    """Return events for responses that yielded no prices."""
    return _market_events(
        outcomes, "outcome", _RESPONSE_EVENTS, "chunk_start", "chunk_end"
    )


def request_events(request_windows: DataFrame) -> DataFrame:
    """Return events for requests that include days not yet published."""
    return _market_events(
        request_windows, "status", _REQUEST_EVENTS, "requested_at", "requested_at"
    )


def coverage_event() -> Column:
    """Return the event name for a row with a positive `shortfall`, or null otherwise."""
    return when(col("shortfall") > 0, _with_market_prefix("cobertura_incompleta"))


def coverage_events(coverage: DataFrame) -> DataFrame:
    """Return events for nodes that received fewer hours than requested."""
    totals = coverage.groupBy("process", "node_id").agg(
        *(F.sum(name).alias(name) for name in ("expected", "received", "shortfall"))
    )
    return _build_events(
        totals.filter(col("shortfall") > 0),
        coverage_event(),
        col("shortfall"),
        "left missing; see the chunks without data",
        format_string("%d of %d hours received", "received", "expected"),
    )


def repair_events(imputation_counts: DataFrame) -> DataFrame:
    """Return per-node events for imputed placeholders, counted by offset, and unresolved ones."""
    is_unresolved = col("unresolved")
    sources = sort_array(collect_list(format_string("%s=%d", "source", "n")))
    totals = imputation_counts.groupBy(
        "node_id", (col("source") == "unresolved").alias("unresolved")
    ).agg(F.sum("n").alias("n"), array_join(sources, "; ").alias("sources"))
    event_name = f"placeholder_{DAY_AHEAD}"
    return _build_events(
        totals,
        when(is_unresolved, f"{event_name}_sin_donante").otherwise(event_name),
        col("n"),
        when(is_unresolved, "prices set to null").otherwise(
            "copied from a nearby week"
        ),
        col("sources"),
    )


def state_events(watermarks: DataFrame) -> DataFrame:
    """Return events for series whose saved watermark does not match their data."""
    return _build_events(
        watermarks.filter(~col("mark").eqNullSafe(col("state_mark"))),
        _with_market_prefix(col("status")),
        lit(1),
        "state rewritten from the data",
        format_string(
            "state says %s, data says %s", _as_string("state_mark"), _as_string("mark")
        ),
    )


def short_history_events(hour_counts: DataFrame, min_hours: int) -> DataFrame:
    """Return events for nodes with too few `available` hours for decomposition."""
    return _build_events(
        hour_counts.filter(col("available") < min_hours),
        "history_too_short",
        min_hours - col("available"),
        "node not scored",
        format_string(f"%d of {min_hours} hours available", "available"),
    )


def skipped_forecast_events(forecast_inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Return events for forecast hours skipped because of a missing model or incomplete inputs."""
    join_keys = ["node_id", "horizon"]
    is_untrained = col("model").isNull()
    skipped = (
        forecast_inputs.join(models.select(*join_keys, "model"), join_keys, "left")
        .filter(is_untrained | ~col("complete"))
        .groupBy(*join_keys, is_untrained.alias("untrained"))
        .agg(
            count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
        )
    )
    reason = when(col("untrained"), "no_training_rows").otherwise("incomplete_inputs")
    return _build_events(
        skipped,
        concat_ws("_", "horizon", reason),
        col("n"),
        "hours not forecast",
        format_string("from %s to %s", _as_string("first"), _as_string("last")),
    )
