"""Process landed responses as incremental loads, one per market and extraction date, in order.

    loads/responses/<load>/   responses assigned to the load
    loads/quarantine/<load>/  records rejected from those responses
    loads/counts/<load>/      merge outcome counts, written before the merge
    loads/log/<load>/         log entry, written after the merge

A load with no log entry is retried. The merge is idempotent and the counts from the first attempt
are reused, so a restart produces the same table and the same log.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    xxhash64,
)

from wattline.functions.times import day_of
from wattline.operators import versions
from wattline.plans import extraction
from wattline.plans.run import Run, exclusive
from wattline.schemas import DATE, LONG, PRICE_KEY, RAW_PRICES, TEXT, TIMESTAMP, struct
from wattline.sources.folders import Location, read_or_empty
from wattline.sources.market_table import (
    market_partition_value,
    partition_overwrite_writer,
)
from wattline.sources.responses import (
    get_rejected_records,
    summarize_response_outcomes,
    valid_prices,
)

_LOAD_KEY = ("process", "run_date")
_MERGE_OUTCOME_COLUMNS = {
    f"n_{effect}": effect for effect in ("inserted", "changed", "unchanged")
}
_REGISTERED_RESPONSES_SCHEMA = struct(load=TEXT, response_id=LONG)
_COUNTS_SCHEMA = struct(
    **dict.fromkeys(_MERGE_OUTCOME_COLUMNS, LONG), last_ts=TIMESTAMP
)
_LOG_SCHEMA = struct(
    process=TEXT,
    run_date=DATE,
    **dict.fromkeys(("n_failed", *_MERGE_OUTCOME_COLUMNS, "n_rows"), LONG),
    last_ts=TIMESTAMP,
    load=TEXT,
)


@exclusive
def work_off(run: Run, landed: DataFrame) -> None:
    """Group unprocessed responses into loads, then apply and log each load sequentially."""
    processed_df = read_or_empty(
        _loads_folder(run) / "responses", _REGISTERED_RESPONSES_SCHEMA
    ).join(_read_log_entries(run), "load", "semi")
    parsed_df = extraction.checkpoint_responses(
        run, landed.join(processed_df, "response_id", "anti")
    )
    partition_cols = _load_columns()
    valid_df = valid_prices(parsed_df).withColumns(partition_cols)
    incoming_df = run.save(
        "incoming",
        versions.latest_versions(valid_df, (*PRICE_KEY, *partition_cols)),
        *partition_cols,
    )

    latest_entries = {}
    for load in _register_loads(run, parsed_df):
        in_load = (col("process") == load.process) & (col("run_date") == load.run_date)
        batch_df = incoming_df.filter(in_load).select(*RAW_PRICES.names)
        latest_entries[load.process] = _apply_load(
            run, load, batch_df, latest_entries.get(load.process)
        )


def load_log(run: Run) -> DataFrame:
    """Summarize failed responses, merge outcomes and table state per market and extraction date.

    Late-arriving responses form a separate load, which is aggregated into the same row.
    """
    sums = (F.sum(name).alias(name) for name in ("n_failed", *_MERGE_OUTCOME_COLUMNS))
    post_load_stats = (F.max(name).alias(name) for name in ("n_rows", "last_ts"))
    return _read_log_entries(run).groupBy(*_LOAD_KEY).agg(*sums, *post_load_stats)


def _loads_folder(run: Run) -> Location:
    return run.workspace / "loads"


def _read_log_entries(run: Run) -> DataFrame:
    return read_or_empty(_loads_folder(run) / "log", _LOG_SCHEMA)


def _load_columns() -> dict[str, Column]:
    return {"run_date": day_of("fecha_extraccion"), "market": market_partition_value()}


def _register_loads(run: Run, parsed_df: DataFrame) -> list[Row]:
    """Register and return loads in order. Load ids hash response ids to stay stable on restart."""
    outcomes_df = summarize_response_outcomes(parsed_df).withColumns(_load_columns())
    fingerprint = F.hex(bit_xor(xxhash64("response_id")))
    loads_df = outcomes_df.groupBy(*_LOAD_KEY, "market").agg(
        concat_ws("-", "run_date", fingerprint).alias("load"),
        count_if(col("outcome") == "failed").alias("n_failed"),
    )
    loads_df = run.save("pending_loads", loads_df)
    registered_df = outcomes_df.join(loads_df, list(_LOAD_KEY)).select(
        *_REGISTERED_RESPONSES_SCHEMA.names
    )
    outputs = {
        "responses": registered_df,
        "quarantine": get_rejected_records(parsed_df).join(
            registered_df, "response_id"
        ),
    }
    for name, df in outputs.items():
        partition_overwrite_writer(df, "load").parquet((_loads_folder(run) / name).path)
    return sorted(loads_df.collect(), key=lambda load: (load.run_date, load.process))


def _apply_load(
    run: Run, load: Row, batch_df: DataFrame, previous_entry: dict | None
) -> dict:
    """Merge and log one load. Scan the market only if `previous_entry` cannot give its totals."""
    counts_folder = _loads_folder(run) / "counts" / f"load={load.load}"
    if not (is_retry := counts_folder.is_committed()):
        _count_merge_outcomes(run, batch_df).write.parquet(
            counts_folder.path, "overwrite"
        )
    counts = read_or_empty(counts_folder, _COUNTS_SCHEMA).first()
    extraction.merge(run, batch_df)
    if previous_entry is None or is_retry:
        stored_df = run.prices.read(load.market or None).filter(
            col("process") == load.process
        )
        n_rows, last_ts = stored_df.agg(count("*"), F.max("ts")).first()
    else:
        n_rows = previous_entry["n_rows"] + counts.n_inserted
        last_ts = max(
            filter(None, (previous_entry["last_ts"], counts.last_ts)), default=None
        )
    entry = load.asDict() | counts.asDict() | {"n_rows": n_rows, "last_ts": last_ts}
    _write_entry(run, entry)
    return entry


def _count_merge_outcomes(run: Run, batch_df: DataFrame) -> DataFrame:
    count_exprs = (
        count_if(col("effect") == effect).alias(name)
        for name, effect in _MERGE_OUTCOME_COLUMNS.items()
    )
    effects_df = versions.merge_effects(run.prices.read_matching(batch_df), batch_df)
    return effects_df.agg(*count_exprs, F.max("ts").alias("last_ts"))


def _write_entry(run: Run, entry: dict) -> None:
    # Cast from strings so that wall-clock timestamps are not shifted by the session time zone.
    string_values = {
        name: None if value is None else str(value) for name, value in entry.items()
    }
    columns = (
        lit(string_values[field.name]).cast(field.dataType).alias(field.name)
        for field in _LOG_SCHEMA
    )
    entry_df = run.spark.range(1, numPartitions=1).select(*columns).drop("load")
    entry_df.write.parquet(
        (_loads_folder(run) / "log" / f"load={entry['load']}").path, "overwrite"
    )
