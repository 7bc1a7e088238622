"""Streaming jobs that update the stored price history and its daily statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattline.operators.profiles import daily_statistics
from wattline.operators.versions import drop_null_keys
from wattline.plans.extraction import merge
from wattline.plans.run import Run
from wattline.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, struct
from wattline.sources.market_table import MarketTable
from wattline.streaming.batches import extracted, merging_each_batch

_DAILY_PRICES_SCHEMA = struct(
    process=TEXT,
    node_id=TEXT,
    op_date=DATE,
    n_hours=LONG,
    n_priced=LONG,
    pml_mean=DOUBLE,
    pml_std=DOUBLE,
    last_fetch=TIMESTAMP,
)


def upsert_responses(
    run: Run, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of service responses into the price history, however late they arrive."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with extracted(run, "upsert", batch, batch_id) as prices:
            merge(run, prices)

    return merging_each_batch(run, "upsert", landed, process_batch, every)


def daily_prices_table(run: Run) -> MarketTable:
    """Return the output table of `maintain_daily_prices`, with one row per series and day."""
    folder = run.workspace / "daily_prices"
    return MarketTable(
        folder, _DAILY_PRICES_SCHEMA, "op_date", run.settings.storage, run.lock.confirm
    )


def maintain_daily_prices(
    run: Run, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `daily_prices_table` from a stream of price versions.

    A correction replaces an earlier price, which a running aggregate cannot retract. Versions are
    therefore merged into the history first, and the affected partitions are re-aggregated from it.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        merge(run, batch)
        daily_prices_table(run).write(
            daily_statistics(run.prices.read_beside(drop_null_keys(batch)))
        )

    return merging_each_batch(run, "daily_prices", raw, process_batch, every)
