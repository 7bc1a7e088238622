"""A merge-on-read table that stores upserts as append-only change files.

    market=<m>/<period>=<day>/                          base table: one version per key
    _changes/generation=<n>/market=<m>/<period>=<day>/  changes merged since compaction n

Deduplication keeps the highest version of each key, so duplicate versions are harmless. Merges and
compactions are therefore idempotent, and recovering from an interrupted one only takes a retry.
Only the latest generation is read. Older generations remain as an audit trail of merged changes
and can be expired by any retention policy.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wattline.functions.times import day_of, in_range, period_start
from wattline.sources.folders import Location
from wattline.sources.market_table import MarketTable, Partition, Reduction

MAX_BROADCAST_KEYS = 100_000
MAX_BROADCAST_DAYS = 1_000_000

# Maximum size, in 64-bit words, of the bitmap used when there are too many keys to broadcast.
BITMAP_WORDS = 1 << 18

_CHANGES = "_changes"
_BATCHES = "_batches"
_OPENED_MARKER = "_OPENED"
_SEALED_MARKER = "_SEALED"


@dataclass(frozen=True)
class VersionedTable:
    """A `base` table plus its pending changes. `resolve` deduplicates to one row per `key`.

    `reduce` deduplicates without a shuffle while a batch is being written to its partitions.
    Merge cost scales with the batch size. With few changes, a read shuffles only the changed rows;
    otherwise it shuffles all rows of the same series and period. Assumes a single writer.
    """

    base: MarketTable
    key: tuple[str, ...]
    resolve: Callable[[DataFrame], DataFrame]
    reduce: Reduction

    @property
    def folder(self) -> Location:
        return self.base.folder

    def generation(self) -> int:
        """Return the current generation, which is the number of completed compactions."""
        names = (folder.name for folder in (self.folder / _CHANGES).children())
        return max((int(name.partition("=")[2]) for name in names), default=0)

    def changes(self, generation: int | None = None) -> MarketTable:
        """Return the change table for `generation`, by default the one pending compaction."""
        generation_id = self.generation() if generation is None else generation
        return replace(
            self.base, folder=self.folder / _CHANGES / f"generation={generation_id}"
        )

    def periods(self) -> list[date]:
        """Return the sorted start dates of all non-empty periods."""
        return sorted({*self.base.periods(), *self.changes().periods()})

    def read(
        self,
        market: str | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by market and date range."""
        changes = self.changes()
        changed = changes.partitions(market)
        if start or end:
            changed = self.base.within(changed, start, end)
        unchanged_df = self.base.read(market, start, end, without=changed)
        current_df = self._with_resolved(unchanged_df, changes, changed)
        return current_df.filter(in_range(self.base.time_column, start, end))

    def read_beside(self, batch: DataFrame) -> DataFrame:
        """Read the current rows of the partitions `batch` affects, without listing any others."""
        affected = set(self.base.partitions_of(batch))
        changes = self.changes()
        changed = {
            partition for partition in affected if changes.folder_of(partition).exists()
        }
        return self._with_resolved(
            self.base.read_partitions(affected - changed), changes, changed
        )

    def read_matching(self, batch: DataFrame) -> DataFrame:
        """Read a superset of the current rows whose keys appear in `batch`.

        Other days and series in the same partitions are filtered out at the scan, unless the batch
        has too many series-days to broadcast. The filter uses a hash; collisions only add rows.
        """
        affected = self.base.partitions_of(batch)
        time_col = self.base.time_column
        df = self.base.read_partitions(affected).union(
            self.changes().read_partitions(affected)
        )
        series_day = xxhash64(
            *(day_of(time_col) if c == time_col else c for c in self.key)
        )
        batch_days = batch.select(series_day.alias("series_day")).distinct()
        if batch_days.count() <= MAX_BROADCAST_DAYS:
            df = df.join(broadcast(batch_days), series_day == col("series_day"), "semi")
        return self.resolve(df)

    def merge(self, versions: DataFrame) -> None:
        """Upsert a batch by appending files to the affected partitions, without reading stored rows.

        The first batch initializes the base table. Compaction runs once `max_change_batches`
        batches are pending.
        """
        self.base.layout_marker()
        if (self.changes().folder / _SEALED_MARKER).exists():
            self.compact()
        if not self.folder.has_partitions():
            self.base.write_reduced(versions, self.key, self.reduce)
            return
        changes = self.changes()
        changes.append_reduced(versions, self.key, self.reduce)
        n_batches = len((changes.folder / _BATCHES).children()) + 1
        (changes.folder / _BATCHES / str(n_batches)).write_text("")
        if n_batches >= self.base.layout.max_change_batches:
            self.compact()

    def compact(self) -> int:
        """Compact pending changes into the base and return the number of partitions rewritten."""
        generation = self.generation()
        changes = self.changes(generation)
        if changed := changes.partitions():
            (changes.folder / _SEALED_MARKER).write_text("")
            self.base.update_partitions(
                changed,
                lambda base_df: self.resolve(base_df.unionByName(changes.read())),
            )
            (self.changes(generation + 1).folder / _OPENED_MARKER).write_text("")
        return len(changed)

    def _with_resolved(
        self,
        unchanged_df: DataFrame,
        changes: MarketTable,
        changed: Collection[Partition],
    ) -> DataFrame:
        if not changed:
            return unchanged_df
        base_df = self.base.read_partitions(changed)
        changes_df = changes.read_partitions(changed)
        if changes_df.count() <= MAX_BROADCAST_KEYS:
            filter_df, join_on = changes_df.select(*self.key), list(self.key)
        else:
            filter_df, join_on = self._marked_periods(changes_df)
        unmatched, matched = (
            base_df.join(broadcast(filter_df), join_on, how) for how in ("anti", "semi")
        )
        return unchanged_df.unionByName(unmatched).unionByName(
            self.resolve(matched.unionByName(changes_df))
        )

    def _marked_periods(self, changes_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return a bitmap of the (series, period) pairs in `changes_df` and its join condition.

        The bitmap size is bounded regardless of the number of changes. Hash collisions cause false
        positives, which only add rows.
        """
        time_col = self.base.time_column
        period = period_start(day_of(time_col), self.base.layout.period)
        digest = xxhash64(*(period if c == time_col else c for c in self.key))
        word = pmod(shiftright(digest, 6), BITMAP_WORDS)
        bit = call_function(
            "shiftleft", lit(1).cast("long"), pmod(digest, 64).cast("int")
        )
        bitmap = changes_df.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
        return bitmap, (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0)
