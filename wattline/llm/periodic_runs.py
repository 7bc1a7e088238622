"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

Repetition loops are common in generated and scraped text, and models trained on them learn to
reproduce them. Each text is processed within its input partition, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from wattline.errors import InvalidInputError
from wattline.llm import ragged, run_search
from wattline.llm.expressions import unique_column_name, valid_text
from wattline.llm.texts import annotate_batches, refresh_char_counts

MIN_LENGTH = 12
MIN_REPEATS = 2

_CHUNK_BYTES = 1 << 19
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add a `runs` column, sorted by start and period, and a `collapsed` text column.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    word sequence with a given smallest `period`, spanning at least `min_length` words and
    `min_repeats` periods. Runs may overlap and nest, and the period is unbounded. `collapsed`
    drops every word that falls in any run after that run's first period, and joins the remaining
    words with single spaces.

    Null or empty text yields no runs and an empty `collapsed`. Texts are searched in near-linear
    time without truncation. Rows are processed independently, so null and duplicate ids have no
    effect, and empty input produces empty output.
    """
    return _add_run_columns(documents, "runs", "collapsed", min_length, min_repeats)


def collapse_runs(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_repeats: int = MIN_REPEATS,
    keep_layout: bool = False,
) -> DataFrame:
    """Collapse periodic runs in `text`. Null texts and texts without runs are unchanged.

    With `keep_layout`, only dropped words and their preceding whitespace are removed. This keeps
    the remaining line breaks and indentation, which code and downstream line-based steps rely on.
    """
    runs_col, collapsed_col = (
        unique_column_name(documents, name) for name in ("runs", "collapsed")
    )
    runs_df = _add_run_columns(
        documents, runs_col, collapsed_col, min_length, min_repeats, keep_layout
    )
    text = when(size(runs_col) > 0, col(collapsed_col)).otherwise(col("text"))
    return refresh_char_counts(
        runs_df.withColumn("text", text).drop(runs_col, collapsed_col)
    )


def _add_run_columns(
    documents: DataFrame,
    runs_col: str,
    collapsed_col: str,
    min_length: int,
    min_repeats: int,
    keep_layout: bool = False,
) -> DataFrame:
    if min_length < 1 or min_repeats < 2:
        raise InvalidInputError("a run has a positive length and at least two periods")

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for batch in batches:
            for texts in ragged.split_batch(
                batch, pc.binary_length(batch), _CHUNK_BYTES
            ):
                columns = _find_runs_in_batch(
                    texts.cast(pa.string()), min_length, min_repeats, keep_layout
                )
                yield pa.StructArray.from_arrays(columns, [runs_col, collapsed_col])

    return annotate_batches(
        documents,
        process_batches,
        f"{runs_col} {_RUNS_TYPE}, {collapsed_col} string",
        valid_text(),
    )


def _find_runs_in_batch(
    texts: pa.Array, min_length: int, min_repeats: int, keep_layout: bool = False
) -> tuple[pa.Array, pa.Array]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    offsets = word_lists.offsets.to_numpy()
    words = word_lists.values
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts, periods, lengths = run_search.find_runs(
        word_ids, offsets, min_length, min_repeats
    ).T

    text_starts = offsets[offsets.searchsorted(starts, "right") - 1]
    runs = pa.record_batch(
        {"start": starts - text_starts, "length": lengths, "period": periods}
    )
    runs = pa.ListArray.from_arrays(
        starts.searchsorted(offsets), runs.to_struct_array()
    )

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    keep_mask = coverage_deltas.cumsum(dtype=np.int32)[:-1] == 0
    if keep_layout:
        return runs, _remove_words(
            texts, ~keep_mask[pc.binary_length(words).to_numpy() > 0]
        )
    retained_words = pa.ListArray.from_arrays(
        ragged.sizes_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return runs, pc.binary_join(retained_words, " ")


def _remove_words(texts: pa.Array, drop_mask: np.ndarray) -> pa.Array:
    """Remove masked words and their preceding whitespace. Assumes each text keeps its first word."""
    offsets, buffer = ragged.flatten_bytes(texts)
    data = np.frombuffer(buffer, np.uint8)
    in_word = ~_IS_WHITESPACE[data]
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    keep_mask = np.append(~drop_mask, True).repeat(
        np.diff(word_ends, prepend=0, append=len(data))
    )
    return ragged.unflatten_bytes(
        data[keep_mask].tobytes(), ragged.sizes_to_offsets(keep_mask)[offsets]
    ).view(pa.string())
