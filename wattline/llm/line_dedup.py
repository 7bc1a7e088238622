"""Deduplicate runs of lines across the corpus using sliding windows.

Only hashes and positions are shuffled to find duplicates. Texts with lines to remove are shuffled
once, to join with their line ranges, and a Bloom filter lets the others bypass the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattline.errors import InvalidInputError
from wattline.llm.bypass import split_by_keys
from wattline.llm.expressions import document_key, let, unique_column_name
from wattline.llm.salting import explode_salts, salt, salt_bitmask
from wattline.llm.texts import refresh_char_counts
from wattline.sources.folders import materialize

WINDOW_LINES = 3

_WHITESPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ("hash_high", "hash_low")
_RANGES_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove the lines covered by any window that duplicates an earlier one.

    A window is `window_lines` consecutive lines, compared after trimming whitespace. Blank lines
    are skipped without breaking a window. Within and across documents, the first occurrence by
    document and position is kept, unless a duplicate of another window covers its lines.

    Returns every row with `text` and `n_chars` updated, plus `n_lines` (the original line count),
    `n_removed_lines` and `removed_lines`: the merged, zero-based line ranges from `start`
    (inclusive) to `end` (exclusive). Texts that are null, empty or shorter than a window are
    unchanged. Rows with the same id and text count as one document: they are not deduplicated
    against each other and get the same result. Null ids sort last, and empty input returns no rows.
    """
    ranges_col = unique_column_name(documents, "ranges")
    ranges = col(ranges_col)
    n_removed = aggregate(
        ranges, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    updates = {
        "text": _remove_line_ranges(ranges),
        "n_lines": coalesce(array_size(_split_lines()), lit(0)).cast("long"),
        "n_removed_lines": n_removed.cast("long"),
        "removed_lines": ranges,
    }
    return refresh_char_counts(
        _add_duplicate_ranges(documents, ranges_col, window_lines)
        .withColumns(updates)
        .drop(ranges_col)
    )


def deduplicate_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate like `remove_repeated_lines`, but add no columns and drop documents left blank.

    Rows whose text was already null or blank contain no duplicates and are kept.
    """
    ranges_col = unique_column_name(documents, "ranges")
    deduped = _add_duplicate_ranges(documents, ranges_col, window_lines).withColumn(
        "text", _remove_line_ranges(col(ranges_col))
    )
    should_keep = (size(ranges_col) == 0) | (btrim("text", lit(_WHITESPACE)) != "")
    return refresh_char_counts(deduped.filter(should_keep).drop(ranges_col))


def _add_duplicate_ranges(
    documents: DataFrame, ranges_col: str, window_lines: int
) -> DataFrame:
    """Add `ranges_col`, holding the line ranges to remove from each document.

    The ranges grow with the corpus, so they always use a sort-merge join and are never broadcast.
    """
    if window_lines < 1:
        raise InvalidInputError("a window needs at least one line")
    sorted_windows = sort_array(collect_set(struct("start", "end")))
    duplicates = (
        _find_duplicate_windows(documents, window_lines)
        .groupBy("document")
        .agg(sorted_windows.alias("all"))
    )
    ranges_df = materialize(
        duplicates.select("document", _merge_windows(col("all")).alias("ranges")),
        "cuts",
    )
    key = unique_column_name(documents, "document")
    candidates, bypassed = split_by_keys(
        documents, col("doc_id"), ranges_df.select("document.doc_id")
    )
    keyed = candidates.withColumn(key, document_key())
    empty = array().cast(_RANGES_TYPE)
    joined = keyed.join(
        ranges_df.toDF(key, ranges_col).hint("merge"), key, "left"
    ).drop(key)
    return joined.withColumn(ranges_col, coalesce(ranges_col, empty)).union(
        bypassed.withColumn(ranges_col, empty)
    )


def _find_duplicate_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return every occurrence of each window except the first."""
    occurrences = documents.select(document_key().alias("document"), "text").select(
        "document", inline(_hash_windows(window_lines))
    )
    windows = materialize(occurrences, "line-windows").select(
        "*", salt("document", "start")
    )
    position = struct("document", "start")
    repeated = (
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(position).alias("first"), count("*").alias("n"), salt_bitmask())
        .filter(col("n") > 1)
    )
    return windows.join(explode_salts(repeated), [*_HASH_COLUMNS, "salt"]).filter(
        position > col("first")
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_windows(window_lines: int) -> Column:
    """Return each window's range and 128-bit hash. Collisions are unlikely even among trillions."""
    numbered_lines = transform(
        _split_lines(),
        lambda line, i: struct(
            i.alias("number"), btrim(line, lit(_WHITESPACE)).alias("content")
        ),
    )

    def build_windows(lines: Column) -> Column:
        def hash_window(last_line: Column, i: Column) -> Column:
            contents = [lines[i + offset]["content"] for offset in range(window_lines)]
            return struct(
                lines[i]["number"].alias("start"),
                (last_line["number"] + 1).alias("end"),
                *(xxhash64(lit(name), *contents).alias(name) for name in _HASH_COLUMNS),
            )

        return transform(F.slice(lines, window_lines, array_size(lines)), hash_window)

    return let(
        F.filter(numbered_lines, lambda line: line["content"] != ""), build_windows
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows. Assumes they are sorted and none contains another."""
    first_windows = F.filter(
        windows, lambda window, i: _has_gap(get(windows, i - 1), window)
    )
    last_windows = F.filter(
        windows, lambda window, i: _has_gap(window, get(windows, i + 1))
    )
    return zip_with(
        first_windows,
        last_windows,
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _has_gap(earlier: Column, later: Column) -> Column:
    return coalesce(earlier["end"] < later["start"], lit(True))


def _remove_line_ranges(ranges: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], size(lines))
        slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(slices), "\n")

    return when(size(ranges) > 0, let(_split_lines(), rebuild_text)).otherwise(
        col("text")
    )
