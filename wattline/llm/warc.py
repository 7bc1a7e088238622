"""Deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

Finding originals and resolving revisits shuffles only headers, keyed by payload digest. Revisits
are written from their headers and responses by the task that reads them, so no payload is shuffled.
I/O uses Spark's built-in text source and sink, so any file system supported by Spark works and a
retried task does not leave duplicate files.
"""

import gzip
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    md5,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattline.errors import InvalidInputError
from wattline.functions.numeric import integer_divide
from wattline.llm import warc_records
from wattline.llm.expressions import valid_text
from wattline.llm.salting import explode_salts, salt, salt_bitmask
from wattline.llm.texts import annotate
from wattline.llm.warc_records import BLANK_LINE, RESPONSE, REVISIT
from wattline.sources.folders import SUCCESS_MARKER, Location, materialize

RECORDS_PER_FILE = 50_000

_SUFFIX = ".warc.gz"
_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 1 << 10
_UNFINISHED_MARKER = "_UNFINISHED"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Maximum bitmasks per batch of files, excluding its first file. Each covers 64 rows of a file.
_MASKS_AT_ONCE = 250_000
_STRETCH = "`row` DIV 64"
_ROW_BIT = "shiftleft(1L, int(`row` % 64))"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_payload_bytes: int = 0,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new directory `path`.

    Among pages sharing a payload of at least `min_payload_bytes`, the one with the smallest id is
    written as a response and the rest as revisits. Each record is a separate gzip member with a new
    id, digests and the date `captured_at`, which defaults to the current time.

    `html` may be string or binary, and null is an empty payload. A null or empty URL is written as
    `about:blank`; whitespace and characters outside printable ASCII are percent-encoded. Null ids
    sort last, and the URL breaks ties. Duplicate rows are each written as an identical record.
    Other columns are ignored, and empty input produces an archive with no records.
    """
    output_dir = Location(pages.sparkSession, path)
    if output_dir.exists():
        raise InvalidInputError(f"{path} exists already")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures, headers = _captures_with_locations(pages, date)
    dedup_candidates = headers.where(col("payload_bytes") >= min_payload_bytes)
    revisits = materialize(_find_revisits(dedup_candidates), "revisits")

    def append_records(rows: DataFrame, content_col: str) -> None:
        capture = struct("page", "digest", "payload_bytes", content_col)
        members = annotate(
            rows, partial(_gzip_member, date=date), "member binary", capture
        )
        writer = members.select(col("member").cast("string")).write.mode("append")
        writer.option("maxRecordsPerFile", records_per_file).option(
            _SUCCESS_MARKER_CONF, False
        )
        writer.text(path, "none", lineSep="\0")

    (output_dir / _UNFINISHED_MARKER).write_text("")
    for responses in _exclude_rows(captures, revisits):
        append_records(responses, "payload")
    if not revisits.isEmpty():
        append_records(revisits, "original")
    part_files = [file for file in output_dir.children() if file.name.endswith(".txt")]
    with ThreadPoolExecutor() as pool:
        targets = (
            output_dir / (part.name.removesuffix(".txt") + _SUFFIX)
            for part in part_files
        )
        list(pool.map(Location.move_to, part_files, targets))
    (output_dir / _UNFINISHED_MARKER).move_to(output_dir / SUCCESS_MARKER)


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the `.warc.gz` files under `path`.

    A response's `payload_digest` and `payload_bytes` are computed from its payload. A revisit has
    only its declared digest. Files are streamed, so they can be any size. Truncated files, digest
    mismatches and partially written directories raise an error.
    """
    if (Location(spark, path) / _UNFINISHED_MARKER).exists():
        raise InvalidInputError(f"{path} is incomplete: its writing did not finish")
    schema = StructType.fromDDL(f"archive string, {warc_records.RECORD_SCHEMA}")
    schema = StructType(
        [field for field in schema if with_payloads or field.name != "payload"]
    )
    chunks = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter=f"*{_SUFFIX}"
    )
    chunks = chunks.select("_metadata.file_path", col("value").cast("binary"))
    return chunks.mapInArrow(
        partial(_parse_batches, layout=to_arrow_schema(schema)), schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the response that holds its payload, dropping the `payload` column.

    A revisit gets that response's `payload_bytes`, its page id as `refers_to`, and its record id as
    `refers_to_record`. If several responses match, the smallest page id is used, nulls last. If
    none match, all three columns are null.
    """
    is_revisit = col("record_type") == REVISIT
    headers = materialize(records.drop("payload"), "warc-headers").withColumn(
        "salt", salt("record_id")
    )
    response = struct(isnull("page_id"), "page_id", "record_id", "payload_bytes")
    originals = (
        headers.withColumn("salt", when(is_revisit, col("salt")))
        .groupBy("payload_digest")
        .agg(F.min(when(~is_revisit, response)).alias("original"), salt_bitmask())
        .where(col("salts").isNotNull())
    )
    original = when(is_revisit, col("original"))
    return (
        headers.join(explode_salts(originals), ["payload_digest", "salt"], "left")
        .withColumns(
            {
                "payload_bytes": coalesce("payload_bytes", original["payload_bytes"]),
                "refers_to": original["page_id"],
                "refers_to_record": original["record_id"],
            }
        )
        .drop("salt", "original")
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the `page_id`, `url` and `html` bytes of every record, restoring revisit payloads.

    A revisit whose original is missing has null `html`.
    """
    resolved = resolve_revisits(read_records(spark, path, with_payloads=False))
    revisits = materialize(resolved.where(col("record_type") == REVISIT), "revisits")
    revisits = revisits.select("*", salt("record_id"))
    responses = read_records(spark, path).where(col("record_type") == RESPONSE)
    payloads = (
        responses.select(col("record_id").alias("refers_to_record"), "payload")
        .join(
            revisits.groupBy("refers_to_record").agg(salt_bitmask()), "refers_to_record"
        )
        .dropDuplicates(["refers_to_record"])
    )
    restored = revisits.join(
        explode_salts(payloads), ["refers_to_record", "salt"], "left"
    )
    columns = ("page_id", "url", col("payload").alias("html"))
    return responses.select(*columns).unionByName(restored.select(*columns))


def _captures_with_locations(
    pages: DataFrame, date: str
) -> tuple[DataFrame, DataFrame]:
    """Return the captures and their materialized headers, uniquely keyed by `file` and `row`.

    Pages that do not map one-to-one to Parquet rows are materialized as Parquet first.
    """
    try:
        captures = _build_captures(pages, date)
    except AnalysisException:
        pass
    else:
        headers = materialize(captures.drop("payload"), "warc-headers")
        if (
            _build_row_bitmasks(headers)
            .where("mask IS NULL OR bit_count(mask) < n_rows")
            .isEmpty()
        ):
            return captures, headers
    captures = _build_captures(
        materialize(pages.select("page_id", "url", "html"), "pages"), date
    )
    return captures, materialize(captures.drop("payload"), "warc-headers")


def _build_captures(pages: DataFrame, date: str) -> DataFrame:
    file_metadata = pages.metadataColumn("_metadata")
    rows = pages.select(
        file_metadata["file_path"].alias("file"),
        file_metadata["row_index"].alias("row"),
        col("page_id").cast("long"),
        valid_text("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumns(
        {"digest": unhex(sha1("payload")), "payload_bytes": length("payload")}
    )
    record_hash = md5(to_json(struct("page_id", "url", "digest", lit(date))))
    page = struct(
        isnull("page_id").alias("lacks_id"),
        "page_id",
        "url",
        record_hash.alias("identity"),
    )
    return rows.withColumn("page", page).drop("page_id", "url")


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the headers of all but the first page per payload, with that page as `original`."""
    headers = headers.select("*", salt("file", "row"))
    duplicate_digests = (
        headers.groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("n"), salt_bitmask())
        .where(col("n") > 1)
    )
    joined = headers.join(explode_salts(duplicate_digests), ["digest", "salt"])
    return joined.where(col("page") > col("original")).drop("salt", "n")


def _exclude_rows(captures: DataFrame, excluded: DataFrame) -> Iterator[DataFrame]:
    """Yield the captures that are not in `excluded`, without shuffling them.

    The excluded rows are broadcast as bitmasks. If there are too many for one broadcast, the files
    are processed in batches, each with its own bitmasks. Each file is still read only once.
    """
    masks = materialize(_build_row_bitmasks(excluded), "row-masks")
    running_total = F.sum("count").over(Window.orderBy("file"))
    mask_counts = (
        masks.groupBy("file")
        .count()
        .withColumn("turn", integer_divide(running_total, _MASKS_AT_ONCE))
    )
    batch_starts = sorted(
        row[1] for row in mask_counts.groupBy("turn").agg(F.min("file")).collect()
    )
    for low, high in pairwise(["", *batch_starts[1:], None]):
        in_batch = (col("file") >= low) & (
            lit(True) if high is None else col("file") < high
        )
        rows = captures.where(in_batch).withColumn("stretch", expr(_STRETCH))
        joined = rows.join(
            broadcast(masks.where(in_batch)), ["file", "stretch"], "left"
        )
        yield joined.where(f"mask IS NULL OR mask & {_ROW_BIT} = 0")


def _build_row_bitmasks(rows: DataFrame) -> DataFrame:
    by_block = rows.groupBy("file", expr(_STRETCH).alias("stretch"))
    return by_block.agg(
        bit_or(expr(_ROW_BIT)).alias("mask"), count("*").alias("n_rows")
    )


def _gzip_member(capture: dict[str, Any], date: str) -> tuple[bytes]:
    """Gzip a record and strip the trailing zero byte, which the sink adds as the line separator.

    That is the most significant byte of the record's length. If it is nonzero, an empty gzip member
    is appended first.
    """
    member = gzip.compress(
        warc_records.format_record(capture, date), compresslevel=6, mtime=0
    )
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return (member[:-1],)


def _parse_batches(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Parse file chunks into batches of WARC records.

    Gzip files are not splittable, so one task receives all chunks of a file, in order.
    """
    chunks = (
        (archive.as_py(), chunk.as_py() + BLANK_LINE)
        for batch in batches
        for archive, chunk in zip(*batch.columns, strict=True)
    )
    rows, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        for row in warc_records.parse_records(
            map(itemgetter(1), archive_chunks), archive
        ):
            rows.append(row | {"archive": archive})
            buffered_bytes += _HEADER_BYTES + row.get("payload_bytes", 0)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, layout)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, layout)
