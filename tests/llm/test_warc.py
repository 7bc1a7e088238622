"""Tests that WARC archives are well-formed, deduplicate payloads and round-trip every page."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest

from tests.llm.corpus import (
    collect_by_id,
    collect_row_counts,
    stored,
    table,
    add_passthrough_columns,
)
from tests.plans import get_query_plan
from wattline.errors import InvalidInputError
from wattline.llm import queries, warc
from wattline.llm.warc_records import parse_records
from wattline.sources.folders import Location

PAGES_SCHEMA = "page_id bigint, url string, html binary"

# A synthetic record in the format of a third-party crawler.
EXTERNAL_RECORD_TEMPLATE = (
    b"WARC/1.0\r\nwarc-type: %s\r\nWARC-Target-URI: http://a/\r\n"
    b"WARC-Payload-Digest:\r\n sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_external_record(record_type: bytes, payload: bytes) -> bytes:
    block = b"" if record_type == b"revisit" else payload
    return EXTERNAL_RECORD_TEMPLATE % (
        record_type,
        hashlib.sha1(payload).hexdigest().encode(),
        len(block),
        block,
    )


def members(archive_dir: Path) -> list[bytes]:
    """Decompress every gzip member in the directory's archives without using the reader under test."""
    decompressed_members = []
    for file in archive_dir.glob("*.warc.gz"):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            decompressed_members.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    return decompressed_members


def recording_plans(plans: list[str], step, rows, *arguments):
    plans.append(get_query_plan(rows))
    return step(rows, *arguments)


def test_query_matches_source_pages(sample):
    result = collect_by_id(sample.result(queries.archived_pages), "page_id")
    pages = stored(sample.path, "pages").sort_by("page_id").to_pylist()
    first_id_by_payload = {}
    assert len(result) == len(pages)
    for page in pages:
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected = (page["page_id"], len(payload), digest(payload), *record_fields)
        assert tuple(result[page["page_id"]].values()) == expected


def test_duplicates_become_revisits_of_smallest_id_with_new_headers(
    spark, tmp_path, either_plan
):
    rows = [
        (page_id, f"http://a/{page_id}", b"<p>popular</p>")
        for page_id in range(1000, 2, -1)
    ]
    rows += [(1, "http://a/1", b"tiny"), (2, "http://a/2", b"tiny")]
    archive_dir = tmp_path / "archives"
    timestamp = datetime(2025, 5, 5, 12, tzinfo=UTC)
    warc.write_archives(
        table(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        timestamp,
        5,
        records_per_file=100,
    )

    records = members(archive_dir)
    assert len(records) == 1000 and len(list(archive_dir.glob("*.warc.gz"))) >= 10
    assert sum(b"popular" in record for record in records) == 1
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert (
        sum(
            b"WARC-Refers-To-Target-URI: http://a/3\r\n" in record for record in records
        )
        == 997
    )

    resolved = collect_by_id(
        warc.resolve_revisits(warc.read_records(spark, str(archive_dir))), "page_id"
    )
    record_counts = Counter(
        map(itemgetter("record_type", "refers_to", "payload_bytes"), resolved.values())
    )
    assert record_counts == {
        ("revisit", 3, 14): 997,
        ("response", None, 14): 1,
        ("response", None, 4): 2,
    }
    assert len({row["record_id"] for row in resolved.values()}) == 1000
    assert {row["date"] for row in resolved.values()} == {"2025-05-05T12:00:00Z"}
    refers_to_header = f"WARC-Refers-To: {resolved[3]['record_id']}".encode()
    assert sum(refers_to_header in record for record in records) == 997


def test_edge_case_pages_round_trip(spark, tmp_path):
    payloads = [
        b"",
        b"\r\n",
        b"x\r\n\r\n",
        b"\r\n\r\r\n\r\n\r",
        bytes(range(256)),
        b"\0",
    ]
    payloads += [make_external_record(b"response", b"nested"), b"long " * 3_500_000]
    rows = [
        (page_id, "http://a/", payload) for page_id, payload in enumerate(payloads * 2)
    ]
    edge_case_rows = [
        (None, None, None),
        (None, "http://a/é \r\nX: y", b"own"),
        rows[3],
        rows[12],
    ]
    pages = add_passthrough_columns(
        table(spark, rows + edge_case_rows, PAGES_SCHEMA),
        "page",
        "digest",
        "payload",
        "identity",
    )
    warc.write_archives(pages, str(tmp_path / "archives"))

    normalized_rows = [
        (None, "about:blank", b""),
        (None, "http://a/%C3%A9%20%0D%0AX:%20y", b"own"),
    ]
    expected = Counter(rows + normalized_rows + edge_case_rows[2:])
    assert (
        collect_row_counts(warc.read_pages(spark, str(tmp_path / "archives")))
        == expected
    )
    resolved = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "archives"), False)
    )
    revisits = collect_row_counts(
        resolved.filter("record_type = 'revisit'"), "page_id", "refers_to"
    )
    assert revisits == Counter(
        [*((8 + page_id, page_id) for page_id in range(8)), (12, 4), (None, 0)]
    )


@pytest.mark.parametrize(("masks_at_once", "n_writes"), [(1000, 2), (4, 4)])
def test_payloads_are_not_shuffled_when_half_the_pages_are_duplicates(
    spark, tmp_path, session_option, monkeypatch, masks_at_once, n_writes
):
    session_option("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (page_id, "http://a/", b"body %d" % (page_id // 2)) for page_id in range(600)
    ]
    for start in (0, 200, 400):
        batch_df = table(spark, rows[start : start + 200], PAGES_SCHEMA)
        batch_df.coalesce(1).write.parquet(str(tmp_path / "my pages"), "append")

    plans = {"annotate": [], "materialize": []}
    for name, step in ((name, getattr(warc, name)) for name in plans):
        monkeypatch.setattr(warc, name, partial(recording_plans, plans[name], step))
    monkeypatch.setattr(warc, "_MASKS_AT_ONCE", masks_at_once)
    warc.write_archives(
        spark.read.parquet(str(tmp_path / "my pages")), str(tmp_path / "archives")
    )

    exchange_inputs = re.findall(
        r"Exchange\nInput.*", "".join(plans["annotate"] + plans["materialize"])
    )
    assert exchange_inputs and not [
        inputs for inputs in exchange_inputs if re.search("(payload|html)#", inputs)
    ]
    assert len(plans["annotate"]) == n_writes
    assert sum(b"body" in record for record in members(tmp_path / "archives")) == 300
    assert collect_row_counts(
        warc.read_pages(spark, str(tmp_path / "archives"))
    ) == Counter(rows)


@pytest.mark.parametrize(
    "stored_url", ["http://a/", "http://b/"], ids=["one row", "no row"]
)
def test_distinguishes_pages_without_unique_source_row(spark, tmp_path, stored_url):
    table(spark, [(stored_url,)], "url string").write.parquet(str(tmp_path / "urls"))
    rows = [
        (page_id, "http://a/", html)
        for page_id, html in enumerate([b"same", b"same", b"other"])
    ]
    urls = spark.read.parquet(str(tmp_path / "urls"))
    pages = table(spark, rows, PAGES_SCHEMA).join(urls, "url", "left")
    warc.write_archives(pages, str(tmp_path / "archives"))
    records = warc.read_records(spark, str(tmp_path / "archives"))
    record_counts = collect_row_counts(records, "page_id", "record_type")
    assert record_counts == Counter(enumerate(["response", "revisit", "response"]))


def test_interrupted_write_cannot_be_read_as_complete(spark, tmp_path, monkeypatch):
    def move_first_file_only(file: Location, target: Location) -> None:
        if "c000" not in file.name:
            raise OSError("stopped")
        original_move(file, target)

    original_move = Location.move_to
    archive_dir = tmp_path / "archives"
    monkeypatch.setattr(Location, "move_to", move_first_file_only)
    pages = table(
        spark,
        [(page_id, None, b"%d" % page_id) for page_id in range(400)],
        PAGES_SCHEMA,
    )
    with pytest.raises(OSError, match="stopped"):
        warc.write_archives(pages, str(archive_dir), records_per_file=10)
    assert (
        list(archive_dir.glob("*.warc.gz"))
        and not Location(spark, archive_dir).is_committed()
    )
    with pytest.raises(InvalidInputError, match="incomplete"):
        warc.read_records(spark, str(archive_dir))


def test_reads_external_archives_and_orphaned_revisits(spark, tmp_path):
    first_archive = make_external_record(
        b"warcinfo", b"software: x"
    ) + make_external_record(b"response", b"body")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(first_archive))
    second_archive = make_external_record(b"revisit", b"body") + make_external_record(
        b"revisit", b"lost"
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(second_archive))
    resolved = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    assert collect_row_counts(
        resolved, "record_type", "payload_digest", "payload_bytes"
    ) == {
        ("response", digest(b"body"), 4): 1,
        ("revisit", digest(b"body"), 4): 1,
        ("revisit", digest(b"lost"), None): 1,
    }


def test_rejects_corrupt_archive():
    valid_record = make_external_record(b"response", b"body")
    # Cover each kind of corruption that the reader can detect.
    bad_digest_record = valid_record.replace(
        b"Payload-Digest", b"Block-Digest"
    ).replace(b"body", b"bOdy")
    for data in (
        valid_record[:20],
        valid_record[:-6],
        valid_record[1:],
        valid_record.replace(b"h: 4", b"h: x"),
        bad_digest_record,
    ):
        with pytest.raises(InvalidInputError, match="a.warc.gz is damaged"):
            list(parse_records(iter([data]), "a.warc.gz"))


def test_empty_table(spark, tmp_path):
    warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "archives"))
    ).isEmpty()
