"""Tests for post-load recovery: which days are refetched and when an alert is raised."""

from datetime import date, datetime, timedelta

from tests.builders import (
    FETCHED_AT,
    entry,
    hour,
    make_price_rows,
    response,
    write_table,
)
from wattline.queries import loading


def request(
    request_id: int, nodes: list[str | None], requested_at: datetime = FETCHED_AT
) -> dict:
    return {
        "request_id": request_id,
        "process": "MDA",
        "nodes": nodes,
        "requested_at": requested_at,
    }


def january(day: int) -> date:
    return date(2025, 1, day)


def test_recovery_plan_refetches_gaps_and_unrecovered_chunks(spark, tmp_path):
    # 6-17 January: the first and last days are partial, the 7th lacks an hour, 8-15 are missing.
    rows_with_gaps = make_price_rows([5] * (11 * 24 + 3), "holed")
    rows_with_gaps = rows_with_gaps[5:30] + rows_with_gaps[31:48] + rows_with_gaps[240:]
    refetched_at = FETCHED_AT + timedelta(hours=1)
    refetched_rows = [
        row | {"fecha_extraccion": refetched_at}
        for row in make_price_rows([5] * 48, "retried")
    ]
    write_table(
        tmp_path,
        "raw_prices",
        rows_with_gaps + refetched_rows + make_price_rows([5] * 48, "stale"),
    )
    new_nodes = [f"new{index:02d}" for index in range(21)]
    load_requests = [
        request(1, ["stale", "retried", None, "stale"], refetched_at),
        request(2, new_nodes),
    ]
    write_table(tmp_path, "load_requests", load_requests)
    unpublished = {
        "request_id": 2,
        "chunk_start": date(2025, 4, 27),
        "chunk_end": date(2025, 5, 1),
    }
    responses = [
        response(1, None, http_status=503, chunk_end=january(7)),
        response(2, None, "MTR", http_status=None, **unpublished),
        response(3, None, http_status=204, request_id=2),
    ]
    write_table(tmp_path, "landed_responses", responses)

    calls = sorted(loading.plan_recovery(spark, str(tmp_path)).collect())
    assert [call[:5] for call in calls] == [
        ("MDA", january(6), january(7), 0, ["stale"]),
        ("MDA", january(7), january(13), 0, ["holed"]),
        ("MDA", january(14), january(15), 0, ["holed"]),
        ("MTR", date(2025, 4, 27), date(2025, 4, 28), 0, new_nodes[:20]),
        ("MTR", date(2025, 4, 27), date(2025, 4, 28), 1, new_nodes[20:]),
    ]
    assert (
        calls[0].url
        == "https://prices.example/GRID/MDA/stale/2025/01/06/2025/01/07/JSON"
    )
