"""A small set of input tables covering every edge case the jobs must handle.

All data is synthetic, including the deliberately malformed response bodies and CSV lines.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np

from tests.builders import (
    FETCHED_AT,
    ZERO_PRICES,
    body,
    entry,
    hour,
    make_price_row,
    make_price_rows,
    response,
    make_seasonal_prices,
    write_table,
)
from wattline.sources.price_csv import ARCHIVE_HEADER

# The series span the 2025-03-09 DST transition in the test session's time zone.
START = datetime(2025, 2, 3)
N_HOURS = 24 * 72
QUOTED_NODE = 'Ñ,"x"\\\r\n😀'


def _build_raw_prices() -> list[dict]:
    rng = np.random.default_rng(7)
    rows = []
    for market, seed in (("MDA", 0), ("MTR", 10)):

        def make_series(node, prices, start=START, market=market):
            return make_price_rows(prices, node, market, start)

        spiky_prices = make_seasonal_prices(N_HOURS, seed)
        spiky_prices[rng.choice(N_HOURS, 14)] *= rng.choice([-1.0, 0.0, 4.0], 14)
        complete_rows = make_series("N1", spiky_prices)

        rows_with_gaps = make_series("n1", make_seasonal_prices(N_HOURS, seed + 1))
        invalid_prices = {
            0: None,
            1: math.nan,
            300: math.inf,
            301: -math.inf,
            900: None,
            -1: None,
        }
        for index, value in invalid_prices.items():
            rows_with_gaps[index]["pml"] = value
        del rows_with_gaps[1200:1260], rows_with_gaps[500], rows_with_gaps[90:93]

        off_grid_rows = make_series(
            " N1 ", make_seasonal_prices(N_HOURS - 31, seed + 2)
        )
        for offset_hours in (100.5, 100.75, 1450.25, N_HOURS - 28.5):
            off_grid_rows.append(
                make_price_row(hour(offset_hours, START), 777.0, " N1 ", market)
            )
        off_grid_rows[240]["ts"] += timedelta(microseconds=1)

        flatline_prices = make_seasonal_prices(N_HOURS, seed + 3)
        flatline_prices[300:1100] = 431.1
        quoted_node_rows = make_series(QUOTED_NODE, flatline_prices)

        if market == "MDA":
            for index in (5, 173, 341, 700, 1390, 1391, N_HOURS - 1):
                complete_rows[index] |= ZERO_PRICES
            for index in (168, 468):
                rows_with_gaps[index] |= ZERO_PRICES
            for index in (72, 408):
                off_grid_rows[index] |= ZERO_PRICES
            for row in quoted_node_rows[1::168]:
                row |= ZERO_PRICES
        rows += complete_rows + rows_with_gaps + off_grid_rows + quoted_node_rows
        rows += make_series("", [0.1] * N_HOURS)
        rows += make_series("ALL", make_seasonal_prices(1000, seed + 4))
        rows += make_series("～", np.arange(200) * 0.5, hour(1300, START))
        rows += make_series("unpriced", [None] * 30, hour(N_HOURS - 10, START))
        rows += make_series("single", [-5.0]) + make_series(
            "three", [1.0, 2.0, 4.0], datetime(2025, 4, 2)
        )
    for market in ("mda", "", "MÉ/ =%"):
        rows += make_price_rows([10.0, 10.0, 10.0], "N1", market, hour(1500, START))
    rows += make_price_rows([3.0, 4.0], "N1", "MDA ", placeholders=[0])
    rows += make_price_rows([None], "N1", "EMPTY")

    refetched_at = FETCHED_AT + timedelta(seconds=20)
    for row in rng.choice(rows[:N_HOURS], 60):
        rows.append(dict(row))
        rows.append(
            row | {"pml": 1.0, "fecha_extraccion": datetime(2025, 3, 1, 1, 2, 3, 4)}
        )
    for row in rows[40:44]:
        rows.append(row | {"pml_cng": None, "fecha_extraccion": refetched_at})
        rows.append(
            row
            | {"fecha": None, "fecha_extraccion": refetched_at + timedelta(seconds=1)}
        )
        rows.append(
            row | {"fecha": "", "fecha_extraccion": refetched_at + timedelta(seconds=1)}
        )
    rows.append(rows[50] | {"pml": 9999.0})
    rows.append(rows[48] | {"fecha": "2025-02-04", "hora": 25, "pml": 9999.0})
    null_key_rows = [
        rows[60] | {"node_id": None},
        rows[70] | {"node_id": None},
        rows[61] | {"ts": None},
    ]
    return rows + null_key_rows * 2


def _build_landed_responses() -> list[dict]:
    day = datetime(2025, 4, 14)
    valid_entry = entry(day, "12.5")
    edge_case_entries = [
        valid_entry,
        valid_entry,
        entry(day, " 1e2 ", hora=" 2 "),
        entry(day, -3.25, hora=25),
        entry(day, 0, hora=3, extra="ignored"),
        *(
            entry(day, "1", hora=value)
            for value in (0, 26, "x", None, "1.5", "99999999999")
        ),
        *(
            entry(day, value)
            for value in ("1,234.5", "NaN", "Infinity", "1e999", "", "5d")
        ),
        *(entry(day, value) for value in (True, None, [1])),
        *(
            entry(day, "1", fecha=value)
            for value in ("2025-02-30", "2025-4-14", "2025", None)
        ),
        entry(day, "1", fecha=" 2025-04-14"),
        {"fecha": "2025-04-14", "hora": "9"},
        None,
    ]
    new_entries = [
        entry(hour(index, day), pml)
        for index, pml in enumerate(make_seasonal_prices(380, 20))
    ]
    valid_body = body({"N1": new_entries[:30]})
    bodies = [
        body(
            {
                "N1": edge_case_entries,
                None: [valid_entry],
                QUOTED_NODE: [valid_entry],
                "unasked": [valid_entry],
            }
        ),
        body(
            {"n1": [7, valid_entry, "text", [valid_entry]], "empty": [], "absent": None}
        ),
        json.dumps(
            {
                "Resultados": [3, {"clv_nodo": "ALL", "Valores": [valid_entry]}],
                "status": "OK",
            },
            indent=2,
        ),
        '{"status": "OK"}',
        '{"status": "OK", "Resultados": "none"}',
        '{"status": "ok", "Resultados": []}',
        '{"status": "OK "}',
        "{}",
        f"[{valid_body}]",
        valid_body + " trailing",
        valid_body[:-1],
        valid_body[:200],
        "{'status': 'OK'}",
        "<html>down</html>",
        "null",
        "",
        None,
    ]
    rows = [response(index, text) for index, text in enumerate(bodies)]
    rows += [
        response(100 + index, valid_body, http_status=status, request_id=3)
        for index, status in enumerate((204, 400, 429, 500, None))
    ]
    rows.append(
        response(
            200, body({"N1": new_entries, "new": new_entries[:50]}), "MTR", request_id=2
        )
    )
    rows.append(
        response(
            201, body({"N1": [entry(hour(1000, START), 3000)]}), "MTR", request_id=2
        )
    )
    rows.append(
        response(
            202,
            body({"n1": [valid_entry]}),
            "MTR",
            request_id=99,
            fecha_extraccion=START,
        )
    )
    rows.append(response(203, body({"N1": new_entries}), request_id=4))
    rows.append(response(204, valid_body, "", request_id=5))
    return rows + rows[:2]


def _build_load_requests() -> list[dict]:
    many_nodes = [f"M{index:02d}" for index in range(41)]
    edge_case_nodes = ["N1", "n1", "N1", None, QUOTED_NODE, "～", "😀", "silent"]
    requests = [
        ("MDA", edge_case_nodes, date(2025, 4, 14), date(2025, 4, 14)),
        ("MTR", ["N1", "new"], date(2025, 4, 14), date(2025, 5, 5)),
        ("MDA", [" N1 "], date(2025, 4, 14), date(2025, 4, 28)),
        ("MDA", ["N1"], date(2025, 5, 7), None),
        ("", ["N1"], date(2025, 4, 15), date(2025, 4, 21)),
        ("MTR", many_nodes, None, None),
        ("MTR", many_nodes[:20], date(2025, 4, 28), date(2025, 4, 28)),
        ("MTR", ["N1"], date(2025, 4, 29), date(2025, 5, 1)),
        ("mtr", ["N1"], date(2025, 4, 29), date(2025, 5, 6)),
        ("MDA", ["N1"], date(2025, 6, 2), date(2025, 6, 1)),
        ("MDA", [], None, date(2024, 1, 8)),
        ("MDA", [None], None, date(2023, 1, 1)),
    ]
    columns = ("process", "nodes", "start_date", "end_date")
    common_fields = {"zone_id": 1, "requested_at": datetime(2025, 5, 5, 23, 59)}
    return [
        dict(zip(columns, values)) | common_fields | {"request_id": request_id}
        for request_id, values in enumerate(requests, start=1)
    ]


def _build_load_state() -> list[dict]:
    entries = [
        ("N1", "MDA", date(2025, 4, 20), "20250401T000000", 1),
        ("N1", "MDA", date(2025, 4, 15), "20250416T000000", None),
        ("N1", "MDA", None, "20250416T000000", 3),
        ("N1", "MTR", date(2025, 4, 16), "20250416T000000", 3),
        ("n1", "MTR", date(2025, 4, 1), "20250416T000000", 3),
        ("n1", "MDA", None, "20250417T000000", 3),
        ("gone", "MDA", date(2025, 4, 1), "20250416T000000", 3),
    ]
    columns = ("node_id", "process", "ultima_fecha_extraida", "corrida", "filas")
    return [dict(zip(columns, values)) for values in entries] * 2


def _build_archive_files() -> list[dict]:
    line = "MDA,N1,2025-03-09,3,10.5,9,1,0.5,2025-03-09 02:00:00"
    lines = [
        line,
        line,
        "",
        " ",
        ARCHIVE_HEADER,
        line + ",",
        line + ",extra",
        line[:-20],
        line[:-3],
        ' mda ,"N,""1""",x, 3 ," 1e1 ",,NaN,"",2025-03-09 02:00:00',
        "#MDA,ñ\\,2025-03-09,-40,1,1,1,1,2025-03-09 02:00:00",
        line.replace("N1", ""),
        line.replace("N1", '""'),
        line.replace(",3,", ",3.0,"),
        line.replace("03-09 02", "02-30 02"),
        line.replace(" 02:", "T02:"),
        line.replace(" 02:", " 24:"),
        line.replace(",2025-03-09 02", ',"2025-03-09 02'),
        line.replace("10.5", '"1,000.5"'),
        *(
            line.replace("10.5", text)
            for text in ("N/D", "inf", "nan", "1e999", "0x1p3")
        ),
    ]
    csv_texts = [
        "\n".join([ARCHIVE_HEADER, *lines]),
        "\r\n".join([ARCHIVE_HEADER, *lines, ""]),
        None,
        "",
        ARCHIVE_HEADER,
        f"{ARCHIVE_HEADER},more\n{line}",
        f"\n{ARCHIVE_HEADER}\n{line}",
        f"{ARCHIVE_HEADER.upper()}\n{line}",
    ]
    return [
        {
            "file_id": 2**40 + index,
            "zone_id": 1,
            "file_name": "old.csv",
            "csv_text": text,
        }
        for index, text in enumerate(csv_texts)
    ]


def _build_zone_nodes() -> list[dict]:
    nodes_by_zone = {
        1: [
            "N1",
            "n1",
            " N1 ",
            "N1",
            QUOTED_NODE,
            "",
            "～",
            "😀",
            "single",
            "unpriced",
        ],
        2: ["N1", "ALL", "three"],
        3: ["silent"],
        2**40: [QUOTED_NODE],
    }
    return [
        {"zone_id": zone, "node_id": node}
        for zone, nodes in nodes_by_zone.items()
        for node in nodes
    ]


def write_tables(data_dir: Path) -> None:
    write_table(data_dir, "raw_prices", _build_raw_prices())
    write_table(data_dir, "landed_responses", _build_landed_responses())
    write_table(data_dir, "load_requests", _build_load_requests())
    write_table(data_dir, "load_state", _build_load_state())
    write_table(data_dir, "archive_files", _build_archive_files())
    write_table(data_dir, "zone_nodes", _build_zone_nodes())
