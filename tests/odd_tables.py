"""Edge-case rows for every table. All data, including the corrupt files, is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadbay.products import PRODUCT_COLUMNS, PRODUCT_TABLE

NOON = datetime(2025, 3, 10, 12)
DST_GAP_TIME = datetime(2025, 3, 30, 2, 30, 0, 123456)
DST_AMBIGUOUS_TIME = datetime(2025, 10, 26, 2, 30, 0, 1)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded\t",
    '"',
    '""',
    'say "hi", twice',
    ",",
    "\\",
    '\\"',
    "\\N",
    "NULL",
    "null",
    "#comment",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "ends in a line break\r\n",
    "\n" + ",".join(PRODUCT_COLUMNS) + "\n",
    "Cre\u0300me",
    "Cr\u00e8me",
    "\ufeffmarked",
    "\uff5e",
    "\U0001f4e6",
    "line\u2028separator\u0085",
    "x" * 40_000 + '"\n',
]

EDGE_CASE_TIMESTAMPS = [
    None,
    DST_GAP_TIME,
    DST_AMBIGUOUS_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1900, 1, 1, 0, 0, 0, 1500),
    datetime(9999, 12, 30, 23, 59, 59, 999999),
    NOON,
]

HOT_KEY_ROW = ("Packing", "HOT-1", NOON, "repeated", None)

_HEADER = ",".join(PRODUCT_COLUMNS)
_RECORD = "Packing,S-1,2025-03-01 10:00:00,jam,2025-04-01T00:00:00.5"

EDGE_CASE_CSV_FILES = {
    "empty.csv": "",
    "mark only.csv": "\ufeff",
    "header only.csv": _HEADER,
    "marked and quoted.csv": '\ufeff"'
    + '","'.join(PRODUCT_COLUMNS)
    + f'"\r\n{_RECORD}\r\n',
    "nulls and empties.csv": f'{_HEADER}\n,,,,\n"","",,"",\n\\N,NULL,,"a ""b""\r\n,c",',
    "swapped.csv": (
        f"PRODUCT_NAME,sensor_serial,product_expire,department_name,create_at\n{_RECORD}"
    ),
    "name twice.csv": f"{_HEADER.replace('product_name', 'sensor_serial')}\n{_RECORD}\n",
    "blank line.csv": f"{_HEADER}\n{_RECORD}\n\n",
    "only a blank line.csv": "\n",
    "quoted empty time.csv": f'{_HEADER}\na,b,"",c,\n',
    "unreal times.csv": (
        f"{_HEADER}\n{_RECORD}\na,b,2025-02-30 00:00:00,c,\na,b,,c,2025-03-01 24:00:00\n"
        "a,b,0000-01-01 00:00:00,c,\na,b,2025-03-01,c,\na,b,2025-03-01 00:00:00.1234567,c,\n"
        'a,b,2025-03-01 00:00:60,c,\na,b,"2025-03-01 00:00:00\n",c,\na,b,2025-03-30 02:30:00,c,\n'
    ),
    "two faults.csv": f"{_HEADER}\na,b,never,c,\n{_RECORD},extra\n",
    "stray quote.csv": f'{_HEADER}\na,b,,12" pipe,\na,b,,14" pipe,\n',
    "text after quote.csv": f'{_HEADER}\na,b,,"c"d,\n',
    "cut off.csv": f'{_HEADER}\n{_RECORD}\na,b,,"never clos',
    "broken header.csv": f'a"b\n{_RECORD}\n',
    "latin-1.csv": f"{_HEADER}\nCr\u00e8me,b,,c,\n".encode("latin-1"),
    "latin-1 header.csv": f"d\u00e9partement,create_at\n{_RECORD}\n".encode("latin-1"),
    "older.csv": f'{_RECORD}\r\na\\,b,,"\\"q\\" \\\\ \\,\\\n",\n',
    "older doubled.csv": 'a,b,,"c""d",\n',
    "50% a+b: [c].csv": f"{_HEADER}\n{_RECORD}\n",
    "_underscore.csv": f"{_HEADER}\n{_RECORD}\n",
    ".dot.csv": f"{_HEADER}\n{_RECORD}\n",
    "%" * 200 + ".csv": f"{_HEADER}\n{_RECORD}\n",
    "day=1/inside.csv": f"{_HEADER}\n{_RECORD}\n",
    "capitals.CSV": f"{_HEADER}\n{_RECORD}\n",
}

EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    " 2025-03-01 ",
    "2025-03-01Z",
    "2025-03-30T02:30:00.25+05:30",
    "2025-03-01 10:00:00-08:00",
    "2025-03-01 10:00:00Z\n",
    "\t2025-03-01",
    "2025-03-01 10:00",
    "2025-03-01 10:00:00.",
    "2025-03-01 10:00:00.1234567",
    "2024-02-29",
    "2025-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10 00:00:00",
    "2025-03-01 24:00:00",
    "now",
    "epoch",
]


def _build_product_rows() -> list[tuple]:
    times = EDGE_CASE_TIMESTAMPS * len(EDGE_CASE_STRINGS)
    rows = [
        (text, text, times[i], text, times[i + 1])
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return [*rows, (None,) * 5, (None,) * 5]


def _build_feed_rows() -> list[tuple]:
    products = _build_product_rows()
    files = {
        101: products,
        102: products[::-1],
        103: [*products[5:], *products[5:9]],
        105: [HOT_KEY_ROW] * 1000,
        106: [
            HOT_KEY_ROW,
            (" Packing ", "HOT-1", NOON + timedelta(microseconds=1999), "x ", None),
        ],
        107: [("Packing", "HOT-1", NOON, "corrected", None)],
        108: products[:3],
        109: products[:3],
        -999: [
            ("Packing", "HOT-1", NOON, "from an unlisted file", NOON),
            *products[:4],
        ],
    }
    return [
        (file_id, i, *row)
        for file_id, rows in files.items()
        for i, row in enumerate(rows)
    ]


_DELIVERIES = [
    (101, "2025-03-30 02-30-00.parquet", 10, DST_GAP_TIME),
    (102, "2025-03-30 02-30-00.parquet", 10, DST_GAP_TIME),
    (103, "2025-03-10 11-00-00.parquet", 20, datetime(2025, 3, 11, 1)),
    (104, "2025-03-10 11-00-00.parquet", 0, datetime(2025, 3, 14, 1)),
    (105, "2025-03-10 12-00-00.parquet", 30, datetime(2025, 3, 11, 0, 59, 59, 999999)),
    (106, "2025-02-30 25-00-00.parquet", 40, datetime(2025, 3, 11, 12, 0, 0, 1)),
    (107, "50% a+b: [c].parquet", 50, datetime(2025, 3, 12)),
    (108, "_2025-03-10 12-00-00.parquet", 60, datetime(2025, 3, 12)),
    (109, "day=1/2025-03-10 12-00-00.parquet", 60, datetime(2025, 3, 12)),
    (110, "1899-12-31 23-59-59.parquet", 0, NOON),
    (111, "2025-03-10 13-00-01.parquet", 0, NOON),
]


def _manifest() -> list[tuple]:
    def make_entry(
        index: int, load_delay: timedelta, target: str = PRODUCT_TABLE
    ) -> tuple:
        _, path, size, landed_at = _DELIVERIES[index]
        return target, path, size, landed_at, landed_at + load_delay

    return [
        make_entry(0, timedelta(hours=48)),
        make_entry(0, timedelta(hours=48)),
        make_entry(2, timedelta(hours=48, microseconds=1)),
        make_entry(4, timedelta(seconds=-1)),
        make_entry(4, timedelta(seconds=1.9)),
        make_entry(5, timedelta(0), "other.table"),
        (PRODUCT_TABLE, _DELIVERIES[6][1], None, _DELIVERIES[6][3], _DELIVERIES[6][3]),
    ]


def _runs() -> list[tuple]:
    def make_run(
        run_id: int, retry_of: int | None, start: int, end: int | None, n_rows=900
    ) -> tuple:
        base_time = datetime(2025, 3, 30, 1)
        ended_at = None if end is None else base_time + timedelta(minutes=end)
        mode = "append" if run_id % 3 else "overwrite"
        settings = ("odd.target", "chunked", mode, 100, None, 3, 3, 1, n_rows)
        times = (base_time, base_time + timedelta(minutes=start), ended_at)
        return (
            run_id,
            retry_of,
            *settings,
            *times,
            "failed" if run_id % 2 else "success",
        )

    cycles = [
        make_run(9001, 9001, 0, 90),
        make_run(9002, 9003, 90, 150),
        make_run(9003, 9002, 90, 150, None),
    ]
    others = [
        make_run(9004, 9003, 60, 60),
        make_run(9005, -1, 0, None),
        make_run(9006, 9005, 30, 200, 0),
    ]
    retry_chain = [
        make_run(9100 + n, 9099 + n if n else 9005, n, n + 2) for n in range(70)
    ]
    return [*cycles, *others, *retry_chain]


def _build_event_rows() -> list[tuple]:
    units = [
        (9005, 0, "committed", 100),
        (9005, 0, "committed", None),
        (9005, 0, "started", 7000),
        (9005, 1, "rolled_back", None),
        (9005, 2, "committed", 100),
        (9005, -1, "committed", 5),
        (9005, 2**31 - 1, "committed", None),
        (9001, 0, "committed", 2**61),
        (9003, 0, "started", None),
        (9003, 0, "started", None),
        (9101, 1, "committed", 100),
        (-5, 0, "started", None),
    ]
    events = [
        (10**9 + n, run_id, NOON, *unit, None)
        for n, (run_id, *unit) in enumerate(units)
    ]
    return [*events, *events[:4]]


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    boundary_values = (
        -(2**31),
        Decimal("-99999999.9999"),
        5e-324,
        False,
        date(1, 1, 1),
    )
    return {
        "product_feed": _build_feed_rows(),
        "product_master": [
            *_build_product_rows()[::2],
            *[HOT_KEY_ROW] * 600,
            ("Packing", "HOT-1", NOON + timedelta(milliseconds=1), "x", None),
            ("Packing", "HOT-1", NOON + timedelta(microseconds=1999), "x", None),
            (" Packing ", "HOT-1", NOON + timedelta(milliseconds=1), "x ", None),
        ],
        "source_files": _DELIVERIES,
        "load_manifest": _manifest(),
        "staged_files": [
            (1000 + n, path, NOON, text if isinstance(text, bytes) else text.encode())
            for n, (path, text) in enumerate(EDGE_CASE_CSV_FILES.items())
        ],
        "product_feed_text": [
            (
                10**9 + n,
                "S-1",
                EDGE_CASE_STRINGS[n],
                EDGE_CASE_TIMESTAMP_STRINGS[n - 1],
                text,
                " ",
                None,
            )
            for n, text in enumerate(EDGE_CASE_TIMESTAMP_STRINGS)
        ],
        "product_feed_wide": [
            (10**9, *(None,) * 12),
            (10**9 + 1, "", NOON, "\\N", None, *boundary_values, b"", [], (None, None)),
            (
                10**9 + 2,
                *(None,) * 6,
                float("nan"),
                None,
                None,
                b"\x00\xff",
                [None, 1.5],
                ("", 0),
            ),
            (10**9 + 3, *(None,) * 6, float("-inf"), *(None,) * 5),
        ],
        "load_runs": _runs(),
        "load_events": _build_event_rows(),
        "documents": [
            (10**9 + n, text, text, None, None)
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "lineitem": [(1, *(None,) * 10)] * 2,
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    edge_case_rows = _build_edge_case_rows()
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        rows = edge_case_rows.get(path.stem, [])
        extra_records = [
            dict(zip(table.column_names, row, strict=True)) for row in rows
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_records, table.schema)]
        )
        pq.write_table(combined, output_dir / path.name)
