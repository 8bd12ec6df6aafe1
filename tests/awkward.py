"""Small edge-case versions of the five tables. All values, including the malformed ones, are synthetic test data."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from tests.support import FILE_HEADER, at_hour, workbook

NAN, INF = float("nan"), float("inf")
CLASSES = ["A", "B", "C", None, None, " a ", "c\t", " B　", "", " ", "Ａ", "0", "new"]
QUANTITIES = [
    1.0,
    1.0,
    2.0,
    3.5,
    0.25,
    7.0,
    40.0,
    0.0,
    -2.0,
    -30.0,
    None,
    NAN,
    INF,
    -INF,
]
NOTES = [
    None,
    None,
    "",
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "dos\r\nline",
    "back\\slash",
    "เบิกของ",
    '""',
]
BAD_DATES = [
    *(
        "",
        " ",
        "pending",
        "2023-02-30",
        "17/03/2023",
        "2023-3-7",
        "0000-01-01",
        "2023-03-07 24:00:00",
        "2023",
    ),
    *(
        "2023-03-07 10:00",
        "2023-03-07  10:00:00",
        "2023-03-07 10:00:60",
        "2023-03-07T10:00:00Z",
        "๒๐๒๓-03-07",
        None,
    ),
]
QUANTITY_TEXTS = [
    *("-3", "2.5", "+4", " -1 ", "-2.00000E+00", "1e1", ".5", "5.", "-0", "\n6\n"),
    *(
        "",
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "1,200",
        "3-",
        "2d",
        "0x10",
        "1_0",
        "๑๒",
        ".",
        "e5",
        "1 2",
        None,
    ),
]

TIME = pa.timestamp("us")
TEXT = pa.string()
WHOLE = pa.int64()
LEDGER_COLUMN_TYPES = dict(
    row_id=WHOLE,
    ts=TIME,
    material=WHOLE,
    qty=pa.float64(),
    item_class=TEXT,
    site=WHOLE,
    note=TEXT,
    loaded_at=TIME,
)
RAW_HEADER = [
    "Item",
    "Text",
    "Group",
    "Unit",
    "Plant",
    "Class",
    "requisition date",
    "#Requisition",
]

# Last day and series length per material. Lengths straddle every history threshold; last days straddle the split date.
SPANS = {
    1: (date(2025, 5, 20), 500),
    2: (date(2025, 5, 10), 59),
    3: (date(2025, 5, 10), 60),
    4: (date(2025, 4, 1), 131),
    5: (date(2025, 5, 19), 132),
    6: (date(2024, 5, 1), 60),
    7: (date(2024, 5, 1), 61),
    8: (date(2024, 4, 30), 200),
    9: (date(2025, 5, 23), 1),
    10: (date(2024, 9, 8), 30),
    11: (date(2024, 9, 8), 31),
    12: (date(2024, 9, 8), 6),
    -(2**63): (date(2024, 10, 1), 300),
}


def requisitions() -> pa.Table:
    rng, lines = random.Random(1), []
    for material, (last_day, n_days) in SPANS.items():
        for days_back in [0, n_days - 1, *rng.choices(range(n_days), k=n_days)]:
            ts = at_hour(
                last_day - timedelta(days=days_back), rng.choice([0, 9, 9, 23])
            )
            lines.append((ts, material, rng.choice(QUANTITIES), rng.choice(CLASSES)))
    for days_back in range(200):
        ts = at_hour(date(2024, 7, 1) - timedelta(days=days_back))
        lines += [(ts, 20, 0.1, "C"), (ts, 21, None, None), (ts, 22, -1.0, "A")]
    lines += [
        (None, 1, 5.0, "A"),
        (None, 99, 1.0, "B"),
        (at_hour(date(2026, 1, 1)), None, 5.0, "A"),
        (None,) * 4,
    ]
    lines += [
        (datetime(2024, 9, 8, 0, 30, 0, 123456), 1, 1e-7, "B"),
        *rng.sample(lines, 50),
    ]
    rng.shuffle(lines)
    return _make_table(
        LEDGER_COLUMN_TYPES,
        [
            (row_id - 5, *line, *_random_metadata(rng))
            for row_id, line in enumerate(lines)
        ],
    )


def requisition_updates() -> pa.Table:
    rng, ledger, lines = random.Random(2), requisitions().to_pylist(), []
    for line in rng.choices(ledger[:60], k=120):
        other = rng.choice(ledger)
        key_source = rng.choice([line, line, other])
        lines.append(
            (
                line["row_id"],
                key_source["ts"],
                key_source["material"],
                other["qty"],
                other["item_class"],
            )
        )
    lines += [
        (line["row_id"], None, 12, 1.0, "A")
        for line in ledger
        if line["material"] == 12
    ]
    lines += [
        (10_000 + n % 5, at_hour(date(2025, 5, 20 + n)), 77, float(n), "B")
        for n in range(8)
    ]
    updates = [
        (update_id, *line, *_random_metadata(rng))
        for update_id, line in enumerate(lines)
    ]
    return _make_table(
        dict(update_id=WHOLE) | LEDGER_COLUMN_TYPES, rng.sample(updates, 20) + updates
    )


def raw_requisitions() -> pa.Table:
    rng, rows = random.Random(3), []

    def make_row(site, date_text, qty_text):
        material = rng.choice([1, 1, 1, 2, 3, None])
        details = (
            material,
            rng.choice(["valve", "Valve ", None]),
            "MECH",
            rng.choice(["EA", None]),
            site,
        )
        return (
            *details,
            rng.choice(["A", "c", None]),
            date_text,
            qty_text,
            rng.choice([None, "Actual", "old tag"]),
        )

    spans = {
        1: (date(2020, 3, 1), 150),
        None: (date(2020, 1, 31), 40),
        2: (date(2020, 2, 1), 15),
    }
    spans |= {3: (date(2020, 2, 1), 16), 4: (date(2020, 6, 1), 1)}
    for site, (first_day, n_days) in spans.items():
        for day_offset in [0, n_days - 1, *rng.choices(range(n_days), k=3 * n_days)]:
            ts = at_hour(
                first_day + timedelta(days=day_offset),
                23 if day_offset == 0 else rng.choice([0, 9]),
            )
            text = rng.choice(
                [
                    str(ts),
                    ts.isoformat(),
                    f"\t{ts} ",
                    str(ts.date()) if day_offset else str(ts),
                ]
            )
            rows.append(make_row(site, text, rng.choice(QUANTITY_TEXTS)))
    rows += [
        make_row(5, str(date(2020, 2, 1) + timedelta(days=day_offset)), "n/a")
        for day_offset in range(20)
    ]
    rows += [
        make_row(1, str(date(2024, 4, 1) + timedelta(days=day_offset)), "-2")
        for day_offset in range(60)
    ]
    rows += [make_row(site, text, "1") for site in (1, 6) for text in BAD_DATES] + [
        (None,) * 9
    ] * 2
    column_names = "material description material_group uom site item_class requisition_date requisition_qty data_type"
    return _make_table(
        {
            name: WHOLE if name in ("material", "site") else TEXT
            for name in column_names.split()
        },
        rows + rows[:30],
    )


def ledger_files() -> pa.Table:
    header = ",".join(FILE_HEADER).encode() + b"\n"
    workbook_bytes = workbook(
        [FILE_HEADER, [45292.5, 7, 2, "A"], ["2024-01-02", "7", "-1.5", None]]
    )
    files = [
        ("plain", "a.csv", header + b"2024-01-01,7,1,A\n\n,,,\n,,3,\n"),
        ("plain", "b.xlsx", workbook_bytes),
        ("plain", "bad.csv", header + b"2024-01-01,7,1,A\npending,7,1,A\n"),
        ("plain", "OLD.CSV", header + b"2024-01-01,7,100,A\n"),
        ("ready", "early.csv", header + b"2024-01-01,7,100,A\n"),
        ("broken", "early.csv", header + b"2024-01-01,8,100,A\n"),
        ("stray", "notes.txt", b"nothing"),
        ("ready", "Ready.xlsx", workbook_bytes),
        ("broken", "Ready.xlsx", workbook_bytes[:100]),
        ("lower", "ready.xlsx", workbook_bytes),
        ("ready", "late.csv", header + b"2024-01-01,7,100,A\n"),
        ("ready", "Ready.xlsx", workbook_bytes),
        (
            "lower",
            "c.csv",
            header + b"2024-01-05,007,4,C\n2024-03-05,007,9,\n2024-06-05,007,1,c\n",
        ),
        ("lower", "empty.csv", b""),
    ]
    rows = [
        (n, folder, name, at_hour(date(2025, 1, n)), data)
        for n, (folder, name, data) in enumerate(files, start=1)
    ]
    return _make_table(
        dict(
            file_id=WHOLE,
            folder=TEXT,
            file_name=TEXT,
            modified_at=TIME,
            file_bytes=pa.binary(),
        ),
        rows,
    )


def raw_workbooks() -> pa.Table:
    details = [4000000001, " valve ", None, "EA", 1.5, "A"]
    workbooks = [
        workbook(
            [
                RAW_HEADER,
                [*details, 45292.25, -3],
                [],
                [None, "x", None, None, None, None, "pending", "2d"],
            ]
        ),
        workbook(
            [
                [" Item ", " #Requisition", "Data Type", "requisition date\t"],
                ["I1", " -2 ", "old", "2024-01-02"],
            ]
        ),
        workbook(
            [
                [*RAW_HEADER[:6], "Posted", "Amount", "Data Type"],
                [*details, 3_000_000, "1e1"],
            ],
            shared=False,
        ),
        workbook([[*RAW_HEADER, " Item"], [1]]),
        workbook([RAW_HEADER[:7], [1]]),
        workbook([[*RAW_HEADER[:6], "#Requisition", "Posted"], [1]]),
        workbook([["requisition date", "Item", "#Requisition"], [1]]),
        workbook([]),
        workbook([RAW_HEADER])[:200],
        workbook([RAW_HEADER]),
    ]
    rows = [
        (n, "data.xlsx", at_hour(date(2025, 1, n)), content)
        for n, content in enumerate(workbooks, start=1)
    ]
    return _make_table(
        dict(
            workbook_id=WHOLE, file_name=TEXT, modified_at=TIME, file_bytes=pa.binary()
        ),
        rows,
    )


def _random_metadata(rng: random.Random) -> tuple:
    return (
        rng.choice([1, 2, None]),
        rng.choice(NOTES),
        at_hour(date(2025, 6, rng.randint(1, 28))),
    )


def _make_table(column_types: dict, rows: list[tuple]) -> pa.Table:
    return pa.table(
        [list(values) for values in zip(*rows)], schema=pa.schema(column_types)
    )
