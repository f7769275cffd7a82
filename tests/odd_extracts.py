"""Small synthetic extracts with a high density of edge cases.

Values are sampled from short lists so that nulls, duplicate rows, duplicate keys and ties
occur frequently.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.extracts import EXTRACT_SPECS

INT32_MAX = 2**31 - 1

DAYS = [None] + [date.fromisoformat(day) for day in """
        1970-01-01 2020-05-15 2020-09-30 2020-10-01 2020-12-31 2021-01-01 2021-02-01 2021-02-28
        2021-04-30 2021-05-01 2021-05-01 2021-05-15 2021-05-31 2021-06-01 2021-06-30 2021-07-31
        2021-08-01 2021-08-02 2021-10-15 2021-11-16 2021-12-31 2022-01-01 2022-01-31 2099-12-31
    """.split()]
REGIONS = (
    ["R001"] * 5
    + ["R002"] * 3
    + ["R003", "r001", "R001 ", "", "𝔘", "￮", "R" * 40, None]
)
CHANNELS = ["1"] * 5 + ["2"] * 3 + ["4", "01", "X", "", None]
MATERIALS = (
    ["1"] * 4
    + ["2", "3", "4", "5", "6", "7"] * 3
    + [
        "10",
        "007",
        " 7 ",
        "+7",
        "-3",
        "5000000000",
        "99",
        "7.0",
        "1e6",
        "7\n",
        "\t7",
        "٧",
        "",
        "9" * 20,
        None,
    ]
)
DIRECTIONS = ["01"] * 3 + ["02"] * 2 + ["1", " 2", "3", "5000000000", "x", "", None]
QUANTITIES = [1] * 6 + [2, 2, 3, 11, 0, -1, -2, None, None]
NAMES = [
    "Чай",
    "Tea; green",
    'Mug "XL"',
    '"',
    '""',
    "",
    " ",
    " padded ",
    "a\\",
    'a\\"b',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "Яя Ёё Zz é 🌿",
    "\\N",
    "null",
    "long " * 3000,
    None,
]

# Valid CSV lines and deliberately malformed ones, mixed together in the generated files.
VALID_PRODUCT_LINES = [
    "1;1;1;A;1;Tea",
    "1;1;1;A;1;Tea",
    '1;1;1;A;1;"Tea"',
    "2;;;;;",
    '2;;;"";;""',
    '" 3 ";+1;-0;ЯЯЯЯ;1; x ',
    '3;1;1;🌿🌿🌿🌿;1;"a;b ""c"" \\"',
    ";1;1;A;1;no code",
    "4;1;1;A;1;" + "x" * 9000,
]
INVALID_PRODUCT_LINES = [
    "",
    " ",
    '5;1;1;A;1;"open',
    '5;1;1;A;1;in"side',
    '5;1;1;A;1; "late"',
    "5;1;1;A;1",
    "5;1;1;A;1;x;y",
    "5;2147483648;1;A;1;x",
    "5;1.0;1;A;1;x",
    '"";1;1;A;1;x',
    "5;1;1;ABCDE;1;x",
    "٥;1;1;A;1;x",
]
VALID_PRICE_LINES = [
    "1;R001;1;10",
    "1;R001;1;-2147483648",
    "2;R001;2;",
    '"3";"";"1";" 7 "',
    '7;"R;1";"""";5',
]
INVALID_PRICE_LINES = [
    "",
    ";;;",
    "x;TOOLONG;;",
    "1;;1;5",
    "1;R001 ;1;5",
    "1;R001;12;x",
    '1;R001;1;""',
    '1;"R001;1;5',
    "1;R001;1",
    '1;"R"1;1',
    "9223372036854775808;R001;1;5",
    "material;region;distr_chan;price",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_extracts(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per extract. Tables missing from ``tables`` are written empty."""
    for name, spec in EXTRACT_SPECS.items():
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.data_type]) for field in spec.fields]
        )
        records = [
            dict(zip(spec.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_rows(count: int, *column_values: Sequence) -> list[tuple]:
        rows = [
            tuple(rng.choice(values) for values in column_values) for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def add_ids(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample(range(-20, 5 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def build_csv_rows(
        name: str, day: date, lines: list[str], start: int = 1
    ) -> list[tuple]:
        return [
            (name, day, line_no, line)
            for line_no, line in enumerate(["header", *lines], start)
        ]

    receipt_ids = ["", " ", "ч-1", "x" * 300] + [f"c{number}" for number in range(110)]
    quantities = QUANTITIES * 9 + [INT32_MAX, -INT32_MAX - 1]
    line_values = [DAYS, REGIONS, MATERIALS, CHANNELS, quantities]
    sales = random_rows(
        1500, *line_values, receipt_ids, ["1", "2", "3", "4", "5", "6", "01", ""]
    )
    timestamps = [
        datetime(2021, 5, 31, 22) + timedelta(minutes=15 * step) for step in range(24)
    ]
    timestamps += [
        timestamp + timedelta(microseconds=1) for timestamp in timestamps[::3]
    ]
    changes = add_ids(
        random_rows(
            40,
            timestamps,
            *line_values,
            receipt_ids[:12] + ["new", None],
            ["1", "2", None],
        )
    )
    material_ids = [1, 2, 3, 4, 5, 6, 7, 10, -3, 5_000_000_000]
    directions = [1, 1, 2, None]
    log_types = ["INFO", "ERROR", "error"]
    messages = [
        "Start a",
        "Start a",
        "Start ",
        "start a",
        "End a",
        "End a",
        "End ",
        "End b",
        "",
        "7 rows inserted",
        "007 rows inserted",
        "7 rows inserted\n",
        "1" * 19 + " rows inserted",
    ]
    march, april, may, june, july = (date(2021, month, 1) for month in range(3, 8))
    return {
        "receipt_lines": sales,
        "receipt_reload": rng.sample(sales, 1400)
        + random_rows(60, *line_values, receipt_ids, ["1", "9"]),
        "receipt_changes": changes + changes[:10],
        "plan_lines": random_rows(
            900, DAYS, REGIONS + ["R021"], DIRECTIONS, quantities + [80] * 30, CHANNELS
        ),
        "products": [
            (*attributes, name)
            for name, attributes in zip(
                NAMES * 2,
                random_rows(
                    20,
                    material_ids + [None],
                    [1, None],
                    [5, 6, None],
                    ["a", "я", "", None],
                    directions,
                ),
            )
        ],
        "prices": random_rows(
            150,
            material_ids + [99],
            [region for region in REGIONS if region is not None],
            [channel for channel in CHANNELS if channel is not None],
            [None, -1, 0, 10, 11, 99, 100, 999, 1000, INT32_MAX],
        ),
        "sales_regions": [
            ("R001", "Север"),
            *random_rows(8, REGIONS, NAMES),
            (None, None),
        ],
        "channels": [("1", "Зал"), *random_rows(6, CHANNELS, NAMES), (None, None)],
        "product_csv": [
            *build_csv_rows("b.csv", march, VALID_PRODUCT_LINES),
            *build_csv_rows("a + б.csv", march, VALID_PRODUCT_LINES[::-1]),
            *build_csv_rows(
                "c.csv",
                april,
                rng.sample(VALID_PRODUCT_LINES[:5] + INVALID_PRODUCT_LINES, 17),
            ),
            *build_csv_rows("d.csv", may, []),
            *build_csv_rows("e/f.csv", june, rng.sample(VALID_PRODUCT_LINES, 8)),
            *build_csv_rows("g.csv", july, VALID_PRODUCT_LINES, start=5),
        ],
        "price_csv": [
            *build_csv_rows(
                "nine.csv", june, VALID_PRICE_LINES + INVALID_PRICE_LINES[:9]
            ),
            *build_csv_rows(
                "ten.csv", june, INVALID_PRICE_LINES[2:] + VALID_PRICE_LINES
            ),
            *build_csv_rows("bare.csv", june, []),
            *build_csv_rows("old.csv", may, ["8;R001;1;5"] * 2),
        ],
        "load_logs": add_ids(
            random_rows(
                300, timestamps, log_types, messages, "aб", [True, None], ["u", None]
            )
        ),
        "log_calls": add_ids(
            random_rows(
                120,
                timestamps + [None],
                ["info", "Error", "ERROR", "ERROR", "ERROR ", "warn", "", None],
                NAMES,
                ["Замена", "ЗАМЕНА", "a ", "", None],
                ["u", "U", "v", "w", "x", "", "null", None],
            )
        ),
    }
