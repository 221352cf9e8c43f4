"""Small edge-case tables. All data, including the corrupted lines, is synthetic and exists only for the tests."""

import random
from datetime import UTC, datetime

import pyarrow as pa

HUGE_ID = 2**40 + 7
TRAIN_IDS = [-3, 0, *range(2, 60, 2), HUGE_ID]
TEST_IDS = [*range(1, 30, 2), HUGE_ID + 1]
FILE_NAMES = [
    "a",
    "A",
    "b (copy) [1].csv",
    "révision",
    "_hidden",
    "50% + more/less",
    "\U0001f600",
    "～",
]

VALID_NUMBERS = [
    "0",
    "-0.0",
    "+1.",
    ".5",
    "1e3",
    "2.5E-3",
    "007",
    "1e-999",
    "0e999",
    "1e308",
    "0." + "1" * 400,
]
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "0.5f",
    "−1",
    "1e999",
    "-1e+309",
    "9" * 400,
    ".",
    "-",
    "1e",
    "0x10",
    "٣",
    "1..2",
]


def build(schemas: dict[str, pa.Schema]) -> dict[str, pa.Table]:
    rng = random.Random(7)
    numeric_cols = schemas["test_numeric"].names[1:]
    date_cols = schemas["test_date"].names[1:]

    def make_wide_rows(ids, columns, values):
        return [
            {
                "id": id_,
                **{c: rng.choice(values) for c in columns if rng.random() < 0.5},
            }
            for id_ in ids
        ]

    def make_categorical_rows(ids, codes):
        rows = [
            {"id": id_, "col_no": col_no, "code": rng.choice(codes)}
            for id_ in ids
            for col_no in (1, 2, 10, 900)
            if rng.random() < 0.6
        ]
        return rows + rows[::3]

    def make_prediction_rows(ids):
        responses = [0, 0, 0, 1, 1, 1, None, 2, -1]
        rows = [
            {"file_name": name, "id": id_, "response": rng.choice(responses)}
            for name in FILE_NAMES
            for id_ in [*ids[2:], 999]
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        return [*rows, {"file_name": "silent", "id": ids[3], "response": None}]

    values = [0.0, -0.0, 0.125, -0.5, 1e-7, 3e9]
    timestamps = [0.0, 0.99, 1.0, 2.5, 3.0, 5.25, 6.0, 9.5, 20.0]
    train_numeric = [
        *make_wide_rows(
            TRAIN_IDS[1:],
            numeric_cols[:12] + numeric_cols[29:31] + numeric_cols[-2:],
            values,
        ),
        {"id": -3},
    ]
    for i, row in enumerate(train_numeric):
        row["response"] = int(i % 8 == 0)
    shared_date_cols = (
        date_cols[:7] + date_cols[19:20] + date_cols[28:30] + date_cols[-1:]
    )

    rows_by_table = {
        "train_numeric": train_numeric,
        "test_numeric": [
            *make_wide_rows(TEST_IDS[1:], numeric_cols[:16], values),
            {"id": 1},
        ],
        # Unit 501 has no label and is the only unit at its last station. Unit 2 has a row with no timestamps.
        "train_date": [
            *make_wide_rows([*TRAIN_IDS[3:], 500], shared_date_cols, timestamps),
            {"id": 501, date_cols[50]: 4.0},
            {"id": 2},
        ],
        "test_date": make_wide_rows(
            [*TEST_IDS[2:], 601],
            [*shared_date_cols, date_cols[50], date_cols[70]],
            [*timestamps, 100.0],
        ),
        "train_categorical": [
            *make_categorical_rows(
                [*TRAIN_IDS[2:], 502], [0, 0, -2, 9, 10, 2**35, None]
            ),
            {"id": 503, "col_no": 5, "code": None},
        ],
        "test_categorical": [
            *make_categorical_rows([*TEST_IDS[1:], 601], [0, -7, 9, 11, None]),
            {"id": 3, "col_no": 5, "code": 1},
            {"id": 603, "col_no": 1, "code": None},
        ],
        "sample_submission": [
            {"id": id_, "response": 0}
            for id_ in [*TEST_IDS[:5], *TEST_IDS[6:], 601, 605]
        ],
        "submission_files": make_prediction_rows(TEST_IDS),
        "backtest_files": make_prediction_rows(TRAIN_IDS),
        "csv_lines": _make_export_rows(schemas["train_numeric"].names),
        "svm_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(_make_archive_lines())
        ],
    }
    return {
        name: pa.Table.from_pylist(rows, schemas[name])
        for name, rows in rows_by_table.items()
    }


def make_export_line(id_, *readings, response="0"):
    return ",".join([str(id_), *readings, *[""] * (240 - len(readings)), response])


def _make_export_rows(column_names):
    header = ",".join(column_names)
    early = datetime(2031, 3, 1, 23, 59, tzinfo=UTC)
    late = datetime(2031, 3, 2, 0, 0, tzinfo=UTC)
    duplicate_id_lines = [make_export_line(2, "1"), make_export_line(2, "2")]
    files = [
        (
            "new.csv",
            late,
            [
                header.upper() + "\r",
                *duplicate_id_lines,
                make_export_line(700, "3"),
                header,
            ],
        ),
        (
            "old.csv",
            early,
            [
                header.replace(",", " , "),
                make_export_line("002", "9"),
                make_export_line(4, response="1"),
            ],
        ),
        (
            "NEW.csv",
            early,
            [
                header.replace("response", "reſponse"),
                make_export_line(" 700\r", " 5 ", response="1\r"),
            ],
        ),
        ("header only.csv", late, [header]),
        (
            "no header.csv",
            late,
            [
                None,
                None,
                "",
                " \r",
                "\t",
                ",",
                make_export_line(6)[:50],
                make_export_line(6) * 40,
            ],
        ),
        (
            "ids.csv",
            early,
            [
                "id",
                *(
                    make_export_line(id_)
                    for id_ in ["", "-1", "1.0", "9" * 18, "9" * 19, "٣", "1 2"]
                ),
            ],
        ),
        (
            "labels.csv",
            early,
            [
                "",
                *(
                    make_export_line(8, response=invalid)
                    for invalid in ["", "2", "01", "1.0", "1\n", "\t1"]
                ),
            ],
        ),
        ("numbers.csv", late, [header, make_export_line(702, *VALID_NUMBERS)]),
        (
            "faults.csv",
            late,
            [
                header,
                *(
                    make_export_line(704, "1", invalid)
                    for invalid in [*INVALID_NUMBERS, "1 2", "\t1", "1\n"]
                ),
            ],
        ),
    ]
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "exported_at": exported_at,
            "line_text": text,
        }
        for name, exported_at, texts in files
        for line_no, text in enumerate(texts, start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _make_archive_lines():
    valid = [
        "0",
        "1 # nothing",
        "1 1:0 240:2",
        "1 1:0 240:2",
        " 0\t\t003:1  7:-2#x 9:9 ",
        "0 1:1 #a\nb",
    ]
    blank_or_comment = [None, "", " \t", "# comment"]
    malformed = [
        "2 1:1",
        "+1 1:1",
        "1:1",
        "0 1",
        "0 1:",
        "0 :1",
        "0 1:1:1",
        "0 1:1\r",
        "0 1:1\n",
        "0 +1:1",
        "01",
    ]
    invalid_indices = [
        "0 0:1",
        "0 241:1",
        "0 2:1 2:1",
        "0 3:1 2:1",
        "0 99999999999999999999:1",
        "0 4294967297:1",
    ]
    return [
        *valid,
        *blank_or_comment,
        *malformed,
        *invalid_indices,
        *(f"1 5:{number}" for number in VALID_NUMBERS + INVALID_NUMBERS),
    ]
