"""Fuzz the line regexes against field-by-field reference parsers using randomly mutated lines."""

import math
import random
from collections import Counter
from itertools import pairwise

from faultsieve.layout import SensorLayout
from faultsieve.operators import archive, exports
from faultsieve.sources.storage import create_local_dataframe
from tests.support import rows

WIDTH = 4
FUZZ_TOKENS = [*"0019.,,eE+-: \r\t\n#fx", "", "", "999", "e308", "−", "٣"]


def generate_mutated_lines(seed_lines, count=20_000):
    rng = random.Random(1)
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = line[:pos] + rng.choice(FUZZ_TOKENS) + line[pos + rng.randrange(2) :]
        yield line


def is_digits(text):
    return text.isascii() and text.isdigit()


def is_number(text):
    try:
        return set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
    except ValueError:
        return False


def get_export_rejection_reason(fields):
    checks = {
        "blank": fields != [""],
        "width": len(fields) == WIDTH + 2,
        "id": is_digits(fields[0]) and len(fields[0]) <= 18,
        "response": fields[-1] in ("0", "1"),
        "reading": all(field == "" or is_number(field) for field in fields[1:-1]),
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def parse_archive_line(line):
    label, *tokens = [
        token for token in line.partition("#")[0].replace("\t", " ").split(" ") if token
    ] or [None]
    pairs = [token.partition(":")[::2] for token in tokens]
    if label not in ("0", "1") or not all(
        is_digits(index) and is_number(value) for index, value in pairs
    ):
        return None
    indexes = [int(index) for index, _ in pairs]
    if all(
        previous < current for previous, current in pairwise([0, *indexes, WIDTH + 1])
    ):
        return int(label), indexes, [float(value) for _, value in pairs]
    return None


def test_export_parsing_matches_reference(spark):
    lines = list(
        generate_mutated_lines(
            [
                "17,0.5,,-2e-3,,1",
                " 4 ,,,,1.7e308, 0\r",
                "9" * 18 + ",+.5,3.,0,1E+12,0",
                " ",
            ]
        )
    )
    split_lines = [[field.strip(" \r") for field in line.split(",")] for line in lines]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id bigint, line_text string"
    ).selectExpr("*", "2 as line_no")
    validated_df = exports.validate_lines(lines_df, WIDTH)

    reasons = [get_export_rejection_reason(fields) for fields in split_lines]
    assert len(Counter(reasons)) == 6
    assert rows(validated_df.select("line_id", "reason")) == list(enumerate(reasons))

    layout = SensorLayout(tuple(f"l0_s0_f{i}" for i in range(WIDTH)))
    units_df = exports.line_units(
        exports.valid_lines(validated_df), layout, keep=["line_id"]
    )
    assert rows(units_df.select("line_id", "id", *layout.columns, "response")) == [
        (
            line_id,
            int(fields[0]),
            *(float(field) if field else None for field in fields[1:]),
        )
        for line_id, fields in enumerate(split_lines)
        if reasons[line_id] is None
    ]


def test_archive_parsing_matches_reference(spark):
    lines = list(
        generate_mutated_lines(
            ["1 1:0.5 3:-2e-3 4:0", "0\t02:1.7e308 # note", "0", " 1  2:+.5 3:3. "]
        )
    )
    parsed_df = archive.parse_lines(
        create_local_dataframe(
            spark, enumerate(lines), "line_no bigint, line_text string"
        ),
        WIDTH,
    )
    expected = [
        (line_no, *unit)
        for line_no, line in enumerate(lines)
        if (unit := parse_archive_line(line))
    ]
    assert 0.2 < len(expected) / len(lines) < 0.8
    assert rows(archive.get_valid_units(parsed_df)) == expected


def test_validates_very_long_lines_without_stack_overflow(spark):
    lines = [
        "1 " + "1:2 " * 200_000,
        "1,0." + "3" * 500_000 + ",,,,0",
        "1," + "1," * 200_000 + "0",
    ]
    lines_df = create_local_dataframe(
        spark, enumerate(lines, start=2), "line_no bigint, line_text string"
    )
    validated_df = exports.validate_lines(lines_df, WIDTH)
    assert rows(validated_df.select("line_no", "reason")) == [
        (2, "width"),
        (3, None),
        (4, "width"),
    ]
    assert rows(
        exports.validate_lines(lines_df, 200_000).filter("line_no = 4").select("reason")
    ) == [(None,)]
    assert rows(archive.parse_lines(lines_df, WIDTH).select("line_no", "reason"))[
        0
    ] == (2, "index")
