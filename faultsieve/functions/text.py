"""Parsing and validation for the two raw line formats: wide CSV exports and the sparse LIBSVM text archive.

Spark's built-in readers are too permissive (they accept ``NaN`` and ``0.5f`` as numbers), and its LIBSVM
reader drops explicit zeros. All quantifiers are possessive, so a long malformed line is rejected in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    octet_length,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
UNIT_ID_PATTERN = r"[0-9]{1,18}+"
LABEL_PATTERN = r"[01]"
PADDING_PATTERN = r"[ \r]*+"

# Fast path: these numbers are too short to overflow, so a line containing only them can be validated without parsing.
SHORT_NUMBER_PATTERN = r"-?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def csv_field_count(line: Column) -> Column:
    """Count the comma-separated fields, returning 0 for a null or blank line."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.isNull() | matches_fully(line, PADDING_PATTERN), 0).otherwise(
        comma_count + 1
    )


def csv_structure_error(line: Column, width: int) -> Column:
    """Return the first structural error, or null if the line has an id, ``width`` arbitrary fields and a label."""
    field_count = csv_field_count(line)
    return (
        when(
            field_count != width + 2, when(field_count == 0, "blank").otherwise("width")
        )
        .when(
            ~matches_fully(
                substring_index(line, ",", 1),
                PADDING_PATTERN + UNIT_ID_PATTERN + PADDING_PATTERN,
            ),
            "id",
        )
        .when(
            ~matches_fully(
                substring_index(line, ",", -1),
                PADDING_PATTERN + LABEL_PATTERN + PADDING_PATTERN,
            ),
            "response",
        )
    )


def csv_validation_error(line: Column, width: int) -> Column:
    """Return the error code for a data line ('blank', 'width', 'id', 'response' or 'reading'), or null if valid."""
    parses_as_finite = _all_fields_match(line, NUMBER_PATTERN) & ~_has_infinity(
        parse_csv_readings(line, width)
    )
    has_valid_readings = (
        _all_fields_match(line, SHORT_NUMBER_PATTERN) | parses_as_finite
    )
    return coalesce(
        csv_structure_error(line, width), when(~has_valid_readings, "reading")
    )


def parse_csv_id(line: Column) -> Column:
    return _trim_padding(substring_index(line, ",", 1)).try_cast("bigint")


def parse_csv_label(line: Column) -> Column:
    return _trim_padding(substring_index(line, ",", -1)).try_cast("int")


def extract_csv_reading_fields(line: Column, width: int) -> Column:
    """Extract the fields between the id and the label. Assumes a valid line, in which spaces are always padding."""
    unpadded = replace(replace(line, lit(" ")), lit("\r"))
    return F.slice(split(unpadded, ","), 2, width)


def parse_csv_readings(line: Column, width: int) -> Column:
    """Parse the non-empty readings of a valid line into an array of doubles."""
    return array_remove(extract_csv_reading_fields(line, width), "").try_cast(
        "array<double>"
    )


def csv_header_matches(line: Column, column_names: list[str]) -> Column:
    """Check whether the header lists exactly these lowercase column names, ignoring padding and ASCII case."""
    unpadded = array_join(transform(split(line, ","), _trim_padding), ",")
    return coalesce(
        matches_fully(line, r"\p{ASCII}*+")
        & (lower(unpadded) == ",".join(column_names)),
        lit(False),
    )


def clean_svm_line(line: Column) -> Column:
    """Strip the comment and any leading or trailing spaces and tabs from a LIBSVM line."""
    return btrim(substring_index(line, "#", 1), lit(" \t"))


def tokenize_svm_line(line: Column) -> Column:
    """Split a LIBSVM line into ``[label, index, value, index, value, ...]``, or return null if it is malformed."""
    content = clean_svm_line(line)
    is_well_formed = matches_fully(
        content, rf"{LABEL_PATTERN}(?:[ \t]++[0-9]++:{NUMBER_PATTERN})*+"
    )
    return when(is_well_formed, split(content, r"[ \t:]++"))


def parse_svm_row(tokens: Column) -> Column:
    """Parse well-formed tokens into a struct of ``response``, ``indexes`` and ``readings``."""
    placeholders = array_repeat(lit(0), shiftright(size(tokens), 1))
    return struct(
        get(tokens, 0).cast("int").alias("response"),
        transform(placeholders, lambda _, i: tokens[2 * i + 1].try_cast("int")).alias(
            "indexes"
        ),
        transform(placeholders, lambda _, i: tokens[2 * i + 2].cast("double")).alias(
            "readings"
        ),
    )


def svm_validation_error(row: Column, width: int) -> Column:
    """Return 'syntax', 'index' (not strictly increasing within 1..``width``) or 'number', or null for a valid row."""
    indexes = row["indexes"]
    with_sentinels = concat(array(lit(0)), indexes, array(lit(width + 1)))
    return (
        when(row["response"].isNull(), "syntax")
        .when(with_sentinels != sort_array(array_distinct(with_sentinels)), "index")
        .when(_has_infinity(row["readings"]), "number")
    )


def format_svm_line(label: Column, columns: tuple[str, ...]) -> Column:
    """Format a wide row as a LIBSVM line. Adding 0 normalizes -0.0 to 0.0."""
    pairs = ", ".join(
        f"concat('{index}:', string({name} + 0d))"
        for index, name in enumerate(columns, start=1)
    )
    return concat_ws(" ", label.cast("string"), expr(f"array({pairs})"))


def _all_fields_match(line: Column, number_pattern: str) -> Column:
    """Check that each field is empty or matches. Runs of empty fields (most of a line) are skipped in one step."""
    empty_fields_pattern = r"[, \r]*+"
    return matches_fully(
        line,
        rf"{empty_fields_pattern}(?:{number_pattern}{PADDING_PATTERN}(?:,{empty_fields_pattern}|\z))*+",
    )


def _trim_padding(field: Column) -> Column:
    return btrim(field, lit(" \r"))


def _has_infinity(values: Column) -> Column:
    return arrays_overlap(values, array(lit(float("inf")), lit(float("-inf"))))
