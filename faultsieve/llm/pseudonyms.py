"""Replace personal identifiers, dates and email addresses with keyed, format-preserving pseudonyms.

A value is replaced only if it passes validation for its PII type, and its pseudonym passes the same validation. The
mapping is a permutation determined solely by the secret. Equal values therefore stay linkable across documents, runs
and formatting variants, distinct values never collide, and no lookup table is built or shuffled. Names, street
addresses, and email addresses whose local part or domain has no ASCII letter or digit are not detected.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from faultsieve.llm.feistel import FeistelPermutation

YEAR_RANGE = range(1900, 2100)

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, stop: int>>"
# Prefilter: every supported PII value contains one of these characters and fits on a single line.
_PII_HINT_PATTERN = "[0-9@]"
_CANDIDATE_LINE_PATTERN = re.compile(f"^.*{_PII_HINT_PATTERN}.*", re.MULTILINE)
# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_CALLING_CODE_PATTERN = re.compile(
    r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
# Calling codes by national number length, for fixed-length numbering plans.
_NATIONAL_NUMBER_LENGTHS = {
    8: "45 47 65 216 356 357 370 371 502 503 504 505 506 598 852 853 965 968 973 974",
    9: "27 31 33 34 40 41 48 56 61 94 212 233 254 255 256 351 375 380 420 421 966 994 995 998",
    10: "1 7 30 44 52 57 58 90 91 98",
}
_MIN_NATIONAL_DIGITS = 7
# Country codes by IBAN length (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join([*_MONTHS, 'Sept', *_SHORT_MONTHS])})"
# Try known lengths first so that the end of a match does not depend on the text that follows it.
_IBAN_PATTERN = "|".join(
    [
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ]
    + [r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
)
_PHONE_DIGIT_PATTERN = r"(?:[ .()-]{0,2}\d)"
_INTERNATIONAL_PHONE_PATTERN = "|".join(
    [
        rf"(?:{codes.replace(' ', '|')})(?: ?\(0\))?{_PHONE_DIGIT_PATTERN}{{{length}}}"
        for length, codes in _NATIONAL_NUMBER_LENGTHS.items()
    ]
    + [rf"[2-9]{_PHONE_DIGIT_PATTERN}{{7,14}}"]
)
# Reject a match whose last four digits are actually the start of a date or card number.
_NO_MORE_GROUPS_LOOKAHEAD = r"(?!-\d|(?: \d{4}){3}\b(?! \d{4}))"


@dataclass(frozen=True)
class PiiFormat:
    """A detection pattern and pseudonymization function for one PII format.

    ``pseudonym`` receives a match whose ``value`` group captures ``pattern``, and returns None if the value is invalid.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[re.Match, FeistelPermutation], str | None]

    @cached_property
    def finder(self) -> re.Pattern:
        """Compiled regex that matches values that are not part of a longer word or decimal number.

        Matches may overlap, so an invalid candidate cannot hide a valid one.
        """
        return re.compile(
            rf"(?<!\w)(?<!\d\.)(?=(?P<value>{self.pattern})(?:T\d|(?!\w|(?<=\d)\.\d)))",
            re.ASCII,
        )


def _pseudonymize_card(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a card number that passes the Luhn check.

    The first digit identifies the card network; it may have any value and is preserved. An all-zero number is a
    placeholder, so it is neither replaced nor produced as a pseudonym.
    """
    network_digit, *account, check_digit = _extract_digits(match["value"])
    if {network_digit, *account} == {"0"} or _luhn_check_digit(
        [network_digit, *account]
    ) != check_digit:
        return None
    while True:
        account = permutation.of_symbols(
            f"card {network_digit}", account, [string.digits] * len(account)
        )
        if {network_digit, *account} != {"0"}:
            return _replace_alphanumerics(
                match["value"],
                [network_digit, *account, _luhn_check_digit([network_digit, *account])],
            )


def _pseudonymize_phone(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a phone number, preserving its calling code.

    A number without a calling code must be North American, and maps to the same digits as its +1 form.

    With variable-length numbering plans, the match may include digits from an adjacent number. Each digit beyond the
    minimum length therefore depends only on the preceding digits, so extra digits do not change the pseudonym of the
    phone number itself.
    """
    value = match["value"]
    digits = _extract_digits(match["value"])
    calling_code = (
        _CALLING_CODE_PATTERN.match(digits)[0]
        if value.startswith("+")
        else digits[:-10]
    )
    national_number = digits[len(calling_code) :]
    expected_length = next(
        (
            length
            for length, codes in _NATIONAL_NUMBER_LENGTHS.items()
            if (calling_code or "1") in codes.split()
        ),
        None,
    )
    trunk_prefix = (
        "0"
        if "(0)" in value
        and national_number.startswith("0")
        and len(national_number) - 1 == expected_length
        else ""
    )
    national_number = national_number.removeprefix(trunk_prefix)
    leading_digits = (
        national_number
        if len(national_number) == expected_length
        else national_number[:_MIN_NATIONAL_DIGITS]
    )
    alphabets = [string.digits] * len(leading_digits)
    if calling_code in ("", "1"):
        if national_number[0] in "01" and not value.startswith("+"):
            return None
        for index in (0, 3):
            alphabets[index] = "01" if national_number[index] in "01" else "23456789"
    permuted = permutation.of_symbols(
        f"phone {calling_code or 1}", leading_digits, alphabets
    )
    for digit in national_number[len(leading_digits) :]:
        plaintext_prefix = (
            "".join(permuted)
            if permutation.reverse
            else national_number[: len(permuted)]
        )
        permuted += permutation.of_symbols(
            f"phone {calling_code} {plaintext_prefix}", digit, [string.digits]
        )
    return _replace_alphanumerics(value, [*calling_code, *trunk_prefix, *permuted])


def _pseudonymize_ssn(match: re.Match, permutation: FeistelPermutation) -> str | None:
    fields = [int(field) for field in re.split("[ -]", match["value"])]
    valid_ranges = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    if not all(
        field in values for field, values in zip(fields, valid_ranges, strict=True)
    ):
        return None
    return _replace_alphanumerics(
        match["value"],
        "{:03}{:02}{:04}".format(*permutation.of_symbols("ssn", fields, valid_ranges)),
    )


def _pseudonymize_ip_address(
    match: re.Match, permutation: FeistelPermutation
) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    fields = match["value"].split(".")
    octets = list(map(int, fields))
    if max(octets) > 255:
        return None
    alphabets = [
        (range(10), range(10, 100), range(100, 256))[len(str(octet)) - 1]
        for octet in octets
    ]
    permuted_octets = permutation.of_symbols("ip", octets, alphabets)
    return ".".join(
        str(octet).zfill(len(field))
        for octet, field in zip(permuted_octets, fields, strict=True)
    )


def _pseudonymize_iban(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize an IBAN that passes the mod-97 check, preserving its country code."""
    iban = match["value"].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        not 15 <= len(iban) <= 34
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_within_char_classes(permutation, f"iban {country}", account)
    return _replace_alphanumerics(
        match["value"], country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_email(match: re.Match, permutation: FeistelPermutation) -> str:
    """Pseudonymize an email address, preserving its top-level domain.

    The local part and domain are permuted separately, so addresses that share a domain still share one afterwards.
    """
    local_part, domain = match["value"].split("@")
    domain_name, _, tld = domain.rpartition(".")
    permuted_name = _permute_within_char_classes(permutation, "domain", domain_name)
    plaintext_domain = (
        f"{permuted_name if permutation.reverse else domain_name}.{tld}".lower()
    )
    return f"{_permute_within_char_classes(permutation, f'mailbox {plaintext_domain}', local_part)}@{permuted_name}.{tld}"


def _date(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a valid calendar date.

    A day after the 12th maps to another day after the 12th, so it is never misparsed as the month.
    """
    fields = ["year", "month", "day"]
    has_month_name = not match["month"].isdigit()
    if (
        not has_month_name
        and int(match["month"]) > 12
        and match.start("month") < match.start("day") < match.start("year")
    ):
        fields = ["year", "day", "month"]
    year, month, day = (match[field] for field in fields)
    try:
        parsed_date = date(
            int(year),
            _SHORT_MONTHS.index(month[:3]) + 1 if has_month_name else int(month),
            int(day),
        )
    except ValueError:
        return None
    if parsed_date.year not in YEAR_RANGE:
        return None

    candidate_dates = _list_dates(parsed_date.day > 12)
    permuted_date = candidate_dates[
        permutation.of_number(
            "date", bisect_left(candidate_dates, parsed_date), len(candidate_dates)
        )
    ]
    if has_month_name:
        month_names = _MONTHS if month in _MONTHS else _SHORT_MONTHS
        formatted_fields = [
            str(permuted_date.year),
            month_names[permuted_date.month - 1],
            str(permuted_date.day).zfill(1 + day.startswith("0")),
        ]
    else:
        formatted_fields = [
            str(permuted_date.year),
            str(permuted_date.month).zfill(len(month)),
            str(permuted_date.day).zfill(len(day)),
        ]
    ordered_fields = iter(
        [
            text
            for _, text in sorted(
                zip(map(match.start, fields), formatted_fields, strict=True)
            )
        ]
    )
    return re.sub(r"\w+", lambda _: next(ordered_fields), match["value"])


PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+\-À-ɏ]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("iban", rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN_PATTERN})", _pseudonymize_iban),
    PiiFormat("phone", rf"\+(?:{_INTERNATIONAL_PHONE_PATTERN})", _pseudonymize_phone),
    PiiFormat(
        "phone",
        r"(?<!\d-)(?:1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}(?!-\d)",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        r"(?<!\d-)\d{3} \d{3} \d{4}" + _NO_MORE_GROUPS_LOOKAHEAD,
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ssn",
        r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-\d)|(?<!\d-)\d{3} \d\d \d{4}"
        + _NO_MORE_GROUPS_LOOKAHEAD,
        _pseudonymize_ssn,
    ),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat(
        "date",
        r"(?P<year>\d{4})(?P<mark>[-/.])(?P<month>\d\d?)(?P=mark)(?P<day>\d\d?)",
        _date,
    ),
    PiiFormat("date", r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})", _date),
    PiiFormat(
        "date",
        r"(?P<month>\d\d?)(?P<mark>[-/])(?P<day>\d\d?)(?P=mark)(?P<year>\d{4})",
        _date,
    ),
    PiiFormat(
        "date", rf"{_MONTH_NAME_PATTERN}\.? (?P<day>\d\d?),? (?P<year>\d{{4}})", _date
    ),
    PiiFormat(
        "date", rf"(?P<day>\d\d?) {_MONTH_NAME_PATTERN},? (?P<year>\d{{4}})", _date
    ),
)


def pseudonymize_text(text: Column, secret: str, reverse: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and its ``spans`` (``kind``, ``start``, ``stop``), in code points.

    Text with no valid PII, including null or empty text, is returned unchanged with no spans. When values overlap, the
    earliest takes precedence, then the longest. Only dates can change length. Ambiguous dates with slashes or hyphens
    are parsed month first. Pass ``reverse`` with the same secret to recover the original values.
    """
    permutation = FeistelPermutation(secret, reverse)
    schema = StructType.fromDDL(_RESULT_SCHEMA)

    @arrow_udf(schema)
    def replace_pii(candidate_texts: pa.Array) -> pa.Array:
        results = [
            (
                replace_pii_values(text.as_py(), permutation)
                if text.is_valid
                else (None, [])
            )
            for text in candidate_texts
        ]
        return pa.array(results, to_arrow_type(schema))

    replaced = replace_pii(when(text.rlike(_PII_HINT_PATTERN), text))
    return struct(
        coalesce(replaced["text"], text).alias("text"), replaced["spans"].alias("spans")
    )


def pseudonymize_documents(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize the ``text`` column and recompute ``n_chars`` where it is present and non-null.

    Rows are transformed independently, so duplicate rows remain identical and empty input produces empty output.
    """
    pseudonymized = docs.withColumn(
        "text", pseudonymize_text(col("text").cast("string"), secret)["text"]
    )
    if "n_chars" not in docs.columns:
        return pseudonymized
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized.withColumn(
        "n_chars", when(col("n_chars").isNotNull(), coalesce(length, "n_chars"))
    )


def replace_pii_values(
    text: str, permutation: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace the PII values in a string, returning the new text and the spans of the pseudonyms."""
    replacements = [
        (*match.span("value"), pii_format.kind, pseudonym)
        for line in _CANDIDATE_LINE_PATTERN.finditer(text)
        for pii_format in PII_FORMATS
        for match in pii_format.finder.finditer(text, *line.span())
        if (pseudonym := pii_format.pseudonym(match, permutation))
    ]
    parts, spans, cursor, offset = [], [], 0, 0
    for start, stop, kind, pseudonym in sorted(
        replacements, key=lambda replacement: (replacement[0], -replacement[1])
    ):
        if start >= cursor:
            parts += [text[cursor:start], pseudonym]
            spans.append((kind, start + offset, start + offset + len(pseudonym)))
            cursor = stop
            offset = offset + len(pseudonym) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_alphanumerics(value: str, symbols: Iterable[str]) -> str:
    """Replace ASCII letters and digits with ``symbols`` in order, preserving separators and capitalization."""
    symbols = iter(symbols)
    return re.sub(
        "[A-Za-z0-9]",
        lambda char_match: (
            next(symbols).upper() if char_match[0].isupper() else next(symbols)
        ),
        value,
    )


def _permute_within_char_classes(
    permutation: FeistelPermutation, tweak: str, value: str
) -> str:
    """Map letters to letters and digits to digits, case-insensitively."""
    symbols = [symbol.lower() for symbol in re.findall("[A-Za-z0-9]", value)]
    alphabets = [
        string.digits if symbol.isdigit() else string.ascii_lowercase
        for symbol in symbols
    ]
    return _replace_alphanumerics(
        value, permutation.of_symbols(tweak, symbols, alphabets)
    )


def _luhn_check_digit(digits: list[str]) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


@cache
def _list_dates(beyond_twelfth: bool) -> list[date]:
    days = map(
        date.fromordinal,
        range(
            date(YEAR_RANGE.start, 1, 1).toordinal(),
            date(YEAR_RANGE.stop, 1, 1).toordinal(),
        ),
    )
    return [day for day in days if (day.day > 12) == beyond_twelfth]
