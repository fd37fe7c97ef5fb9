"""Format-preserving pseudonymisation of personally identifiable information (PII).

A keyed permutation replaces each value that passes its format's validation with another valid value
of the same shape. Equal values get equal pseudonyms across documents and runs, with no lookup table
or shuffle. Anyone with the key can reverse the mapping.
"""

import re
from collections.abc import Callable, Iterator
from datetime import date, datetime
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.feistel import FeistelPermutation
from waybill.llm.frames import unique_column_name
from waybill.llm.tasks import map_texts, to_strings

MIN_KEY_BYTES = 16
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Value ranges for IPv4 octets with one, two and three digits.
OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
# ISBN-13 prefixes, used to avoid mistaking ISBNs for card numbers.
ISBN_PREFIXES = ("978", "979")

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
REWRITE_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


def pseudonymise(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Pseudonymise PII in ``text`` and record the kind and span of each replacement in ``pii``.

    ``PII_FORMATS`` defines the supported kinds. Pseudonyms preserve length and separators, so the
    offsets, in code points, apply to both the input and output text. A value written in two formats
    maps to the same pseudonym in both. Set ``reverse`` to restore the original values.

    Values that fail validation are left unchanged. Null and empty texts are also unchanged and get
    an empty ``pii`` list. Duplicate rows are processed independently, and empty input gives empty
    output. Other columns are preserved.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    # Every format contains a digit or "@", so this prefilter keeps most texts in the JVM.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    rewrite_fn = partial(
        _pseudonymise_texts, FeistelPermutation(key, -1 if reverse else 1)
    )
    tmp = unique_column_name(docs, "rewrite")
    return (
        docs.withColumn(tmp, map_texts(rewrite_fn, REWRITE_TYPE, candidate_text))
        .withColumns(
            {"text": F.coalesce(f"{tmp}.text", "text"), "pii": F.col(f"{tmp}.spans")}
        )
        .drop(tmp)
    )


def _strip_separators(written: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", written)


def _restore_format(template: str, stripped: str) -> str:
    """Apply the separators and capitalisation of ``template`` to ``stripped``."""
    chars = iter(stripped)

    def replace_char(match: re.Match) -> str:
        return next(chars).upper() if match[0].isupper() else next(chars)

    return re.sub("[0-9A-Za-z]", replace_char, template)


def _permute_characters(
    stripped: str, permutation: FeistelPermutation, tweak: str
) -> str:
    """Apply the permutation, preserving each character's class: digit, lowercase or uppercase."""
    char_classes = (digits, ascii_lowercase, ascii_uppercase)
    alphabets = [
        next(chars for chars in char_classes if char in chars) for char in stripped
    ]
    return "".join(permutation.of_symbols(stripped, alphabets, tweak))


def _pseudonymise_email(written: str, permutation: FeistelPermutation) -> str:
    return _restore_format(
        written,
        _permute_characters(_strip_separators(written).lower(), permutation, "email"),
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymise_iban(written: str, permutation: FeistelPermutation) -> str | None:
    iban = _strip_separators(written)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permutation, f"iban {country}")
    return _restore_format(
        written, country + _iban_check_digits(country, account) + account
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymise_card(written: str, permutation: FeistelPermutation) -> str | None:
    number = _strip_separators(written)
    # Card numbers starting with 1 have 15 digits. Other lengths are usually epoch timestamps.
    if number[-1] != _luhn_check_digit(number[:-1]) or (
        number[0] == "1" and len(number) != 15
    ):
        return None
    if len(number) == 13 and number.startswith(ISBN_PREFIXES):
        return None
    payload = number[0] + _permute_characters(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _restore_format(written, payload + _luhn_check_digit(payload))


def _pseudonymise_ssn(written: str, permutation: FeistelPermutation) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}").fullmatch
    ssn = _strip_separators(written)
    if not is_valid_ssn(ssn):
        return None
    while True:
        ssn = _permute_characters(ssn, permutation, "ssn")
        if is_valid_ssn(ssn):
            return _restore_format(written, ssn)


def _pseudonymise_phone(written: str, permutation: FeistelPermutation) -> str | None:
    """Permute at most the last ten digits, so pseudonyms match with or without a country code."""
    number = _strip_separators(written)
    if not 8 <= len(number) <= 15:
        return None
    prefix_len = max(len(number) - 10, written.startswith("+"))
    return _restore_format(
        written,
        number[:prefix_len]
        + _permute_characters(number[prefix_len:], permutation, "phone"),
    )


def _pseudonymise_ipv4(written: str, permutation: FeistelPermutation) -> str | None:
    octets = [int(octet) for octet in written.split(".")]
    alphabets = [OCTET_RANGES[len(octet) - 1] for octet in written.split(".")]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permutation.of_symbols(octets, alphabets, "ipv4")))


def _parse_date(written: str) -> tuple[int, str] | None:
    """Return the date's ordinal and format, or None if it is invalid or out of range.

    Ambiguous slash-separated dates are parsed month first.
    """
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
        try:
            ordinal = datetime.strptime(written, date_format).toordinal()
        except ValueError:
            continue
        return (ordinal, date_format) if ordinal in DATE_ORDINALS else None
    return None


def _pseudonymise_date(written: str, permutation: FeistelPermutation) -> str | None:
    if not (parsed := _parse_date(written)):
        return None
    ordinal, date_format = parsed
    while True:
        (ordinal,) = permutation.of_symbols([ordinal], [DATE_ORDINALS], "date")
        written = date.fromordinal(ordinal).strftime(date_format)
        if _parse_date(written) == (ordinal, date_format):
            return written


class PiiFormat(NamedTuple):
    """A PII kind and its regex. ``replace`` returns a match's pseudonym, or None if invalid."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[str, FeistelPermutation], str | None]


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it cannot match inside a longer word or dotted number."""
    return re.compile(rf"(?<!\w)(?<!\d\.)(?:{pattern})(?!\w|\.\d)", re.ASCII)


# Listed in priority order: when matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}(?=[A-Za-z]{2})"
        ),
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"(?<!\+)[1-9]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}|\d{6})\1\d{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymise_ipv4
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiFormat(
        "date",
        re.compile(
            r"(?<![\w.])(?:\d{4}([-/])\d\d\1\d\d|\d\d([./])\d\d\2\d{4})(?!\d)", re.ASCII
        ),
        _pseudonymise_date,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+[1-9]\d{0,2}[ -]?(?:\(\d{1,4}\) ?)?\d{1,12}(?:[ -]\d{2,8}){0,4}"
        ),
        _pseudonymise_phone,
    ),
)

# Matches a candidate region: a run of digits or "@" signs with gaps of at most 200 characters.
_PII_CANDIDATE_PATTERN = re.compile(r"[0-9@](?:[^0-9@]{0,200}+[0-9@])*+")
# Maximum number of characters a match can extend before and after its candidate region.
_REACH_BEFORE, _REACH_AFTER = 64, 520


def _pseudonymise_texts(
    permutation: FeistelPermutation, texts: pa.Array
) -> Iterator[tuple]:
    for text in to_strings(texts):
        parts, spans, prev_end = [], [], 0
        for start, end, kind, pseudonym in sorted(
            _find_pii_replacements(text, permutation)
        ):
            parts += [text[prev_end:start], pseudonym]
            spans.append((kind, start, end))
            prev_end = end
        yield "".join([*parts, text[prev_end:]]) if spans else None, spans


def _find_pii_replacements(
    text: str, permutation: FeistelPermutation
) -> Iterator[tuple[int, int, str, str]]:
    replaced_mask = bytearray(len(text))
    for region in _PII_CANDIDATE_PATTERN.finditer(text):
        search_bounds = (
            max(region.start() - _REACH_BEFORE, 0),
            region.end() + _REACH_AFTER,
        )
        for kind, pattern, replace in PII_FORMATS:
            for match in pattern.finditer(text, *search_bounds):
                start, end = match.span()
                if (
                    start >= region.end()
                    or end <= region.start()
                    or any(replaced_mask[start:end])
                ):
                    continue
                if pseudonym := replace(match[0], permutation):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    yield start, end, kind, pseudonym
