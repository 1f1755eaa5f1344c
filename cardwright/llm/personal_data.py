"""Detect and redact personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as Luhn or mod-97 confirms them, and context words adjust the score.
Unambiguous formats are kept regardless of context; ambiguous ones need a supporting context word.
All operations are per row, so there is no shuffle, and no step is quadratic in text length or match count.
"""

from __future__ import annotations

import codecs
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    floor,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
DEFAULT_MIN_SCORE = 0.5
# Context window size on each side of a match, truncated at the adjacent match of the same pattern.
CONTEXT_CHARS = 40
CONTEXT_BOOST_POINTS = 30
CONTEXT_PENALTY_POINTS = 20


class PiiRecognizer(NamedTuple):
    """Detection rules for one PII type. Every match contains a character from ``clue``, so most texts skip the regex."""

    kind: str
    clue: str
    pattern: str
    validator: Callable[[Column], Column]
    points: int
    supporting: Sequence[str]
    doubting: Sequence[str] = ()


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(code: Column) -> Column:
    """Check ISO 7064 mod-97: move the first four characters to the end, map letters to 10-35 and expect remainder 1."""
    rotated = split(concat(substr(code, lit(5)), left(code, lit(4))), "")
    values = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _is_card(match: Column) -> Column:
    return when(
        _digit_count_validator(13, 19)(match), passes_luhn(_extract_digits(match))
    )


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_iban(match: Column) -> Column:
    return passes_mod_97(replace(match, lit(" ")))


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY DO GT HU LB PL SV",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_CARD_PATTERN = "[2-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "móvil",
    "phone",
    "tel",
    "tél",
    "telefon",
    "teléfono",
    "téléphone",
)
_REFERENCE_WORDS = ("invoice", "isbn", "order", "serial", "sku", "tracking")

# The possessive quantifiers and lookbehinds don't change what these patterns match. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        kind="email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        validator=lambda match: lit(True),
        points=90,
        supporting=("contact", "correo", "courriel", "email", "kontakt", "mail"),
    ),
    PiiRecognizer(
        kind="ip",
        clue=string.digits,
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        validator=_is_ip,
        points=70,
        supporting=("address", "client", "host", "ip", "login", "server"),
        doubting=("build", "release", "section", "version"),
    ),
    PiiRecognizer(
        kind="card",
        clue=string.digits,
        pattern="[0-9](?:[ -]?[0-9]){12,}+",
        validator=_is_card,
        points=80,
        supporting=_CARD_WORDS,
        doubting=_REFERENCE_WORDS,
    ),
    PiiRecognizer(
        kind="phone",
        clue="+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        validator=_digit_count_validator(9, 15),
        points=70,
        supporting=_PHONE_WORDS,
        doubting=_REFERENCE_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # The base patterns greedily consume an adjacent number, such as an expiry date, and then fail validation.
    PiiRecognizer(
        kind="embedded_card",
        clue=string.digits,
        pattern=f"(?<![0-9])(?:(?<=[0-9][ -]){_CARD_PATTERN}|{_CARD_PATTERN}(?=[ -][0-9]))",
        validator=_is_card,
        points=60,
        supporting=_CARD_WORDS,
        doubting=_REFERENCE_WORDS,
    ),
    PiiRecognizer(
        kind="embedded_phone",
        clue="+",
        pattern=r"\+(?=(?:[ ().-]*+[0-9]){16})[0-9](?:[ ().-]{0,2}[0-9]){8,14}?(?=\.? )",
        validator=lambda match: lit(True),
        points=50,
        supporting=_PHONE_WORDS,
        doubting=_REFERENCE_WORDS,
    ),
    PiiRecognizer(
        kind="iban",
        clue=string.digits,
        pattern=f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        validator=_is_iban,
        points=80,
        supporting=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    PiiRecognizer(
        kind="ssn",
        clue=string.digits,
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        validator=_is_ssn,
        points=35,
        supporting=("social security", "ssn", "taxpayer"),
        doubting=_REFERENCE_WORDS,
    ),
    PiiRecognizer(
        kind="local_phone",
        clue=string.digits,
        pattern=r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
        validator=lambda match: _digit_count_validator(7, 11)(match)
        & ~match.rlike(r"^\+|^[0-9]{4}-..-..$|\..*\..*\."),
        points=30,
        supporting=_PHONE_WORDS,
        doubting=_REFERENCE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end, score)`` PII matches, ordered by recognizer and then start.

    Offsets are in code points, with ``end`` exclusive. Matches of one kind are leftmost and non-overlapping, and a
    match that fails validation is not retried at a shorter length. Different kinds may overlap. Null or empty text
    has no spans. All rows, including duplicates, and all other columns are preserved; an existing ``spans`` column
    is overwritten. Empty input yields empty output.
    """
    content = col(text).cast("string")
    candidate_spans = concat(
        *(_find_spans(content, recognizer) for recognizer in recognizers)
    )
    accepted_spans = F.filter(candidate_spans, lambda span: span["score"] >= min_score)
    return docs.withColumn(
        "spans",
        _apply_prefilter(
            content,
            "".join(recognizer.clue for recognizer in recognizers),
            accepted_spans,
        ),
    )


def redact(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, and add the ``spans`` of the original text.

    Overlapping spans merge into one placeholder, named after the first. Null text and text without PII are unchanged.
    """
    content = col(text).cast("string")
    spans = col("spans")
    masked = when(size(spans) > 0, _mask_spans(content, spans)).otherwise(content)
    return find_personal_data(docs, text, recognizers, min_score).withColumn(
        text, masked
    )


def _find_spans(text: Column, recognizer: PiiRecognizer) -> Column:
    """Return one recognizer's scored spans, with null for each match that fails validation."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, index: Column, ends: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context = concat_ws(
                "\n",
                right(gaps[index], context_chars),
                left(gaps[index + 1], context_chars),
            )
            start = ends[index] - F.length(match)
            score = _score_match(context, recognizer)
            return when(
                recognizer.validator(match),
                struct(lit(recognizer.kind), start, ends[index], score),
            )

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        match_ends = _prefix_scan(segment_lengths, operator.add)
        return _let(
            [match_ends],
            lambda ends: transform(
                matches, lambda match, index: build_span(match, index, ends)
            ),
        )

    spans = _let(
        [
            regexp_extract_all(text, lit(recognizer.pattern), 0),
            split(text, recognizer.pattern),
        ],
        locate_matches,
    )
    return _apply_prefilter(text, recognizer.clue, spans.cast(SPANS_TYPE))


def _apply_prefilter(text: Column, characters: str, spans: Column) -> Column:
    character_class = f"[{re.escape(''.join(sorted(set(characters))))}]"
    return when(text.rlike(character_class), spans).otherwise(
        F.array().cast(SPANS_TYPE)
    )


def _score_match(context: Column, recognizer: PiiRecognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    adjustment = CONTEXT_BOOST_POINTS * contains_any(
        recognizer.supporting
    ) - CONTEXT_PENALTY_POINTS * contains_any(recognizer.doubting)
    return least(recognizer.points + adjustment, lit(100)) / 100


def _mask_spans(text: Column, spans: Column) -> Column:
    # UTF-32 is fixed-width, so the cost of a slice depends on its length rather than its offset in the text.
    def build_masked_text(utf32_bytes: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substr(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            # Decoding strips one leading byte order mark, so prepend one to avoid losing a character of the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def concat_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                previous_end = coalesce(get(max_ends, index - 1), lit(0))
                placeholder = format_string("[%s]", upper(span["kind"]))
                return when(
                    span["start"] >= previous_end,
                    concat(slice_text(previous_end, span["start"]), placeholder),
                )

            tail = slice_text(element_at(max_ends, -1), F.length(utf32_bytes) / 4)
            return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

        return _let([_prefix_scan(sorted_spans["end"], greatest)], concat_segments)

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return _let([encode(text, "UTF-32"), sort_array(sortable_spans)], build_masked_text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative array in log n passes (Hillis-Steele scan)."""

    def apply_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, index: combine(
                total, coalesce(get(totals, index - stride), lit(0))
            ),
        )

    return _let(
        [values],
        lambda array: aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, apply_step
        ),
    )


def _let(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Evaluate ``values`` once and pass them to ``body``, avoiding per-element re-evaluation inside a lambda."""
    names = [f"value_{index}" for index in range(len(values))]
    bindings = F.array(
        struct(*(value.alias(name) for value, name in zip(values, names, strict=True)))
    )
    return transform(bindings, lambda fields: body(*(fields[name] for name in names)))[
        0
    ]
