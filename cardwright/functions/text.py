"""Normalization of merchant names, personal names and card numbers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    translate,
    trim,
    upper,
    when,
)

CARD_NUMBER_MASK = "-****-****-"


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def merchant_key(name_col: str = "merchant_name") -> Column:
    """Trim and uppercase a merchant name, returning null if the result is empty."""
    return blank_to_null(upper(trim(name_col)))


def full_name(*parts: str) -> Column:
    """Join the trimmed, non-empty parts of a name with single spaces."""
    return concat_ws(" ", *(blank_to_null(trim(part)) for part in parts))


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip its accents, regardless of its Unicode normalization form."""

    # Spark has no built-in Unicode normalization, so this step uses an Arrow UDF.
    @arrow_udf("string")
    def normalize_nfd_udf(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return lower(regexp_replace(normalize_nfd_udf(name), r"\p{M}", ""))


def card_digits(pan: Column) -> Column:
    """Strip spaces and hyphens from a card number. Return null unless the result is exactly 16 digits."""
    digits = translate(pan, " -", "")
    return when(digits.rlike(r"\A[0-9]{16}\z"), digits)


def extract_bin(digits: Column) -> Column:
    """Return the bank identification number (BIN): the first six digits, which identify the issuer and card type."""
    return substring(digits, 1, 6)


def mask_card_number(digits: Column) -> Column:
    """Mask all but the first and last four digits. Card numbers are only ever stored in this form."""
    return concat(
        substring(digits, 1, 4), lit(CARD_NUMBER_MASK), substring(digits, 13, 4)
    )
