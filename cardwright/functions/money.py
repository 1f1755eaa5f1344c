"""Exact decimal arithmetic for monetary amounts, with no floating-point conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cardwright.model.codes import ACTIVE, CREDIT_TYPES, DEBIT_TYPES
from cardwright.model.schema import MONEY, TOTAL


def signed_amount() -> Column:
    """Return the amount signed by transaction type: unchanged for debits, negated for credits, otherwise 0."""
    txn_type = col("transaction_type")
    amount = col("amount")
    return (
        when(txn_type.isin(DEBIT_TYPES), amount)
        .when(txn_type.isin(CREDIT_TYPES), -amount)
        .otherwise(0)
        .cast(MONEY)
    )


def balance_effect() -> Column:
    """Return the signed amount for active ledger rows and 0 for all others."""
    return when(col("status") == ACTIVE, signed_amount()).otherwise(0).cast(MONEY)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the ``TOTAL`` type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_where(condition: Column, amount_col: str = "amount") -> Column:
    """Sum the amounts of rows matching a condition, returning 0 if none match."""
    return amount_or_zero(F.sum(when(condition, col(amount_col))))


def sum_positive(amount_col: str = "amount") -> Column:
    """Sum only positive amounts. Unvalidated feeds can also contain zero and negative amounts."""
    return sum_where(col(amount_col) > 0, amount_col)


def cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and round half away from zero to two decimal places. Return null unless the divisor is positive.

    Decimal division already rounds, so rounding its result would cause double rounding. Subtracting the
    remainder first makes the division exact.
    """
    divisor = when(divisor > 0, divisor)
    numerator = F.abs(dividend) * 200 + divisor
    denominator = divisor * 2
    magnitude = ((numerator - numerator % denominator) / (denominator * 100)).cast(
        TOTAL
    )
    return when(dividend < 0, -magnitude).otherwise(magnitude)


def usage_percent(balance: Column, credit_limit: Column) -> Column:
    """Return credit utilization as a percentage rounded to two decimal places."""
    return rounded_quotient(balance * 100, credit_limit)
