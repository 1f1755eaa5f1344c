"""Card velocity counters over the trailing 1-hour and 24-hour windows of each debit.

A sliding window frame would rescan a busy card's last 24 hours for every row, so all counters use running
totals instead. This includes the distinct country count: a debit adds its country if there was no debit there
in the previous 24 hours, and the country expires once 24 hours pass without another.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from cardwright.functions.money import cents
from cardwright.functions.rules import is_true, is_debit
from cardwright.functions.times import MICROSECOND, epoch_micros
from cardwright.model.schema import TOTAL
from cardwright.plans.ordered import (
    with_running_aggregates,
    last_before,
    running_sum,
    split_hot_keys,
)

_HOUR_MICROS = timedelta(hours=1) // MICROSECOND
_DAY_MICROS = timedelta(days=1) // MICROSECOND
_COUNTER_COLUMNS = ("count_1h", "count_24h", "amount_24h", "countries_24h")
_ORDER_COLUMNS = ["at", "transaction_id"]


def card_velocity(ledger: DataFrame) -> DataFrame:
    """Compute each debit's card velocity counters over windows ending at its timestamp, inclusive."""
    debits = ledger.where(is_debit()).select(
        "transaction_id",
        "card_id",
        "merchant_country",
        epoch_micros("created_at").alias("at"),
        cents(col("amount")).alias("cents"),
    )
    split = split_hot_keys(debits, debits.select("card_id"))
    counters = _with_counters_from_windows(split.ordinary)
    if split.hot is not None:
        counters = counters.unionByName(_with_counters_from_deltas(split.hot))
    return counters.withColumn(
        "amount_24h", (col("amount_24h").cast("decimal(20,0)") / 100).cast(TOTAL)
    )


def _with_counters_from_windows(debits: DataFrame) -> DataFrame:
    """Compute counters for cards that fit in one task, as the running total minus its value one window earlier."""
    event_time = col("at")
    has_country = col("merchant_country").isNotNull()
    country_window = Window.partitionBy("card_id", "merchant_country").orderBy(
        *_ORDER_COLUMNS
    )
    flagged_debits = debits.repartition("card_id").withColumns(
        {
            "enters": (
                has_country
                & ~is_true(
                    event_time - lag(event_time).over(country_window) < _DAY_MICROS
                )
            ).cast("int"),
            "leaves": (
                has_country
                & ~is_true(
                    lead(event_time).over(country_window) - event_time < _DAY_MICROS
                )
            ).cast("int"),
        }
    )

    def running_total(value: Column | str, lag_micros: int = 0) -> Column:
        return coalesce(
            F.sum(value).over(
                card_window.rangeBetween(Window.unboundedPreceding, -lag_micros)
            ),
            lit(0),
        )

    card_window = Window.partitionBy("card_id").orderBy(event_time)
    one = lit(1)
    counters = (
        running_total(one) - running_total(one, _HOUR_MICROS),
        running_total(one) - running_total(one, _DAY_MICROS),
        running_total("cents") - running_total("cents", _DAY_MICROS),
        running_total("enters") - running_total("leaves", _DAY_MICROS),
    )
    return flagged_debits.select(
        "transaction_id",
        "card_id",
        *(value.alias(name) for name, value in zip(_COUNTER_COLUMNS, counters)),
    )


def _with_counters_from_deltas(debits: DataFrame) -> DataFrame:
    """Compute counters for hot cards by expanding each debit into delta events that can be summed in slices."""
    event_time = col("at")
    amount = col("cents")
    card_ids = debits.select("card_id")
    with_last_seen = with_running_aggregates(
        debits,
        ["card_id", "merchant_country"],
        _ORDER_COLUMNS,
        card_ids,
        seen=last_before(event_time),
    )
    country_delta = col("merchant_country").isNotNull().cast("int")

    def build_event(
        timestamp: Column, *deltas: Column | int, transaction_id: Column | None = None
    ) -> Column:
        delta_cols = (
            lit(delta).cast("long").alias(f"change_{name}")
            for name, delta in zip(_COUNTER_COLUMNS, deltas)
        )
        return struct(
            timestamp.alias("at"),
            lit(transaction_id).cast("long").alias("transaction_id"),
            *delta_cols,
        )

    events = array(
        build_event(event_time, 1, 1, amount, 0),
        # To avoid double counting, add the country only once the previous debit there has expired.
        build_event(
            greatest(event_time, col("seen") + _DAY_MICROS), 0, 0, 0, country_delta
        ),
        build_event(event_time + _HOUR_MICROS, -1, 0, 0, 0),
        build_event(event_time + _DAY_MICROS, 0, -1, -amount, -country_delta),
        # Only output events have a transaction id, so they sort after all deltas with the same timestamp.
        build_event(event_time, 0, 0, 0, 0, transaction_id=col("transaction_id")),
    )
    totals = {name: running_sum(col(f"change_{name}")) for name in _COUNTER_COLUMNS}
    timeline = with_running_aggregates(
        with_last_seen.select("card_id", inline(events)),
        ["card_id"],
        _ORDER_COLUMNS,
        card_ids,
        **totals,
    )
    return timeline.where(col("transaction_id").isNotNull()).select(
        "transaction_id", "card_id", *_COUNTER_COLUMNS
    )
