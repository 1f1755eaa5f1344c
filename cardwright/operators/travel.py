"""Checks of international transactions against cardholders' travel reports.

Reports are pre-aggregated to one row per card and day with international activity. Transactions then use a
many-to-one join, which avoids row explosion for cards with many transactions and many reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    months_between,
    sequence,
    when,
)

from cardwright.functions.rules import first_matching_rule, is_true, is_active, is_debit
from cardwright.functions.times import truncate_to_day, start_of_day, truncate_to_month
from cardwright.plans.basics import flag_matches, join_skewed, materialize

AUTHORIZED = "AUTHORIZED"
UNAUTHORIZED = "UNAUTHORIZED INTERNATIONAL TRANSACTION"

_TRIP_KEY = ["card_id", "departure_date", "return_date"]
_LOCATION_KEY = ["card_id", "day", "merchant_country"]
_ANY_MONTH = "any"


def international_review(
    cards: DataFrame, ledger: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each international transaction once per covering report, or once as unauthorized if there is none.

    This is the lenient check: any report counts, regardless of status and countries. Coverage ends at
    00:00 on the return date.
    """
    intl_txns = _get_international_transactions(
        ledger, "created_at", "amount", "merchant_name"
    )
    trips = reports.groupBy(*_TRIP_KEY).count()
    daily_coverage = (
        _match_trip_days(intl_txns, trips)
        .groupBy("card_id", "day")
        .agg(
            F.sum("count").alias("at_midnight"),
            F.sum(when(col("day") < col("return_date"), col("count"))).alias("later"),
        )
    )
    n_reports = when(
        col("created_at") == start_of_day("day"), col("at_midnight")
    ).otherwise(col("later"))
    verdicts = when(
        n_reports > 0, array_repeat(lit(AUTHORIZED), n_reports.cast("int"))
    ).otherwise(lit([UNAUTHORIZED]))
    return (
        join_skewed(intl_txns, daily_coverage, ["card_id", "day"], "left")
        .join(cards.select("card_id", "cardholder_name", "card_number"), "card_id")
        .select(
            "transaction_id",
            "cardholder_name",
            "card_id",
            "card_number",
            col("created_at").alias("txn_at"),
            "amount",
            "merchant_country",
            "merchant_name",
            explode(verdicts).alias("verdict"),
        )
    )


def travel_coverage(ledger: DataFrame, reports: DataFrame) -> DataFrame:
    """Classify international transactions by travel report coverage.

    This is the strict check: an active report must list the country and cover the day, return date inclusive.
    """
    intl_txns = _get_international_transactions(ledger)
    reported_locations = _get_reported_locations(intl_txns, reports)
    coverage = first_matching_rule(
        "NO_REPORT", COVERED=col("report_id").isNotNull(), WRONG_COUNTRY=col("on_trip")
    )
    return (
        flag_matches(
            intl_txns, reported_locations.select("card_id", "day").distinct(), "on_trip"
        )
        .transform(join_skewed, reported_locations, _LOCATION_KEY, "left")
        .select(
            "transaction_id",
            "card_id",
            "merchant_country",
            coverage.alias("coverage"),
            "report_id",
        )
    )


def find_unreported_foreign_spending(
    ledger: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return active international debits that fail the strict check, ignoring reports filed after the debit."""
    intl_debits = _get_international_transactions(
        ledger.where(is_active() & is_debit()), "created_at", "amount"
    )
    return (
        join_skewed(
            intl_debits,
            _get_reported_locations(intl_debits, reports),
            _LOCATION_KEY,
            "left",
        )
        .where(~is_true(col("reported_at") <= col("created_at")))
        .select("transaction_id", "card_id", "created_at", "amount", "merchant_country")
    )


def _get_international_transactions(ledger: DataFrame, *extra_cols: str) -> DataFrame:
    """Return international transactions. The result is small and reused, so it is materialized to avoid rescans."""
    intl_txns = ledger.where("is_international").withColumn(
        "day", truncate_to_day("created_at")
    )
    return materialize(intl_txns.select("transaction_id", *_LOCATION_KEY, *extra_cols))


def _match_trip_days(intl_txns: DataFrame, trips: DataFrame) -> DataFrame:
    """Join each trip to the days in its date range on which the card had international transactions.

    The range join is binned by month. Trips spanning more than a year are compared with all of the card's days.
    """
    start_month = truncate_to_month("departure_date")
    end_month = truncate_to_month("return_date")
    months = when(
        months_between(end_month, start_month).between(0, 12),
        sequence(start_month, end_month, expr("INTERVAL 1 MONTH")),
    )
    trip_months = trips.withColumn(
        "month", explode(coalesce(months.cast("array<string>"), lit([_ANY_MONTH])))
    )
    card_days = intl_txns.select("card_id", "day").distinct()
    card_days = card_days.withColumn(
        "month",
        explode(array(truncate_to_month("day").cast("string"), lit(_ANY_MONTH))),
    )
    is_during_trip = col("day").between(col("departure_date"), col("return_date"))
    return join_skewed(trip_months, card_days, ["card_id", "month"]).where(
        is_during_trip
    )


def _get_reported_locations(intl_txns: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the lowest id and earliest filing time of the active reports per card, day and listed country.

    A report with no countries is kept with a null country, which never matches in a join.
    """
    min_aggs = [F.min(name).alias(name) for name in ("report_id", "reported_at")]
    report_countries = reports.where(is_active()).withColumn(
        "merchant_country", explode_outer("countries")
    )
    return (
        _match_trip_days(
            intl_txns,
            report_countries.groupBy(*_TRIP_KEY, "merchant_country").agg(*min_aggs),
        )
        .groupBy(*_LOCATION_KEY)
        .agg(*min_aggs)
    )
