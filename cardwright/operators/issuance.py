"""Card issuance: renewal of expiring cards, issuance audits and the card request funnel."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count_if,
    last_day,
    lit,
    struct,
    when,
)

from cardwright.functions.rules import (
    any_true,
    explode_matching_rules,
    first_matching_rule,
    is_true,
    is_active,
)
from cardwright.functions.times import (
    MICROSECOND,
    calendar_day,
    micros_between,
    truncate_to_month,
)
from cardwright.model.schema import Table
from cardwright.model.tables import CARD_BINS, CARD_REQUESTS, CARDS
from cardwright.operators.constraints import is_unknown_code
from cardwright.plans.basics import flag_matches, join_skewed, materialize, union_all
from cardwright.plans.ordered import with_running_aggregates, running_sum

REQUESTED = "REQUESTED"

_FUNNEL_KEY = ["month", "card_type"]


def expires_on() -> Column:
    """Return the last day of a card's expiry month, or null if the month and year aren't valid MM and yyyy values."""
    year_and_month = concat("expiry_year", lit("-"), "expiry_month")
    is_valid = year_and_month.rlike(r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z")
    return when(is_valid, last_day(year_and_month.try_cast("date")))


def evaluate_renewals(
    cards: DataFrame,
    accounts: DataFrame,
    persons: DataFrame,
    bins: DataFrame,
    blocks: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return a renewal ``outcome`` for active cards that expire by the end of the run month or have an invalid expiry.

    Cards that pass every check get the outcome REQUESTED and the ``card_type`` of their BIN.
    """
    due_cards = (
        cards.where(is_active())
        .select(
            "card_id",
            "account_id",
            "is_additional",
            "bin",
            expires_on().alias("expires_on"),
        )
        .where(~is_true(col("expires_on") > last_day(calendar_day(run_date))))
    )
    eligible_accounts = join_skewed(
        accounts.where(is_active()),
        persons.where(is_active()),
        "person_id",
        "left_semi",
    )
    enriched = (
        flag_matches(due_cards, eligible_accounts.select("account_id"), "has_owner")
        .transform(
            join_skewed, bins.where("active").select("bin", "card_type"), "bin", "left"
        )
        .transform(
            flag_matches, blocks.where("active").select("card_id").distinct(), "blocked"
        )
    )
    outcome = first_matching_rule(
        REQUESTED,
        EXPIRY_UNREADABLE=col("expires_on").isNull(),
        OWNER_INACTIVE=~col("has_owner"),
        BIN_INACTIVE=col("card_type").isNull(),
        BLOCKED=col("blocked"),
    )
    card_type = when(outcome == REQUESTED, col("card_type")).alias("card_type")
    return enriched.select(
        "card_id",
        "account_id",
        "is_additional",
        "expires_on",
        outcome.alias("outcome"),
        card_type,
    )


def audit_card_issuance(
    cards: DataFrame,
    requests: DataFrame,
    bins: DataFrame,
    issuers: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Return ``(table_name, row_key, finding)`` for each integrity violation in cards, card requests and BINs."""
    details = struct(
        "account_id", "card_type", "reviewed_at", _is_approved().alias("approved")
    ).alias("request")
    cards_with_request = join_skewed(
        cards, requests.select("card_request_id", details), "card_request_id", "left"
    )
    card_findings = _build_findings(
        CARDS,
        join_skewed(cards_with_request, bins.select("bin", "card_type"), "bin", "left"),
        REQUEST_MISSING=col("request").isNull(),
        NOT_APPROVED=~col("request.approved"),
        ISSUED_BEFORE_REVIEW=col("created_at") < col("request.reviewed_at"),
        ACCOUNT_DIFFERS=col("account_id") != col("request.account_id"),
        TYPE_DIFFERS=col("card_type") != col("request.card_type"),
    )
    request_findings = _build_findings(
        CARD_REQUESTS,
        flag_matches(requests, accounts.select("account_id"), "has_account"),
        ACCOUNT_MISSING=~col("has_account"),
        BAD_CODE=any_true(
            is_unknown_code(field) for field in CARD_REQUESTS.fields if field.codes
        ),
    )
    flagged_bins = flag_matches(bins, issuers.select("issuer_id"), "has_issuer")
    return union_all(
        [
            card_findings,
            request_findings,
            _build_findings(CARD_BINS, flagged_bins, ISSUER_MISSING=~col("has_issuer")),
        ]
    )


def card_request_funnel(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Count requests at each funnel stage by month and card type, with the median and maximum wait for review.

    Wait times are in whole seconds, and are null if the review predates the request. The median is exact and takes
    the lower of two middle values. It uses a cumulative count over distinct wait times to avoid collecting a whole
    month's values.
    """
    wait_micros = micros_between("requested_at", "reviewed_at")
    wait_seconds = when(
        wait_micros >= 0,
        call_function("div", wait_micros, lit(timedelta(seconds=1) // MICROSECOND)),
    )
    is_rejected = col("rejection_reason").isNotNull()
    stages = {
        "request_count": lit(True),
        "pending_count": ~is_rejected & col("reviewed_at").isNull(),
        "rejected_count": is_rejected,
        "approved_count": _is_approved(),
        "issued_count": _is_approved() & col("has_card"),
        "self_approved_count": _is_approved()
        & (col("reviewed_by") == col("requested_by")),
    }
    # Blank out rejection reasons: they can be long and are only checked for null.
    slim_requests = requests.withColumn("rejection_reason", when(is_rejected, ""))
    counts_by_wait = materialize(
        flag_matches(
            slim_requests, cards.select("card_request_id").distinct(), "has_card"
        )
        .groupBy(
            truncate_to_month("requested_at").alias("month"),
            "card_type",
            wait_seconds.alias("wait"),
        )
        .agg(*(count_if(condition).alias(name) for name, condition in stages.items()))
    )
    histogram = counts_by_wait.dropna(subset="wait").select(
        *_FUNNEL_KEY, "wait", "request_count"
    )
    cumulative = with_running_aggregates(
        histogram, _FUNNEL_KEY, ["wait"], so_far=running_sum(col("request_count"))
    )
    wait_stats = (
        join_skewed(
            cumulative,
            histogram.groupBy(*_FUNNEL_KEY).agg(
                F.sum("request_count").alias("n_waits")
            ),
            _FUNNEL_KEY,
        )
        .where(2 * col("so_far") >= col("n_waits"))
        .groupBy(*_FUNNEL_KEY)
        .agg(
            F.min("wait").alias("median_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )
    stage_counts = counts_by_wait.groupBy(*_FUNNEL_KEY).agg(
        *(F.sum(name).alias(name) for name in stages)
    )
    return stage_counts.join(wait_stats, _FUNNEL_KEY, "left")


def _is_approved() -> Column:
    return col("reviewed_at").isNotNull() & col("rejection_reason").isNull()


def _build_findings(table: Table, df: DataFrame, **conditions: Column) -> DataFrame:
    row_key = col(table.key).cast("string").alias("row_key")
    return df.select(
        lit(table.name).alias("table_name"),
        row_key,
        explode_matching_rules(**conditions).alias("finding"),
    )
