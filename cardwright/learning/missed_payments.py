"""Predict, as of the cutoff date, whether a statement's minimum payment will be missed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    exp,
    greatest,
    last,
    lit,
    log1p,
    when,
)

from cardwright.functions.rules import is_true, is_active, is_type
from cardwright.functions.times import (
    calendar_day,
    truncate_to_day,
    end_of_day,
    start_of_day,
)
from cardwright.learning.logistic import (
    to_feature_struct,
    fit_scorecard,
    predict_probability,
)
from cardwright.model.codes import PAYMENT
from cardwright.operators.balances import compute_daily_totals
from cardwright.operators.statements import evaluate_minimum_payments
from cardwright.plans.basics import join_skewed, materialize, union_all

REG_PARAM = 0.01


def build_statement_features(
    statements: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each statement that requires a payment, with ``features`` as of its cutoff and the ``missed`` label.

    The label is only final once the due date has passed.
    """
    labeled = materialize(evaluate_minimum_payments(statements, ledger, date.max))
    missed = col("times_missed")
    met = col("times_met")
    limit = when(col("credit_limit") > 0, col("credit_limit").cast("double"))
    features = {
        "missed_share": (missed - met) / (missed + met + 1),
        "missed_last": when(col("missed_last"), 1).when(~col("missed_last"), -1),
        "share_paid_last": _clip_ratio(col("share_paid_last")) - 1,
        "record_length": log1p(missed + met),
        "paid_recently": exp(
            -datediff("cutoff_date", truncate_to_day("last_paid_at")) / 30
        ),
        "limit_usage": _clip_ratio(col("closing_balance") / limit),
        "debt_growth": _clip_ratio(
            (col("closing_balance") - col("opening_balance")) / limit
        ),
        "minimum": log1p("minimum_payment"),
        "account_inactive": ~is_true(is_active()),
    }
    return (
        labeled.withColumn("edge", start_of_day("cutoff_date"))
        .transform(
            join_skewed,
            _payment_history_at_cutoffs(labeled, ledger),
            ["account_id", "edge"],
        )
        .join(
            accounts.select("account_id", "credit_limit", "status"),
            "account_id",
            "left",
        )
        .select(
            "statement_id",
            "account_id",
            "cutoff_date",
            "payment_due_date",
            "missed",
            to_feature_struct(features),
        )
    )


def train(examples: DataFrame, as_of: date) -> DataFrame:
    """Fit a scorecard on the statements due before ``as_of``."""
    return fit_scorecard(
        examples.where(col("payment_due_date") < calendar_day(as_of)),
        "missed",
        REG_PARAM,
    )


def score(examples: DataFrame, scorecard: DataFrame, since: date) -> DataFrame:
    """Return the statements with a cutoff on or after ``since``, adding ``miss_probability``."""
    recent = examples.where(col("cutoff_date") >= calendar_day(since))
    return recent.withColumn("miss_probability", predict_probability(scorecard)).drop(
        "features"
    )


def _payment_history_at_cutoffs(labeled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each account's point-in-time payment history at each cutoff, using only outcomes known by then."""
    known_at = end_of_day(greatest("payment_due_date", "cutoff_date"))
    outcomes = labeled.groupBy("account_id", known_at.alias("edge")).agg(
        count_if("missed").alias("missed"),
        count_if(~col("missed")).alias("met"),
        (F.sum("paid") / F.sum(greatest("closing_balance", "minimum_payment")))
        .cast("double")
        .alias("share_paid"),
    )
    payments = compute_daily_totals(ledger.where(is_type(PAYMENT))).select(
        "account_id", "edge", col("edge").alias("paid_at")
    )
    cutoffs = labeled.select(
        "account_id",
        start_of_day("cutoff_date").alias("edge"),
        lit(True).alias("asked"),
    ).distinct()
    running_window = Window.partitionBy("account_id").orderBy("edge")
    return (
        union_all([cutoffs, outcomes, payments])
        .select(
            *cutoffs.columns,
            F.sum("missed").over(running_window).alias("times_missed"),
            F.sum("met").over(running_window).alias("times_met"),
            last(col("missed") > 0, ignorenulls=True)
            .over(running_window)
            .alias("missed_last"),
            last("share_paid", ignorenulls=True)
            .over(running_window)
            .alias("share_paid_last"),
            F.max("paid_at").over(running_window).alias("last_paid_at"),
        )
        .where("asked")
    )


def _clip_ratio(ratio: Column) -> Column:
    """Clip a ratio to [-2, 2] so that a single outlier account can't distort the fit."""
    return when(ratio > 2, 2).when(ratio < -2, -2).otherwise(ratio)
