"""Queries that train models on historical data and return holdout predictions alongside the true labels."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwright.functions.times import calendar_day, timestamp_ntz_literal
from cardwright.jobs import models
from cardwright.learning import anomalies, fraud_scoring, merchant_categories
from cardwright.model.tables import CARD_BLOCKS, CARDS, LEDGER, TRAVEL_REPORTS
from cardwright.queries.common import RUN_DATE
from cardwright.sources.warehouse import read_tables, create_scratch_warehouse

# Default train/test split: models train on data before this time and score data at or after it.
HOLDOUT_START = datetime(2024, 5, 1)


def fraud_scoring_model(
    spark: SparkSession, data_dir: str, split_time: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each holdout debit's fraud score and whether it was followed by a fraud block."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    models.train_fraud_model(warehouse, as_of=split_time)
    ledger, blocks, scorecard = map(
        warehouse.tables().read, (LEDGER, CARD_BLOCKS, models.FRAUD_SCORECARD)
    )
    scored_debits = fraud_scoring.score(ledger, scorecard, since=split_time)
    return fraud_scoring.with_fraud_label(scored_debits, blocks).select(
        "transaction_id", "is_fraud", "fraud_score"
    )


def missed_payment_model(
    spark: SparkSession,
    data_dir: str,
    split_time: datetime = HOLDOUT_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each holdout statement's predicted probability of a missed minimum payment and the actual outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    models.train_payment_model(warehouse, as_of=split_time)
    models.score_payments(warehouse, since=split_time)
    due_statements = warehouse.read(models.PAYMENT_SCORES).where(
        col("payment_due_date") < calendar_day(run_date)
    )
    return due_statements.select(
        "statement_id", "account_id", "missed", "miss_probability"
    )


def merchant_category_model(
    spark: SparkSession, data_dir: str, split_time: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the category from the merchant name for holdout purchases and uncategorized purchases."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    models.train_category_model(warehouse, as_of=split_time)
    purchases = merchant_categories.get_purchases_with_merchant(warehouse.read(LEDGER))
    unseen_purchases = purchases.where(
        (col("created_at") >= timestamp_ntz_literal(split_time))
        | col("merchant_category").isNull()
    )
    predictions = merchant_categories.predict(
        unseen_purchases, warehouse.read(models.CATEGORY_MODEL)
    )
    return predictions.select(
        "transaction_id", "merchant_category", "predicted_category"
    )


def spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five segments based on its merchant category mix."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    models.segment_accounts(warehouse)
    return warehouse.read(models.ACCOUNT_SEGMENTS)


def spend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each debit by its deviation from the card's usual spending and report the main reason."""
    return anomalies.compute_anomaly_scores(
        *read_tables(spark, data_dir, LEDGER, CARDS, TRAVEL_REPORTS)
    )
