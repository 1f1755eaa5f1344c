"""Jobs that train models and publish them as tables, so that scoring can run independently of training."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import col

from cardwright.functions.times import timestamp_ntz_literal
from cardwright.learning import (
    fraud_scoring,
    merchant_categories,
    missed_payments,
    segments,
)
from cardwright.model.tables import ACCOUNTS, CARD_BLOCKS, LEDGER, STATEMENTS
from cardwright.sources.warehouse import Warehouse

FRAUD_SCORECARD = "fraud_scorecard"
FRAUD_SCORES = "fraud_scores"
PAYMENT_SCORECARD = "missed_payment_scorecard"
PAYMENT_SCORES = "missed_payment_scores"
CATEGORY_MODEL = "merchant_category_clues"
ACCOUNT_SEGMENTS = "account_segments"
SEGMENT_PROFILES = "segment_profiles"


def train_fraud_model(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and publish a fraud scorecard using the data available at ``as_of``."""
    with warehouse.batch("train_fraud_model") as batch:
        batch.replace(
            FRAUD_SCORECARD,
            fraud_scoring.train(*map(batch.tables.read, (LEDGER, CARD_BLOCKS)), as_of),
        )


def score_fraud(warehouse: Warehouse, since: datetime) -> None:
    """Score debits created at or after ``since`` with the fraud scorecard and publish the results."""
    with warehouse.batch("score_fraud") as batch:
        batch.replace(
            FRAUD_SCORES,
            fraud_scoring.score(
                *map(batch.tables.read, (LEDGER, FRAUD_SCORECARD)), since
            ),
        )


def train_payment_model(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and publish a missed-payment scorecard using minimum payments due before ``as_of``."""
    with warehouse.batch("train_payment_model") as batch:
        features = missed_payments.build_statement_features(
            *map(batch.tables.read, (STATEMENTS, LEDGER, ACCOUNTS))
        )
        batch.replace(PAYMENT_SCORECARD, missed_payments.train(features, as_of.date()))


def score_payments(warehouse: Warehouse, since: datetime) -> None:
    """Publish the probability of a missed minimum payment for each statement with a cutoff on or after ``since``."""
    with warehouse.batch("score_payments") as batch:
        features = missed_payments.build_statement_features(
            *map(batch.tables.read, (STATEMENTS, LEDGER, ACCOUNTS))
        )
        scorecard = batch.tables.read(PAYMENT_SCORECARD)
        batch.replace(
            PAYMENT_SCORES, missed_payments.score(features, scorecard, since.date())
        )


def train_category_model(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and publish the merchant category model using purchases made before ``as_of``."""
    with warehouse.batch("train_category_model") as batch:
        purchases = merchant_categories.get_purchases_with_merchant(
            batch.tables.read(LEDGER)
        )
        batch.replace(
            CATEGORY_MODEL,
            merchant_categories.train(
                purchases.where(col("created_at") < timestamp_ntz_literal(as_of))
            ),
        )


def segment_accounts(warehouse: Warehouse) -> None:
    """Publish each account's spending segment, and each segment's size and mean profile."""
    with warehouse.batch("segment_accounts") as batch:
        segmentation = segments.segment_accounts(batch.tables.read(LEDGER))
        batch.replace(ACCOUNT_SEGMENTS, segmentation.members)
        batch.replace(SEGMENT_PROFILES, segmentation.centres)
