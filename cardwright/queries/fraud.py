"""Queries that check international transactions against travel reports and compute other fraud signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwright.model.tables import CARD_BLOCKS, CARDS, LEDGER, TRAVEL_REPORTS
from cardwright.operators import fraud, travel, velocity
from cardwright.queries.common import MERCHANT_LEDGER_SQL
from cardwright.sources.warehouse import read_tables


def international_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each international transaction as authorized or unauthorized based on its card's travel reports."""
    return travel.international_review(
        *read_tables(spark, data_dir, CARDS, LEDGER, TRAVEL_REPORTS)
    )


INTERNATIONAL_REVIEW_SQL = """
WITH abroad AS (
    SELECT transaction_id, cardholder_name, card_id, card_number, t.created_at AS txn_at, amount, merchant_country,
           merchant_name
    FROM card_transactions t JOIN cards USING (card_id) WHERE is_international
), covered AS (
    SELECT abroad.* FROM abroad JOIN travel_reports USING (card_id)
    WHERE departure_date <= txn_at AND txn_at <= return_date
)
SELECT *, 'AUTHORIZED' AS verdict FROM covered
UNION ALL SELECT *, 'UNAUTHORIZED INTERNATIONAL TRANSACTION' FROM abroad ANTI JOIN covered USING (transaction_id)"""


def travel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether an active travel report covers both the date and country of each international transaction."""
    return travel.travel_coverage(*read_tables(spark, data_dir, LEDGER, TRAVEL_REPORTS))


TRAVEL_COVERAGE_SQL = """
SELECT transaction_id, t.card_id, merchant_country,
       CASE WHEN bool_or(list_contains(countries, merchant_country)) THEN 'COVERED'
            WHEN count(report_id) > 0 THEN 'WRONG_COUNTRY' ELSE 'NO_REPORT' END AS coverage,
       min(report_id) FILTER (list_contains(countries, merchant_country)) AS report_id
FROM card_transactions t LEFT JOIN travel_reports r
  ON r.card_id = t.card_id AND r.status = 'ACT' AND created_at::DATE BETWEEN departure_date AND return_date
WHERE is_international GROUP BY 1, 2, 3"""


def blocked_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases and withdrawals posted while the card was blocked."""
    return fraud.blocked_card_activity(
        *read_tables(spark, data_dir, LEDGER, CARD_BLOCKS)
    )


BLOCKED_CARD_ACTIVITY_SQL = """
SELECT transaction_id, card_id, amount, created_at, count(*) AS block_count,
       first(block_id ORDER BY blocked_at, block_id) AS block_id,
       first(blocked_by ORDER BY blocked_at, block_id) AS blocked_by
FROM card_transactions JOIN card_blocks USING (card_id)
WHERE transaction_type IN ('PUR', 'WIT') AND status = 'ACT'
  AND created_at >= blocked_at AND coalesce(created_at < unblocked_at, active)
GROUP BY 1, 2, 3, 4"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive card-present transactions on a card that are too far apart for the elapsed time."""
    return fraud.impossible_travel(*read_tables(spark, data_dir, LEDGER))


IMPOSSIBLE_TRAVEL_SQL = """
WITH visits AS (
    SELECT *, radians(latitude) AS lat, radians(longitude) AS lon FROM card_transactions
    WHERE transaction_type IN ('PUR', 'WIT') AND origin IN ('POS', 'ATM', 'BRN')
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), hops AS (
    SELECT transaction_id, lag(transaction_id) OVER w AS previous_transaction_id, card_id,
           2 * 6371 * asin(least(1, sqrt(sin((lat - lag(lat) OVER w) / 2) ** 2
               + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ** 2))) AS distance_km,
           (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 3600e6 AS elapsed_hours
    FROM visits WINDOW w AS (PARTITION BY card_id ORDER BY created_at, transaction_id)
)
FROM hops WHERE distance_km > 500 AND distance_km > 900 * elapsed_hours"""


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour card velocity metrics for each purchase and withdrawal."""
    return velocity.card_velocity(*read_tables(spark, data_dir, LEDGER))


CARD_VELOCITY_SQL = """
SELECT transaction_id, card_id, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       (sum(amount) OVER last_day)::DECIMAL(22,2) AS amount_24h,
       count(DISTINCT merchant_country) OVER last_day AS countries_24h
FROM card_transactions WHERE transaction_type IN ('PUR', 'WIT')
WINDOW last_hour AS (PARTITION BY card_id ORDER BY epoch_us(created_at) RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY card_id ORDER BY epoch_us(created_at) RANGE 86399999999 PRECEDING)"""


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants where unusually many cards were used shortly before being blocked for fraud."""
    return fraud.find_common_points_of_purchase(
        *read_tables(spark, data_dir, LEDGER, CARD_BLOCKS)
    )


COMMON_POINT_OF_PURCHASE_SQL = f"""
WITH frauds AS (
    SELECT card_id, min(blocked_at) AS fraud_at FROM card_blocks WHERE blocked_by = 'FRAUD_DESK' GROUP BY 1
), purchases AS (
    SELECT merchant, card_id,
           if(created_at < fraud_at AND created_at >= fraud_at - INTERVAL 30 DAY, card_id, NULL) AS exposed
    FROM {MERCHANT_LEDGER_SQL} LEFT JOIN frauds USING (card_id) WHERE transaction_type = 'PUR'
)
SELECT merchant, count(DISTINCT exposed) AS exposed_cards, count(DISTINCT card_id) AS card_count,
       exposed_cards / card_count / (SELECT count(DISTINCT exposed) / count(DISTINCT card_id) FROM purchases) AS lift
FROM purchases GROUP BY merchant HAVING exposed_cards >= 2"""


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card by propagating risk from fraud-blocked cards through shared merchants."""
    return fraud.propagate_fraud_risk(
        *read_tables(spark, data_dir, LEDGER, CARD_BLOCKS)
    )


_PROPAGATION_STEP_SQL = """
step{next} AS MATERIALIZED (
    SELECT card_id, flagged, merchant_count, 0.15 * flagged::DOUBLE + 0.85 * avg(score) AS risk_score
    FROM step0 JOIN edges USING (card_id) JOIN (
        SELECT merchant, avg(risk_score) AS score FROM edges JOIN step{last} USING (card_id) GROUP BY 1
    ) USING (merchant) GROUP BY 1, 2, 3)"""

FRAUD_RISK_PROPAGATION_SQL = f"""
WITH edges AS MATERIALIZED (
    SELECT DISTINCT card_id, merchant FROM {MERCHANT_LEDGER_SQL} WHERE transaction_type = 'PUR' AND status = 'ACT'
), step0 AS MATERIALIZED (
    SELECT card_id, flagged, count(*) AS merchant_count, flagged::DOUBLE AS risk_score
    FROM (SELECT *, card_id IN (SELECT card_id FROM card_blocks WHERE blocked_by = 'FRAUD_DESK') AS flagged FROM edges)
    GROUP BY 1, 2
), {", ".join(_PROPAGATION_STEP_SQL.format(last=step, next=step + 1) for step in range(10))}
FROM step10"""
