"""Test how the lenient and strict travel coverage checks differ for international transactions."""

from datetime import date, datetime

from cardwright.queries import fraud
from tests.builders import collect_by_key, card, posting, collect_rows, trip


def test_lenient_and_strict_travel_coverage(spark, extract):
    def make_international_posting(txn_id, day, hour, country="USA"):
        return posting(
            txn_id,
            is_international=True,
            merchant_country=country,
            created_at=datetime(2024, 6, day, hour),
        )

    data_dir = extract(
        cards=[card(1)],
        travel_reports=[
            trip(1, date(2024, 6, 1), date(2024, 6, 10)),
            trip(2, date(2024, 6, 4), date(2024, 6, 6)),
            trip(3, date(2024, 6, 20), date(2024, 6, 25), status="CAN"),
        ],
        card_transactions=[
            make_international_posting(1, day=10, hour=0),
            make_international_posting(2, day=10, hour=9),
            make_international_posting(3, day=2, hour=9, country="ESP"),
            make_international_posting(4, day=5, hour=9),
            make_international_posting(5, day=21, hour=9),
        ],
    )
    lenient_rows = collect_rows(
        fraud.international_review(spark, data_dir).where("verdict = 'AUTHORIZED'")
    )
    assert sorted(row["transaction_id"] for row in lenient_rows) == [1, 3, 4, 4, 5]
    assert collect_by_key(
        fraud.travel_coverage(spark, data_dir),
        "transaction_id",
        "coverage",
        "report_id",
    ) == {
        1: ("COVERED", 1),
        2: ("COVERED", 1),
        3: ("WRONG_COUNTRY", None),
        4: ("COVERED", 1),
        5: ("NO_REPORT", None),
    }
