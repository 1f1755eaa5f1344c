"""Pure-Python reference implementation that processes payment requests sequentially, to validate the set-based jobs."""

import json
from collections import defaultdict
from datetime import datetime, time, timedelta

from tests.builders import stored_rows

TRANSACTION_SIGNS = {"PUR": 1, "WIT": 1, "PAY": -1, "REV": -1, "ADJ": 0}


def is_valid_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def _get_dedup_key(row):
    key = (
        row["card_id"],
        row["amount"],
        row["merchant_name"],
        row["authorization_code"],
    )
    return None if None in key else key


def _is_valid_request(request):
    return (
        (request["amount"] or 0) > 0
        and request["transaction_type"] in TRANSACTION_SIGNS
        and request["origin"] in ("POS", "ATM", "BRN", "WEB", "APP")
        and len(request["merchant_name"] or "") <= 200
        and len(request["authorization_code"] or "") <= 20
        and (request["raw_payload"] is None or is_valid_json(request["raw_payload"]))
    )


def _values_conflict(left, right):
    return left is not None and right is not None and left != right


class Bank:
    def __init__(self, data_dir):
        def load_by_key(table_name, key):
            return {row[key]: row for row in stored_rows(data_dir, table_name)}

        self.cards = load_by_key("cards", "card_id")
        self.bins = load_by_key("card_bins", "bin")
        self.accounts = load_by_key("accounts", "account_id")
        self.tokens = load_by_key("transaction_tokens", "token")
        self.blocked = {
            row["card_id"]
            for row in stored_rows(data_dir, "card_blocks")
            if row["active"]
        }
        auth_requests = (
            row
            for row in load_by_key("terminal_requests", "request_id").values()
            if row["call_type"] == "AUTH"
        )
        self.requests = sorted(
            auth_requests, key=lambda row: (row["requested_at"], row["request_id"])
        )

        self.balances = defaultdict(int)
        self.cutoffs = {}
        self.twins = defaultdict(list)
        self.last_id = 0
        statements = stored_rows(data_dir, "account_statements")
        for row in sorted(
            statements, key=lambda row: (row["cutoff_date"], row["statement_id"])
        ):
            self.balances[row["account_id"]] = row["closing_balance"]
            self.cutoffs[row["account_id"]] = datetime.combine(
                row["cutoff_date"], time()
            )
        for row in stored_rows(data_dir, "card_transactions"):
            self._post(row)

    def authorize(self, request):
        """Authorize a request and return the decision code and new transaction ID (None if declined)."""
        code = self._judge(request)
        if code != "APPROVED":
            return code, None
        transaction_fields = {
            "transaction_id": self.last_id + 1,
            "status": "ACT",
            "created_at": request["requested_at"],
        }
        self._post(
            {
                **request,
                **transaction_fields,
                "account_id": self.cards[request["card_id"]]["account_id"],
            }
        )
        return code, self.last_id

    def attempt(self, request):
        """Process a request idempotently and return the outcome, approval flag, result code and transaction ID."""
        token = self.tokens.get(request["token"])
        errors = {"INVALID_TOKEN": token is None}
        if token:
            errors["TOKEN_MISMATCH"] = _values_conflict(
                token["card_id"], request["card_id"]
            )
            errors["TOKEN_EXPIRED"] = (
                not token["used"] and request["requested_at"] > token["expires_at"]
            )
            errors["AMOUNT_MISMATCH"] = _values_conflict(
                token["expected_amount"], request["amount"]
            )
        if any(errors.values()):
            return (
                "ERROR",
                None,
                next(code for code, failed in errors.items() if failed),
                None,
            )
        outcome = "REPLAY" if token["used"] else "DECIDED"
        if outcome == "DECIDED":
            code, transaction_id = self.authorize(request)
            token.update(
                used=True,
                result_approved=code == "APPROVED",
                result_code=code,
                result_transaction_id=transaction_id,
            )
        return (
            outcome,
            token["result_approved"],
            token["result_code"],
            token["result_transaction_id"],
        )

    def _post(self, row):
        self.last_id = max(self.last_id, row["transaction_id"])
        if _get_dedup_key(row):
            self.twins[_get_dedup_key(row)].append(row["created_at"])
        if row["status"] == "ACT" and row["created_at"] > self.cutoffs.get(
            row["account_id"], datetime(1900, 1, 1)
        ):
            self.balances[row["account_id"]] += (
                TRANSACTION_SIGNS.get(row["transaction_type"], 0) * row["amount"]
            )

    def _judge(self, request):
        card = self.cards.get(request["card_id"])
        if (
            not card
            or card["bin"] not in self.bins
            or card["account_id"] not in self.accounts
        ):
            return "CARD_NF"
        credit_limit = self.accounts[card["account_id"]]["credit_limit"]
        amount = request["amount"]
        is_credit_purchase = (
            self.bins[card["bin"]]["card_type"],
            request["transaction_type"],
        ) == ("CRD", "PUR")
        limit_applies = is_credit_purchase and None not in (credit_limit, amount)
        match_ages = (
            request["requested_at"] - posted_at
            for posted_at in self.twins[_get_dedup_key(request)]
        )
        checks = {
            "CARD_INACT": card["status"] != "ACT",
            "CARD_BLK": card["card_id"] in self.blocked,
            "INSUF_LIM": limit_applies
            and self.balances[card["account_id"]] + amount > credit_limit,
            "DUPLICATE": any(
                timedelta(0) <= age < timedelta(minutes=5) for age in match_ages
            ),
            "BAD_INPUT": not _is_valid_request(request),
        }
        return next((code for code, failed in checks.items() if failed), "APPROVED")
