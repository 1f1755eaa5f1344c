"""Payment processing jobs: tokens, authorization and reversals."""

from __future__ import annotations

import secrets
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardwright.functions.times import collect_days_with_margin
from cardwright.jobs.closing import live_balances
from cardwright.model.tables import CARD_BINS, CARD_BLOCKS, CARDS, LEDGER, TOKENS
from cardwright.operators import authorization, reversals, tokens
from cardwright.operators.constraints import with_defaults
from cardwright.operators.duplicates import DUPLICATE_WINDOW
from cardwright.operators.feeds import (
    AUTH_CALL,
    EVENT_ORDER,
    MARK_CALL,
    REQUEST_ORDER,
    TOKEN_CALL,
    get_requests_by_call_type,
    get_payment_requests,
)
from cardwright.plans.basics import join_skewed, materialize, materialize_with_metrics
from cardwright.plans.prefilters import IdStats, id_stats_agg, build_prefilter
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import Batch, Warehouse

DECISIONS = "authorization_decisions"
RESPONSES = "payment_responses"
TOKEN_REQUESTS = "token_requests"
TOKEN_MARKS = "token_marks"
REVERSAL_LINKS = "transaction_reversals"
REFUSED_REVERSALS = "refused_reversals"

SECRET_SETTING = "spark.cardwright.tokenSecret"


class PendingRequests(NamedTuple):
    """Materialized requests with their card ID statistics and the days to check for duplicates.

    The bounds are observed during materialization, so they need no extra Spark job. They remain valid for any subset.
    """

    rows: DataFrame
    cards: IdStats
    days: list[int]

    @classmethod
    def of(cls, requests: DataFrame) -> PendingRequests:
        return cls(
            *materialize_with_metrics(
                requests,
                id_stats_agg("card_id"),
                collect_days_with_margin("requested_at", DUPLICATE_WINDOW),
            )
        )

    def where(self, condition: Column) -> PendingRequests:
        return self._replace(rows=self.rows.where(condition))


def get_cards_with_credit_terms(tables: Tables) -> DataFrame:
    """Return every card with its account's credit terms, always using live balances rather than the snapshot."""
    terms = authorization.select_credit_terms(live_balances(tables))
    return authorization.build_card_context(
        tables.read(CARDS), tables.read(CARD_BINS), tables.read(CARD_BLOCKS), terms
    )


def read_ledger_for_duplicate_check(tables: Tables, requests: DataFrame) -> DataFrame:
    """Read only the ledger days that could contain a duplicate of one of the requests."""
    return tables.read(
        LEDGER,
        requests.agg(
            collect_days_with_margin("requested_at", DUPLICATE_WINDOW)
        ).first()[0],
    )


def get_unanswered_requests(
    tables: Tables, requests: DataFrame, *other_logs: str
) -> DataFrame:
    """Return the distinct payment requests no job has processed. A replayed retry has a response but no decision."""
    return get_payment_requests(
        tables.unseen(requests, "request_id", DECISIONS, RESPONSES, *other_logs)
    )


def authorize_payments(warehouse: Warehouse, requests: DataFrame) -> None:
    """Approve or decline pending payment requests in request order, and post the approved ones."""
    with warehouse.batch("authorize_payments") as batch:
        decide_and_post(
            batch, PendingRequests.of(get_unanswered_requests(batch.tables, requests))
        )


def decide_and_post(
    batch: Batch, requests: PendingRequests, balances: DataFrame | None = None
) -> DataFrame:
    """Authorize deduplicated requests, add the decisions and ledger rows to the batch, and return the decisions.

    Pass ``balances`` to avoid recomputing live balances when a stream already maintains them.
    """
    tables = batch.tables
    card_prefilter = build_prefilter(requests.rows.select("card_id"), requests.cards)
    cards = card_prefilter(tables.read(CARDS)).select(
        "card_id", "account_id", "bin", "status"
    )
    cards, account_stats = materialize_with_metrics(cards, id_stats_agg("account_id"))
    account_prefilter = build_prefilter(cards.select("account_id"), account_stats)
    terms = authorization.select_credit_terms(
        live_balances(tables, account_prefilter)
        if balances is None
        else account_prefilter(balances)
    )
    card_context = authorization.build_card_context(
        cards, tables.read(CARD_BINS), card_prefilter(tables.read(CARD_BLOCKS)), terms
    )
    auth_results = authorization.authorize_sequential(
        requests.rows, card_context, card_prefilter(tables.read(LEDGER, requests.days))
    )

    decisions = batch.number(LEDGER, auth_results, REQUEST_ORDER, where=col("approved"))
    batch.append(LEDGER, authorization.post_approved(decisions))
    result_cols = ["approved", "code", "reason", "transaction_id"]
    batch.append(
        DECISIONS, decisions.select("request_id", "requested_at", *result_cols)
    )
    return decisions


def process_payments(warehouse: Warehouse, requests: DataFrame) -> None:
    """Process payments idempotently, committing responses, postings and used tokens atomically."""
    with warehouse.batch("process_payments") as batch:
        respond_to_attempts(batch, requests)


def respond_to_attempts(
    batch: Batch, requests: DataFrame, balances: DataFrame | None = None
) -> DataFrame:
    """Add a response for each pending payment attempt to the batch, and return the authorization decisions."""
    presented_tokens = batch.tables.look_up(
        TOKENS, requests.where(col("call_type") == AUTH_CALL).select("token")
    )
    attempts = PendingRequests.of(
        tokens.claim_tokens(
            get_unanswered_requests(batch.tables, requests), presented_tokens
        )
    )
    decisions = decide_and_post(
        batch, attempts.where(col("outcome") == tokens.DECIDED), balances
    )
    batch.merge(TOKENS, tokens.build_used_token_rows(decisions))
    batch.append(RESPONSES, tokens.build_responses(attempts.rows, decisions))
    return decisions


def issue_tokens(warehouse: Warehouse, requests: DataFrame) -> None:
    """Process pending token requests and store the new tokens as unused.

    Tokens are derived from the session's secret. If none is configured, a random one is generated. It does not need
    to be persisted, because a rerun finds the committed tokens.
    """
    secret = warehouse.spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    warehouse.spark.conf.set(SECRET_SETTING, secret)
    with warehouse.batch("issue_tokens") as batch:
        token_requests = get_requests_by_call_type(requests, TOKEN_CALL)
        pending = batch.tables.unseen(token_requests, "request_id", TOKEN_REQUESTS)
        cards = batch.tables.look_up(CARDS, token_requests.select("card_id"))
        responses = materialize(tokens.issue_tokens(pending, cards, secret))
        batch.append(TOKEN_REQUESTS, responses)
        batch.append(
            TOKENS,
            with_defaults(responses.where("issued"), TOKENS, now=col("requested_at")),
        )


def mark_tokens(warehouse: Warehouse, requests: DataFrame) -> None:
    """Mark tokens as used and store their external authorization results.

    Mark requests are logged, and each token takes its latest one by event time. Duplicate or late-arriving requests
    therefore cannot overwrite a newer result, and the outcome does not depend on how requests are split across runs.
    """
    with warehouse.batch("mark_tokens") as batch:
        tables = batch.tables
        new_marks = tables.unseen(
            get_requests_by_call_type(requests, MARK_CALL), "request_id", TOKEN_MARKS
        )
        new_marks, count = materialize_with_metrics(
            new_marks.select(*REQUEST_ORDER, "token", *tokens.RESULT_COLUMNS),
            F.count("token"),
        )
        marks, token_keys, key_stats = (
            new_marks,
            new_marks.select("token"),
            (count, None, None),
        )
        if tables.has(TOKEN_MARKS):
            marks = marks.unionByName(
                tables.look_up(TOKEN_MARKS, token_keys, key_stats)
            )
            marks = join_skewed(marks, token_keys.distinct(), "token", "left_semi")
        batch.merge(
            TOKENS,
            tokens.mark_tokens_used(
                tables.look_up(TOKENS, token_keys, key_stats), marks
            ),
        )
        batch.append(TOKEN_MARKS, new_marks, clustered_by="token")


def post_reversals(warehouse: Warehouse, events: DataFrame) -> None:
    """Post and link a reversal for each valid request, at most one per original transaction."""
    with warehouse.batch("post_reversals") as batch:
        tables = batch.tables
        requests = tables.unseen(
            reversals.get_reversal_requests(events),
            "event_id",
            REVERSAL_LINKS,
            REFUSED_REVERSALS,
        )
        validated = reversals.validate_reversals(requests, tables.read(LEDGER))
        requests_with_ids = batch.number(
            LEDGER, validated, EVENT_ORDER, where=reversals.is_granted()
        )
        batch.append(LEDGER, reversals.build_reversal_rows(requests_with_ids))
        batch.append(REVERSAL_LINKS, reversals.build_reversal_links(requests_with_ids))
        batch.append(
            REFUSED_REVERSALS, reversals.get_rejected_reversals(requests_with_ids)
        )
