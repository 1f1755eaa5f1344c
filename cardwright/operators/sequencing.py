"""Order-dependent authorization checks (limits and duplicates), parallelized even within a single account.

A running sum can't express these checks. With 100 available, claims of 80, 50 and 20 are approved, declined and
approved, as are identical claims at minutes 0, 4 and 8. Each check also changes the input of the other. Claims
that can affect each other therefore form a *chain*, which is evaluated sequentially. An account that might reach
its limit is a single chain. On other accounts only claims with the same fingerprint form chains, and the rest
skip sequential evaluation.

A hot (skewed) chain is split into slices that are evaluated in parallel by fixed-point iteration. Each slice is
seeded with the total spend and latest approvals of earlier slices. Seeds start empty and are recomputed from the
results, and slices whose seeds changed are re-evaluated. Once no seed changes, each slice's initial state equals
the previous slice's final state, so the result matches a sequential evaluation. The first unconverged slice always
gets correct seeds in the next iteration, which bounds the number of iterations. When speculative evaluation makes
little progress, fewer slices are scheduled, so the total work is a small multiple of the chain's row count. Later
iterations never read or rewrite a converged slice.

A claim has these columns, with amounts in cents:

* ``account_id``, ``at`` (microseconds) and ``request_id``: its account and sort key
* ``ceiling``: the maximum prior spend at which it passes the limit check, or null if the limit doesn't apply
* ``spends``: the amount added to the balance if it is approved
* ``twin``: a fingerprint shared by claims that would be duplicates of each other, or null
* ``vetoed``: whether another check already declines it
"""

from __future__ import annotations

import logging
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    last,
    lit,
    when,
    xxhash64,
)

from cardwright.functions.times import MICROSECOND
from cardwright.operators.duplicates import DUPLICATE_WINDOW
from cardwright.plans.basics import (
    flag_matches,
    materialize,
    materialize_with_metrics,
    union_all,
)
from cardwright.plans.ordered import SLICE, split_hot_keys
from cardwright.session import new_scratch_dir

_WINDOW_MICROS = DUPLICATE_WINDOW // MICROSECOND
_UNLIMITED = 2**63 - 1
_SLICE_KEY = ["chain", SLICE]
_ORDER_COLUMNS = ["at", "request_id"]

_log = logging.getLogger(__name__)


def decide_in_order(claims: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return ``(request_id, over_limit, repeats)`` for claims that exceed the limit or duplicate an earlier approval.

    ``max_rows`` is an upper bound on the number of claims, if known. It lets small batches skip hot key detection.
    """
    by_account = split_hot_keys(claims, claims.select("account_id"), max_rows)
    results = [
        _evaluate_slices(
            get_contended_claims(
                by_account.ordinary.withColumn("chain", _account_chain_key())
            )
        )
    ]
    if by_account.hot is not None:
        chained, n_chained = materialize_with_metrics(
            _assign_chains(by_account.hot), F.count("*")
        )
        by_chain = split_hot_keys(chained, chained.select("chain"), n_chained)
        results.append(_evaluate_slices(get_contended_claims(by_chain.ordinary)))
        if by_chain.hot is not None:
            results.append(
                _evaluate_until_converged(
                    by_chain.sliced("chain", *_ORDER_COLUMNS), by_chain.slices
                )
            )
    return (
        union_all(results)
        .where("over_limit OR repeats")
        .select("request_id", "over_limit", "repeats")
    )


def get_contended_claims(claims: DataFrame) -> DataFrame:
    """Co-locate each chain as a single slice and keep only claims that could fail the limit or duplicate check."""
    partitioned = _repartition_by_slice(claims.withColumn(SLICE, lit(0)))
    partition_key = ["walk_hash", *_SLICE_KEY]
    max_spend, min_available = (
        bound.over(Window.partitionBy(*partition_key)) for bound in _limit_bounds()
    )
    has_duplicate = F.count("twin").over(Window.partitionBy(*partition_key, "twin")) > 1
    return (
        partitioned.withColumn("is_open", (max_spend > min_available) | has_duplicate)
        .where("is_open")
        .drop("is_open")
    )


def _assign_chains(claims: DataFrame) -> DataFrame:
    """Add a ``chain`` key to hot accounts' claims: the account if it could exceed its limit, else the fingerprint."""
    max_spend, min_available = _limit_bounds()
    near_limit = (
        claims.groupBy("account_id")
        .agg((max_spend > min_available).alias("in_reach"))
        .where("in_reach")
    )
    flagged = flag_matches(claims, near_limit.select("account_id"), "near_limit")
    chain_key = when(col("near_limit"), _account_chain_key()).otherwise(col("twin"))
    return flagged.select(*claims.columns, chain_key.alias("chain")).dropna(
        subset="chain"
    )


def _limit_bounds() -> tuple[Column, Column]:
    """Return aggregates for the maximum total spend and the minimum available amount.

    Unless the first exceeds the second, every claim passes the limit check even if all the others are approved.
    """
    potential_spend = (
        when(~col("vetoed"), greatest("spends", lit(0)))
        .otherwise(0)
        .cast("decimal(28,0)")
    )
    return F.sum(potential_spend), F.min(col("ceiling") + potential_spend)


def _account_chain_key() -> Column:
    return col("account_id").cast("string").cast("binary")


def _repartition_by_slice(claims: DataFrame) -> DataFrame:
    # Spark would optimize away a repartition on the key columns after a join on them, and might then switch to a
    # broadcast join that leaves a slice spread across partitions. A repartition on their hash is always preserved.
    return claims.withColumn("walk_hash", xxhash64(*_SLICE_KEY)).repartition(
        "walk_hash"
    )


def _evaluate_slices(claims: DataFrame) -> DataFrame:
    """Add ``over_limit`` and ``repeats`` by evaluating each slice sequentially, starting from zero spend.

    All rows of a slice must be in the same partition.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_slice = None
        spent = 0
        approvals = deque()
        recent_fingerprints = set()
        for batch in batches:
            columns = [
                batch[name] for name in (*_SLICE_KEY, "spends", "twin", "vetoed")
            ]
            columns += [
                batch["at"].fill_null(0),
                batch["ceiling"].fill_null(_UNLIMITED),
            ]
            rows = zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
            )
            over_limit_flags, duplicate_flags = [], []
            for (
                chain,
                slice_id,
                amount,
                fingerprint,
                already_declined,
                timestamp,
                max_prior_spend,
            ) in rows:
                if (chain, slice_id) != current_slice:
                    current_slice = (chain, slice_id)
                    spent = 0
                    approvals = deque()
                    recent_fingerprints = set()
                while approvals and timestamp - approvals[0][0] >= _WINDOW_MICROS:
                    recent_fingerprints.remove(approvals.popleft()[1])
                over_limit_flags.append(spent > max_prior_spend)
                duplicate_flags.append(fingerprint in recent_fingerprints)
                if not (
                    over_limit_flags[-1] or duplicate_flags[-1] or already_declined
                ):
                    spent += amount
                    if fingerprint is not None:
                        approvals.append((timestamp, fingerprint))
                        recent_fingerprints.add(fingerprint)
            batch = batch.append_column(
                "over_limit", pa.array(over_limit_flags, pa.bool_())
            )
            yield batch.append_column("repeats", pa.array(duplicate_flags, pa.bool_()))

    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in claims.dtypes)
        + ", over_limit boolean, repeats boolean"
    )
    return claims.sortWithinPartitions(*_SLICE_KEY, *_ORDER_COLUMNS).mapInArrow(
        evaluate_partition, schema
    )


def _evaluate_until_converged(claims: DataFrame, n_slices: int) -> DataFrame:
    """Evaluate sliced claims until the seeds converge. Each iteration reads and writes only its scheduled slices."""
    spark = claims.sparkSession
    scratch_dir = new_scratch_dir(claims.sparkSession, "walk")
    fingerprint_spans = (
        claims.dropna(subset="twin")
        .groupBy("twin")
        .agg((F.min(SLICE) < F.max(SLICE)).alias("spans"))
    )
    claims = flag_matches(
        claims, fingerprint_spans.where("spans").select("twin"), "twin_spans_slices"
    )
    claims.repartition(SLICE).write.partitionBy(SLICE).parquet(f"{scratch_dir}/claims")
    seeded = staged = spark.read.schema(claims.schema).parquet(f"{scratch_dir}/claims")

    scheduler = _SliceScheduler(n_slices)
    pending = list(range(n_slices))
    summaries = None
    for iteration in count():
        evaluated = _evaluate_slices(
            _repartition_by_slice(seeded.where(col(SLICE).isin(pending)))
        )
        evaluated.write.parquet(f"{scratch_dir}/walked/turn={iteration}")
        _log.info(
            "Pass %d walked %d of %d slices.", iteration + 1, len(pending), n_slices
        )
        reader = spark.read.schema(evaluated.schema).option(
            "basePath", f"{scratch_dir}/walked"
        )
        new_summaries = _summarize_slices(
            reader.parquet(f"{scratch_dir}/walked/turn={iteration}")
        )
        summaries = materialize(
            new_summaries
            if summaries is None
            else new_summaries.union(summaries.where(~col(SLICE).isin(pending)))
        )

        # A seed is a synthetic claim that is always approved. It has no request ID and sorts first in its slice.
        seeds = union_all(
            [_compute_spending_seeds(summaries), _compute_duplicate_seeds(summaries)]
        ).withColumn("vetoed", lit(False))
        pending = scheduler.choose(
            seeds.groupBy(*_SLICE_KEY)
            .agg(bit_xor(xxhash64("spends", "twin", "at")))
            .collect()
        )
        if not pending:
            latest_iterations = summaries.select(SLICE, "turn").distinct()
            return reader.parquet(f"{scratch_dir}/walked").join(
                latest_iterations, [SLICE, "turn"], "left_semi"
            )
        seeded = union_all([staged, seeds])


class _SliceScheduler:
    """Selects the slices to evaluate next. Stores one seed digest per slice, and the number of slices is bounded."""

    def __init__(self, n_slices: int):
        self._chains: dict[int, bytes] = {}
        self._walked_with: dict[int, int | None] = {}
        self._frontiers: dict[bytes, int] = {}
        self._widths: dict[bytes, int] = defaultdict(lambda: 2 * n_slices)

    def choose(self, seeds: list[Row]) -> list[int]:
        """Return the next slices to evaluate, from those whose seeds changed.

        Each chain is capped at twice the number of newly converged slices or half its last cap, whichever is larger.
        """
        digests = {slice_id: digest for _, slice_id, digest in seeds}
        self._chains |= {slice_id: bytes(chain) for chain, slice_id, _ in seeds}
        stale_by_chain, scheduled = defaultdict(list), []
        for slice_id, chain in sorted(self._chains.items()):
            if digests.get(slice_id) != self._walked_with.get(slice_id):
                stale_by_chain[chain].append(slice_id)
        for chain, slice_ids in stale_by_chain.items():
            n_converged = slice_ids[0] - self._frontiers.get(chain, slice_ids[0] - 1)
            self._frontiers[chain], self._widths[chain] = slice_ids[0], max(
                2 * n_converged, self._widths[chain] // 2
            )
            scheduled += slice_ids[: self._widths[chain]]
        self._walked_with |= {slice_id: digests.get(slice_id) for slice_id in scheduled}
        return scheduled


def _summarize_slices(evaluated: DataFrame) -> DataFrame:
    """Aggregate the state needed to seed later slices: one row per slice, plus one per fingerprint it shares."""
    is_seed = col("request_id").isNull()
    is_approved = ~is_seed & ~expr("over_limit OR repeats OR vetoed")
    return evaluated.groupBy(
        *_SLICE_KEY, "turn", when(col("twin_spans_slices"), col("twin")).alias("twin")
    ).agg(
        F.sum(when(is_seed, col("spends")).otherwise(0)).alias("seeded"),
        F.sum(when(is_approved, col("spends")).otherwise(0)).alias("spent"),
        bool_or("over_limit").alias("declined_some"),
        bool_or(is_approved & col("ceiling").isNotNull()).alias("allowed_some"),
        F.min("at").alias("first_at"),
        F.max(when(is_approved, col("at"))).alias("approved_at"),
    )


def _compute_spending_seeds(summaries: DataFrame) -> DataFrame:
    """Estimate the cumulative spend at the start of each slice.

    Earlier slices are assumed to spend the same amount as in their last evaluation, except that a slice
    that hit the limit is assumed to end at the same balance.
    """
    slice_totals = summaries.groupBy(*_SLICE_KEY).agg(
        F.sum("seeded").alias("seeded"),
        F.sum("spent").alias("spent"),
        (bool_or("declined_some") & bool_or("allowed_some")).alias("met_limit"),
    )
    prior_slices = (
        Window.partitionBy("chain")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    correction = last(
        when(col("met_limit"), col("seeded") - col("spent_before")), ignorenulls=True
    )
    return (
        slice_totals.withColumn(
            "spent_before", coalesce(F.sum("spent").over(prior_slices), lit(0))
        )
        .select(
            *_SLICE_KEY,
            (
                col("spent_before") + coalesce(correction.over(prior_slices), lit(0))
            ).alias("spends"),
        )
        .where(col("spends") != 0)
    )


def _compute_duplicate_seeds(summaries: DataFrame) -> DataFrame:
    """Seed each slice with the latest prior approval of each of its fingerprints, if within the duplicate window."""
    prior_slices = (
        Window.partitionBy("chain", "twin")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.dropna(subset="twin")
        .withColumn("at", F.max("approved_at").over(prior_slices))
        .where(col("first_at") - col("at") < _WINDOW_MICROS)
        .select(*_SLICE_KEY, "twin", "at", lit(0).alias("spends"))
    )
