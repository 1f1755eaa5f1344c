"""Test that prefilters have no false negatives, few false positives and bounded broadcast sizes."""

import pytest
from pyspark.sql.functions import col, expr

from cardwright.model.tables import STATEMENTS
from cardwright.operators import integrity
from cardwright.plans import prefilters
from cardwright.plans.basics import materialize_with_metrics
from cardwright.plans.prefilters import id_stats_agg, build_prefilter
from cardwright.queries import loading
from cardwright.sources.warehouse import open_tables
from tests.builders import (
    to_multiset,
    jobs_started,
    physical_plan,
    collect_rows,
    collect_tuples,
)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with auto-broadcast disabled and cap prefilter ID broadcasts at ten keys."""
    monkeypatch.setattr(prefilters, "MAX_BROADCAST_IDS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_ids_are_only_broadcast_up_to_the_limit(session):
    at_limit_df, over_limit_df = (
        session.range(100).transform(build_prefilter(session.range(0, end, 2)))
        for end in (20, 22)
    )
    assert "_words" not in physical_plan(at_limit_df) and at_limit_df.count() == 10
    assert "_wanted" not in physical_plan(over_limit_df) and over_limit_df.count() == 11
    duplicate_ids_df = session.range(500).select((col("id") % 10 * 2).alias("id"))
    assert "_words" not in physical_plan(
        session.range(100).transform(build_prefilter(duplicate_ids_df))
    )


@pytest.mark.parametrize(("pages", "most_strays"), [(8192, 0.01), (3, 0.25)])
@pytest.mark.parametrize("key", [["id"], ["text", "day"]])
def test_bloom_filter_has_no_false_negatives_even_at_max_size(
    session, monkeypatch, key, pages, most_strays
):
    monkeypatch.setattr(prefilters, "MAX_BLOOM_PAGES", pages)
    df = session.range(-250_000, 250_000).selectExpr(
        "id", "hex(id div 7) text", "date_from_unix_date(id % 7) day"
    )
    filtered_df = df.transform(build_prefilter(df.where("id % 10 = 0").select(*key)))
    assert "Exchange" not in physical_plan(filtered_df).replace("BroadcastExchange", "")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 <> 0)"
    ).first()
    assert true_positives == 50_000 and 0 < false_positives < most_strays * 450_000


def test_null_keys_and_empty_key_sets_match_nothing(session):
    df = session.range(50).selectExpr("nullif(string(id), '7') AS text")
    assert df.transform(build_prefilter(df)).count() == 49
    assert df.transform(build_prefilter(df.where("text IS NULL"))).isEmpty()


def test_insert_check_reads_only_candidate_keys_and_matches_full_scan(
    session, sample_dir
):
    tables = open_tables(session, sample_dir)
    lookup_counts = []

    def look_up_and_count(table, keys):
        matched_df = tables.look_up(table, keys)
        lookup_counts.append(matched_df.count())
        return matched_df

    id_overrides = {
        "statement_id": "statement_id + statement_id % 3 * 9000",
        "account_id": "account_id * (statement_id % 7)",
    }
    insert_df = (
        tables.read(STATEMENTS)
        .where("statement_id % 20 = 0")
        .withColumns({k: expr(v) for k, v in id_overrides.items()})
    )
    violations = collect_tuples(
        integrity.check_insert(insert_df, STATEMENTS, look_up_and_count)
    )
    assert violations == collect_tuples(
        integrity.check_insert(
            insert_df, STATEMENTS, lambda table, _: tables.read(table)
        )
    )
    assert len({rule for _, rule in violations}) == 3
    assert (
        max(lookup_counts) <= insert_df.count() < tables.read(STATEMENTS).count() / 10
    )


def test_intake_outcomes_are_unchanged_with_bloom_filter(
    spark, awkward_dir, monkeypatch
):
    expected = to_multiset(
        collect_rows(loading.master_data_intake_load(spark, awkward_dir))
    )
    monkeypatch.setattr(prefilters, "MAX_BROADCAST_IDS", 10)
    assert (
        to_multiset(collect_rows(loading.master_data_intake_load(spark, awkward_dir)))
        == expected
    )


@pytest.mark.parametrize(
    ("condition", "expected"), [("id > 2", (7, 3, 9)), ("false", (0, None, None))]
)
def test_collecting_id_stats_and_building_prefilter_runs_at_most_one_job(
    spark, condition, expected
):
    with jobs_started(spark) as jobs:
        df, id_stats = materialize_with_metrics(
            spark.range(10).where(condition), id_stats_agg("id")
        )
        build_prefilter(df, id_stats)
    assert tuple(id_stats) == expected and len(jobs) <= 1
