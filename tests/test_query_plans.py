"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, udf

from newsloom.analytics import queries as analytics
from newsloom.enrichment import queries as enrichment
from newsloom.enrichment.gazetteer import Gazetteer
from newsloom.sources import landing
from newsloom.sources import queries as sources
from newsloom.warehouse import facts
from tests import small_feed
from tests.helpers import rows


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


def test_enrichment_scans_and_shuffles_feed_once_and_stays_in_jvm(spark, folder, plan):
    plan_text = plan(enrichment.curated_articles(spark, folder))
    assert (
        plan_text.count("feed_articles.parquet") == 1
        and operators(plan_text, "Exchange") == 1
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan_text)


def test_tokens_are_exploded_once_for_both_dictionaries(spark, folder, plan):
    assert (
        plan(enrichment.curated_articles(spark, folder)).count("posexplode(tokens") == 1
    )


def test_records_and_rejects_share_a_single_scan(spark):
    read_count = spark.sparkContext.accumulator(0)
    make_line_udf = udf(
        lambda line_id: read_count.add(1) or ("{}" if line_id else "cut off")
    )
    lines_df = spark.range(4).select(
        col("id").alias("line_id"), make_line_udf("id").alias("line")
    )
    with landing.records_and_rejects(lines_df) as (records_df, rejects_df):
        assert (records_df.count(), rows(rejects_df), read_count.value) == (
            3,
            [(0, "cut off")],
            4,
        )


def test_ids_are_partially_deduplicated_before_shuffle(spark, folder, plan):
    assert "row_number(), 1, Partial" in plan(sources.explode_authors(spark, folder))


def test_top_n_limit_is_applied_before_shuffle(spark, folder, plan):
    assert "row_number(), 10, Partial" in plan(
        analytics.top_entities_monthly(spark, folder)
    )


def test_scan_prunes_unused_columns(spark, folder, plan):
    assert "struct<ingest_seq:bigint,id:bigint,published_at:string>" in plan(
        sources.publication_time(spark, folder)
    )


def test_feed_slice_pushes_down_page_filter_and_parses_json_once(spark, folder, plan):
    plan_text = plan(sources.feed_slice(spark, folder))
    assert (
        "LessThan(page_offset,11)" in plan_text and plan_text.count("from_json(") == 1
    )


def test_topic_filter_does_not_recompute_classification(spark, folder, plan):
    assert (
        plan(analytics.topic_keywords(spark, folder)).count(
            "regexp_extract_all(lower(summary"
        )
        == 1
    )


def test_large_dictionary_is_not_broadcast(spark, plan):
    gazetteer = Gazetteer(small_feed.tables(spark)[1], broadcast_limit=100)
    assert "Broadcast" not in plan(
        gazetteer.mentions(small_feed.items(spark).select("id", "summary"))
    )


def test_fact_row_counts_avoid_window_functions(spark, folder, plan):
    facts_df = spark.read.parquet(f"{folder}/stored_facts.parquet").drop(
        "category_count", "site_count"
    )
    assert operators(plan(facts.with_row_counts(facts_df)), "Window") == 0
