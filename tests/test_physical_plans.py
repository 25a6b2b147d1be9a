"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tests.support import get_data_folder, get_physical_plan
from txnsieve.model.forest import assign_tree_subsamples
from txnsieve.operators.dashboard import dashboard_filter, top_anomalies
from txnsieve.operators.etl import run_etl
from txnsieve.plans.scoring import read_for_scoring
from txnsieve.queries import feeds, reports, uploads
from txnsieve.sources.tables import read_table


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.fixture(scope="module")
def wide_output(spark):
    return feeds.store_clean(spark, get_data_folder("sf0.01"), feeds.WIDE)


def test_cleaning_shuffles_once_after_map_side_deduplication(spark):
    plan = get_physical_plan(
        run_etl(feeds.read_feed(spark, get_data_folder("sf0.001"), feeds.CARDS)).rows
    )
    assert re.findall(r"\bExchange (\w+\(\w+)", plan) == [
        "hashpartitioning(transaction_id"
    ]
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_reports_prune_unused_columns(spark):
    base_columns = {"transactionid", "transactiondt", "transactionamt"}
    assert (
        get_scanned_columns(
            get_physical_plan(reports.daily_volume(spark, get_data_folder("sf0.001")))
        )
        == base_columns
    )
    settlement_plan = get_physical_plan(
        reports.settlement_report(spark, get_data_folder("sf0.001"))
    )
    assert get_scanned_columns(settlement_plan) == base_columns | {
        "isfraud",
        "productcd",
    }


def test_scoring_prunes_unused_columns(spark, wide_output):
    assert len(read_table(spark, wide_output.clean).columns) > 394
    assert (
        len(
            get_scanned_columns(
                get_physical_plan(read_for_scoring(spark, wide_output.root)[0])
            )
        )
        == 10
    )


def test_region_filter_prunes_partitions(spark, wide_output):
    plan = get_physical_plan(
        dashboard_filter(
            read_table(spark, wide_output.clean), ["low"], ["us-east-1"], (1, 2)
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*us-east-1", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(day,1\)", plan)


def test_model_scoring_has_no_shuffle_and_one_arrow_eval(
    spark, card_scoring, wide_output
):
    plan = get_physical_plan(
        card_scoring.model.score(read_for_scoring(spark, wide_output.root)[0])
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_top_n_and_subsampling_avoid_global_sort(spark, card_scoring):
    top_n_plan = get_physical_plan(top_anomalies(card_scoring.rows))
    assert "TakeOrderedAndProject" in top_n_plan and re.search(
        r"WindowGroupLimit .*1000, Partial", top_n_plan
    )
    sample_plan = get_physical_plan(
        assign_tree_subsamples(spark.range(10**12).toDF("transaction_id"), 10**12)
    )
    assert (
        "TakeOrderedAndProject" in sample_plan
        and "Filter (xxhash64" in sample_plan
        and "rangepartitioning" not in sample_plan
    )


def test_csv_uploads_are_parsed_without_python_udfs_or_joins(spark):
    plan = get_physical_plan(
        uploads.infer_upload_schemas(spark, get_data_folder("sf0.001"))
    )
    assert not re.search("Python|Arrow|Join", plan)
    assert plan.count("FileScan") == 1
