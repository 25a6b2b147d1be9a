"""Tests for operators that avoid single-task bottlenecks: salted joins, rolling counts, ranks and quantiles."""

import random
import re
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, repeat, spark_partition_id

from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    configured,
    list_parquet_files,
    get_physical_plan,
    run_sql,
)
from txnsieve.operators.joins import GroupTable, broadcast_if_small, group_sizes
from txnsieve.operators.probes import approx_column_cardinality
from txnsieve.operators.quantiles import exact_quantiles
from txnsieve.operators.ranking import top_rows, with_rank
from txnsieve.operators.velocity import card_velocity
from txnsieve.queries import audit, cleaning, reports
from txnsieve.queries.feeds import CLEAN_CARDS_SQL
from txnsieve.sources.tables import write_table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reports.merchant_deviation, reports.MERCHANT_DEVIATION_SQL),
        (reports.card_velocity, reports.CARD_VELOCITY_SQL),
        (audit.rejected_rows, audit.REJECTED_ROWS_SQL),
        (audit.duplicate_conflicts, audit.DUPLICATE_CONFLICTS_SQL),
        (cleaning.upsert_clean_table, cleaning.MERGE_CHANGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_feeds, query, sql
):
    with configured(
        spark,
        FORCE_SHUFFLE_CONF
        | NO_COALESCE_CONF
        | {"spark.sql.files.maxPartitionBytes": 20_000},
    ):
        assert_matches_sql(query(spark, awkward_feeds), sql, awkward_feeds)


def test_salted_join_distributes_identical_hot_key_rows_across_tasks(spark):
    df = spark.range(0, 60_000, 1, 30).selectExpr("if(id % 2 = 0, NULL, id) AS key")
    conf = FORCE_SHUFFLE_CONF | NO_COALESCE_CONF | {"spark.txnsieve.sliceRows": 1000}
    with configured(spark, conf):
        sizes = GroupTable.store(
            group_sizes(df, ["key"]).withColumn("size", col("group_rows")), ["key"]
        )
        partition_counts = (
            sizes.join_to(df)
            .groupBy(spark_partition_id())
            .agg(F.count("size").alias("rows"))
            .collect()
        )
    assert sum(partition.rows for partition in partition_counts) == 60_000
    assert max(partition.rows for partition in partition_counts) < 15_000


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 300_000, 1, 20).selectExpr(
        "xxhash64(id)", "if(id % 100 = 0, 'quiet', 'busy') AS region"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        write_table(df, str(tmp_path), ["region"])
    assert len(list_parquet_files(tmp_path / "region=busy")) >= 8
    assert len(list_parquet_files(tmp_path / "region=quiet")) == 1


def test_broadcasting_depends_on_measured_bytes(spark):
    small_df, large_df = (
        spark.range(10).select("id", repeat(lit("x"), size).alias("text"))
        for size in (1, 10_000)
    )
    with configured(spark, {"spark.txnsieve.broadcastBytes": 50_000}):
        assert "BroadcastHashJoin" in get_physical_plan(
            spark.range(9).join(broadcast_if_small(small_df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            spark.range(9).join(broadcast_if_small(large_df), "id")
        )


@pytest.mark.parametrize("time_type", ["bigint", "timestamp_ntz"])
def test_card_velocity_matches_brute_force_counts(table, time_type):
    rng = random.Random(3)
    seconds = [
        rng.choice([-3600, 0, 3600, 7200, 90_000]) + rng.choice([-1, 0, 1, 1800])
        for _ in range(200)
    ]
    rows = [
        (n, rng.choice([None, 1, 1, 1, 2]), second, second // 3600 % 24)
        for n, second in enumerate(seconds)
    ]
    expected = [
        (
            transaction_id,
            hour,
            sum(c == card and h == hour for _, c, _, h in rows),
            sum(c == card and second - 3600 < s <= second for _, c, s, _ in rows),
        )
        for transaction_id, card, second, hour in rows
    ]
    if time_type != "bigint":
        rows = [
            (n, card, datetime(1970, 1, 1) + timedelta(seconds=second), hour)
            for n, card, second, hour in rows
        ]
    schema = f"transaction_id int, card_number int, timestamp {time_type}, transaction_hour int"
    assert_rows_equal(card_velocity(table(rows, schema)), expected)


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS score")
    sorted_ids = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    with configured(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(df, [desc("score"), asc("id")], "place")
        assert len(ranked_df.inputFiles()) > 1
        assert_rows_equal(
            ranked_df,
            [(rank, row_id, row_id % 3) for rank, row_id in enumerate(sorted_ids, 1)],
        )
        assert with_rank(df.limit(0), [asc("id")], "place").count() == 0


def test_top_n_and_sketches_merge_many_partitions_in_stages(spark):
    df = spark.range(0, 6000, 1, 600).selectExpr("id", "id % 599 AS score")
    top_df = top_rows(df, [desc("score"), asc("id")], 25)
    assert [row.id for row in top_df.collect()] == sorted(
        range(6000), key=lambda row_id: (-(row_id % 599), row_id)
    )[:25]
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(top_df))
    estimates = {
        row.column_name: row for row in approx_column_cardinality(df).collect()
    }
    assert estimates["id"].row_count == 6000
    assert [estimates[name].approx_distinct for name in df.columns] == pytest.approx(
        [6000, 599], rel=0.03
    )


def test_large_top_n_applies_per_partition_limit(spark):
    top_df = top_rows(
        spark.range(0, 9000, 1, 3).selectExpr("id * 7 % 9000 AS score"),
        [desc("score")],
        1200,
    )
    assert [row.score for row in top_df.collect()] == list(range(8999, 7799, -1))
    assert re.search(
        r"Filter .*monotonically_increasing_id.*\n.*Sort", get_physical_plan(top_df)
    )


@pytest.mark.parametrize("bins", [8, 4096])
def test_quantiles_are_exact(table, bins):
    rng = np.random.default_rng(5)
    columns = {
        "spread": rng.random(501),
        "tied": rng.choice([0.0, 0.4, 1.0], 501, p=[0.02, 0.96, 0.02]),
        "crowded": 0.5 + rng.integers(0, 50, 501) * 2.0**-53,
        "constant": np.full(501, 0.3),
    }
    rows = [(*values, None) for values in zip(*columns.values())]
    scores_df = table(rows, ", ".join(f"{name} double" for name in [*columns, "empty"]))
    probabilities = [Fraction(0), Fraction(1, 3), Fraction(98, 100), Fraction(1)]
    quantiles = exact_quantiles(scores_df, scores_df.columns, probabilities, bins)
    assert list(quantiles) == list(columns)
    for name, values in columns.items():
        assert quantiles[name] == pytest.approx(
            np.quantile(values, list(map(float, probabilities))), rel=0, abs=2e-16
        )


def test_approx_amount_quantiles_are_within_rank_error_bound(spark, feeds):
    sql = f"WITH {CLEAN_CARDS_SQL} SELECT product_code, list(amount ORDER BY amount) FROM clean GROUP BY 1"
    amounts = dict(zip(*run_sql(sql, feeds).to_pydict().values()))
    estimates = reports.approx_amount_quantiles(spark, feeds).collect()
    assert len(estimates) == 5 * len(amounts)
    for product, pct, count, amount in estimates:
        ranks = [
            rank for rank, value in enumerate(amounts[product], 1) if value == amount
        ]
        assert count == len(amounts[product])
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 0.001 * count + 1
