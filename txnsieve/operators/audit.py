"""Audit the rows that cleaning drops or changes. Raw input must already use canonical column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
    when,
)

from txnsieve.functions.columns import column, has_columns, quoted, get_column_type
from txnsieve.functions.parsing import read_amount
from txnsieve.functions.payments import is_valid_amount
from txnsieve.operators.cleaning import (
    dedupe_order,
    dedupe_input_columns,
    dedupe_for_columns,
    is_complete,
    parse_role_columns,
)
from txnsieve.operators.etl import place_rows
from txnsieve.operators.features import mask_card
from txnsieve.operators.joins import GROUP_ROWS, GroupTable, group_sizes
from txnsieve.operators.reports import LABEL
from txnsieve.workspace import materialize


def _rejection_reason(df: DataFrame) -> Column:
    """Return the reason a row fails validation, regardless of deduplication, or null if it is valid."""
    has_valid_amount = is_valid_amount(
        read_amount(col("amount"), get_column_type(df, "amount"))
    )
    return when(~coalesce(has_valid_amount, lit(False)), "bad_amount").when(
        ~is_complete(df), "incomplete"
    )


def _duplicate_ids(df: DataFrame) -> GroupTable:
    """Return the transaction IDs that occur more than once."""
    duplicate_counts_df = group_sizes(df, ["transaction_id"]).filter(
        col(GROUP_ROWS) > 1
    )
    return GroupTable.store(duplicate_counts_df, ["transaction_id"])


def record_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the input row count and the count after each cleaning step."""
    deduped_df = place_rows(dedupe_for_columns(parse_role_columns(df), ()))
    stages_df = deduped_df.select(
        coalesce(_rejection_reason(deduped_df), lit("clean")).alias("stage")
    )
    stages_df = stages_df.union(df.select(lit("raw")))
    stage = col("stage")
    return stages_df.agg(
        count_if(stage == "raw").alias("raw_count"),
        count_if(stage != "raw").alias("after_dedupe"),
        count_if(stage.isin("incomplete", "clean")).alias("after_amount"),
        count_if(stage == "clean").alias("clean_count"),
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops with its ``reason``, unchanged except for card masking.

    Rejected duplicates are part of the output, so they cannot be filtered out before the shuffle.
    To handle skew, hot IDs are ranked within salt buckets first, then only the top row of each bucket
    is ranked across buckets. Rows with a unique ID skip both windows.
    """
    order = dedupe_order(df)

    def is_top_ranked(*partition_keys: str | Column) -> Column:
        return (
            row_number().over(
                Window.partitionBy("transaction_id", *partition_keys).orderBy(*order)
            )
            == 1
        )

    duplicate_ids = _duplicate_ids(df)
    salted_df = duplicate_ids.salt(
        duplicate_ids.join_to(df, "left_semi"), "_slice"
    ).withColumn("_kept", is_top_ranked("_slice"))
    salt_if_rejected = when(~col("_kept"), col("_slice"))
    duplicates_df = salted_df.withColumn(
        "_kept", col("_kept") & is_top_ranked(salt_if_rejected)
    ).drop("_slice")
    unique_df = duplicate_ids.join_to(df, "left_anti").withColumn("_kept", lit(True))

    marked_df = duplicates_df.unionByName(unique_df)
    enriched_df = place_rows(
        marked_df.withColumn("_raw", struct(*map(quoted, df.columns)))
    )
    reason = when(col("_kept"), _rejection_reason(enriched_df)).otherwise("duplicate")
    rejected_df = mask_card(
        enriched_df.select("_raw.*", reason.alias("_reason")).dropna(subset="_reason")
    )
    return (
        rejected_df.withColumnRenamed("reason", "reason_source")
        .withColumn("reason", col("_reason"))
        .drop("_reason")
    )


def duplicate_conflicts(df: DataFrame, label_column: str = LABEL) -> DataFrame:
    """Return one row per duplicated ID, summarizing its conflicting values and whether a valid payment is lost.

    A payment is lost when deduplication keeps an invalid record although a valid duplicate exists.
    """
    df = parse_role_columns(
        df.select(*map(quoted, dedupe_input_columns(df, [label_column])))
    ).dropna(subset="transaction_id")
    enriched_df = place_rows(_duplicate_ids(df).join_to(df, "left_semi"))
    duplicates_df = materialize(
        enriched_df.select(
            *map(quoted, df.columns),
            _rejection_reason(enriched_df).isNull().alias("valid"),
        ),
        "copies",
    )

    def count_distinct_with_null(value: Column) -> Column:
        """Count distinct values, wrapping them in a struct so that null counts as a value."""
        return count_distinct(struct(value))

    conflicts_df = duplicates_df.groupBy("transaction_id").agg(
        count("*").alias("copies"),
        count_distinct_with_null(
            col("timestamp") if has_columns(duplicates_df, "timestamp") else lit(0)
        ).alias("distinct_times"),
        count_distinct_with_null(col("amount")).alias("distinct_amounts"),
        count_distinct_with_null(column(label_column)).alias("distinct_labels"),
        bool_or("valid").alias("any_valid"),
    )
    return conflicts_df.join(
        dedupe_for_columns(duplicates_df, ["valid"]), "transaction_id"
    ).select(
        *conflicts_df.drop("any_valid").columns,
        when(col("valid"), col("amount").cast("double")).alias("kept_amount"),
        (col("any_valid") & ~col("valid")).alias("lost"),
    )


def changed_rows(
    old_df: DataFrame, new_df: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Diff two clean snapshots and return the IDs that were inserted, deleted or updated in ``tracked_columns``."""

    def prepare_snapshot(df: DataFrame, name: str) -> DataFrame:
        values = struct(*map(column, tracked_columns))
        return df.select(
            "transaction_id", col("amount").alias(f"{name}_amount"), values.alias(name)
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    joined_df = prepare_snapshot(old_df, "old").join(
        prepare_snapshot(new_df, "new"), "transaction_id", "full"
    )
    changes_df = joined_df.select(
        "transaction_id", change_type.alias("change_type"), "old_amount", "new_amount"
    )
    return changes_df.dropna(subset="change_type")
