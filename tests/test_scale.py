"""Test execution plan properties that matter at scale but do not show up in small results."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import graph
from tallyhouse.operators.dedup import max_row_per_key
from tallyhouse.operators.joins import skew_aware_join, lookup_dimension
from tallyhouse.operators.merge import apply_updates, with_match_flag
from tallyhouse.operators.ordered import (
    SLICE_ROWS_SETTING,
    with_previous,
    with_running_total,
)
from tallyhouse.plans.silver import clean
from tallyhouse.plans.star import fact_rows
from tallyhouse.quality.duplicates import find_conflicting_duplicates
from tallyhouse.quality.reconcile import preview_merge
from tallyhouse.reports.periods import daily_totals_calendar
from tallyhouse.risk.accounts import compute_velocity
from tallyhouse.schemas import BRONZE, BRONZE_WITH_FILE_NAME, LONG, TEXT, schema
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.scratch import get_shared_folder, staging_area
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table
from tests.support import (
    make_bronze_row,
    measure_execution_memory,
    list_files,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)

NUM_ROWS = 60_000
NUM_PARTITIONS = 16


@pytest.fixture
def lopsided(spark, configure):
    """Return skewed bronze rows, half of which share one transaction ID and one account.

    Automatic broadcast joins, AQE partition coalescing and AQE skew joins are disabled.
    """
    configure(
        {
            SLICE_ROWS_SETTING: 500,
            "spark.sql.shuffle.partitions": NUM_PARTITIONS,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.enabled": False,
        }
    )
    key = F.expr("if(id % 2 = 0, 'hot', string(id))")
    defaults = {name: F.lit(value) for name, value in make_bronze_row("T").items()}
    overrides = {
        "transaction_id": key,
        "account_id": key,
        "transaction_amount": F.sqrt("id"),
    }
    return spark.range(NUM_ROWS, numPartitions=NUM_PARTITIONS).withColumns(
        defaults | overrides
    )


def get_max_partition_size(df) -> int:
    rows = df.withColumn("partition", F.spark_partition_id()).collect()
    return max(Counter(row.partition for row in rows).values())


def test_report_prunes_columns_and_pushes_down_date_filter(spark, sample_data, capsys):
    daily_totals_calendar(spark, str(sample_data / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<customer_key:string,date_key:int,transaction_amount:double>"
    }
    assert "GreaterThanOrEqual(date_key,20190101)" in plan


def test_cleaning_and_fact_build_use_no_shuffle_join_or_python_udf(spark, sample_data):
    bronze_df = read_table(spark, str(sample_data / "sf0.001"), "bronze_transactions")
    assert not re.search(
        "Exchange|Join|Python", get_executed_plan(fact_rows(clean(bronze_df)))
    )


def test_duplicate_ids_are_dropped_before_shuffle(lopsided):
    plan = get_executed_plan(max_row_per_key(lopsided, ["transaction_id"]))
    [_, before_shuffle] = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("operator", [with_previous, with_running_total])
@pytest.mark.parametrize("keys", [["account_id"], []])
def test_ordered_operators_spread_large_group_across_partitions(
    lopsided, operator, keys
):
    result_df = operator(lopsided.select("account_id", "id"), keys, ["id"])
    assert get_max_partition_size(result_df) < 3 * NUM_ROWS / NUM_PARTITIONS


def test_velocity_spreads_hot_account_across_partitions(lopsided):
    timestamp = F.expr(
        "timestampadd(MINUTE, 20 * id, TIMESTAMP_NTZ '2026-05-07 00:00:00')"
    )
    result_df = compute_velocity(lopsided.withColumn("transaction_date", timestamp))
    assert get_max_partition_size(result_df) < 3 * NUM_ROWS / NUM_PARTITIONS


def test_velocity_sorts_twice_and_bounds_partition_size(
    lopsided, configure, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.trailing.TASK_ROWS", 6000, raising=False)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": True})
    timestamp = F.expr(
        "timestampadd(MINUTE, 20 * id, TIMESTAMP_NTZ '2026-05-07 00:00:00')"
    )
    result_df = compute_velocity(lopsided.withColumn("transaction_date", timestamp))
    assert get_max_partition_size(result_df) < 3000
    assert len(re.findall(r"\bSort \[", get_executed_plan(result_df))) == 2


@pytest.mark.parametrize(("gap_seconds", "times"), [(1200, 2.2), (1201, 3)])
def test_velocity_limits_row_replication_before_final_shuffle(
    lopsided, gap_seconds, times
):
    timestamp = F.expr(
        f"timestampadd(SECOND, {gap_seconds} * id, TIMESTAMP_NTZ '2026-05-07 00:00:00')"
    )
    assert (
        count_shuffled_rows(
            compute_velocity(lopsided.withColumn("transaction_date", timestamp))
        )
        <= times * NUM_ROWS
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_spreads_duplicate_rows_across_partitions(lopsided, how):
    duplicates_df = lopsided.select("account_id")
    result_df = skew_aware_join(
        duplicates_df, duplicates_df.distinct(), ["account_id"], how
    )
    assert (
        result_df.count() == NUM_ROWS
        and get_max_partition_size(result_df) < 3 * NUM_ROWS / NUM_PARTITIONS
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("1m", True), ("100b", False), ("-1", False)]
)
def test_dimension_is_broadcast_only_within_threshold(
    spark, sample_data, configure, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    data_dir = str(sample_data / "sf0.001")
    fact_df, customers_df = (
        read_table(spark, data_dir, name) for name in ("fact_published", "dim_customer")
    )
    plan = get_executed_plan(
        lookup_dimension(fact_df, customers_df, ["customer_key"], ["customer_age"])
    )
    assert ("Broadcast" in plan, "_salt" in plan) == (is_broadcast, not is_broadcast)


def test_quality_checks_salt_hot_join_keys(lopsided):
    fact_df = fact_rows(clean(lopsided))
    staged_df = fact_rows(clean(lopsided.filter("id < 2")))
    for check_df in (
        preview_merge(staged_df, fact_df),
        find_conflicting_duplicates(lopsided),
    ):
        assert re.search(
            r"hashpartitioning\(transaction_id#\d+, _salt", get_executed_plan(check_df)
        )


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_merge_spreads_hot_or_null_key_across_partitions(lopsided, hot_id):
    target_df = lopsided.select("transaction_id", "id").replace("hot", hot_id)
    result_df = apply_updates(target_df, target_df.filter("id < 2"), "transaction_id")
    assert (
        result_df.count() == NUM_ROWS
        and get_max_partition_size(result_df) < 3 * NUM_ROWS / NUM_PARTITIONS
    )


def test_merge_matches_hot_key_once_and_shuffles_few_rows(lopsided):
    target_df = lopsided.select("transaction_id", "id")
    flagged_df = with_match_flag(
        target_df.filter("id < 2"), target_df, "transaction_id", "matched"
    )
    assert collect_sorted_rows(flagged_df) == [("1", 1, True), ("hot", 0, True)]
    assert count_shuffled_rows(flagged_df) < NUM_ROWS / 50
    assert (
        count_shuffled_rows(
            apply_updates(target_df, target_df.filter("id = 1"), "transaction_id")
        )
        < NUM_ROWS / 50
    )


def test_upsert_across_all_partitions_has_low_write_amplification(spark, folder):
    def get_total_bytes(files) -> int:
        return sum(file.stat().st_size for file in files)

    table = Table(folder, schema(id=LONG, value=TEXT))
    df = spark.range(200_000).selectExpr(
        "id", "md5(string(id)) AS value", "id % 24 AS month"
    )
    table.replace(df, partition_by="month")
    files_before = list_files(folder)
    table.upsert(df.filter("id % 499 = 0").selectExpr("id", "'new' AS value"), "id")

    assert (
        get_total_bytes(list_files(folder) - files_before)
        < get_total_bytes(files_before) / 100
    )
    assert collect_sorted_rows(
        table.read().agg(F.count("*"), F.count_if(F.col("value") == "new"))
    ) == [(200_000, 401)]


def test_bronze_restore_and_copy_use_no_execution_memory(spark, lopsided, folder):
    df = lopsided.withColumn("file_name", F.expr("'file ' || id % 7")).select(
        BRONZE_WITH_FILE_NAME.names
    )
    source = Bronze(folder / "source")
    target = Bronze(folder / "target")
    original_conf = spark.conf.getAll

    def drop_hot_account(bronze_df):
        return bronze_df.filter("account_id != 'hot'")

    assert measure_execution_memory(spark, lambda: source.restore(df)) == 0
    source.archive(["file 0", "file 1"])
    assert (
        measure_execution_memory(
            spark, lambda: source.copy_to(target, drop_hot_account)
        )
        == 0
    )
    assert collect_sorted_rows(target.all_rows()) == collect_sorted_rows(
        drop_hot_account(df)
    )
    assert (
        target.archived().files == ["file 0", "file 1"]
        and spark.conf.getAll == original_conf
    )


@pytest.mark.parametrize("row_count", [NUM_ROWS // 4, NUM_ROWS])
def test_bronze_partition_size_stays_bounded_as_input_grows(
    spark, lopsided, warehouse, tmp_path, configure, monkeypatch, row_count
):
    monkeypatch.setattr("tallyhouse.sources.bronze.SPLIT_BYTES", 2**16, raising=False)
    configure({"spark.sql.files.minPartitionNum": 1})
    df = lopsided.filter(F.col("id") < row_count).select(BRONZE.names).coalesce(1)
    snapshot_path = str(tmp_path / "bronze_transactions.parquet")
    df.write.option("parquet.block.size", 2**15).parquet(snapshot_path)
    warehouse.bronze.restore(df.withColumn("file_name", F.lit("one file")))

    stored_df = warehouse.all_bronze().drop("file_name")
    for loaded_df in (
        read_table(spark, str(tmp_path), "bronze_transactions"),
        stored_df,
    ):
        assert get_max_partition_size(loaded_df.select("batch_id")) < NUM_ROWS / 6
        assert loaded_df.sparkSession is spark and collect_sorted_rows(
            loaded_df
        ) == collect_sorted_rows(df)


def test_hub_edges_are_spread_across_partitions(spark, configure):
    configure({graph.TASK_EDGES_SETTING: 2000})
    edges_df = spark.range(18_000).selectExpr(
        "if(id % 3 = 0, 'hub', hex(id + 1)) a", "hex(id) b"
    )
    with staging_area(spark) as stage:
        partition_sizes = dict(
            collect_sorted_rows(
                graph.partition_edges(edges_df, stage).groupBy("part").count()
            )
        )
    assert (
        sum(partition_sizes.values()) == 18_000 and max(partition_sizes.values()) < 3000
    )


def test_long_chain_search_converges_in_few_iterations_and_cleans_up_staging(
    spark, configure, monkeypatch
):
    configure(
        {
            graph.TASK_EDGES_SETTING: 2000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 500,
        }
    )
    original_search, calls = graph._search, []
    monkeypatch.setattr(
        graph, "_search", lambda *args: calls.append(1) or original_search(*args)
    )
    chain_df = spark.range(5000).selectExpr(
        "md5(string(id)) AS a", "md5(string(id + 1)) AS b"
    )
    names_before = set(get_shared_folder(spark).names())

    result_df = graph.find_nearest_source(
        chain_df, spark.sql("SELECT md5('0') AS node")
    )
    assert (
        result_df.filter("node = md5(string(distance))").count() == 5001
        and len(calls) < 25
    )
    assert not [
        name
        for name in set(get_shared_folder(spark).names()) - names_before
        if "staging" in name
    ]
