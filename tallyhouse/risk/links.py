"""Account link analysis on device IDs and IP addresses, the bronze columns that silver drops.

Account pairs are never generated. The graph has one node per account and one per device, so a
device shared by thousands of accounts adds only one edge per account.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components, find_nearest_source
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize, staging_area
from tallyhouse.sources.snapshot import read_table

FLAGGED_LOGIN_ATTEMPTS = 5

_ACCOUNT, _DEVICE = "a", "d"


def find_shared_identifiers(bronze: DataFrame) -> DataFrame:
    """Return each device or IP address used by multiple accounts, with its most active account.

    Most values belong to a single account, so the shared ones are identified first, without the
    transaction IDs.
    """
    key_cols = ["kind", "shared_value"]
    usage = (
        _filter_rows_with_account(bronze)
        .withColumnsRenamed({"device_id": "device", "ip_address": "ip"})
        .unpivot(["account_id", "transaction_id"], ["device", "ip"], *key_cols)
        .filter("shared_value != ''")
    )
    account_counts = usage.groupBy(key_cols).agg(
        F.count_distinct("account_id").alias("accounts")
    )
    shared_keys = materialize(account_counts.filter("accounts > 1").select(key_cols))
    usage = skew_aware_join(usage, shared_keys, key_cols, "left_semi").distinct()
    # One row per account and one per transaction, since an ID can appear under several accounts.
    counts = usage.groupingSets(
        [[*key_cols, "account_id"], [*key_cols, "transaction_id"]],
        *key_cols,
        "account_id",
        "transaction_id"
    ).agg(F.count("transaction_id").alias("ids"))
    account_sort_key = F.when(
        F.isnotnull("account_id"), F.struct(-F.col("ids"), "account_id")
    )
    return (
        counts.groupBy(key_cols)
        .agg(
            F.count("account_id").alias("accounts"),
            F.count("transaction_id").alias("transactions"),
            F.min(account_sort_key)["account_id"].alias("main_account"),
        )
        .filter("accounts > 1")
    )


def find_linked_account_groups(bronze: DataFrame) -> DataFrame:
    """Group accounts connected by shared devices. The group ID is the smallest account ID."""
    accounts = materialize(
        _extract_accounts(connected_components(_build_device_edges(bronze)))
    )
    groups = accounts.groupBy("component").agg(
        F.min("account_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_aware_join(accounts, groups, ["component"]).drop("component")


def compute_distance_to_flagged(
    bronze: DataFrame, min_login_attempts: int = FLAGGED_LOGIN_ATTEMPTS
) -> DataFrame:
    """Count the device hops to the nearest account with at least ``min_login_attempts``."""
    flagged = _filter_rows_with_account(bronze).filter(
        F.col("login_attempts") >= min_login_attempts
    )
    sources = flagged.select(
        _encode_node(_ACCOUNT, "account_id").alias("node")
    ).distinct()
    with staging_area(bronze.sparkSession) as stage:
        edges = stage(_build_device_edges(bronze))
        # Prune single-account devices: they are the majority and can't link accounts.
        shared_devices = stage(
            edges.groupBy("b").count().filter("count > 1").select("b")
        )
        nearest = find_nearest_source(
            skew_aware_join(edges, shared_devices, ["b"], "left_semi"), sources
        )
    # One hop spans two edges: account -> device -> account.
    return _extract_accounts(nearest).select(
        "account_id",
        (F.col("distance") / 2).cast("int").alias("hops"),
        _decode_node("source").alias("nearest_flagged"),
    )


def shared_devices_and_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices and IP addresses in bronze that are used by multiple accounts.

    Sharing may indicate a public terminal or an account takeover; ``main_account`` is the likely
    owner.
    """
    return find_shared_identifiers(read_table(spark, data_dir, "bronze_transactions"))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of bronze accounts that are connected by shared devices.

    Returns one row per account; an account with no shared devices forms its own group. There is no
    limit on path length or on the number of accounts per device.
    """
    return find_linked_account_groups(
        read_table(spark, data_dir, "bronze_transactions")
    )


def risk_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from bronze accounts to accounts flagged for excessive login attempts.

    Returns each reachable account with its nearest flagged account and the number of ``hops`` to
    it, which is 0 if the account is flagged itself.
    """
    return compute_distance_to_flagged(
        read_table(spark, data_dir, "bronze_transactions")
    )


def _filter_rows_with_account(bronze: DataFrame) -> DataFrame:
    return bronze.filter("account_id != ''")


def _build_device_edges(bronze: DataFrame) -> DataFrame:
    """Build the account-to-device edges. A row without a device produces a self-loop."""
    account = _encode_node(_ACCOUNT, "account_id")
    device = F.when(
        F.col("device_id") != "", _encode_node(_DEVICE, "device_id")
    ).otherwise(account)
    account_devices = (
        _filter_rows_with_account(bronze).select("account_id", "device_id").distinct()
    )
    return account_devices.select(account.alias("a"), device.alias("b"))


def _extract_accounts(nodes: DataFrame) -> DataFrame:
    accounts = nodes.filter(F.col("node").startswith(_ACCOUNT))
    return accounts.withColumn("account_id", _decode_node("node")).drop("node")


def _encode_node(prefix: str, id_col: str) -> Column:
    return F.concat(F.lit(prefix), F.col(id_col))


def _decode_node(node_col: str) -> Column:
    return F.substr(node_col, F.lit(2))
