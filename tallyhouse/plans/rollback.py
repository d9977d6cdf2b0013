"""Roll back faulty batches from a warehouse after later batches have been loaded."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.batches import BATCH_ID_FORMAT, batch_file_for_id
from tallyhouse.operators.bloom import bloom_might_contain
from tallyhouse.operators.dedup import find_new_rows
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.merge import apply_updates, filter_by_keys, exclude_by_keys
from tallyhouse.plans.catch_up import publish_batches
from tallyhouse.plans.silver import append_to_silver, clean, get_latest_versions
from tallyhouse.plans.star import fact_rows
from tallyhouse.schemas import MEASURE_COLUMNS, SILVER
from tallyhouse.sources.scratch import Stage, materialize, staging_area
from tallyhouse.sources.snapshot import create_warehouse, read_table, seed_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAULTY_BATCHES = tuple(BATCH_ID_FORMAT % number for number in range(570, 577))

_KEY = "transaction_id"
_ROLLBACK_MARKER = "withdrawn batches"


def roll_back(warehouse: Warehouse, batch_ids: Collection[str]) -> None:
    """Rewrite the published fact and silver as if the given batches had never been loaded.

    Rows found only in these batches are deleted, values they overwrote are restored, and later
    corrections are preserved. The result is recomputed from bronze and the fact table version from
    before the first load. Dimensions are not modified. Each table records the rolled-back batches
    in its metadata and bronze is updated last, so the rollback is idempotent and can be resumed by
    rerunning it.
    """
    if warehouse.streams.exists():
        raise ValueError("the state of a streamed warehouse cannot be rolled back")
    if warehouse.waiting(warehouse.silver.version().marks).files:
        raise RuntimeError("a load has stopped halfway; finish it before rolling back")
    loaded_rows = warehouse.all_bronze().filter(
        F.col("file_name").isin(warehouse.published_files())
    )

    for table, rollback_fn in (
        (warehouse.published.fact, _roll_back_fact),
        (warehouse.silver, _roll_back_silver),
    ):
        markers = table.version().marks
        rolled_back_ids = markers.get(_ROLLBACK_MARKER, [])
        if table.exists() and (
            pending_ids := sorted(set(batch_ids) - set(rolled_back_ids))
        ):
            batch_id = F.col("batch_id")
            faulty_rows = loaded_rows.filter(batch_id.isin(pending_ids))
            valid_rows = loaded_rows.filter(
                batch_id.isNull() | ~batch_id.isin(rolled_back_ids + pending_ids)
            )
            with staging_area(warehouse.spark) as stage:
                cleaned_faulty_rows = stage(
                    clean(get_latest_versions(faulty_rows, per_batch=True))
                )
                corrected_rows = rollback_fn(
                    warehouse, cleaned_faulty_rows, valid_rows, stage
                )
                table.replace(
                    corrected_rows,
                    markers | {_ROLLBACK_MARKER: rolled_back_ids + pending_ids},
                )
            log.info("%s: %d batches withdrawn", table.folder, len(pending_ids))
    warehouse.bronze.withdraw(batch_ids)


def batch_rollback(
    spark: SparkSession, data_dir: str, batch_ids: Collection[str] = FAULTY_BATCHES
) -> DataFrame:
    """Load all of bronze into the published fact, roll back ``batch_ids`` and return the fact.

    A row is flagged ``is_restored`` if the latest batch containing its id was rolled back.
    """
    warehouse = create_warehouse(spark, "rollback")
    fact = seed_table(warehouse.published.fact, data_dir, "fact_published")
    bronze = read_table(spark, data_dir, "bronze_transactions")
    warehouse.bronze.restore(
        bronze.withColumn("file_name", batch_file_for_id(F.col("batch_id")))
    )
    deliveries = warehouse.waiting()
    cleaned = append_to_silver(warehouse.silver, deliveries, per_batch=True)
    publish_batches(warehouse, cleaned, deliveries)

    roll_back(warehouse, batch_ids)

    restored_flags = bronze.groupBy(_KEY).agg(
        F.max("batch_id").isin(*batch_ids).alias("is_restored")
    )
    restored_ids = materialize(restored_flags.filter("is_restored"))
    measures = fact.read().select(_KEY, *MEASURE_COLUMNS)
    return skew_aware_join(measures, restored_ids, [_KEY]).fillna(False, "is_restored")


def _roll_back_fact(
    warehouse: Warehouse, brought: DataFrame, sound: DataFrame, stage: Stage
) -> DataFrame:
    """Replay the upsert for the ids in the faulty rows (``brought``) using only valid rows (``sound``)."""
    fact = warehouse.published.fact
    affected_ids = stage(brought.select(_KEY).dropna().distinct())
    original = stage(
        filter_by_keys(fact.read(warehouse.fact_before_loads()), affected_ids, _KEY)
    )
    latest = stage(
        fact_rows(clean(get_latest_versions(filter_by_keys(sound, affected_ids, _KEY))))
    )
    inserted = latest.join(original.select(_KEY).distinct(), _KEY, "left_anti")

    current = fact.read()
    # Null ids never match in a merge, so each batch inserted its own null-id row.
    null_id_rows = current.filter(F.isnull(_KEY)).exceptAll(
        fact_rows(brought.filter(F.isnull(_KEY)))
    )
    unaffected = exclude_by_keys(current.dropna(subset=[_KEY]), affected_ids, _KEY)
    return (
        unaffected.union(null_id_rows)
        .union(apply_updates(original, latest, _KEY))
        .union(inserted)
    )


def _roll_back_silver(
    warehouse: Warehouse, brought: DataFrame, sound: DataFrame, stage: Stage
) -> DataFrame:
    """Return silver without the faulty rows (``brought``).

    Compaction may have deduplicated a faulty row with an identical row from a valid batch
    (``sound``), in which case the row is retained.
    """
    key_expr = f"struct({_KEY})"
    stored = warehouse.silver.read()
    is_candidate = bloom_might_contain(brought, key_expr)
    brought = brought.select(SILVER.names)
    remaining = stage(stored.filter(is_candidate).exceptAll(brought))
    valid_rows = clean(
        get_latest_versions(sound.filter(is_candidate), per_batch=True)
    ).select(SILVER.names)
    return (
        stored.filter(~is_candidate)
        .union(remaining)
        .union(find_new_rows(brought.intersect(valid_rows), remaining))
    )
