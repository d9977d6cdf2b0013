"""Tests for star schema export, batch rollback and customer data erasure."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.batches import FIRST_DAY
from tallyhouse.plans.daily import run_day, run_days
from tallyhouse.plans.rollback import roll_back
from tallyhouse.plans.share import export_star, publish_to_catalog
from tallyhouse.plans.silver import compact
from tallyhouse.schemas import FACT
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_fact_row,
    list_files,
    make_df,
    write_landing_batch,
    md5,
)


def interrupt(*_):
    raise InterruptedError


def test_rollback_restores_overwritten_rows_and_preserves_later_updates(
    spark, warehouse, monkeypatch
):
    def make_batch_rows(batch: int, *transaction_ids: str | None) -> list[dict]:
        return [
            make_bronze_row(transaction_id, batch, login_attempts=batch)
            for transaction_id in transaction_ids
        ]

    fact_table = warehouse.published.fact
    columns = ["transaction_id", "login_attempts"]
    fact_table.replace(
        make_df(spark, FACT, [make_fact_row("old", login_attempts=n) for n in (8, 9)])
    )
    write_landing_batch(warehouse, 1, *make_batch_rows(1, "first", "resent", None))
    write_landing_batch(
        warehouse,
        2,
        *make_batch_rows(2, "old", "first", "new", "fixed", None),
        make_bronze_row("resent", 2)
    )
    write_landing_batch(warehouse, 3, *make_batch_rows(3, "fixed"))
    run_days(warehouse)
    compact(warehouse.silver)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.silver, "replace", interrupt)
        roll_back(warehouse, ["BANK-BATCH-0002"])
    roll_back(Warehouse(warehouse.root), ["BANK-BATCH-0002"])
    retained_rows = [("first", 1), ("resent", 1), (None, 1), ("fixed", 3)]
    assert_same_rows(
        fact_table.read().select(columns), [("old", 8), ("old", 9), *retained_rows]
    )
    assert_same_rows(warehouse.silver.read().select(columns), retained_rows)
    assert warehouse.all_bronze().count() == 4

    files_before = list_files(warehouse.root)
    roll_back(warehouse, ["BANK-BATCH-0002"])
    assert list_files(warehouse.root) == files_before

    write_landing_batch(warehouse, 4, *make_batch_rows(2, "sent again"))
    run_days(warehouse)
    assert fact_table.read().count() == 6
