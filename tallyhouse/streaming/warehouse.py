"""End-to-end streaming load for a warehouse whose files arrive throughout the day."""

from functools import partial

from tallyhouse.plans.star import CALENDAR, calendar
from tallyhouse.schemas import BRONZE
from tallyhouse.sources.landing import list_deliveries
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import run_until_caught_up
from tallyhouse.streaming.ingest import LandingStream
from tallyhouse.streaming.load import FactStream, append_new_rows, insert_members


def load_new_files(warehouse: Warehouse) -> None:
    """Load landing files added since the last call into silver and the published star schema.

    This replaces the daily job, which must not run on the same warehouse. Dimensions are loaded
    before the fact table, so the fact never references a missing dimension key.
    """
    spark = warehouse.spark
    published = warehouse.published
    folder = warehouse.streams
    landing_stream = LandingStream(warehouse.landing, folder / "ingest")
    landing_stream.ingest_arrived()
    if not landing_stream.bronze.exists():
        return

    bronze = spark.readStream.schema(BRONZE).parquet(str(landing_stream.bronze))
    published[CALENDAR].write_once(partial(calendar, spark))
    run_until_caught_up(
        append_new_rows(bronze, warehouse.silver, folder / "silver"),
        insert_members(bronze, published, folder / "dimensions"),
    )
    run_until_caught_up(fact_stream(warehouse).writer(bronze))
    warehouse.ledger.record(list_deliveries(landing_stream.archive))


def fact_stream(warehouse: Warehouse) -> FactStream:
    """Return the stream that upserts into the warehouse's published fact table."""
    return FactStream(warehouse.published.fact, warehouse.streams / "fact")
