"""Read and write folders of delivered text files, such as the JSON Lines landing zone.

A delivery is either a plain file or a partition folder ``file_name=<name>`` of part files, which
is how Spark writes large ones. Both are read in parallel.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_lines import has_content, parse_typed_record
from tallyhouse.functions.numbers import to_exact_int
from tallyhouse.schemas import DOUBLE, FEED_FIELDS, INT
from tallyhouse.sources.files import Location

_FOLDER_PREFIX = "file_name="

# Split on LF only: a lone CR is part of its line, and a trailing CR is JSON whitespace.
TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def list_deliveries(folder: Location) -> dict[str, Location]:
    """Map the file name of each delivery in ``folder`` to its location, sorted by name."""
    return dict(
        sorted((get_delivery_name(entry), folder / entry) for entry in folder.names())
    )


def find_delivery(folder: Location, name: str) -> Location:
    """Return the location of the delivery ``name`` in ``folder``. Raises if it is missing."""
    for candidate in (folder / name, folder / get_partition_folder_name(name)):
        if candidate.exists():
            return candidate
    raise FileNotFoundError(f"{name} is not in {folder}")


def get_delivery_name(path: str) -> str:
    """Return the delivery's file name, given the path of a plain file or a partition folder."""
    name = path.rsplit("/", 1)[-1]
    return (
        unquote(name.removeprefix(_FOLDER_PREFIX))
        if name.startswith(_FOLDER_PREFIX)
        else name
    )


def get_partition_folder_name(name: str) -> str:
    """Return a delivery's partition folder name, escaped as Spark escapes partition values."""
    escaped = (
        f"%{ord(c):02X}" if c in "\"#%'*/:=?\\{[]^" or c < " " else c for c in name
    )
    return _FOLDER_PREFIX + "".join(escaped)


def file_name() -> Column:
    """Return a column with each row's delivery name, derived from the file scan metadata."""
    escaped = F.regexp_extract(
        "_metadata.file_path", f"/{_FOLDER_PREFIX}([^/]+)/[^/]+$", 1
    )
    # Folder names are escaped twice: as a partition value, and as part of the file's URI.
    name = F.when(escaped != "", _unescape(escaped)).otherwise(
        F.col("_metadata.file_name")
    )
    return _unescape(name).alias("file_name")


def write_deliveries(lines_df: DataFrame, folder: Location) -> Location:
    """Append ``line_text`` to ``folder``, partitioned by ``file_name``, without a shuffle."""
    lines_df.select("file_name", "line_text").write.partitionBy("file_name").mode(
        "append"
    ).text(str(folder))
    return folder


def read_lines(location: Location) -> DataFrame:
    """Read the lines of a delivery, or of a folder of deliveries, into the column ``value``."""
    return location.spark.read.options(**TEXT_READ_OPTIONS).text(str(location))


def read_numbered_lines(location: Location) -> DataFrame:
    """Read lines as ``line_text``, with their ``file_name`` and a unique ``line_id``."""
    line_id = F.monotonically_increasing_id().alias("line_id")
    return read_lines(location).select(
        line_id, file_name(), F.col("value").alias("line_text")
    )


def parse_to_bronze(
    df: DataFrame, *extra_columns: Column, strict_ints: bool = True
) -> DataFrame:
    """Parse JSON lines with the feed's schema, producing one bronze row per non-blank line.

    Avoids Spark's JSON reader, which would explode an array into several rows and accept trailing
    text after an object. An int written as 45.0 becomes null unless ``strict_ints`` is false.
    """
    line = F.col("value")
    record = parse_typed_record(
        line, FEED_FIELDS, ints_as=INT if strict_ints else DOUBLE
    )
    records_df = df.filter(has_content(line)).select(
        *extra_columns, record.alias("record")
    )
    return with_bronze_columns(records_df).drop("record")


def with_bronze_columns(records_df: DataFrame) -> DataFrame:
    """Flatten the ``record`` struct. Ints parsed as doubles are cast back, or null if not whole."""
    df = records_df.select("*", "record.*").drop("misfit")
    widened_columns = [
        f.column for f in FEED_FIELDS if df.schema[f.column].dataType != f.kind
    ]
    return df.withColumns({name: to_exact_int(F.col(name)) for name in widened_columns})


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
