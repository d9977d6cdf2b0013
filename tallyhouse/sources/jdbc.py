"""JDBC access to a SQL warehouse. Executors transfer the data; statements run in the database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import cached_property
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse.functions.numbers import is_finite
from tallyhouse.schemas import DOUBLE, TEXT
from tallyhouse.session import is_local
from tallyhouse.sources.files import Location

SETTINGS_PREFIX = "spark.tallyhouse.jdbc."


class Dialect(NamedTuple):
    """Database-specific SQL syntax, limits and capabilities."""

    text_length: int = 32672
    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    # Atomic swap, needed where renames auto-commit: two renames would briefly leave no table.
    swap: str | None = None
    has_indexes: bool = True
    has_nan_and_infinity: bool = False

    def column_type(self, data_type: DataType) -> str:
        overrides = {
            "string": f"VARCHAR({self.text_length})",
            "double": "DOUBLE PRECISION",
        }
        return overrides.get(data_type.simpleString(), data_type.simpleString().upper())

    def is_misfit(self, field: StructField) -> Column:
        """Return whether the database would truncate or alter the field's value."""
        if field.dataType == TEXT:
            return F.octet_length(field.name) > self.text_length
        if field.dataType == DOUBLE and not self.has_nan_and_infinity:
            return ~is_finite(field.name)
        return F.lit(False)


# Keyed by JDBC subprotocol (after "jdbc:" in the URL). Other databases use the defaults.
DIALECTS = {
    "derby": Dialect(rename="RENAME TABLE {old} TO {new}"),
    "postgresql": Dialect(text_length=10_485_760, has_nan_and_infinity=True),
    "snowflake": Dialect(
        text_length=16_777_216,
        swap="ALTER TABLE {old} SWAP WITH {new}",
        has_indexes=False,
        has_nan_and_infinity=True,
    ),
}


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the connection options from the session config, e.g. ``spark.tallyhouse.jdbc.url``."""
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }


class SqlWarehouse:
    """A JDBC client for a single database schema.

    ``options`` are Spark JDBC source options: ``url`` and, as needed, ``user``, ``password``,
    ``numPartitions`` (the number of parallel connections) and so on. They are never logged.
    The extra ``schema`` option selects an existing schema instead of the connection's default.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        dialect: Dialect | None = None,
    ):
        self.spark = spark
        self.dialect = dialect or DIALECTS.get(options["url"].split(":")[1], Dialect())
        self._options = {"batchsize": "10000", "numPartitions": "32", **options}
        self.schema = self._options.pop("schema", None)
        if self.schema and not self.schema.isidentifier():
            raise ValueError(f"{self.schema!r} is not a plain schema name")

    def qualified(self, table: str) -> str:
        """Return the schema-qualified table name, for connections with another default schema."""
        return f"{self.schema}.{table}" if self.schema else table

    def has_table(self, table: str) -> bool:
        """Return whether the table exists, applying the database's identifier case folding."""
        name = self._folded(table)
        with self._connection() as connection:
            # getTables treats the name as a LIKE pattern, where "_" matches any character.
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == name:
                    return True
        return False

    def row_count(self, table: str, condition: str = "1 = 1") -> int:
        """Count the rows that match a SQL condition. The count runs in the database."""
        query = f"SELECT COUNT(*) FROM {table} WHERE {condition}"
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def read(self, table: str, **options: str) -> DataFrame:
        """Read a table. Pass Spark's JDBC partitioning options to read a large one in parallel."""
        reader = self.spark.read.format("jdbc").options(**(self._options | options))
        return reader.load(dbtable=self.qualified(table))

    def create_empty(
        self, table: str, schema: StructType, index_column: str | None = None
    ) -> None:
        """Create an empty table with column names in the database's default identifier case.

        Also create an index on ``index_column`` if the database supports indexes.
        """
        dialect = self.dialect
        columns = [
            f'"{self._folded(f.name)}" {dialect.column_type(f.dataType)}'
            for f in schema
        ]
        statements = [f"CREATE TABLE {table} ({', '.join(columns)})"]
        if index_column and dialect.has_indexes:
            statements.append(
                f"CREATE INDEX {table}_{index_column} ON {table} ({index_column})"
            )
        self.execute(*statements)

    def create_from(self, table: str, df: DataFrame) -> None:
        """Create a table and load ``df`` from the executors. Spark quotes the column names."""
        df.write.format("jdbc").options(**self._options).save(
            dbtable=self.qualified(table)
        )

    @contextmanager
    def staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a temporary staging table typed for ``table`` and yield its name.

        Values the database cannot store are rejected before the upload starts. ``df`` must be read
        directly from files, so that a retried task generates the same row IDs.
        """
        expected_count = self._count_if_all_fit(table, df)
        with self._temporary_name(table) as upload, self._temporary_name(
            table
        ) as staging:
            self.create_from(
                upload, df.withColumn("row_id", F.monotonically_increasing_id())
            )
            self.create_empty(staging, df.schema)
            # If an executor is lost just after committing, the task retry inserts duplicates.
            has_duplicates = self.row_count(upload) > expected_count
            self.execute(
                f"INSERT INTO {staging} {self._typed(upload, df.schema, has_duplicates)}"
            )
            if self.row_count(staging) != expected_count:
                raise RuntimeError(
                    f"the upload for {table} has the wrong size; publish again"
                )
            yield staging

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def _count_if_all_fit(self, table: str, df: DataFrame) -> int:
        invalid_count_exprs = [
            F.count_if(self.dialect.is_misfit(field)) for field in df.schema
        ]
        row_count, *counts = df.agg(F.count("*"), *invalid_count_exprs).first()
        if invalid_counts := {
            name: count for name, count in zip(df.columns, counts) if count
        }:
            raise ValueError(
                f"{table} cannot hold overlong or non-finite values: {invalid_counts}"
            )
        return row_count

    def _typed(self, upload_table: str, schema: StructType, deduplicate: bool) -> str:
        """Build a query that casts, and optionally deduplicates, the uploaded rows.

        Spark writes strings as CLOBs, which cannot be compared without a cast.
        """
        columns = ", ".join(f'"{name}"' for name in schema.names)
        casts = ", ".join(
            f'CAST("{field.name}" AS {self.dialect.column_type(field.dataType)}) AS "{field.name}"'
            for field in schema
        )
        select = "SELECT DISTINCT" if deduplicate else "SELECT"
        return f'SELECT {columns} FROM ({select} "row_id", {casts} FROM {upload_table}) uploaded'

    @contextmanager
    def _temporary_name(self, table: str) -> Iterator[str]:
        """Yield a unique table name and drop that table, if it exists, when the context exits."""
        name = f"{table}_{uuid.uuid4().hex[:12].upper()}"
        try:
            yield name
        finally:
            if self.has_table(name):
                self.execute(f"DROP TABLE {name}")

    def _folded(self, name: str) -> str:
        return name.upper() if self._folds_to_upper_case else name.lower()

    @cached_property
    def _folds_to_upper_case(self) -> bool:
        with self._connection() as connection:
            return connection.getMetaData().storesUpperCaseIdentifiers()

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        spark_sql = jvm.org.apache.spark.sql
        options = spark_sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options | {"dbtable": "unused"})
        )
        # Use Spark's connection factory so that driver JARs passed to spark-submit are found.
        factory = spark_sql.jdbc.JdbcDialects.get(
            options.url()
        ).createConnectionFactory(options)
        connection = factory.apply(-1)
        try:
            if self.schema:
                is_upper = connection.getMetaData().storesUpperCaseIdentifiers()
                connection.setSchema(
                    self.schema.upper() if is_upper else self.schema.lower()
                )
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()
        finally:
            connection.close()


@contextmanager
def embedded_database(folder: Location) -> Iterator[dict[str, str]]:
    """Create a Derby database in an existing local folder and yield its connection options.

    Intended for local test runs. Derby ships with Spark, runs in the driver JVM and opens no port,
    so executors in other processes cannot reach it.
    """
    spark, (scheme, _, path) = folder.spark, folder.qualified().partition(":")
    if not is_local(spark) or scheme != "file":
        raise ValueError(
            "an embedded database needs a local session; pass JDBC options instead"
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    url = f"jdbc:derby:{path}/database"
    SqlWarehouse(spark, {"url": f"{url};create=true"}).execute()
    try:
        yield {"url": url}
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
