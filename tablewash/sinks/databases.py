"""Table implementations for the Spark catalog and JDBC databases."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tablewash.errors import LoadError
from tablewash.operators.columns import nested_to_json
from tablewash.sinks.table import Table, write_and_count
from tablewash.workspace import materialize, release

# Rows per insert batch and maximum connections per load. Caller options override these.
JDBC_DEFAULTS = {"batchsize": "10000", "numPartitions": "16"}


class CatalogTable(Table):
    """A table in Spark's catalog, named ``database.table``."""

    def exists(self) -> bool:
        database = self.name.rpartition(".")[0]
        if database and not self.spark.catalog.databaseExists(database):
            raise LoadError(f"no database named {database}")
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> int:
        return self._insert(df, overwrite=False)

    def replace(self, df: DataFrame) -> int:
        mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        if mode.lower() == "dynamic" and self._is_partitioned():
            raise LoadError(
                f"dynamic partition overwrite would leave old rows in {self.name}"
            )
        return self._insert(df, overwrite=True)

    def _is_partitioned(self) -> bool:
        columns = self.spark.catalog.listColumns(self.name) if self.exists() else []
        return any(column.isPartition for column in columns)

    def _insert(self, df: DataFrame, overwrite: bool) -> int:
        if not self.exists():
            return write_and_count(df, lambda writer: writer.saveAsTable(self.name))
        return write_and_count(
            self._conform(df), lambda writer: writer.insertInto(self.name, overwrite)
        )


class JdbcTable(Table):
    """A table in a relational database. Arrays and other nested values are stored as JSON text.

    Each task commits independently, so an interrupted load leaves a partial table and a retried
    task can duplicate rows. The post-load row count detects both, and rerunning the load fixes them.

    ``read`` uses a single connection unless ``partitionColumn`` is set, so all counts are
    pushed down to the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, name)
        self._options = {**JDBC_DEFAULTS, **(options or {}), "url": url}

    def exists(self) -> bool:
        try:
            self.read()
        except Py4JJavaError as error:
            if _is_unknown_table(error):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        return self._reader().option("dbtable", self.name).load()

    def count(self) -> int:
        return int(
            self._query(f"SELECT COUNT(*) AS n_rows FROM {self.name}").first()[0]
        )

    def count_by(self, col: str) -> DataFrame:
        name = self._quoted(col)
        counts = self._query(
            f"SELECT {name}, COUNT(*) AS n_rows FROM {self.name} GROUP BY {name}"
        )
        return counts.toDF(col, "count").withColumn(
            "count", F.col("count").cast("bigint")
        )

    def count_distinct(self, col: str) -> int:
        query = (
            f"SELECT COUNT(DISTINCT {self._quoted(col)}) AS n_values FROM {self.name}"
        )
        return int(self._query(query).first()[0])

    def append(self, df: DataFrame) -> int:
        return self._insert(df, "append")

    def replace(self, df: DataFrame) -> int:
        return self._insert(df, "overwrite")

    def fitted(self, df: DataFrame) -> DataFrame:
        return super().fitted(nested_to_json(df))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _query(self, query: str) -> DataFrame:
        return self._reader().option("query", query).load()

    def _quoted(self, col: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )
        return dialect.quoteIdentifier(col)

    def _insert(self, df: DataFrame, mode: str) -> int:
        options = {**self._options, "dbtable": self.name, "truncate": "true"}
        # Materialize before writing so an upstream failure cannot leave the table truncated.
        materialized = materialize(self._conform(nested_to_json(df)))
        materialized.write.save(format="jdbc", mode=mode, **options)
        n_written = materialized.count()
        release(materialized)
        return n_written


def _is_unknown_table(error: Py4JJavaError) -> bool:
    """Return whether the error's SQLSTATE indicates a name the database could not resolve."""
    cause = error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            return (cause.getSQLState() or "").startswith(("42", "S0002"))
        cause = cause.getCause()
    return False
