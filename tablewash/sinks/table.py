"""The common interface for target tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DataType, DecimalType

from tablewash.errors import SchemaMismatchError
from tablewash.functions.basics import column
from tablewash.operators.columns import select_columns

# Lossless widening conversions for each type, and the decimal precision of the integer types.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp", "timestamp_ntz"),
}
_INTEGER_PRECISION = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


class Table(ABC):
    """A table that is created on first write and enforces its schema on later writes."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. Raise if the target is unreachable."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written."""

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Overwrite all rows, preserving the table definition, and return the number written."""

    def check_reachable(self) -> None:
        """Fail fast if the target is unreachable."""
        self.exists()

    def count(self) -> int:
        """Count the rows in the target table."""
        return self.read().count()

    def count_by(self, col: str) -> DataFrame:
        """Return the row ``count`` for each value of a column in the target table."""
        return self.read().groupBy(column(col)).count()

    def count_distinct(self, col: str) -> int:
        """Count the distinct non-null values of a column in the target table."""
        return self.read().agg(F.count_distinct(column(col))).first()[0]

    def fitted(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema, filling missing nullable columns with null.

        Extra columns and lossy casts raise ``SchemaMismatchError``.
        """
        schema = self.read().schema if self.exists() else []
        missing = [
            field for field in schema if field.nullable and field.name not in df.columns
        ]
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in missing
        )
        return self._conform(df.select("*", *null_cols))

    def _conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the table's schema. Raise on name mismatch or lossy casts."""
        if not self.exists():
            return df
        schema = self.read().schema
        source_types = {field.name: field.dataType for field in df.schema}
        is_compatible = sorted(df.columns) == sorted(schema.names) and all(
            _can_represent(field.dataType, source_types[field.name]) for field in schema
        )
        if not is_compatible:
            raise SchemaMismatchError(
                f"{self.name} has the columns {schema.simpleString()}, "
                f"which cannot take {df.schema.simpleString()}"
            )
        positional_df = select_columns(df, schema.names).toDF(
            *map(str, range(len(schema)))
        )
        cast_cols = (
            column(str(i)).cast(field.dataType) for i, field in enumerate(schema)
        )
        return positional_df.select(*cast_cols).toDF(*schema.names)


def _can_represent(target: DataType, source: DataType) -> bool:
    """Return whether ``source`` can be cast to ``target`` without loss."""
    if isinstance(target, ArrayType) and isinstance(source, ArrayType):
        return _can_represent(target.elementType, source.elementType)
    source_name = source.simpleString()
    if isinstance(target, DecimalType) and source_name in _INTEGER_PRECISION:
        source = DecimalType(_INTEGER_PRECISION[source_name], 0)
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return target.precision - source.precision >= target.scale - source.scale >= 0
    return target.simpleString() in (source_name, *_WIDER_TYPES.get(source_name, ()))


def write_and_count(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` and return its row count, using an observation to avoid a second pass."""
    observation = Observation()
    save(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]
