"""Exact profiling of tables and semi-structured records: nulls, cardinality, keys and formats."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_parse_json,
    when,
)

from tablewash.functions import cells
from tablewash.functions.basics import all_true, column, quoted
from tablewash.functions.patterns import matches, matches_none, shape
from tablewash.operators.columns import select_columns
from tablewash.operators.records import RECORD, explode_records
from tablewash.operators.windows import number_rows
from tablewash.workspace import create_small_dataframe


def nan_to_null_exprs(df: DataFrame) -> list[str]:
    """Return one SQL expression per column that selects it with NaN replaced by null."""
    return [
        (
            f"nanvl({quoted(name)}, NULL)"
            if data_type in ("float", "double")
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]


def null_profile(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_filled`` and ``all_null`` per ``field`` in one pass."""
    count_exprs = ", ".join(f"count({expr})" for expr in nan_to_null_exprs(df))
    counts_by_field = map_from_arrays(lit(df.columns), F.expr(f"array({count_exprs})"))
    totals = df.agg(count("*").alias("n_rows"), counts_by_field.alias("filled"))
    return _with_null_stats(
        totals.select(explode("filled").alias("field", "n_filled"), "n_rows")
    )


def record_null_profile(df: DataFrame, n_records: int, col: str = RECORD) -> DataFrame:
    """Compute ``null_profile`` per record key. Missing keys and JSON nulls both count as null."""
    non_null_count = count_if(cells.is_non_null(F.col("cell"))).alias("n_filled")
    counts = explode_records(df.select(col), col).groupBy("field").agg(non_null_count)
    return _with_null_stats(counts.withColumn("n_rows", lit(n_records).cast("bigint")))


def is_dense(max_null_ratio: float = 0.9) -> Column:
    """Check whether a null profile row has a null ratio strictly below ``max_null_ratio``."""
    ratio = Fraction(str(max_null_ratio))
    return F.col("n_null") * ratio.denominator < F.col("n_rows") * ratio.numerator


def drop_sparse_columns(
    df: DataFrame, max_null_ratio: float = 0.9, exempt: Collection[str] = ()
) -> DataFrame:
    """Drop columns with a null ratio of at least ``max_null_ratio``, except those in ``exempt``."""
    dense_cols = {
        row.field for row in null_profile(df).filter(is_dense(max_null_ratio)).collect()
    }
    return select_columns(
        df, [name for name in df.columns if name in dense_cols or name in exempt]
    )


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Compute ``null_profile`` plus exact distinct counts in one scan and one large shuffle.

    ``n_distinct`` counts distinct non-null values. ``n_values``, ``top_count`` (the row count
    of the most frequent value) and ``is_constant`` treat null as a value.
    """
    type_cols = {
        data_type: f"_as_{index}" for index, (_, data_type) in enumerate(df.dtypes)
    }

    # Unpivot into one column per data type, so values are compared without casting to string.
    def build_struct_expr(index: int, expr: str, col_type: str) -> str:
        fields = (
            f"{expr if t == col_type else 'NULL'} AS {col}"
            for t, col in type_cols.items()
        )
        return f"struct({index} AS _field, {', '.join(fields)})"

    types = [data_type for _, data_type in df.dtypes]
    struct_exprs = map(
        build_struct_expr, range(len(types)), nan_to_null_exprs(df), types
    )
    counts = df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    counts = counts.groupBy("_field", *type_cols.values()).count()
    non_null_expr = " OR ".join(f"{col} IS NOT NULL" for col in type_cols.values())
    counts = counts.select(
        lit(df.columns)[F.col("_field")], F.expr(non_null_expr), "count"
    )
    zero_counts = create_small_dataframe(
        df.sparkSession,
        [(name, False, 0) for name in df.columns],
        "field string, filled boolean, count bigint",
    )
    return _summarise_cardinality(zero_counts.union(counts), n_rows=F.sum("count"))


def record_cardinality_profile(
    df: DataFrame, n_records: int, col: str = RECORD
) -> DataFrame:
    """Compute ``cardinality_profile`` per record key. A list is one order-sensitive value."""
    values = explode_records(df.select(col), col).withColumn(
        "cell", cells.canonical_json(F.col("cell"))
    )
    counts = (
        values.groupBy("field", "cell")
        .count()
        .withColumn("filled", F.col("cell").isNotNull())
    )
    return _summarise_cardinality(counts, n_rows=lit(n_records).cast("bigint"))


def schema_profile(df: DataFrame, order: str, col: str = RECORD) -> DataFrame:
    """Compute ``n_records`` and ``first_pos`` (minimum ``order``) per key and value ``kind``."""
    return (
        explode_records(df.select(order, col), col)
        .groupBy("field", cells.kind(F.col("cell")).alias("kind"))
        .agg(count("*").alias("n_records"), F.min(order).alias("first_pos"))
    )


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """Count value frequencies in columns of the same type.

    Returns ``field``, ``place``, ``value`` and ``n_rows``. ``place`` is the 1-based rank by
    descending frequency. Ties are broken by value, with nulls last.
    """
    values = df.unpivot([], [quoted(name) for name in cols], "field", "value")
    if dropna:
        values = values.dropna(subset="value")
    counts = values.groupBy("field", "value").agg(count("*").alias("n_rows"))
    ranked = number_rows(
        counts, ["field"], [desc("n_rows"), asc_nulls_last("value")], "place"
    )
    return ranked.select("field", "place", "value", "n_rows")


def value_counts_mixed(df: DataFrame, cell: Column) -> DataFrame:
    """Count the values of a JSON cell by ``kind`` and ``texts``, including a bucket for nulls."""
    values = df.select(cells.kind(cell).alias("kind"), cells.texts(cell).alias("texts"))
    return values.groupBy("kind", "texts").agg(count("*").alias("n_records"))


def record_value_counts(
    df: DataFrame, order: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count decoded value frequencies for the given record ``keys`` (all keys by default).

    Returns one row per ``field`` and value, with ``place``, ``kind``, ``texts``, ``value_json``,
    ``n_records`` and ``first_pos`` (minimum ``order``). ``place`` is the 1-based rank by descending
    frequency, with ties broken by first occurrence. Missing keys and JSON nulls are excluded.
    """
    cell = F.col("cell")
    non_null_df = explode_records(df).filter(cells.is_non_null(cell))
    if keys:
        non_null_df = non_null_df.filter(F.col("field").isin(*keys))
    values = non_null_df.select(
        "field",
        order,
        cells.kind(cell).alias("kind"),
        cells.canonical_json(cell).alias("value_json"),
    )
    counts = values.groupBy("field", "kind", "value_json").agg(
        count("*").alias("n_records"), F.min(order).alias("first_pos")
    )
    ranked = number_rows(counts, ["field"], [desc("n_records"), "first_pos"], "place")
    texts = cells.texts(try_parse_json("value_json")).alias("texts")
    return ranked.select(
        "field", "place", "kind", texts, "value_json", "n_records", "first_pos"
    )


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness metrics for a candidate key.

    ``n_rows`` always equals ``n_null`` + ``n_keys`` + ``surplus_rows``.
    """
    row_count = F.col("count")
    rows_per_key = when(all_true(column(key).isNotNull() for key in keys), row_count)
    metrics = (
        df.groupBy(*map(quoted, keys))
        .count()
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(rows_per_key.isNull(), row_count)).alias("n_null"),
            count(rows_per_key).alias("n_keys"),
            count_if(rows_per_key > 1).alias("n_repeated_keys"),
            F.sum(rows_per_key - 1).alias("surplus_rows"),
            F.max(rows_per_key).alias("max_rows"),
        )
    )
    return metrics.fillna(0)


def stage_counts(spark: SparkSession, *pipelines: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows after each named stage: ``step``, ``stage``, ``n_rows`` and ``n_removed``.

    Each stage of a pipeline derives from the previous one. ``n_removed`` is null for the first.
    """
    stage_structs = []
    for pipeline in pipelines:
        previous_count = lit(None).cast("bigint")
        for name, df in pipeline.items():
            current_count = df.agg(count("*")).scalar()
            stage_structs.append(
                struct(
                    lit(len(stage_structs) + 1).alias("step"),
                    lit(name).alias("stage"),
                    current_count.alias("n_rows"),
                    (previous_count - current_count).alias("n_removed"),
                )
            )
            previous_count = current_count
    return spark.range(1, numPartitions=1).select(inline(array(*stage_structs)))


def pattern_coverage(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the matching values for each column and named pattern, ignoring case."""
    coverage_structs = [
        struct(
            lit(col).alias("field"),
            lit(name).alias("pattern"),
            count(column(col)).alias("n_values"),
            count_if(matches(column(col), pattern, ignore_case=True)).alias(
                "n_matched"
            ),
        )
        for col, col_patterns in patterns.items()
        for name, pattern in col_patterns.items()
    ]
    return df.agg(array(*coverage_structs).alias("lines")).select(inline("lines"))


def unmatched_cells(
    df: DataFrame, patterns: Mapping[str, Iterable[str]], keys: Sequence[str]
) -> DataFrame:
    """Return ``keys``, ``field`` and ``text`` for each cell matching no pattern for its column."""
    unmatched_structs = [
        when(
            matches_none(column(col), col_patterns),
            struct(lit(col).alias("field"), column(col).alias("text")),
        )
        for col, col_patterns in patterns.items()
    ]
    return df.select(*keys, inline(array_compact(array(*unmatched_structs))))


def shape_counts(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Count each column's strings by ``shape``, with the first occurrence as an ``example``."""
    values = df.unpivot(order, list(map(quoted, cols)), "field", "text").dropna(
        subset="text"
    )
    return values.groupBy("field", shape(F.col("text")).alias("shape")).agg(
        count("*").alias("n_values"),
        F.min(order).alias("first_pos"),
        min_by("text", order).alias("example"),
    )


def _with_null_stats(counts: DataFrame, *extra_cols: str) -> DataFrame:
    return counts.selectExpr(
        "field",
        "n_rows",
        "n_rows - n_filled AS n_null",
        "n_filled",
        "n_filled = 0 AS all_null",
        *extra_cols,
    )


def _summarise_cardinality(counts: DataFrame, n_rows: Column) -> DataFrame:
    non_null_count = when(F.col("filled"), F.col("count")).otherwise(0)
    totals = counts.groupBy("field").agg(
        n_rows.alias("n_rows"),
        F.sum(non_null_count).alias("n_filled"),
        count_if("filled").alias("n_distinct"),
        F.max(non_null_count).alias("top_count"),
    )
    n_values = F.col("n_distinct") + least("n_null", lit(1))
    return _with_null_stats(totals, "n_distinct", "top_count").withColumns(
        {
            "top_count": greatest("top_count", "n_null"),
            "n_values": n_values,
            "is_constant": n_values == 1,
        }
    )
