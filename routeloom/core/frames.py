"""General DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select top-level columns by name. For wide tables this makes far fewer JVM calls than ``select``."""
    return (
        df
        if df.columns == list(names)
        else df.selectExpr(*(f"`{name}`" for name in names))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. Columns from empty inputs are null."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that uses it, but does not inline generators.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def explode_variants(*variants: dict[str, Column | str]) -> Column:
    """Return a generator expression that emits one row per variant. All variants must define the same columns."""
    return inline(array(*(build_struct(**variant) for variant in variants)))


def build_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names. String values are treated as column names."""
    return struct(
        *(
            (col(v) if isinstance(v, str) else v).alias(name)
            for name, v in fields.items()
        )
    )
