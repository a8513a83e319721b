"""Small DataFrame utilities, mostly driven by column names and data types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from fleetlens.functions.parsing import parse
from fleetlens.rules import MISSING_VALUE_STRINGS


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not parse dots as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets Catalyst detect that it is empty and eliminate joins with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name to identify its source system."""
    return df.toDF(*(name + suffix for name in df.columns))


def preview(
    df: DataFrame, order_by: Sequence[Column | str], num_rows: int
) -> DataFrame:
    """Return the first ``num_rows`` rows in a total order. Each task keeps only its top rows, avoiding a full sort."""
    return df.orderBy(*order_by).limit(num_rows)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class SourceMapping:
    """A row filter and projection that map one source to a common schema."""

    derived: Mapping[str, Column] = field(default_factory=dict)
    passed: Sequence[str] = ()
    mask: Column | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        filtered = df if self.mask is None else df.filter(self.mask)
        return filtered.select(
            *(value.alias(name) for name, value in self.derived.items()), *self.passed
        )


def is_missing(struct_field: StructField) -> Column:
    """Check whether a value is null, false, zero or one of ``MISSING_VALUE_STRINGS``."""
    col = column(struct_field.name)
    match struct_field.dataType:
        case StringType():
            return col.isNull() | col.isin(*MISSING_VALUE_STRINGS)
        case BooleanType():
            return col.isNull() | ~col
        case NumericType():
            return col.isNull() | (col == 0)
    return col.isNull()


def standardize_missing(df: DataFrame, spare: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value placeholders with null in all columns except those listed in ``spare``."""
    return df.withColumns(
        {
            f.name: F.when(~is_missing(f), column(f.name))
            for f in df.schema
            if f.name not in spare
        }
    )


def drop_sparse_rows(df: DataFrame, least_filled: int) -> DataFrame:
    """Drop rows with fewer than ``least_filled`` non-null values and add the count as ``filled_cells``.

    Empty strings and NaN are replaced with null before counting.
    """

    def null_if_empty(struct_field: StructField) -> Column:
        col = column(struct_field.name)
        match struct_field.dataType:
            case StringType():
                return F.when(col != "", col)
            case DoubleType() | FloatType():
                return F.when(~F.isnan(col), col)
        return col

    cleaned = df.select([null_if_empty(f).alias(f.name) for f in df.schema])
    non_null_count = sum(column(name).isNotNull().cast("int") for name in df.columns)
    return cleaned.withColumn("filled_cells", non_null_count).filter(
        F.col("filled_cells") >= least_filled
    )


def with_null_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add any columns in ``dtypes`` that are missing from the DataFrame as typed nulls."""
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in dtypes.items()
            if name not in df.columns
        }
    )


def detect_timestamps(df: DataFrame) -> DataFrame:
    """Parse every string column whose name contains ``timestamp`` as a local time (``timestamp_ntz``)."""
    return df.withColumns(
        {
            name: parse(column(name), "timestamp_ntz")
            for name, dtype in df.dtypes
            if "timestamp" in name and dtype == "string"
        }
    )
