"""Downcasting columns to the narrowest data types that fit their values."""

from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructField

from curbtime.functions.logic import first_match, null_to_false, not_nan
from curbtime.operators.frames import columns_of_type, create_local_df

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
FLOAT_TOLERANCE = 0.0005
MAX_CATEGORY_SHARE = 0.5


def narrowest_type_expr(
    field: StructField, is_count: bool, value: Column | None = None
) -> Column:
    """Build an aggregate returning the narrowest type name for a column, or ``value`` if given."""
    value = F.col(field.name) if value is None else value
    is_lossy = {}
    if is_count or isinstance(field.dataType, IntegralType):
        has_fraction = F.bool_or(value % 1 != 0)
        for dtype, bits in INTEGER_BITS.items():
            limit = 2 ** (bits - 1)
            is_lossy[dtype] = (
                has_fraction | (F.min(value) < -limit) | (F.max(value) >= limit)
            )
    if isinstance(field.dataType, DoubleType):
        rounding_error = not_nan(F.abs(value.cast("float").cast("double") - value))
        is_lossy["float"] = F.max(rounding_error) > FLOAT_TOLERANCE
    candidates = (
        (dtype, ~null_to_false(condition)) for dtype, condition in is_lossy.items()
    )
    return first_match(candidates, default=field.dataType.simpleString())


def infer_narrow_types(
    df: DataFrame, count_columns: Collection[str] = ()
) -> dict[str, str]:
    """Infer each column's smallest integer type, or ``float`` if within ``FLOAT_TOLERANCE``.

    ``count_columns`` lists floating-point columns that may become integers if all values are whole.
    """
    type_exprs = (
        narrowest_type_expr(field, field.name in count_columns) for field in df.schema
    )
    return dict(zip(df.columns, df.agg(*type_exprs).first(), strict=True))


def widen_types(
    types: Mapping[str, str], new_values: Mapping[str, float | str | None]
) -> dict[str, str]:
    """Widen types as needed to fit ``new_values``, which must lie within each column's range."""

    def widen_type(dtype: str, value: float | str | None) -> str:
        if not isinstance(value, float) or (
            dtype in INTEGER_BITS and value.is_integer()
        ):
            return dtype
        fits_float = abs(float(np.float32(value)) - value) <= FLOAT_TOLERANCE
        return (
            "float"
            if fits_float and dtype in ("tinyint", "smallint", "float")
            else "double"
        )

    return {
        column: widen_type(dtype, new_values.get(column))
        for column, dtype in types.items()
    }


def downcast_columns(
    df: DataFrame, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast columns to the given types, defaulting to the result of ``infer_narrow_types``."""
    types = infer_narrow_types(df) if types is None else types
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )


def category_columns(df: DataFrame) -> list[str]:
    """Return the low-cardinality string columns. Parquet dictionary-encodes these automatically."""
    string_columns = columns_of_type(df, StringType)
    row_count, *distinct_counts = df.agg(
        F.count("*"), *map(F.count_distinct, string_columns)
    ).first()
    cardinalities = zip(string_columns, distinct_counts, strict=True)
    return [
        name for name, count in cardinalities if count < MAX_CATEGORY_SHARE * row_count
    ]


def type_report(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Report each column's source type, narrowed type and whether it is categorical."""
    categorical_columns = category_columns(df)
    return create_local_df(
        df.sparkSession,
        [
            (name, source_type, types[name], name in categorical_columns)
            for name, source_type in df.dtypes
        ],
        "column_name string, source_type string, narrow_type string, is_category boolean",
    )
