"""Declared schemas of the restaurant tables and a Parquet table reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FEATURES = [T.StructField(f"x{i}", T.IntegerType()) for i in range(1, 101)] + [
    T.StructField(f"x{i}", T.DoubleType()) for i in range(101, 201)
]

RESTAURANTS_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("open_date", T.StringType()),
        *_FEATURES,
    ]
)

OPENINGS_SCHEMA = T.StructType([f for f in RESTAURANTS_SCHEMA.fields if f.name != "revenue"])

FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def validate_schema(actual: T.StructType, declared: T.StructType, where: str = "input") -> None:
    """Raise :class:`SchemaMismatch` when a declared column is missing or mistyped."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))
