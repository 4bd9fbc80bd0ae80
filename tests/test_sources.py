"""Readers and schema validation."""

from __future__ import annotations

import tempfile

import pytest

from tabinsight.sources import RESTAURANTS_SCHEMA, SchemaMismatch, csv_scan, validate_schema


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_rows_and_types(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/restaurants.parquet")
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/restaurants"
    # Keep leading and trailing spaces in labels (the CSV writer trims them by default).
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(out)
    back = csv_scan(spark, out, RESTAURANTS_SCHEMA)
    assert back.schema == RESTAURANTS_SCHEMA
    # CSV cannot tell an empty string from a null; compare with empty text read as null.
    want = raw.na.replace("", None, subset=["city", "brand", "type", "open_date"])
    assert _rows(back) == _rows(want)
    inferred = csv_scan(spark, out)
    assert inferred.count() == raw.count() and len(inferred.columns) == 206


def test_validate_schema_names_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "restaurant_id bigint, revenue string")
    with pytest.raises(SchemaMismatch) as e:
        validate_schema(df.schema, RESTAURANTS_SCHEMA)
    assert "revenue is string" in str(e.value) and "missing column city" in str(e.value)
    validate_schema(RESTAURANTS_SCHEMA, RESTAURANTS_SCHEMA)
