"""Tables that jobs write beside their results round-trip exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabinsight.plans import features as pf
from tabinsight.plans import ingest as pi
from tabinsight.plans import models as pm


def _folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0])


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_kept_rows_are_written_whole(spark, odd_dir):
    out = pf.drop_invalid_rows(spark, odd_dir)
    raw = pf.restaurants(spark, odd_dir)
    written = spark.read.parquet(_folder(out))
    assert written.columns == raw.columns
    assert _rows(written) == _rows(raw.where(pf.valid_row()))
    assert _rows(out) == _rows(raw.where(pf.valid_row()).select(*raw.columns[:6]))


def test_scored_table_keeps_stored_columns_and_counts_skipped_rows(spark, small_dir):
    out = pm.score_rows(spark, small_dir)
    base = os.path.dirname(_folder(out))
    full = spark.read.parquet(f"{base}/rows")
    raw = pf.restaurants(spark, small_dir)
    assert full.columns == raw.columns + ["prediction"]
    skipped = spark.read.parquet(f"{base}/n_skipped").first().n_skipped
    assert skipped == raw.count() - out.count()
    assert _rows(full.drop("prediction")) == _rows(raw.join(full.select("restaurant_id").distinct(), "restaurant_id", "left_semi"))


def test_ingest_is_repeatable_and_quarantines_malformed_dates(spark, odd_dir):
    a = pi.ingest_restaurants(spark, odd_dir)
    b = pi.ingest_restaurants(spark, odd_dir)
    assert _folder(a) != _folder(b)
    assert _rows(a) == _rows(b)
    typed = spark.read.parquet(_folder(a))
    raw = pf.restaurants(spark, odd_dir)
    assert typed.columns[9:] == [f"x{i}" for i in range(1, 201)]
    assert typed.count() == raw.count()
    quarantine = spark.read.parquet(os.path.join(os.path.dirname(_folder(a)), "quarantine"))
    bad_text = raw.where(F.col("open_date").isNotNull()).join(
        typed.where(F.col("open_date").isNull()).select("restaurant_id").distinct(), "restaurant_id", "left_semi"
    )
    assert quarantine.count() == bad_text.count() > 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) == {"malformed open_date"}
