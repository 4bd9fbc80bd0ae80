"""Small helpers shared by the operators that read whole texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, null texts as empty; other columns never matter."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    )


def packed(docs: DataFrame, read: Sequence[str]) -> DataFrame:
    """The columns that an operator reads, and all others in one column, ``rest``, so that their
    names never clash with the operator's own."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in read]
    return docs.select(*[F.col(f"`{c}`") for c in read], F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias("rest"))


def unpacked_columns(docs: DataFrame, read: Sequence[str]) -> list[Column]:
    """The columns of ``docs``, in order, from rows that ``packed`` made of it."""
    return [F.col(f"`{c}`") if c in read else F.col("rest")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns)]


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_chunks(batch: pa.RecordBatch, column: int = 1, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``most`` UTF-8 bytes (one row at least).

    Yields (first row, last row + 1, bytes, row offsets into the bytes), so that vectorized
    work on a run needs memory for one run, not for the batch.
    """
    texts = batch.column(column).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
