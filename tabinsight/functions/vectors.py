"""Vector columns."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_elements(vec_col, names) -> list[Column]:
    """The first ``len(names)`` slots of an MLlib vector as named double columns."""
    arr = vector_to_array(F.col(vec_col) if isinstance(vec_col, str) else vec_col)
    return [arr[i].alias(n) for i, n in enumerate(names)]
