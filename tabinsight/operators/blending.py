"""Least squares over the whole cluster, for weights of several predictions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares_weights(df: DataFrame, inputs: Sequence[str], target: str) -> list[float] | None:
    """The weights of ``inputs`` whose sum comes closest to ``target``, without an intercept;
    None when they are not unique.

    Every task reduces its rows to a triangle with as many rows as there are columns (a QR
    decomposition).  The triangles say all there is about the fit, and unlike sums of products
    they keep its precision; only they reach Spark's driver.
    """
    columns = [*inputs, target]

    def triangle(batches):
        r = np.empty((0, len(columns)))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, batch.to_numpy(float)]), mode="r")
        yield pd.DataFrame(r, columns=columns)

    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    r = rows.mapInPandas(triangle, rows.schema).toPandas().to_numpy(float).reshape(-1, len(columns))
    x, y = r[:, :-1], r[:, -1]
    if len(x) < len(inputs) or np.linalg.matrix_rank(x) < len(inputs):
        return None
    return np.linalg.lstsq(x, y, rcond=None)[0].tolist()
