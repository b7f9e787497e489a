"""Lays a table out as a landing folder of files, in order, for replaying it as a stream."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_in_order(df: DataFrame, folder: str, order_col: str, files: int) -> None:
    """Writes ``df`` as ``files`` consecutive files by ``order_col``, oldest first."""
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) // files + 1
    for i in range(files):
        part = df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    assert os.path.isdir(folder)
