"""Top-k reports.

``orderBy(...).limit(k)`` keeps at most k rows of each partition before they
meet, whatever k is; only the k rows that are left are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str],
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    ``order`` should be total over the output columns so ties are settled.
    """
    w = Window.orderBy(*order)
    first = df.select(*columns).orderBy(*order).limit(k)
    return first.select(F.row_number().over(w).cast("int").alias(rank_col), *columns)
