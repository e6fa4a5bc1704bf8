"""Top-n within groups.

``rank``/``row_number`` followed by a filter on the result lets Spark plan a
``WindowGroupLimit``: every map task keeps only its local top n per group before the
shuffle, so a hot group costs n rows per task instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    n: int,
    keep_ties: bool = False,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group of ``keys`` by ``order``.

    With ``keep_ties`` equal rows share a competition rank (1, 1, 3) and a group may
    exceed ``n`` rows; otherwise rows are cut at ``n`` and ``order`` should end in a
    unique tie-break so the cut is deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranking = F.rank() if keep_ties else F.row_number()
    return df.withColumn(rank_col, ranking.over(window)).where(F.col(rank_col) <= n)
