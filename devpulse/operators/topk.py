"""Top-k rows per group.

A ``rank <= k`` filter over a window is planned as a ``WindowGroupLimit``,
which keeps at most k rows per group in each task before the shuffle, so a
hot group sends no more than k rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; rank is an int.

    ``order`` must be a total order inside a group (end it with a key) so
    the ranks are unique and repeatable.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def preview(df: DataFrame, columns: Sequence[str], order: Sequence[Column | str], n: int = 5
            ) -> DataFrame:
    """The first ``n`` rows by ``order``, with a few columns, for a run log.

    Spark takes the top ``n`` of each partition before merging them, so a
    preview costs one pass and never sorts the whole table.
    """
    return df.select(*columns).orderBy(*order).limit(n)
