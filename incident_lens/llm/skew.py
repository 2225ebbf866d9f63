"""Joining rows to one row per group when a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: Column, share: int = 500) -> DataFrame:
    """``rows`` with the columns of their group, an inner join on ``keys`` without a hot task.

    ``groups`` is a stored table with one row per group and ``size`` the number
    of its rows.  At most ``share`` groups can hold more than one in ``share``
    of all rows each.  Those few are sent to the rows; the others meet their
    rows in a shuffle.  Keys must not be null.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = size * share > total
    hot = F.broadcast(groups.filter(large))
    others = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(others.join(groups.filter(~large).hint("shuffle_hash"), keys))
