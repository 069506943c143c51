"""Aggregate functions that collect ordered lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, sort_array, struct, when


def collect_ordered_list(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Collect a group's non-null values into a list sorted by ``order_by``, ascending.

    Each list is built in a single task, so use this only for small groups, such as a top five or an owner's countries.
    """
    entry = struct(struct(*order_by).alias("position"), value.alias("value"))
    return sort_array(collect_list(when(value.isNotNull(), entry)))["value"]
