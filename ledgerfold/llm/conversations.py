"""Conversations as whole records, shared by the operators on turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_conversations(turns: DataFrame, turn: Column, ids: DataFrame | None = None) -> DataFrame:
    """conv_id and ``turns``, the sorted values of ``turn`` (a struct) over the conversation's rows.

    Conversations of ``ids`` without any row have an empty list. Rows without a
    conv_id are left out. The values of one conversation must fit in a task.
    """
    rows = turns.select("conv_id", turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns")))
