"""Ordered work over keys of any size: running totals, latest earlier values, as-of joins,
windows over the last rows, and exact quantiles.

A window per key puts all rows of a busy key into one task. Here the rows are numbered
in (key, order) sequence across range partitions and cut into blocks of equal length.
Each block is worked on by itself. What a key brings along from earlier blocks is added
afterwards, from one row per block and key, and only for keys that reach over the end of
a block: at most one per block. Windows of a few rows borrow those before their block.

Key columns hold no nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.operators.keys import dense_keys

BLOCK_ROWS = 1_000_000
#: Value intervals counted in each pass over a column.
INTERVALS = 1000


def in_blocks(df: DataFrame, keys: list[str], order: list[str], rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``_pos``, the row's number in (keys, order) sequence, and ``_block``, that of its block."""
    placed = dense_keys(df, [*keys, *order], "_pos")
    return placed.withColumn("_block", F.expr(f"(_pos - 1) div {rows}"))


def running(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, str] | None = None,
            latest: dict[str, str] | None = None, rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds running totals and latest earlier values per key.

    ``totals`` maps new columns to those summed up to and including a row, ``latest``
    new columns to those whose last non-null value before the row is wanted.
    """
    totals, latest = totals or {}, latest or {}
    placed = in_blocks(df, keys, order, rows)
    here = Window.partitionBy(*keys, "_block").orderBy("_pos")
    so_far, before = (here.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    own = placed.select("*", *(F.sum(c).over(so_far).alias(name) for name, c in totals.items()),
                        *(F.last(c, ignorenulls=True).over(before).alias(name) for name, c in latest.items()))

    reaching = placed
    if keys:
        cut = placed.where((F.col("_block") > 0) & (F.col("_pos") == F.col("_block") * rows + 1)).select(*keys).distinct()
        reaching = placed.join(cut, keys, "left_semi")
    per_block = reaching.groupBy(*keys, "_block").agg(
        *(F.sum(c).alias(f"_brought_{name}") for name, c in totals.items()),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(f"_brought_{name}") for name, c in latest.items()))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    brought = per_block.select(*keys, "_block", *(F.sum(f"_brought_{name}").over(earlier).alias(f"_brought_{name}") for name in totals),
                               *(F.last(f"_brought_{name}", ignorenulls=True).over(earlier).alias(f"_brought_{name}") for name in latest))

    def added(name: str) -> Column:
        total = F.when(F.col(f"_brought_{name}").isNull(), F.col(name)).otherwise(F.coalesce(name, F.lit(0)) + F.col(f"_brought_{name}"))
        return total.cast(own.schema[name].dataType).alias(name)

    return own.join(brought, [*keys, "_block"], "left").select(
        *df.columns, *map(added, totals), *(F.coalesce(name, f"_brought_{name}").alias(name) for name in latest))


def as_of_join(events: DataFrame, versions: DataFrame, keys: list[str], time: str, since: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """``events`` with ``version``, a struct of the row of ``versions`` valid at ``time``.

    That is the key's last version whose ``since`` is not after ``time``, a null
    ``since`` being earlier than any time; without one ``version`` is null. Work and
    memory grow with the number of rows, however many versions and events a key has.
    """
    given = versions.select(*keys, F.col(since).alias("_time"), F.lit(0).alias("_event"), F.struct("*").alias("_version"))
    met = events.select(*keys, F.col(time).alias("_time"), F.lit(1).alias("_event"), F.struct("*").alias("_row"))
    together = given.unionByName(met, allowMissingColumns=True)
    return (running(together, keys, ["_time", "_event"], latest={"version": "_version"}, rows=rows)
            .where("_event = 1").select("_row.*", "version"))


def preceding(df: DataFrame, keys: list[str], order: list[str], n: int, totals: dict[str, str], rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds totals over the ``n`` rows of the same key before each row, and ``n_before``, how many there are."""
    rows = max(rows, n)
    placed = in_blocks(df, keys, order, rows)
    lent = F.col("_pos") > (F.col("_block") + 1) * rows - n
    blocks = F.when(lent, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    last = Window.partitionBy(*keys, "_in").orderBy("_pos").rowsBetween(-n, -1)
    return (placed.withColumn("_lent", F.explode(blocks)).withColumn("_in", F.col("_block") + F.col("_lent"))
            .select("*", F.count(F.lit(1)).over(last).alias("n_before"), *(F.sum(c).over(last).alias(name) for name, c in totals.items()))
            .where("_lent = 0").select(*df.columns, "n_before", *totals))


def values_at(df: DataFrame, column: str, ranks: list[int]) -> list[int]:
    """The values of a whole-number column at the given ranks (from 1) in ascending order, exactly.

    Each pass counts the values in equal intervals and goes on inside those that hold
    a rank, until an interval is a single value. Nothing is sorted, and only counts of
    intervals reach the driver. Nulls don't count.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    found: dict[int, int] = {}
    # Open intervals: (first value, last value) -> ranks inside, counted from the interval's start.
    spans = {(int(low), int(high)): {rank: rank for rank in ranks}} if low is not None else {}
    value = F.col(column).cast("decimal(38,0)")
    while spans:
        listed = list(spans)
        widths = [(hi - lo) // INTERVALS + 1 for lo, hi in listed]
        places = F.array(*(F.when(value.between(lo, hi), F.struct(F.lit(i).alias("span"), F.call_function("div", value - lo, F.lit(width)).alias("part")))
                           for i, ((lo, hi), width) in enumerate(zip(listed, widths))))
        counted = (df.select(F.explode(F.array_compact(places)).alias("at")).groupBy("at.span", "at.part").count()
                   .orderBy("span", "part").collect())  # at most INTERVALS rows per rank
        inner: dict[tuple[int, int], dict[int, int]] = {}
        before = dict.fromkeys(range(len(listed)), 0)
        for span, part, n in counted:
            start = listed[span][0] + part * widths[span]
            for rank, place in spans[listed[span]].items():
                if before[span] < place <= before[span] + n:
                    if widths[span] == 1:
                        found[rank] = start
                    else:
                        inner.setdefault((start, start + widths[span] - 1), {})[rank] = place - before[span]
            before[span] += n
        spans = inner
    return [found[rank] for rank in ranks] if found else []
