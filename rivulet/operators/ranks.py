"""Exact order statistics of large columns, without sorting them."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1_024


def values_at(df: DataFrame, ranks: dict[str, list[int]]) -> dict[str, list[int]]:
    """The values that would stand at the given ranks (from 1) if each column
    were sorted.  Columns are whole numbers without nulls; ranks must exist.

    The range of each value searched is cut into cells, and the cell that holds
    the rank becomes the next range, until it is a single value.  All ranks are
    searched in the same few scans; each returns at most ``CELLS`` counts a rank.
    """
    if not any(ranks.values()):
        return {name: [] for name in ranks}
    limits = df.agg(*(f(name).alias(f"{part}_{name}") for name in ranks for part, f in (("low", F.min), ("high", F.max)))).first()
    ranges = [(name, rank, limits[f"low_{name}"], limits[f"high_{name}"]) for name, wanted in ranks.items() for rank in wanted]
    while any(low < high for _, _, low, high in ranges):
        cells = []
        for number, (name, _, low, high) in enumerate(ranges):
            if low < high:
                size = -(-(high - low + 1) // CELLS)
                cell = F.expr(f"CAST((`{name}` - {low}) DIV {size} AS INT)")
                cells.append(F.when(F.col(name).between(low, high), F.struct(F.lit(number).alias("number"), cell.alias("cell"))))
        counts = df.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).groupBy("c").count().collect()
        for number, own in groupby(sorted((*r.c, r["count"]) for r in counts), key=itemgetter(0)):
            name, rank, low, high = ranges[number]
            for _, cell, n in own:
                if rank <= n:
                    break
                rank -= n
            size = -(-(high - low + 1) // CELLS)
            ranges[number] = (name, rank, low + cell * size, min(high, low + (cell + 1) * size - 1))
    found: dict[str, list[int]] = {name: [] for name in ranks}
    for name, _, low, _ in ranges:
        found[name].append(low)
    return found
