"""Aggregates laid out on a fixed grid of cells, so that empty cells still give a row.

``groupBy`` alone loses groups without rows. Here the measures are first summed per group
and cell value (a normal aggregation with map-side partial sums), then each group's cells
are gathered into one map (at most one entry per cell of the grid), and
the grid is read out of that map with ``explode``. No join, and no large expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grid_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    cells: Sequence[Mapping[str, object]],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum each measure per group and cell; one output row per group and cell.

    ``cells`` are dicts of column -> value (all with the same columns); a row belongs to a
    cell when every named column equals its value. A measure is a column giving the amount a
    row adds (null adds nothing); the sum is null when nothing was added. With no
    ``group_cols`` the result has exactly one row per cell (a fixed grid such as cities x
    types); otherwise every group present in ``df`` gets every cell.
    """
    cell_cols = list(cells[0].keys())
    group_cols = list(group_cols)
    names = list(measures)
    sums = df.groupBy(*group_cols, *cell_cols).agg(*[F.sum(m).alias(n) for n, m in measures.items()])
    grid = F.expr(grid_literal_sql(cells))
    key = F.struct(*cell_cols)
    # Values outside the grid are not gathered, so a map has at most one entry per cell.
    entry = F.when(F.array_contains(grid, key), F.struct(key.alias("key"), F.struct(*names).alias("value")))
    gathered = F.map_from_entries(F.collect_list(entry)).alias("_m")
    # With no groups, a global aggregate has one row even for empty input, so a fixed grid
    # always exists.
    per_group = sums.groupBy(*group_cols).agg(gathered) if group_cols else sums.agg(gathered)
    exploded = per_group.select(*group_cols, "_m", F.explode(grid).alias("_cell"))
    found = F.element_at(F.col("_m"), F.col("_cell"))
    return exploded.select(
        *group_cols,
        *[F.col("_cell")[k].alias(k) for k in cell_cols],
        *[found[n].alias(n) for n in names],
    )


def sql_literal(value: object) -> str:
    """A SQL literal for a string, integer or float value."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool) or value is None:
        raise TypeError(f"unsupported grid value: {value!r}")
    if isinstance(value, int):
        return f"{value}"
    return f"{float(value)!r}D"


def grid_literal_sql(cells: Sequence[Mapping[str, object]]) -> str:
    """The cells as one SQL array of structs (built in a single call, however many cells)."""
    structs = [
        "named_struct(" + ", ".join(f"'{k}', {sql_literal(v)}" for k, v in cell.items()) + ")" for cell in cells
    ]
    return "array(" + ", ".join(structs) + ")"


def cross_cells(**values: Sequence[object]) -> list[dict[str, object]]:
    """All combinations of the given column values, in order: cross_cells(city=[..], type=[..])."""
    cells: list[dict[str, object]] = [{}]
    for col, options in values.items():
        cells = [{**cell, col: v} for cell in cells for v in options]
    return cells
