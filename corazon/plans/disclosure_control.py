"""Tables of deaths that are safe to publish: small numbers are hidden and can't be worked out.

A table with totals is a grid in which every row and column adds up. Take rows and columns as points and
each hidden number as a line between its row and its column. A hidden number follows from the published ones
exactly if its line is a bridge, that is, lies on no closed path of hidden numbers. So further numbers are
hidden until no bridge is left, and those that turn out not to be needed are published again.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.functions import code_category
from corazon.plans.mortality import SUMMARY_YEARS, death_records

SMALL = range(1, 5)
STATES = (1, 32)
CELLS = "ANIO_OCUR int, ENT_RESID int, CATEGORIA string, MUERTES long"

Line = tuple[int, int]


def bridges(lines: set[Line]) -> list[Line]:
    """Lines ``(row, column)`` that lie on no closed path."""
    ends = defaultdict(list)
    for row, column in lines:
        ends["row", row].append(("column", column))
        ends["column", column].append(("row", row))
    seen, earliest, found = {}, {}, []
    for start in list(ends):
        if start in seen:
            continue
        seen[start] = earliest[start] = len(seen)
        path = [(start, None, iter(ends[start]))]
        while path:
            point, parent, others = path[-1]
            for other in others:
                if other == parent:
                    continue
                if other in seen:
                    earliest[point] = min(earliest[point], seen[other])
                    continue
                seen[other] = earliest[other] = len(seen)
                path.append((other, point, iter(ends[other])))
                break
            else:
                path.pop()
                if parent is not None:
                    earliest[parent] = min(earliest[parent], earliest[point])
                    if earliest[point] > seen[parent]:
                        row, column = (point, parent) if point[0] == "row" else (parent, point)
                        found.append((row[1], column[1]))
    return found


def hidden_cells(table: np.ndarray) -> np.ndarray:
    """Which numbers of a table to hide; its last row and column are the totals.

    Small further numbers are preferred, as the reader loses least by them.
    """
    secret = np.isin(table, SMALL)
    hidden = secret.copy()
    cost = 1 + table / max(table.max(), 1)
    while found := bridges(set(zip(*np.nonzero(hidden)))):
        row, column = found[0]
        # The cheapest way round: along the row to another column, down to another row, and back.
        prices = np.where(hidden, 0.0, cost)
        detours = prices + prices[row][None, :] + prices[:, column][:, None]
        detours[row, :] = detours[:, column] = np.inf
        other_row, other_column = np.unravel_index(detours.argmin(), detours.shape)
        hidden[row, other_column] = hidden[other_row, other_column] = hidden[other_row, column] = True
    needed = False
    while not needed:
        needed = True
        for row, column in sorted(zip(*np.nonzero(hidden & ~secret)), key=lambda cell: -table[cell]):
            hidden[row, column] = False
            if bridges(set(zip(*np.nonzero(hidden)))):
                hidden[row, column] = True
            else:
                needed = False
    return hidden


def _publishable_year(deaths: pd.DataFrame) -> pd.DataFrame:
    """All cells of one year's table, with NULL for hidden numbers."""
    table = deaths.pivot(index="ENT_RESID", columns="CATEGORIA", values="MUERTES").fillna(0).astype("int64")
    grid = np.pad(table.to_numpy(), ((0, 1), (0, 1)))
    grid[-1, :-1], grid[:, -1] = grid[:-1, :-1].sum(axis=0), grid[:, :-1].sum(axis=1)
    grid[-1, -1] = grid[-1, :-1].sum()
    states, categories = [*table.index, None], [*table.columns, None]
    cells = pd.DataFrame({
        "ANIO_OCUR": int(deaths["ANIO_OCUR"].iloc[0]),
        "ENT_RESID": pd.array(np.repeat(np.array(states, dtype=object), len(categories)), dtype="Int32"),
        "CATEGORIA": categories * len(states),
        "MUERTES": pd.array(grid.ravel(), dtype="Int64"),
    })
    cells.loc[hidden_cells(grid).ravel(), "MUERTES"] = pd.NA
    return cells


def publishable_death_tables(deaths: DataFrame, years: tuple[int, int] = SUMMARY_YEARS) -> DataFrame:
    """Deaths by state and diagnosis category with totals, one table a year, safe to publish.

    Deaths are counted first. What is left of a year is at most the 32 states by the categories of one
    chapter, so each year's table is small and settled by one task.
    """
    kept = death_records(deaths).where(F.col("ENT_RESID").between(*STATES) & F.col("ANIO_OCUR").between(*years))
    counted = kept.groupBy(F.col("ANIO_OCUR").cast("int").alias("ANIO_OCUR"), "ENT_RESID", code_category("CAUSA_DEF").alias("CATEGORIA"))
    counted = counted.agg(F.count(F.lit(1)).alias("MUERTES"))
    return counted.groupBy("ANIO_OCUR").applyInPandas(_publishable_year, CELLS)
