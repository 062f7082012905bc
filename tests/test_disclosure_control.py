import numpy as np
import pytest

from corazon.jobs.reports import publishable_death_tables
from corazon.plans.disclosure_control import hidden_cells


def follows(hidden):
    """Which hidden cells have one possible value only, given that all rows and columns add up."""
    cells = list(zip(*np.nonzero(hidden)))
    rules = np.zeros((sum(hidden.shape), len(cells)))
    for n, (row, column) in enumerate(cells):
        rules[row, n] = -1 if column == hidden.shape[1] - 1 else 1
        rules[hidden.shape[0] + column, n] = -1 if row == hidden.shape[0] - 1 else 1
    rank = np.linalg.matrix_rank(rules) if cells else 0
    return [cell for n, cell in enumerate(cells) if np.linalg.matrix_rank(np.delete(rules, n, axis=1)) < rank]


def with_totals(table):
    table = np.pad(table, ((0, 1), (0, 1)))
    table[-1], table[:, -1] = table.sum(axis=0), table.sum(axis=1)
    table[-1, -1] = table[-1, :-1].sum()
    return table


@pytest.mark.parametrize("seed", range(12))
def test_no_hidden_number_follows_and_none_is_hidden_needlessly(seed):
    rng = np.random.default_rng(seed)
    table = with_totals(rng.choice([0, 0, 1, 3, 7, 20, 90], size=(rng.integers(1, 7), rng.integers(1, 7))))
    hidden, small = hidden_cells(table), (table >= 1) & (table <= 4)
    assert hidden[small].all() and not follows(hidden)
    for cell in zip(*np.nonzero(hidden & ~small)):
        shown = hidden.copy()
        shown[cell] = False
        assert follows(shown)


def test_every_cell_of_every_year(spark, odd_dir):
    rows = publishable_death_tables(spark, odd_dir).collect()
    years = {r.ANIO_OCUR for r in rows}
    assert len(rows) == len({tuple(r)[:3] for r in rows}) and years <= set(range(2015, 2025)) and years
    for year in years:
        cells = {(r.ENT_RESID, r.CATEGORIA): r.MUERTES for r in rows if r.ANIO_OCUR == year}
        assert len(cells) == len({state for state, _ in cells}) * len({category for _, category in cells})
        assert not any(n is not None and 1 <= n <= 4 for n in cells.values())
