"""DataFrame -> DataFrame building blocks used by the pipelines."""

from corazon.operators.columns import (
    compute_once,
    ensure_columns,
    union_by_name,
    uppercase_columns,
)
from corazon.operators.lookups import BROADCAST_MAX_ROWS, CatalogLookup, add_label, bounded_broadcast
from corazon.operators.reshape import POPULATION_BANDS, sum_bands, unpivot_bands
from corazon.operators.sinks import overwrite_table, write_clustered, write_partitioned

__all__ = [
    "BROADCAST_MAX_ROWS",
    "CatalogLookup",
    "POPULATION_BANDS",
    "add_label",
    "bounded_broadcast",
    "compute_once",
    "ensure_columns",
    "overwrite_table",
    "sum_bands",
    "union_by_name",
    "unpivot_bands",
    "uppercase_columns",
    "write_clustered",
    "write_partitioned",
]
