"""Population bands: the wide band columns, their sums and the long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corazon.functions.ages import AGE_BAND_LABELS

# Wide population band columns, in age order, as named in the projection files (two of them carry
# three-digit bounds and the last is open-ended); the i-th column holds the i-th age band.
POPULATION_BAND_COLUMNS = (
    "POB_00_04", "POB_05_09", "POB_010_014", "POB_015_019", "POB_20_24", "POB_25_29",
    "POB_30_34", "POB_35_39", "POB_40_44", "POB_45_49", "POB_50_54", "POB_55_59",
    "POB_60_64", "POB_65_69", "POB_70_74", "POB_75_79", "POB_80_84", "POB_85_MM",
)
POPULATION_BANDS = dict(zip(POPULATION_BAND_COLUMNS, AGE_BAND_LABELS, strict=True))


def sum_bands(df: DataFrame, keys: Sequence[str], total: str | None = "POB_TOTAL") -> DataFrame:
    """Sum the total and every band by ``keys``; band sums are named by their age label.

    NULL values are skipped and a group of only NULLs sums to NULL.
    """
    aggs = []
    if total is not None:
        aggs.append(F.sum(total).alias(total))
    aggs += [F.sum(col).alias(label) for col, label in POPULATION_BANDS.items()]
    return df.groupBy(*keys).agg(*aggs)


def unpivot_bands(df: DataFrame, ids: Sequence[str], band_columns: dict[str, str], value: str) -> DataFrame:
    """One row per input row and band: ``RANGO_EDAD`` holds the band label, NULL values kept."""
    renamed = df.select(*ids, *[F.col(f"`{c}`").cast("bigint").alias(label) for c, label in band_columns.items()])
    return renamed.unpivot(list(ids), list(band_columns.values()), "RANGO_EDAD", value)
