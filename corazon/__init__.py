"""corazon: Spark jobs that turn raw Mexican public-health records into analysis-ready tables.

Deaths, hospital discharges and population projections arrive as messy delimited files, archives
and wide tables. The library cleans coded values, dates and ages, labels records from code
catalogs, keeps the heart-disease records (ICD-10 codes starting with ``I``) and writes
record-level and summary Parquet tables by state, year, sex and five-year age band.

Layout:

* ``functions``  Column -> Column expressions (codes, dates, ages).
* ``operators``  DataFrame -> DataFrame building blocks (lookups, reshaping, unions, sinks).
* ``sources``    Readers for landed files, archives, catalogs and snapshots.
* ``plans``      The subject pipelines and the reports and indicators built on them.
* ``streaming``  Incremental versions of the detail and summary tables.
* ``jobs``       Entry points taking ``(spark, data_dir)`` that read the raw tables and run a plan.
"""

__version__ = "0.1.0"
