"""Run a job from the command line: ``python -m corazon JOB DATA_DIR [--show N]``.

``JOB`` is a job name such as ``silver_layer_build`` or ``heart_mortality_rates``; ``DATA_DIR``
holds the raw tables. The session comes from the usual Spark configuration (``spark-submit`` or
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from corazon.jobs import files, models, reports, silver, stays

JOB_MODULES = (silver, reports, files, models, stays)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="corazon", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"corazon-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
