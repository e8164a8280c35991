"""Command line: ``python -m linkgraph <input path> <output path>`` runs the whole ranking job."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from linkgraph.plans.runs import run_rank_job


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m linkgraph <input path> <output path>", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("linkgraph").getOrCreate()
    run_rank_job(spark, argv[0], argv[1])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
