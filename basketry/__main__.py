"""Run mining and recommendation from the command line.

    spark-submit --py-files basketry.zip basketry/__main__.py INPUT OUTPUT

INPUT holds the text files D.dat (baskets) and U.dat (users); OUTPUT receives
the folders Freq and Rec, and under ``work`` the rules and the rejected lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from basketry.plans.jobs import JOB_MIN_CONFIDENCE, JOB_MIN_SUPPORT, text_files_run


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry", description="Mine baskets and recommend to users.")
    parser.add_argument("input", help="folder with D.dat and U.dat")
    parser.add_argument("output", help="folder for Freq, Rec and work")
    parser.add_argument("--min-support", type=float, default=JOB_MIN_SUPPORT)
    parser.add_argument("--min-confidence", type=float, default=JOB_MIN_CONFIDENCE)
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("basketry").getOrCreate()
    work = f"{given.output.rstrip('/')}/work"
    counts = text_files_run(spark, given.input, given.output, work, given.min_support, given.min_confidence)
    for output, lines in counts.collect():
        print(f"{output}: {lines}")


if __name__ == "__main__":
    main()
