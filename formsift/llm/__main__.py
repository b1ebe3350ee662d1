"""Run a corpus job over a folder of Parquet tables, and store its result in a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from formsift.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master and all other settings come from spark-submit."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="formsift.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument("result_dir")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("formsift").config(
        "spark.ui.enabled", "false"
    )
    jobs[args.job](builder.getOrCreate(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
