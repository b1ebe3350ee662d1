"""Staged cleaning pipeline that checkpoints each stage so an interrupted run can resume."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from formsift.operators.cleaning import Cleaner, CleaningRules
from formsift.operators.imputation import drop_missing
from formsift.operators.outliers import remove_outliers
from formsift.reporting import report
from formsift.sources.storage import Files
from formsift.sources.tables import write_table


def clean_in_stages(
    raw_df: DataFrame,
    folder: str,
    input_version: str,
    rules: CleaningRules | None = None,
) -> Iterator[tuple[str, DataFrame]]:
    """Write the 'critical', 'imputed' and 'final' stages, yielding each name and stored DataFrame.

    A stage is complete once a marker file exists in its output directory. The marker name contains
    a hash of the rules and `input_version`, which can be any string that changes with the input.
    This prevents reuse of partial writes and of output built from different rules or input.
    """
    rules = rules or CleaningRules()
    transforms = {
        "critical": lambda df: drop_missing(df, rules.critical, rules.tokens),
        "imputed": lambda df: Cleaner.learn_fills(df, rules).clean(df),
        "final": lambda df: remove_outliers(df, rules.salary, rules.max_deviations),
    }
    spark = raw_df.sparkSession
    fs = Files(spark)
    fingerprint = hashlib.sha256(repr((input_version, rules)).encode()).hexdigest()[:32]
    df = raw_df
    for stage, transform in transforms.items():
        path = f"{folder}/{stage}"
        marker_path = f"{path}/_FINISHED-{fingerprint}"
        if fs.exists(marker_path):
            report("Stage %s is already finished", stage)
            df = spark.read.parquet(path)
        else:
            df = write_table(transform(df), path)
            fs.write_text(marker_path, "")
        yield stage, df
