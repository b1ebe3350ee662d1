"""Data quality reports: input audits before cleaning, and metrics and validation after it."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from formsift.concurrency import run_concurrently
from formsift.functions.missing import null_if_missing, is_missing
from formsift.functions.numbers import percent
from formsift.functions.sql import named, quoted
from formsift.operators.cleaning import (
    KEPT,
    MISSING_CRITICAL,
    NO_LANGUAGE,
    OUTCOME,
    OUTLIER,
    Cleaner,
    CleaningRules,
)
from formsift.operators.duplicates import audit_duplicates
from formsift.operators.missingness import missing_profile
from formsift.operators.outliers import Summary
from formsift.operators.profiling import aggregate_per_column
from formsift.reporting import report, warn

# Writes a DataFrame and returns the written data.
Writer = Callable[[DataFrame], DataFrame]

_OUTCOMES = (MISSING_CRITICAL, NO_LANGUAGE, OUTLIER, KEPT)


@dataclass(frozen=True)
class InputAudit:
    """Duplicate counts and per-column missing value profiles for an input table."""

    duplicates: Mapping[str, int | None]
    missing: Mapping[str, Mapping[str, Any]]

    def log(self) -> None:
        """Log the audit results."""
        report("Duplicates before cleaning: %s", dict(self.duplicates))
        for name, profile in self.missing.items():
            report(
                "Missing in %s: %d cells (%.2f%%), such as: %s", name, *profile.values()
            )


@dataclass(frozen=True)
class CleaningReport:
    """Cleaning metrics. Missing values and zeros are counted after imputation, outliers included."""

    fill_values: Mapping[str, float | str | None]
    outcomes: Mapping[str, int]
    gaps_left: Mapping[str, int]
    zero_salaries: int
    salaries_before: Summary | None
    salaries_after: Summary

    @property
    def is_valid(self) -> bool:
        """Whether imputation left no missing values and no zero salaries."""
        return not self.zero_salaries and not any(self.gaps_left.values())

    @property
    def retention_pct(self) -> float:
        """The percentage of input rows retained."""
        return 100 * self.outcomes[KEPT] / max(sum(self.outcomes.values()), 1)

    def log(self) -> None:
        """Log the report. Warn if values remain missing, as when nobody answered a question."""
        report("Fill values: %s", dict(self.fill_values))
        report(
            "Rows by outcome: %s; %.1f%% are kept",
            dict(self.outcomes),
            self.retention_pct,
        )
        if self.is_valid:
            report("No gap and no salary of zero is left")
        else:
            missing_counts = {
                name: count for name, count in self.gaps_left.items() if count
            }
            warn(
                "Filling left the gaps %s and %d salaries of zero",
                missing_counts,
                self.zero_salaries,
            )
        if self.salaries_before:
            report("Salaries before outlier removal: %s", self.salaries_before)
        report("Salaries of the kept rows: %s", self.salaries_after)


def audit_and_fit_cleaner(
    df: DataFrame, rules: CleaningRules
) -> tuple[InputAudit, Cleaner]:
    """Audit duplicates, profile missing values and fit a cleaner, all concurrently."""
    duplicates, missing_profiles, cleaner = run_concurrently(
        df.sparkSession,
        lambda: audit_duplicates(df, rules.key).first().asDict(),
        lambda: [row.asDict() for row in missing_profile(df).collect()],
        lambda: Cleaner.learn(df, rules, keep_votes=True),
    )
    profiles = {profile.pop("column_name"): profile for profile in missing_profiles}
    return (
        InputAudit(duplicates, {name: profiles[name] for name in df.columns}),
        cleaner,
    )


def write_cleaned(
    df: DataFrame, cleaner: Cleaner, write: Writer, *extra_columns: str
) -> tuple[DataFrame, CleaningReport]:
    """Write the cleaned rows and collect the report's metrics in the same pass."""
    rules = cleaner.rules
    outcome = F.col(OUTCOME)
    salary = named(rules.salary)
    is_filled = outcome.isin(KEPT, OUTLIER)
    missing_conditions = rules.gap_tests()
    metrics = [
        *[F.count_if(outcome == name) for name in _OUTCOMES],
        *[
            F.count_if(is_filled & condition)
            for condition in missing_conditions.values()
        ],
        F.count_if(is_filled & (salary == 0)),
        *Summary.aggregates(F.when(outcome == KEPT, salary)),
    ]
    observation = Observation()
    written_df = write(
        cleaner.assess(df)
        .observe(
            observation, *[metric.alias(str(i)) for i, metric in enumerate(metrics)]
        )
        .filter(outcome == KEPT)
        .selectExpr(*map(quoted, rules.wanted), *extra_columns)
    )
    observed_metrics = observation.get
    values = (observed_metrics[str(i)] for i in range(len(metrics)))
    return written_df, CleaningReport(
        fill_values=cleaner.fill_values,
        outcomes={name: next(values) for name in _OUTCOMES},
        gaps_left={name: next(values) for name in missing_conditions},
        zero_salaries=next(values),
        salaries_before=cleaner.salaries,
        salaries_after=Summary(*values),
    )


def validation_report(df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count the missing values in each answer column before and after cleaning."""
    missing_conditions = cleaner.rules.gap_tests()
    missing_tokens = cleaner.rules.tokens
    raw_missing_flags = {
        f"_before{i}": is_missing(name, missing_tokens)
        for i, name in enumerate(missing_conditions)
    }
    assessed_df = cleaner.assess(df.withColumns(raw_missing_flags)).select(
        *raw_missing_flags,
        (F.col(OUTCOME) == KEPT).alias("is_kept"),
        *[
            condition.alias(f"_after{i}")
            for i, condition in enumerate(missing_conditions.values())
        ],
    )
    metrics = {
        name: {
            "raw_rows": "count(*)",
            "raw_missing": f"count_if(_before{i})",
            "final_rows": "count_if(is_kept)",
            "remaining": f"count_if(is_kept AND _after{i})",
        }
        for i, name in enumerate(missing_conditions)
    }
    return aggregate_per_column(assessed_df, metrics).select(
        "column_name",
        "raw_missing",
        "final_rows",
        "remaining",
        percent("remaining", "final_rows").alias("remaining_pct"),
        F.expr("IF(remaining = 0, 'CLEAN', concat(remaining, ' missing'))").alias(
            "status"
        ),
        percent("final_rows", "raw_rows").alias("kept_pct"),
    )


def retention_by(df: DataFrame, cleaner: Cleaner, column: str) -> DataFrame:
    """Count the rows each rule drops per raw value of a column. Missing values group as null."""
    outcome = F.col(OUTCOME)
    return (
        cleaner.assess(
            df.withColumn("_group", null_if_missing(column, cleaner.rules.tokens))
        )
        .groupBy(F.col("_group").alias(column))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(outcome == MISSING_CRITICAL).alias("dropped_critical"),
            F.count_if(outcome == NO_LANGUAGE).alias("dropped_language"),
            F.count_if(outcome == OUTLIER).alias("dropped_outlier"),
            F.count_if(outcome == KEPT).alias("final_rows"),
        )
        .withColumn("retention_pct", percent("final_rows", "raw_rows"))
    )
