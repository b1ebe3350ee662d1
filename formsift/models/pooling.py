"""Pool estimates across imputations, with errors that account for missing data (Rubin, 1987)."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions import moments
from formsift.operators.columns import unpivot_columns
from formsift.operators.multi_value import OVERALL_SCOPE


def pool_mean_salaries(
    imputed_df: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Pool mean salaries using Rubin's rules, overall and for each answer in the `by` columns.

    n_rows and n_filled are averaged across imputations, because imputed `by` values move rows
    between groups. missing_information is the fraction of the variance due to missing data.
    """
    salary = F.col("salary")
    estimates_df = (
        unpivot_columns(
            imputed_df.withColumn(OVERALL_SCOPE, F.lit(OVERALL_SCOPE)),
            [OVERALL_SCOPE, *by],
            ["imputation_no", "salary", "salary_was_filled"],
        )
        .filter("answer IS NOT NULL AND salary IS NOT NULL")
        .groupBy("column_name", "answer", "imputation_no")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(salary_was_filled) AS n_filled"),
            moments.mean(salary).alias("estimate"),
            (moments.stddev(salary) / F.sqrt(F.count("*"))).alias("error"),
        )
    )
    # Use standard deviations because the variances in Rubin's rules could overflow.
    estimate = F.col("estimate")
    error = F.col("error")
    within_std = moments.aggregate_with_rescaling(
        error, lambda scale: F.sqrt(F.avg((error * scale) ** 2))
    )
    pooled_df = estimates_df.groupBy("column_name", "answer").agg(
        F.expr("int(count(*)) AS n_imputations"),
        F.expr("avg(n_rows) AS n_rows"),
        F.expr("avg(n_filled) AS n_filled"),
        moments.mean(estimate).alias("mean_salary"),
        within_std.alias("within"),
        (moments.stddev(estimate) * F.sqrt(1 + 1 / F.count("*"))).alias("between"),
    )
    std_error = F.hypot("within", "between")
    missing_info = F.try_divide("between", std_error) ** 2
    inverse_dof = F.coalesce(
        F.try_divide(missing_info**2, F.col("n_imputations") - 1), F.lit(0.0)
    )
    margin = _student_quantile((1 + confidence) / 2, inverse_dof) * std_error
    return pooled_df.withColumns(
        {
            "std_error": std_error,
            "ci_low": F.col("mean_salary") - margin,
            "ci_high": F.col("mean_salary") + margin,
            "missing_information": missing_info,
        }
    ).drop("within", "between")


def _student_quantile(probability: float, inverse_dof: Column) -> Column:
    """Approximate a Student's t quantile by Fisher's expansion in 1 / degrees of freedom."""
    z = NormalDist().inv_cdf(probability)
    first = (z**3 + z) / 4
    second = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    third = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    return z + inverse_dof * (first + inverse_dof * (second + inverse_dof * third))
