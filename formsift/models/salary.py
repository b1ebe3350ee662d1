"""Predict salary from the other answers with MLlib.

Effects on salary are multiplicative rather than additive, so the model is a ridge regression on log
salary. The log transform also keeps a few extreme outliers from dominating the fit.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.missing import MISSING_TOKENS
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import (
    prevent_filter_pushdown,
    named,
    quoted,
    sql_string_list,
    text_literal,
)
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    MULTI_VALUE_COLUMNS,
    RESPONDENT,
    SALARY,
)

PREDICTORS = tuple(name for name in ANSWER_COLUMNS if name != SALARY)

# Log-scale bounds that keep the exponentiated prediction finite and positive.
_LOG_RANGE = (-744.0, 709.0)


def select_salary_examples(
    responses: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Select the respondent, salary and raw predictor columns from rows with a valid salary."""
    salary = prevent_filter_pushdown(parse_positive_number(responses, SALARY)).alias(
        "salary"
    )
    return responses.select(RESPONDENT, salary, *map(named, predictors)).filter(
        "salary IS NOT NULL"
    )


def fit_salary_model(
    examples: DataFrame,
    form: Form,
    predictors: Sequence[str] = PREDICTORS,
    reg_param: float = 0.01,
) -> PipelineModel:
    """Fit a coefficient for every choice, and for each question's missing and unlisted answers.

    The pipeline includes feature encoding, so it accepts raw answers. MLlib fits it in one pass,
    or iteratively for a form with thousands of choices.
    """
    vocabulary = [
        name + suffix
        for name in predictors
        for suffix in (
            " missing",
            " unlisted",
            *(f"={choice}" for choice in form.choices(name)),
        )
    ]
    terms = ", ".join(_terms_sql(name, form) for name in predictors)
    stages = [
        SQLTransformer(statement=f"SELECT *, concat({terms}) AS terms FROM __THIS__"),
        CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features", binary=True
        ),
        LinearRegression(labelCol="log_salary", regParam=reg_param, maxIter=500),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("log_salary", F.log("salary"))
    )


def predict_salaries(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return respondent, salary and predicted_salary for each example."""
    log_min, log_max = map(F.lit, _LOG_RANGE)
    predicted = F.exp(F.least(F.greatest("prediction", log_min), log_max)).alias(
        "predicted_salary"
    )
    return model.transform(examples).select(RESPONDENT, "salary", predicted)


def _terms_sql(name: str, form: Form) -> str:
    """Build SQL for an array with one term per value in an answer, such as 'age=25 to 29'."""
    answer_sql = f"coalesce({quoted(name)}, '')"
    values_sql = (
        f"split({answer_sql}, ';')"
        if name in MULTI_VALUE_COLUMNS
        else f"array({answer_sql})"
    )
    return f"""transform({values_sql}, piece -> {text_literal(name)} || CASE
        WHEN trim(piece) IN ({sql_string_list(form.choices(name)) or "NULL"}) THEN '=' || trim(piece)
        WHEN lower(trim(piece)) IN ({sql_string_list(MISSING_TOKENS)}) THEN ' missing'
        ELSE ' unlisted' END)"""
