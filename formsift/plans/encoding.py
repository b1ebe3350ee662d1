"""Jobs that reshape and encode answers for analysis and modelling."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formsift.operators.encoding import (
    CategoryEncoder,
    index_categories,
    min_max_scale,
    multi_hot,
    one_hot,
)
from formsift.operators.lookups import checkpoint_with_stats
from formsift.operators.multi_value import rank_items, split_items, standardize
from formsift.plans.cleaning import get_cleaned_responses
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    COUNTRY,
    LANGUAGES,
    EDUCATION_TYPES,
    MULTI_VALUE_COLUMNS,
    RESPONDENT,
    ROLES,
    SALARY,
    SINGLE_CHOICE_COLUMNS,
    SUBMISSION_ID,
)
from formsift.reporting import report
from formsift.sources.storage import Files, resolve_output_folder
from formsift.sources.tables import (
    read_form,
    read_responses,
    read_table,
    unsorted_writes,
    write_table,
)

CATEGORICAL_COLUMNS = tuple(name for name in ANSWER_COLUMNS if name != SALARY)

# The numeric table encodes nominal answers as codes, ordinal answers as ranks and lists as counts.
UNORDERED_COLUMNS = ("country", "employment", "gender", "undergradmajor")
ORDERED_COLUMNS = ("yearscoding", "age", "jobsatisfaction")
ITEM_COUNTS = {
    "n_roles": ROLES,
    "n_educationtypes": EDUCATION_TYPES,
    "n_languages": LANGUAGES,
}


def split_multi_value_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode all multi-value answers into the `items` table, partitioned by column name."""
    items = split_items(
        read_responses(spark, data_dir), RESPONDENT, MULTI_VALUE_COLUMNS
    )
    folder = resolve_output_folder(spark, "items", output_dir)
    with unsorted_writes(spark, len(MULTI_VALUE_COLUMNS)):
        return write_table(items, f"{folder}/items", ["column_name"])


def standardize_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize answers to the form's spelling and order, so equivalent answers compare equal."""
    raw = read_responses(spark, data_dir).select(RESPONDENT, *CATEGORICAL_COLUMNS)
    return standardize(
        raw, read_form(spark, data_dir), CATEGORICAL_COLUMNS, MULTI_VALUE_COLUMNS
    )


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roles, education types and technologies by frequency, globally and per country."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    return rank_items(responses, form, MULTI_VALUE_COLUMNS, COUNTRY)


def category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a stable integer code to each categorical answer and write the `codes` table."""
    index = index_categories(read_responses(spark, data_dir), CATEGORICAL_COLUMNS)
    return write_table(
        index, f"{resolve_output_folder(spark, 'category-index', output_dir)}/codes"
    )


def encode_new_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the survey's category index to `codes` and use it to encode the feed into `encoded`.

    A category unseen in the survey gets its column's highest code plus one.
    """
    folder = resolve_output_folder(spark, "encoded-feed", output_dir)
    index = index_categories(read_responses(spark, data_dir), SINGLE_CHOICE_COLUMNS)
    stored_index = write_table(index, f"{folder}/codes")
    encoder = CategoryEncoder.from_index(stored_index, SINGLE_CHOICE_COLUMNS)

    codes = {name: F.col(f"{name}_code") for name in SINGLE_CHOICE_COLUMNS}
    feed = read_table(spark, data_dir, "response_feed").select(SUBMISSION_ID, *codes)
    encoded = encoder.encode(feed).select(SUBMISSION_ID, *codes.values()).distinct()
    observation = Observation()
    counts = [
        F.count_if(code == encoder.unseen_code(c)).alias(c) for c, code in codes.items()
    ]
    stored = write_table(encoded.observe(observation, *counts), f"{folder}/encoded")
    report("Submissions with unseen answers: %s", observation.get)
    return stored


def one_hot_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the single-choice answers and write the vector index mapping to `slots`."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    encoded, slots = one_hot(responses, form, RESPONDENT, SINGLE_CHOICE_COLUMNS)
    write_table(slots, f"{resolve_output_folder(spark, 'one-hot', output_dir)}/slots")
    return encoded


def multi_hot_technologies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode technologies as sparse vectors and write the index mapping to `slots`."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    encoded, slots = multi_hot(
        responses, RESPONDENT, form.technologies(), form.technology_layout()
    )
    folder = resolve_output_folder(spark, "multi-hot", output_dir)
    write_table(slots.toDF("slot", "technology", "n_respondents"), f"{folder}/slots")
    return encoded


def transform_cleaned_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and encode the survey into the all-numeric table `numeric`.

    Also writes `codes` and `salary_bounds.json` for decoding categories and unscaling salaries.
    """
    folder = resolve_output_folder(spark, "numeric-survey", output_dir)
    form = read_form(spark, data_dir)
    features = {f"{name}_level": form.level(name) for name in ORDERED_COLUMNS}
    features |= {
        alias: form.layout(name).size(name) for alias, name in ITEM_COUNTS.items()
    }
    projected = (
        get_cleaned_responses(spark, data_dir)
        .withColumns({name: form.items(name) for name in ITEM_COUNTS.values()})
        .withColumns(features)
        .select(RESPONDENT, *UNORDERED_COLUMNS, *features, SALARY)
    )
    cleaned = checkpoint_with_stats(
        projected, least=F.min(SALARY), greatest=F.max(SALARY)
    )

    index = write_table(
        index_categories(cleaned.table, UNORDERED_COLUMNS), f"{folder}/codes"
    )
    Files(spark).write_json(f"{folder}/salary_bounds.json", cleaned.figures)
    encoded = CategoryEncoder.from_index(index, UNORDERED_COLUMNS).encode(cleaned.table)
    numeric = encoded.select(
        RESPONDENT,
        *[f"{name}_code" for name in UNORDERED_COLUMNS],
        *features,
        min_max_scale(SALARY, **cleaned.figures).alias("salary_scaled"),
    )
    return write_table(numeric, f"{folder}/numeric")


JOBS = (
    split_multi_value_answers,
    standardize_answers,
    item_popularity,
    category_index,
    encode_new_submissions,
    one_hot_answers,
    multi_hot_technologies,
    transform_cleaned_survey,
)
