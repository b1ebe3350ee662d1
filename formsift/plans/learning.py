"""Jobs that train, evaluate and save models.

Models are evaluated against a simple baseline on a 20% holdout set of respondents.
"""

from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.concurrency import run_concurrently
from formsift.models import recommender, roles
from formsift.models.folds import is_held_out
from formsift.models.linear import Counts, LinearModel
from formsift.models.multiple_imputation import impute
from formsift.models.pooling import pool_mean_salaries
from formsift.models.recommender import Wishes
from formsift.models.roles import RoleProfiles
from formsift.models.salary import (
    fit_salary_model,
    predict_salaries,
    select_salary_examples,
)
from formsift.models.segments import cluster_item_sets
from formsift.operators.encoding import union_sets_by_key
from formsift.operators.lookups import checkpoint_with_stats
from formsift.questionnaire import (
    ANSWER_COLUMNS,
    BACKGROUND_COLUMNS,
    COUNTRY,
    EXPERIENCE,
    LANGUAGES,
    RESPONDENT,
    SALARY,
)
from formsift.reporting import report, warn
from formsift.sources.storage import Files, checkpoint, resolve_output_folder
from formsift.sources.tables import (
    read_form,
    read_responses,
    create_small_df,
    write_table,
)

SHRINKAGES = (0.001, 0.01, 0.1)
N_SEGMENTS = 8


def _load_role_profiles(spark: SparkSession, data_dir: str) -> RoleProfiles:
    return RoleProfiles.of(read_responses(spark, data_dir), read_form(spark, data_dir))


def _train_test_split(
    profiles: RoleProfiles | Wishes,
) -> tuple[Counts, RoleProfiles | Wishes]:
    """Return the aggregated training counts and the held-out profiles."""
    held_out = replace(profiles, rows=profiles.rows.filter(is_held_out()))
    return profiles.count(~is_held_out()), held_out


def _save_and_reload(
    spark: SparkSession, model: LinearModel, folder: str
) -> LinearModel:
    """Save and reload a model so that evaluation uses the persisted version."""
    model.save(spark, f"{folder}/model.json")
    return LinearModel.load(spark, f"{folder}/model.json")


def train_role_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the role classifier, save it as `model.json`, and predict on the holdout set."""
    train_counts, held_out = _train_test_split(_load_role_profiles(spark, data_dir))
    fitted = LinearModel.discriminant(train_counts, roles.DEFAULT_SHRINKAGE)
    model = _save_and_reload(
        spark, fitted, resolve_output_folder(spark, "role-model", output_dir)
    )

    predictions = held_out.predict(model).drop("features")
    most_frequent_role = F.lit(train_counts.commonest_label()).cast("string")
    is_baseline_hit = F.array_contains(F.split("actual_roles", ";"), most_frequent_role)
    evaluation = checkpoint_with_stats(
        predictions.withColumn("actual_roles", F.array_join("actual_roles", ";")),
        model=F.avg(F.col("is_hit").cast("int")),
        commonest_role=F.avg(is_baseline_hit.cast("int")),
    )
    report(
        "Share of hits among %d held-out respondents: %s",
        evaluation.n_rows,
        evaluation.figures,
    )
    return evaluation.table


def predict_all_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every role's calibrated probability per held-out respondent; save `model.json`."""
    profiles = _load_role_profiles(spark, data_dir)
    train_counts, held_out = _train_test_split(profiles)
    fitted = LinearModel.discriminant(train_counts, roles.DEFAULT_SHRINKAGE)
    train_histograms, held_out_histograms = profiles.histograms(fitted)
    folder = resolve_output_folder(spark, "role-chances", output_dir)
    model = _save_and_reload(spark, train_histograms.calibrate(fitted), folder)
    # Calibration preserves the ranking of each role's scores, so ROC AUC is unchanged.
    for role, auc in zip(model.labels, held_out_histograms.areas_under_curve()):
        report("Area under the ROC curve for %s: %.3f", role, auc)
    return held_out.probabilities(model)


def role_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of a naive Bayes role classifier on the holdout set."""
    train_counts, held_out = _train_test_split(_load_role_profiles(spark, data_dir))
    return roles.confusion_matrix(
        held_out.predict(LinearModel.naive_bayes(train_counts))
    )


def tune_role_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate three shrinkage values and save the best role classifier as `model.json`."""
    scores, train_counts = _load_role_profiles(spark, data_dir).cross_validate(
        SHRINKAGES
    )
    best_shrinkage = max(
        SHRINKAGES,
        key=lambda shrinkage: fmean(
            s.hit_share or 0 for s in scores if s.shrinkage == shrinkage
        ),
    )
    folder = resolve_output_folder(spark, "tuned-role-model", output_dir)
    LinearModel.discriminant(train_counts, best_shrinkage).save(
        spark, f"{folder}/model.json"
    )
    return create_small_df(
        spark,
        [
            (
                SHRINKAGES.index(score.shrinkage) + 1,
                score.fold,
                f"linear discriminant, shrinkage {score.shrinkage}",
                score.n_train,
                score.n_test,
                score.hit_share,
                score.shrinkage == best_shrinkage,
            )
            for score in scores
        ],
        "setting_no int, fold int, setting string, n_train bigint, n_test bigint, "
        "hit_share double, chosen boolean",
    )


def explain_role_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's predicted role and up to three top contributing technologies."""
    profiles = _load_role_profiles(spark, data_dir)
    model = LinearModel.discriminant(
        profiles.count(~is_held_out()), roles.DEFAULT_SHRINKAGE
    )
    return profiles.explain(model).withColumn("is_held_out", is_held_out())


def recommend_next_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three languages per held-out respondent and flag those they actually want."""
    preferences = Wishes.of(
        read_responses(spark, data_dir), read_form(spark, data_dir), "language"
    )
    train_counts, held_out = _train_test_split(preferences)
    model = LinearModel.discriminant(train_counts, recommender.DEFAULT_SHRINKAGE)
    recommendations, baseline_hits = run_concurrently(
        spark,
        lambda: checkpoint_with_stats(
            held_out.suggest(model), hits=F.count_if("is_wanted")
        ),
        held_out.suggest(recommender.fit_popularity_baseline(train_counts))
        .filter("is_wanted")
        .count,
    )
    report(
        "Wanted suggestions: %d; by popularity: %d",
        recommendations.figures["hits"],
        baseline_hits,
    )
    return recommendations.table.withColumnRenamed("item", "next_language")


def predict_salary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the salary model, save it as the MLlib pipeline `model`, and predict held-out rows."""
    examples = select_salary_examples(read_responses(spark, data_dir))
    training = examples.filter(~is_held_out())
    held_out = examples.filter(is_held_out())
    median = training.agg(F.percentile_approx("salary", 0.5)).first()[0]
    if median is None:
        warn(
            "There is no salary to learn from, so no model is stored and all predictions are 1"
        )
        return held_out.select(
            RESPONDENT, "salary", F.lit(1.0).alias("predicted_salary")
        )
    model = fit_salary_model(training, read_form(spark, data_dir))
    path = f"{resolve_output_folder(spark, 'salary-model', output_dir)}/model"

    def evaluate() -> DataFrame:
        predictions = checkpoint(predict_salaries(model, held_out))
        errors = [
            F.abs(F.col("salary") - estimate)
            for estimate in (F.col("predicted_salary"), median)
        ]
        median_errors = predictions.agg(
            *[F.percentile_approx(error, 0.5) for error in errors]
        ).first()
        report(
            "Median absolute error: %s; of always guessing the median: %s",
            *median_errors,
        )
        return predictions

    return run_concurrently(
        spark, evaluate, lambda: model.write().overwrite().save(path)
    )[0]


def segment_respondents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group respondents into eight segments by language; stores `respondents`, `segments.json`."""
    form = read_form(spark, data_dir)
    layout = form.layout(LANGUAGES)
    responses = read_responses(spark, data_dir)
    language_sets = union_sets_by_key(
        responses, RESPONDENT, items=(form.items(LANGUAGES), layout)
    )
    with_counts = language_sets.withColumn("n_languages", layout.size("items"))
    users = checkpoint(with_counts.filter("n_languages > 0"))
    assignments, segments = cluster_item_sets(users, layout, N_SEGMENTS)

    folder = resolve_output_folder(spark, "segments", output_dir)
    Files(spark).write_json(
        f"{folder}/segments.json", {n: vars(s) for n, s in segments.items()}
    )
    for segment_id, segment in segments.items():
        ranked = sorted(segment.shares.items(), key=lambda entry: -entry[1])
        shares = ", ".join(f"{name} {share:.0%}" for name, share in ranked if share)
        report("Segment %d has %d respondents: %s", segment_id, segment.size, shares)
    return write_table(assignments.drop("items"), f"{folder}/respondents")


def multiple_imputation_salary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate mean salary overall, by country and by experience using multiple imputation.

    Standard errors account for missing data. The five imputed datasets, covering the answer and
    background columns, are written to `imputations` for use in other estimates.
    """
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    questions = [
        name for name in (*ANSWER_COLUMNS, *BACKGROUND_COLUMNS) if name != SALARY
    ]
    imputed, n_steps, converged = impute(responses, form, RESPONDENT, questions, SALARY)
    if converged:
        report("The chains have settled after %d steps", n_steps)
    else:
        warn(
            "The chains still drift after %d steps, so the estimates may be biased",
            n_steps,
        )
    folder = resolve_output_folder(spark, "multiple-imputation", output_dir)
    saved_imputations = write_table(imputed, f"{folder}/imputations")
    pooled = pool_mean_salaries(saved_imputations, [COUNTRY, EXPERIENCE])
    return pooled.withColumns({"n_steps": F.lit(n_steps), "settled": F.lit(converged)})


JOBS = (
    train_role_classifier,
    predict_all_roles,
    role_baseline_confusion,
    tune_role_classifier,
    explain_role_predictions,
    recommend_next_languages,
    predict_salary,
    segment_respondents,
    multiple_imputation_salary,
)
