"""Jobs that analyze technology co-occurrence and intended adoption."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.models.premiums import salary_premiums
from formsift.operators import transitions
from formsift.operators.association import mutual_information
from formsift.operators.cooccurrence import crosstab_items, compute_cooccurrence
from formsift.operators.itemsets import mine_adoption_rules, find_frequent_itemsets
from formsift.operators.ranking import top_n_per_group
from formsift.questionnaire import COUNTRY, EXPERIENCE, ROLES, SALARY
from formsift.sources.tables import read_form, read_responses

STACK_SIZES = range(3, 6)
MIN_STACK_SUPPORT = Fraction("0.02")
MIN_RULE_SUPPORT = Fraction("0.005")
MIN_RULE_CONFIDENCE = Fraction("0.2")
PAY_STRATA = (COUNTRY, EXPERIENCE, "employment")


def technology_transition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from technologies respondents use to those they want to learn."""
    return transitions.count_transitions(
        read_responses(spark, data_dir), read_form(spark, data_dir)
    )


def technology_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intended retention, churn and adoption for each technology."""
    return transitions.compute_retention(
        read_responses(spark, data_dir), read_form(spark, data_dir)
    )


def next_technologies_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three technologies respondents want to learn, per role and family."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    return transitions.most_wanted_by_role(responses, form, 3)


def technology_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank technologies by PageRank on the graph of intended transitions."""
    return transitions.compute_pagerank(technology_transition_map(spark, data_dir))


def technology_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence metrics for technology pairs, within and across families."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    pairs = compute_cooccurrence(
        responses, form.technologies(), form.technology_layout()
    )
    return pairs.toDF("tech_a", "tech_b", "n_rows", "jaccard", "lift")


def frequent_technology_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five technologies with at least 2% support among users."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    stacks = find_frequent_itemsets(
        responses,
        form.technologies(),
        form.technology_layout(),
        MIN_STACK_SUPPORT,
        STACK_SIZES,
    )
    return stacks.selectExpr(
        "array_join(items, ';') AS tech_stack",
        "size(items) AS n_technologies",
        "n_rows",
        "support",
    )


def language_adoption_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from a pair of used languages to a wanted third language."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    languages = transitions.select_used_and_wanted(responses, form, "language")
    layout = form.family_layout("language")
    rules = mine_adoption_rules(
        languages, layout, MIN_RULE_SUPPORT, MIN_RULE_CONFIDENCE
    )
    return rules.withColumnRenamed("next_item", "next_language")


def technology_role_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten technologies for each role by mutual information."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    roles = form.items(ROLES), form.layout(ROLES)
    pairs = crosstab_items(
        responses, *roles, form.technologies(), form.technology_layout()
    )
    scored_pairs = pairs.withColumn("information_bits", mutual_information())
    # Round so that floating-point error does not decide the order of ties.
    order = [F.round("information_bits", 12).desc(), "right_item"]
    return top_n_per_group(scored_pairs, ["left_item"], order, 10).selectExpr(
        "left_item AS role_name",
        "place",
        "right_item AS technology",
        "information_bits",
        "n_both",
    )


def technology_salary_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate technology salary premiums, controlling for country, experience and employment."""
    responses = read_responses(spark, data_dir)
    form = read_form(spark, data_dir)
    technologies = form.technologies(), form.technology_layout()
    premiums = salary_premiums(responses, form, SALARY, PAY_STRATA, *technologies)
    return premiums.withColumnRenamed("item", "technology")


JOBS = (
    technology_transition_map,
    technology_retention,
    next_technologies_by_role,
    technology_flow_rank,
    technology_cooccurrence,
    frequent_technology_stacks,
    language_adoption_rules,
    technology_role_information,
    technology_salary_premiums,
)
