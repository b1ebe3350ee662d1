"""The cleaning pipeline: fit the rules' statistics on one DataFrame and apply them to any.

The rules run in this order:

1. Drop rows that are missing a critical answer.
2. Replace invalid salaries with the mean of the valid ones.
3. Impute other missing values with a constant or the column's mode.
4. Impute languages from peer groups, and drop rows whose languages remain unknown.
5. Drop salary outliers, in a single iteration.

Rules 2 and 3 share one pass, since each statistic depends only on its own column. Rule 4 needs
their output. Its pass also aggregates salaries per peer group, so rule 5's statistics can be
derived once the group modes are known. Fitting therefore takes two passes over a few columns.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift import questionnaire
from formsift.functions.missing import (
    MISSING_TOKENS,
    any_missing,
    is_missing,
    join_matching_names,
)
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import named, quoted
from formsift.operators.imputation import (
    drop_missing,
    drop_sentinel,
    fill_text,
    compute_fill_values,
    positive_number_or_default,
)
from formsift.operators.lookups import SizedTable, semi_join, checkpoint_with_stats
from formsift.operators.outliers import MAX_DEVIATIONS, Summary, CenteredSums
from formsift.operators.peers import Election, fill_from_peers
from formsift.sources.storage import Files
from formsift.sources.tables import write_table

UNKNOWN = "Unknown"

# Constant fill values. Respondents who skip the experience question are assumed to be beginners.
CONSTANT_FILLS = {
    "educationtypes": UNKNOWN,
    "undergradmajor": UNKNOWN,
    "gender": UNKNOWN,
    "yearscoding": "0-2 years",
}
MODE_COLUMNS = ("jobsatisfaction", "age", "employment", "country")

# The columns added by `Cleaner.assess`, followed by the possible `outcome` values.
FILLED_COLUMNS = "filled_columns"
OUTCOME = "outcome"
MISSING_CRITICAL = "missing_critical"
NO_LANGUAGE = "no_language"
OUTLIER = "outlier"
KEPT = "kept"


@dataclass(frozen=True)
class CleaningRules:
    """Per-column cleaning configuration. The defaults match the developer questionnaire."""

    key: str = questionnaire.RESPONDENT
    wanted: Sequence[str] = questionnaire.SELECTED_COLUMNS
    critical: Sequence[str] = questionnaire.CRITICAL_COLUMNS
    salary: str = questionnaire.SALARY
    constants: Mapping[str, str] = field(default_factory=CONSTANT_FILLS.copy)
    modes: Sequence[str] = MODE_COLUMNS
    languages: str = questionnaire.LANGUAGES
    peer_keys: Sequence[str] = questionnaire.PEER_KEYS
    unknown: str = UNKNOWN
    max_deviations: float = MAX_DEVIATIONS
    tokens: Sequence[str] = MISSING_TOKENS

    def limited_to(self, columns: Sequence[str]) -> "CleaningRules":
        """Restrict the rules to the given columns, raising if a required column is absent."""
        missing_columns = [
            n for n in (*self.critical, self.salary, self.languages) if n not in columns
        ]
        if missing_columns:
            raise ValueError(
                f"A table without the columns {missing_columns} can't be cleaned"
            )
        return replace(
            self,
            wanted=[name for name in self.wanted if name in columns],
            constants={
                name: value for name, value in self.constants.items() if name in columns
            },
            modes=[name for name in self.modes if name in columns],
            peer_keys=[name for name in self.peer_keys if name in columns],
        )

    def gap_tests(self) -> dict[str, Column]:
        """Return a predicate per answer column for values still missing after imputation."""
        return {
            name: (
                named(name).isNull()
                if name == self.salary
                else is_missing(name, self.tokens)
            )
            for name in self.wanted
            if name != self.key
        }


@dataclass(frozen=True)
class Cleaner:
    """Cleaning rules with their fitted statistics. Rule 5 is skipped if `salaries` is None.

    `election` and `hot_groups` describe the training data and aren't saved.
    """

    rules: CleaningRules
    fill_values: Mapping[str, float | str | None]
    peers: SizedTable
    salaries: Summary | None = None
    election: Election | None = None
    hot_groups: Sequence[int] | None = None

    @classmethod
    def learn_fills(
        cls, df: DataFrame, rules: CleaningRules | None = None
    ) -> "Cleaner":
        """Fit rules 1 to 4 on a DataFrame."""
        return cls.learn(df, rules, with_outliers=False)

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        rules: CleaningRules | None = None,
        *,
        with_outliers: bool = True,
        for_other_tables: bool = False,
        keep_votes: bool = False,
    ) -> "Cleaner":
        """Fit the rules on a DataFrame.

        Most peer groups have nothing to impute, and are kept only if `for_other_tables` is set.
        """
        rules = (rules or CleaningRules()).limited_to(df.columns)
        complete_df = drop_missing(df, rules.critical, rules.tokens)
        mode_columns = [name for name in rules.modes if name not in rules.critical]
        fill_values = {
            **rules.constants,
            **compute_fill_values(
                complete_df, [rules.salary], mode_columns, rules.tokens
            ),
        }
        salary_sums = CenteredSums(fill_values[rules.salary] or 0.0)
        election = Election.hold(
            _fill_columns(complete_df, rules, fill_values),
            rules.languages,
            rules.peer_keys,
            rules.unknown,
            rules.tokens,
            totals=salary_sums.parts(rules.salary) if with_outliers else None,
            all_groups=for_other_tables,
            keep_votes=keep_votes,
        )
        hot_groups = None if for_other_tables else election.hot_groups()
        imputer = cls(rules, fill_values, election.winners, None, election, hot_groups)
        if not with_outliers:
            return imputer
        # The centered sums fail only if rule 4 drops salaries extreme enough to shift the mean.
        salary_summary = salary_sums.summary(election.winners.figures)
        return replace(
            imputer,
            salaries=salary_summary or Summary.of(imputer.clean(df), rules.salary),
        )

    def narrowed_to(self, df: DataFrame) -> "Cleaner":
        """Return a cleaner restricted to the given rows, such as a micro-batch.

        A large peer lookup table is pruned to the groups that these rows need. It is then scanned
        instead of shuffled, and the result is usually small enough to broadcast.
        """
        if self.peers.is_small:
            return self
        rules = self.rules
        missing_df = df.filter(is_missing(rules.languages, rules.tokens))
        keys_df = _fill_columns(missing_df, rules, self.fill_values).select(
            *map(named, rules.peer_keys)
        )
        key_lookup = checkpoint_with_stats(keys_df.distinct()).by(*rules.peer_keys)
        return replace(
            self,
            peers=checkpoint_with_stats(semi_join(self.peers.table, key_lookup)),
            hot_groups=None,
        )

    def assess(self, df: DataFrame) -> DataFrame:
        """Impute missing values and label each row, without dropping any.

        Adds `filled_columns`, the names of the columns that needed imputation, and `outcome`, which
        is 'kept' or names the first rule that would drop the row.
        """
        rules = self.rules
        missing_conditions = {
            name: (
                parse_positive_number(df, name).isNull()
                if name == rules.salary
                else is_missing(name, rules.tokens)
            )
            for name in rules.wanted
            if name in self.fill_values or name == rules.languages
        }
        filled_df = self._fill(
            df.withColumn(FILLED_COLUMNS, join_matching_names(missing_conditions))
        )
        outcome = F.when(any_missing(rules.critical, rules.tokens), MISSING_CRITICAL)
        outcome = outcome.when(named(rules.languages) == rules.unknown, NO_LANGUAGE)
        if self.salaries is None:
            return filled_df.withColumn(OUTCOME, outcome.otherwise(KEPT))
        return filled_df.withColumn(
            OUTCOME, outcome.when(self._is_usual(), KEPT).otherwise(OUTLIER)
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Impute missing values, drop rows that fail the rules and select the output columns."""
        rules = self.rules
        complete_df = drop_missing(df, rules.critical, rules.tokens)
        filled_df = drop_sentinel(
            self._fill(complete_df), rules.languages, rules.unknown
        )
        valid_df = (
            filled_df if self.salaries is None else filled_df.filter(self._is_usual())
        )
        return valid_df.selectExpr(*map(quoted, rules.wanted))

    def _fill(self, df: DataFrame) -> DataFrame:
        rules = self.rules
        peer_lookup = self.peers.by(*rules.peer_keys, hot=self.hot_groups)
        filled_df = _fill_columns(df, rules, self.fill_values)
        return fill_from_peers(
            filled_df,
            rules.languages,
            peer_lookup,
            rules.unknown,
            rules.tokens,
            rules.critical,
        )

    def _is_usual(self) -> Column:
        return self.salaries.is_usual(self.rules.salary, self.rules.max_deviations)

    def save(self, folder: str) -> None:
        """Save the rules and statistics. `load` sees the previous version until this completes."""
        peers_table = f"peers-{uuid.uuid4().hex}"
        write_table(self.peers.table, f"{folder}/{peers_table}")
        statistics = {
            "rules": asdict(self.rules),
            "fill_values": self.fill_values,
            "peers_table": peers_table,
            "peers": {"n_rows": self.peers.n_rows, "n_bytes": self.peers.n_bytes},
            "salaries": self.salaries and asdict(self.salaries),
        }
        Files(self.peers.table.sparkSession).write_json(
            f"{folder}/statistics.json", statistics
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a saved cleaner."""
        return Files(spark).exists(f"{folder}/statistics.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Cleaner":
        """Load a cleaner written by `save`."""
        statistics = Files(spark).read_json(f"{folder}/statistics.json")
        return cls(
            CleaningRules(**statistics["rules"]),
            statistics["fill_values"],
            SizedTable(
                spark.read.parquet(f"{folder}/{statistics['peers_table']}"),
                **statistics["peers"],
            ),
            statistics["salaries"] and Summary(**statistics["salaries"]),
        )


def _fill_columns(
    df: DataFrame, rules: CleaningRules, fill_values: Mapping
) -> DataFrame:
    text_fills = {
        name: value for name, value in fill_values.items() if name != rules.salary
    }
    salary = positive_number_or_default(df, rules.salary, fill_values[rules.salary])
    return fill_text(df, text_fills, rules.tokens).withColumn(rules.salary, salary)
