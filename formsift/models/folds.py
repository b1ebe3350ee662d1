"""Fold assignment for training and evaluation.

Folds are derived from the respondent id, so all of a respondent's rows get the same fold every run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsift.questionnaire import RESPONDENT

N_FOLDS = 5
TRAINING_FOLDS = range(1, N_FOLDS)


def fold() -> Column:
    """Return the respondent's zero-based fold index."""
    return F.pmod(F.col(RESPONDENT), F.lit(N_FOLDS)).cast("int")


def is_held_out() -> Column:
    """Return whether the respondent is in fold 0, the holdout set that no model is trained on."""
    return fold() == 0
