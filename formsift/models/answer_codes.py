"""Compact integer encoding of answers, as an alternative to one indicator per choice.

A row selects few of a form's choices, so its indicators are sparse. A single-choice question is
encoded as one *field*, whose code is the 1-based choice index. A multi-value question has one field
per group of items, whose code is a bitmask. Code 0 means no selection. A linear score then takes
one lookup per field, and cross products are derived from weighted counts of code pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from formsift.models.chained_equations import Question

_ITEMS_PER_FIELD = 6


class Field(NamedTuple):
    """A field's slice of the model terms and, for a bitmask field, each code's indicators."""

    terms: slice
    n_codes: int
    items: np.ndarray | None

    def labels(self, term_names: Sequence[str]) -> list[str | None]:
        """Return each code's selected choices joined by ';', given the names of all terms."""
        choices = term_names[self.terms]
        if self.items is None:
            return [None, *choices]
        return [
            ";".join(choices[i] for i in np.flatnonzero(row)) or None
            for row in self.items
        ]


@dataclass(frozen=True)
class AnswerCodes:
    """The encoded fields for a set of questions, and the field indices of each question.

    The executor-side functions are closures, so they are serialised by value.
    """

    fields: Sequence[Field]
    of_question: Sequence[range]

    @classmethod
    def of(cls, questions: Sequence[Question]) -> "AnswerCodes":
        """Build the encoding for `questions`. A question with no choices still gets a field."""
        fields, field_ranges = [], []
        for terms, is_multi_value in questions:
            first_field = len(fields)
            n_terms = terms.stop - terms.start
            if is_multi_value and n_terms:
                for start in range(terms.start, terms.stop, _ITEMS_PER_FIELD):
                    n_items = min(_ITEMS_PER_FIELD, terms.stop - start)
                    items = np.arange(2**n_items)[:, None] >> np.arange(n_items) & 1
                    fields.append(
                        Field(slice(start, start + n_items), len(items), items * 1.0)
                    )
            else:
                fields.append(Field(terms, n_terms + 1, None))
            field_ranges.append(range(first_field, len(fields)))
        return cls(fields, field_ranges)

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can represent every code."""
        return np.min_scalar_type(max(field.n_codes for field in self.fields) - 1)

    def encoder(self) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an executor-side function that encodes a field's indicators (one row per term)."""
        is_bitmask = [field.items is not None for field in self.fields]
        dtype = self.dtype

        def encode(field_index: int, indicators: np.ndarray) -> np.ndarray:
            positions = np.arange(len(indicators), dtype=dtype)[:, None]
            values = 1 << positions if is_bitmask[field_index] else positions + 1
            return (indicators * values).sum(axis=0, dtype=dtype)

        return encode

    def to_codes(self) -> Callable[[np.ndarray], list[np.ndarray]]:
        """Return an executor-side function that builds a coefficient lookup table for each field.

        Its input has one row per term, and each table has one row per code.
        """
        fields = [(field.terms, field.items) for field in self.fields]

        def build_lookup_tables(coefs: np.ndarray) -> list[np.ndarray]:
            return [
                (
                    np.insert(coefs[terms], 0, 0, axis=0)
                    if items is None
                    else items @ coefs[terms]
                )
                for terms, items in fields
            ]

        return build_lookup_tables

    def to_terms(self) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an executor-side function that maps a field's per-code sums to per-term sums."""
        items = [field.items for field in self.fields]

        def sum_by_term(field_index: int, sums: np.ndarray) -> np.ndarray:
            return (
                sums[1:] if items[field_index] is None else items[field_index].T @ sums
            )

        return sum_by_term
