"""Questionnaire choices, and column builders that validate and encode answers against them."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.items import ItemLayout
from formsift.functions.sql import constant, quoted, sql_string_list
from formsift.questionnaire import USED_COLUMNS, WANTED_NEXT_COLUMNS

# Choices are inlined into query plans, so their count is capped. The count is fixed by the
# questionnaire and doesn't grow with the number of responses.
MAX_CHOICES = 20_000


@dataclass(frozen=True)
class Form:
    """The choices and choice numbers for each question, in form order.

    An answer is *valid* if it matches one of its question's choices after trimming spaces. The
    *items* of a multi-value cell are its valid values.
    """

    numbers: Mapping[str, Mapping[str, int]]

    @classmethod
    def from_table(cls, choices_df: DataFrame) -> "Form":
        """Build a form from a DataFrame with the columns column_name, choice_no and choice."""
        rows = choices_df.select("choice_no", "choice", "column_name").take(
            MAX_CHOICES + 1
        )
        if len(rows) > MAX_CHOICES:
            raise ValueError(f"A form can offer at most {MAX_CHOICES:,} choices")
        choice_numbers: dict[str, dict[str, int]] = defaultdict(dict)
        for choice_no, choice, column in sorted(rows):
            choice_numbers[column].setdefault(choice, choice_no)
        return cls(dict(choice_numbers))

    def choices(self, column: str) -> tuple[str, ...]:
        """Return a question's choices in form order, or an empty tuple for an unknown question."""
        return tuple(self.numbers.get(column, ()))

    def offers(self, column: str, text_col: str) -> Column:
        """Check whether the value in `text_col` exactly matches one of the question's choices."""
        return F.expr(
            f"{quoted(text_col)} IN ({sql_string_list(self.choices(column)) or 'NULL'})"
        )

    def listed(self, column: str) -> Column:
        """Return the trimmed single-choice answer, or null if it isn't a valid choice."""
        answer = f"trim({quoted(column)})"
        choices = sql_string_list(self.choices(column)) or "NULL"
        return F.expr(f"IF({answer} IN ({choices}), {answer}, NULL)")

    def position(self, column: str, first: int = 0) -> Column:
        """Return a valid answer's index in its question's choices, starting at `first`."""
        positions = {
            choice: first + index for index, choice in enumerate(self.choices(column))
        }
        return self._translated(column, positions)

    def level(self, column: str) -> Column:
        """Return a valid answer's choice number, which is its rank for an ordinal question."""
        return self._translated(column, self.numbers.get(column, {}))

    @staticmethod
    def _translated(column: str, mapping: Mapping[str, int]) -> Column:
        answer = F.expr(f"trim({quoted(column)})")
        return F.try_element_at(constant(mapping, "map<string,int>"), answer)

    def layout(self, *columns: str) -> ItemLayout:
        """Build a shared bitset layout for the items of the given multi-value questions."""
        return ItemLayout.of(
            choice for column in columns for choice in self.choices(column)
        )

    def items(self, column: str, layout: ItemLayout | None = None) -> Column:
        """Encode a multi-value cell as a bitset, using the question's layout by default."""
        return (layout or self.layout(column)).pack(column, self.choices(column))

    def choice(self, column: str, layout: ItemLayout | None = None) -> Column:
        """Encode a single-choice answer as a bitset, which is empty unless the answer is valid."""
        return (layout or self.layout(column)).pack_whole(column, self.choices(column))

    def family_layout(self, family: str) -> ItemLayout:
        """Return the layout shared by a family's used and wanted technologies."""
        return self.layout(USED_COLUMNS[family], WANTED_NEXT_COLUMNS[family])

    def technology_layout(self) -> ItemLayout:
        """Return the `technologies` layout, with names like 'language:Go' in code point order."""
        return ItemLayout.joined(
            {
                family: self.layout(column)
                for family, column in sorted(USED_COLUMNS.items())
            }
        )

    def technologies(self) -> Column:
        """Encode a row's used technologies across all families as a single bitset."""
        return F.concat(
            *[self.items(column) for _, column in sorted(USED_COLUMNS.items())]
        )
