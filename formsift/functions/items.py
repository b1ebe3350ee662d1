"""Split multi-value cells into arrays or encode them as bitsets of known items."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formsift.functions.sql import constant, named, quoted, text_literal

SET_TYPE = "array<bigint>"
_WORD_BITS = 64


def all_pieces(column: str) -> Column:
    """Split a cell on ';' and trim spaces from each value. Null input returns null."""
    cell = quoted(column)
    has_padding = f"contains({cell}, ' ;') OR contains({cell}, '; ')"
    unpadded = (
        f"IF({has_padding}, regexp_replace({cell}, '(?<! ) *+; *+|; *+', ';'), {cell})"
    )
    return F.expr(f"split(trim({unpadded}), ';')")


def split_distinct_items(column: str) -> Column:
    """Split a cell with `all_pieces` and deduplicate the values."""
    return F.array_distinct(all_pieces(column))


@dataclass(frozen=True)
class ItemLayout:
    """Bitset layout that maps each known item to one bit of a compact `array<bigint>`.

    Bitsets are cheap to shuffle. Their union uses `bit_or`, which has a fixed-size buffer that
    Spark combines map-side regardless of group size. An item's *slot* is its index in `names`.
    Methods that operate on bitsets take the name of a column encoded in this layout.
    """

    words: tuple[tuple[str, ...], ...]

    @classmethod
    def of(cls, names: Iterable[str]) -> "ItemLayout":
        """Build a layout from item names, assigning slots in code point order."""
        sorted_names = sorted(set(names))
        starts = range(0, max(len(sorted_names), 1), _WORD_BITS)
        return cls(
            tuple(tuple(sorted_names[start : start + _WORD_BITS]) for start in starts)
        )

    @classmethod
    def joined(cls, layouts: Mapping[str, "ItemLayout"]) -> "ItemLayout":
        """Build the layout for bitsets concatenated with `F.concat`, naming items 'prefix:item'."""
        return cls(
            tuple(
                tuple(f"{prefix}:{name}" for name in word)
                for prefix, layout in layouts.items()
                for word in layout.words
            )
        )

    @cached_property
    def names(self) -> tuple[str, ...]:
        """Item names in slot order."""
        return tuple(name for word in self.words for name in word)

    @cached_property
    def _places(self) -> list[tuple[int, int]]:
        return [
            (index, bit)
            for index, word in enumerate(self.words)
            for bit in range(len(word))
        ]

    def _words_of(self, column: str) -> list[str]:
        return [f"{quoted(column)}[{index}]" for index in range(len(self.words))]

    def _bits_of(self, column: str) -> list[str]:
        words = self._words_of(column)
        return [f"(shiftright({words[word]}, {bit}) & 1)" for word, bit in self._places]

    def _packed(self, names: Sequence[str]) -> list[int]:
        words = [
            sum(1 << word.index(n) for n in names if n in word) for word in self.words
        ]
        return np.array(words, np.uint64).view(np.int64).tolist()

    def literal(self, names: Sequence[str]) -> Column:
        """Return a bitset literal containing the given items."""
        return constant(self._packed(names), SET_TYPE)

    def pack(self, column: str, choices: Sequence[str]) -> Column:
        """Split a string cell and encode its trimmed values in `choices` as a non-null bitset."""
        words = []
        for word in self.words:
            entries = ", ".join(
                f"{text_literal(choice)}, shiftleft(1L, {word.index(choice)})"
                for choice in choices
                if choice in word
            )
            merge_sql = (
                f"bits | coalesce(try_element_at(map({entries}), trim(piece)), 0L)"
            )
            word_sql = f"aggregate(split({quoted(column)}, ';'), 0L, (bits, piece) -> {merge_sql})"
            words.append(f"coalesce({word_sql}, 0L)" if entries else "0L")
        return F.expr(f"array({', '.join(words)})")

    def pack_whole(self, column: str, choices: Sequence[str]) -> Column:
        """Encode a cell like `pack` but without splitting, so the bitset has at most one item."""
        bitsets = constant(
            {name: self._packed([name]) for name in choices}, f"map<string,{SET_TYPE}>"
        )
        return F.coalesce(
            F.try_element_at(bitsets, F.trim(named(column))), self.literal([])
        )

    def size(self, column: str) -> Column:
        """Count the items in a bitset."""
        return F.expr(
            " + ".join(f"bit_count({word})" for word in self._words_of(column))
        )

    def minus(self, column: str, other: str) -> Column:
        """Return the set difference: items in `column` that aren't in `other`."""
        pairs = zip(self._words_of(column), self._words_of(other))
        return F.expr(
            f"array({', '.join(f'{left} & ~{right}' for left, right in pairs)})"
        )

    def holds(self, column: str, slot: Column) -> Column:
        """Check whether a bitset contains the item at `slot`. A null slot returns null."""
        position = constant(self._places, "array<array<int>>")[slot]
        return F.bit_get(named(column)[position[0]], position[1]) == 1

    def indicators(self, column: str) -> Column:
        """Convert a bitset to a multi-hot array with one 0/1 entry per slot."""
        return F.expr(f"CAST(array({', '.join(self._bits_of(column))}) AS ARRAY<INT>)")

    def squared_distance(self, column: str, point: str) -> Column:
        """Compute the squared distance from a bitset's indicators to the array column `point`."""
        diffs = [
            f"({bit} - {quoted(point)}[{i}])"
            for i, bit in enumerate(self._bits_of(column))
        ]
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs) or "0D")

    def members(
        self, column: str, labels: Sequence | None = None, label_type="string"
    ) -> Column:
        """Decode a bitset into item labels in slot order. Labels default to the item names.

        Decodes four bits at a time using 16-entry lookup tables, which is much faster than a
        lambda that tests every slot.
        """
        label_by_name = dict(zip(self.names, self.names if labels is None else labels))
        tables, indexes = [], []
        for word, names in zip(self._words_of(column), self.words):
            for start in range(0, max(len(names), 1), 4):
                group = [label_by_name[name] for name in names[start : start + 4]]
                indexes.append(f"int(shiftright({word}, {start}) & 15)")
                tables.append(
                    [
                        [label for bit, label in enumerate(group) if n >> bit & 1]
                        for n in range(16)
                    ]
                )
        table_type = f"array<array<{label_type}>>"
        return F.concat(
            *[
                F.get(constant(table, table_type), F.expr(i))
                for table, i in zip(tables, indexes)
            ]
        )

    def name_of(self, slot: Column | str) -> Column:
        """Look up the item name for a slot."""
        return F.get(constant(self.names, "array<string>"), slot)

    def union_agg(self, column: str) -> Column:
        """Aggregate a group's bitsets into their union."""
        return F.expr(
            f"array({', '.join(f'bit_or({word})' for word in self._words_of(column))})"
        )

    def counts_agg(self, column: str) -> Column:
        """Aggregate a group's bitsets into an array of item counts, one per slot."""
        counts = ", ".join(f"coalesce(sum({bit}), 0)" for bit in self._bits_of(column))
        return F.expr(f"CAST(array({counts}) AS ARRAY<BIGINT>)")

    def unpacker(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function that unpacks Arrow bitsets into a 0/1 matrix.

        The closure is serialised by value, so executors don't need this package installed.
        """
        bits = np.array(
            [_WORD_BITS * word + bit for word, bit in self._places], dtype=np.intp
        )
        n_bytes = len(self.words) * _WORD_BITS // 8

        def unpack(bitsets: pa.Array) -> np.ndarray:
            words = bitsets.flatten().to_numpy().astype("<i8")
            packed_bytes = words.view(np.uint8).reshape(len(bitsets), n_bytes)
            return np.unpackbits(packed_bytes, axis=1, bitorder="little").take(
                bits, axis=1
            )

        return unpack

    def packer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function that packs each row of a 0/1 matrix into words."""
        bits = np.array(
            [_WORD_BITS * word + bit for word, bit in self._places], dtype=np.intp
        )
        n_bits = len(self.words) * _WORD_BITS

        def pack(matrix: np.ndarray) -> np.ndarray:
            padded = np.zeros((len(matrix), n_bits), np.uint8)
            padded[:, bits] = matrix
            return np.packbits(padded, axis=1, bitorder="little").view("<i8")

        return pack
