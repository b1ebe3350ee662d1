"""Text batches stored as one UTF-8 byte array, for vectorized processing without per-word loops."""

import functools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from formsift.llm.arrays import mix64, lengths_to_offsets, offsets_to_segment_ids

LETTER, NUMBER, WHITESPACE, OTHER = range(4)

_EXCERPT_BATCH_SIZE = 200_000
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch where text i is `data[offsets[i] : offsets[i + 1]]`. Positions index `data` bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from a string or binary column, treating nulls as empty texts."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert the texts to an Arrow binary array."""
        arrays = (
            np.ascontiguousarray(self.offsets, np.int64),
            np.ascontiguousarray(self.data),
        )
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> "Texts":
        """Select the texts at the given indices."""
        return Texts.of(self.to_arrow().take(indices))

    def factorised(self) -> tuple["Texts", np.ndarray]:
        """Return the distinct texts in first-seen order, and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def holders(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        return offsets_to_segment_ids(np.searchsorted(positions, self.offsets))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal True runs in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given spans, which must be ascending and non-overlapping."""
        boundaries = np.r_[np.column_stack([starts, ends]).ravel(), len(self.data)]
        return Texts(self.data, boundaries).take(np.arange(0, 2 * len(starts), 2))

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a row of `width` bytes at each start position, ignoring text boundaries."""
        return sliding_window_view(np.pad(self.data, (0, width)), width)[starts]

    def excerpts(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Texts", np.ndarray]:
        """Like `factorised`, but for the contents of short, possibly overlapping spans.

        Spans are copied in batches, so a long run of duplicate spans uses little memory.
        """
        width = int(lengths.max(initial=1))
        windows = self.windows(slice(None), width)
        length_masks = np.arange(width) < np.arange(width + 1)[:, None]
        dictionaries, codes, code_offset = [], [], 0
        for batch_start in range(0, len(starts) + 1, _EXCERPT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _EXCERPT_BATCH_SIZE)
            batch_texts = Texts(
                windows[starts[batch]][length_masks[lengths[batch]]],
                lengths_to_offsets(lengths[batch]),
            )
            distinct, inverse = batch_texts.factorised()
            dictionaries.append(distinct.to_arrow())
            codes.append(inverse + code_offset)
            code_offset += len(distinct)
        distinct, inverse = Texts.of(pa.concat_arrays(dictionaries)).factorised()
        return distinct, inverse[np.concatenate(codes)]

    def integers(self, n_bytes: int) -> np.ndarray:
        """Read the 4 or 8 bytes starting at each position as a little-endian unsigned integer."""
        padded = np.pad(self.data, (0, n_bytes))
        return np.ndarray(len(self.data) + 1, f"<u{n_bytes}", padded, strides=1)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each span's content."""
        chunks = self.integers(8)
        seeds = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = mix64(
            (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + seeds
        )
        long_span_ids = np.flatnonzero(lengths > 8)
        offsets = lengths_to_offsets((lengths[long_span_ids] - 1) // 8)
        span_ids = offsets_to_segment_ids(offsets)
        byte_offsets = 8 * (np.arange(offsets[-1]) - offsets[span_ids] + 1)
        span_ids = long_span_ids[span_ids]
        tail_chunks = (
            chunks[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            span_ids,
            mix64(tail_chunks + hashes[span_ids] * (byte_offsets + 1).view(np.uint64)),
        )
        return hashes

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each text."""
        return self.hash_spans(self.offsets[:-1], self.lengths)

    def classes(self) -> np.ndarray:
        """Return the character class of each byte: LETTER, NUMBER, WHITESPACE or OTHER."""
        table = _character_classes()
        classes = np.frombuffer(
            bytearray(self.data).translate(table[:256].tobytes()), np.uint8
        )
        lead_positions = np.flatnonzero(self.data >= 0xC0)
        encoded = self.windows(lead_positions, 4).astype(np.int32)
        sizes = 2 + (encoded[:, 0] >= 0xE0) + (encoded[:, 0] >= 0xF0)
        code_points = encoded[:, 0] & (0x7F >> sizes)
        for i in range(1, 4):
            code_points = np.where(
                i < sizes, code_points << 6 | encoded[:, i] & 0x3F, code_points
            )
        multibyte_classes = table.take(code_points, mode="clip")
        for i in range(4):
            classes.put(
                lead_positions[i < sizes] + i, multibyte_classes[i < sizes], mode="clip"
            )
        return classes

    def words(self) -> tuple["Texts", np.ndarray]:
        """Split on ASCII whitespace and lowercase A-Z; return the words and per-text offsets."""
        data = self.data
        starts, ends = self.runs((data != 0x20) & (data - 0x09 > 0x0D - 0x09))
        lowercased = data + (data - ord("A") < 26).view(np.uint8) * 0x20
        return Texts(lowercased, self.offsets).cut(starts, ends), np.searchsorted(
            starts, self.offsets
        )

    def terms(self) -> "Terms":
        """Tokenize into lowercased runs of Unicode letters and numbers."""
        starts, ends = self.runs(self.classes() <= NUMBER)
        raw_terms, codes = self.cut(starts, ends).factorised()
        lowercased = pc.utf8_lower(
            raw_terms.to_arrow().view(pa.large_string())
        ).dictionary_encode()
        codes = lowercased.indices.to_numpy()[codes]
        return Terms(lowercased.dictionary, codes, self.holders(starts), starts, ends)


@dataclass(frozen=True)
class Terms:
    """The vocabulary of a text batch, plus each occurrence's term code, text index and span."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@functools.cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
    characters = Texts(data, offsets).to_arrow().view(pa.large_string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        WHITESPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    # Unlike regular expressions, Arrow treats the four information separators as whitespace.
    table[0x1C:0x20] = OTHER
    return table
