"""Pack tokenised documents into sequences using sum-of-squares bin packing.

Each task packs its own partition in a single streaming pass, so no shuffle is needed.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.bpe import Vocabulary, pack_token_ids
from formsift.llm.documents import doc_id, text_or_empty
from formsift.llm.runtime import Columns, map_partitions
from formsift.llm.texts import Texts

_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "packed_ids binary"
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int) -> "Piece":
        """Return a slice of this piece, copied so the original array can be freed."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that keeps the open-window counts low and balanced across fill levels.

    As a result, there is nearly always a window that the next document fills exactly.
    """

    def __init__(self, size: int):
        self.size = size
        self.n_open = 0
        # Empty and full windows aren't counted, so the first and last levels stay at zero.
        self.level_counts = np.zeros(size + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(size)]

    def add(self, document: Piece) -> Iterator[Window]:
        """Split a document into full windows, pack the remainder, and yield completed windows."""
        for start in range(0, len(document.ids), self.size):
            piece = document.part(start, start + self.size)
            level = self.best_level(len(piece.ids)) if len(piece.ids) < self.size else 0
            window = [*self._take(level), piece]
            level += len(piece.ids)
            if level == self.size:
                yield window
            else:
                self._windows[level].append(window)
                self.level_counts[level] += 1
                self.n_open += 1

    def best_level(self, length: int) -> int:
        """Return the fill level where adding `length` tokens minimises the sum of squared counts.

        Ties are broken in favour of the highest level.
        """
        source_counts = self.level_counts[: self.size - length + 1]
        target_counts = self.level_counts[length:]
        source_deltas = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_deltas = 2 * target_counts + 1
        source_deltas[0] = target_deltas[-1] = 0
        return (
            self.size - length - int(np.argmin((source_deltas + target_deltas)[::-1]))
        )

    def close(self) -> Iterator[Window]:
        """Flush all open windows, filling the fullest with pieces split from the emptiest.

        Remaining tokens go into windows with power-of-two lengths, so no padding is needed.
        """
        n_tokens = int(self.level_counts @ np.arange(self.size + 1))
        levels = np.repeat(np.arange(self.size + 1), self.level_counts)[::-1].tolist()
        windows = [self._take(level) for level in levels]
        n_full, remainder = divmod(n_tokens, self.size)
        spare_pieces = [piece for window in windows[n_full:] for piece in window]
        gaps = [
            (window, self.size - level)
            for window, level in zip(windows[:n_full], levels)
        ]
        gaps += [
            ([], 1 << bit)
            for bit in range(remainder.bit_length())
            if remainder >> bit & 1
        ]
        for window, gap in gaps:
            while gap:
                piece = spare_pieces.pop()
                if len(piece.ids) > gap:
                    spare_pieces.append(piece.part(gap, len(piece.ids)))
                window.append(piece.part(0, gap))
                gap -= len(window[-1].ids)
            yield window

    def _take(self, level: int) -> Window:
        if not level:
            return []
        self.level_counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    size: int = 1024,
    eos_id: int = 0,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `size` tokens.

    Returns one row per document piece: doc_id, start (in the document), length, doc_tokens,
    sequence_id, offset (in the sequence) and packed_ids. `eos_id` is appended to each document, so
    a null or empty text produces only that token. Every row is packed, including long documents,
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.

    Open windows are flushed at the end of each partition and whenever their count reaches
    `max_open_windows`, so which documents share a sequence depends on the partitioning. A retried
    task repacks only its own sequences.
    """
    if size < 1:
        raise ValueError("A sequence needs room for an id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = SumOfSquaresPacker(size)
        sequence_ids = None
        for batch in batches:
            sequence_ids = sequence_ids or itertools.count(
                batch["part"][0].as_py() << 32
            )
            completed_windows = []
            for document in _tokenize_batch(batch, vocabulary, eos_id):
                completed_windows += packer.add(document)
                if packer.n_open >= max_open_windows:
                    completed_windows += packer.close()
            if completed_windows:
                yield _windows_to_columns(completed_windows, sequence_ids)
        if packer.n_open:
            yield _windows_to_columns(list(packer.close()), sequence_ids)

    source = docs.select(
        doc_id(), text_or_empty(), F.spark_partition_id().alias("part")
    )
    return map_partitions(source, pack_partition, _SCHEMA)


def _tokenize_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, eos_id: int
) -> Iterator[Piece]:
    token_ids, offsets = vocabulary.encode(Texts.of(batch["text"]))
    token_ids = np.insert(token_ids, offsets[1:], eos_id)
    doc_offsets = (offsets + np.arange(len(offsets))).tolist()
    for document_id, (start, end) in zip(
        batch["doc_id"].to_pylist(), itertools.pairwise(doc_offsets)
    ):
        yield Piece(document_id, end - start, 0, token_ids[start:end])


def _windows_to_columns(windows: list[Window], sequence_ids: Iterator[int]) -> Columns:
    rows, token_ids = [], []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for document_id, doc_tokens, start, piece_tokens in window:
            rows.append(
                (document_id, start, len(piece_tokens), doc_tokens, sequence_id, offset)
            )
            token_ids.append(piece_tokens)
            offset += len(piece_tokens)
    return *zip(*rows), pack_token_ids(
        np.concatenate(token_ids), list(map(len, token_ids))
    )
