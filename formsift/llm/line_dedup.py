"""Corpus-wide deduplication of lines or paragraphs ("units"), keeping the first occurrence.

Only digests are grouped, and a map-side combine reduces each group to its first occurrence before
the shuffle. First occurrences are joined back to their documents; all other units are duplicates.
The digest is never a join key, so a line that appears in every document costs one row per task.

When a line is a whole paragraph, a copied passage may be embedded in the middle of it. To detect
this, the sentences of long units can be hashed in the same way, as a second unit type.
"""

import hashlib
import itertools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.documents import (
    DOC_KEY,
    key_columns,
    unnest_document,
    text_or_empty,
    join_results_by_key,
)
from formsift.llm.runtime import Columns, make_batch_udf, map_batches, scratch
from formsift.sources.storage import checkpoint

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n(?:[^\S\n]*\n)+"

_SENTENCE_END = re.compile(r"[.!?。！？](?:\s+|(?<![.!?]))")
# Shorter sentences repeat by chance, so they can be in a passage but don't count toward its length.
_MIN_DISTINCTIVE_WORDS = 4
_RESULT_SCHEMA = "text string, n_units long, n_removed long, removed array<struct<start: long, end: long>>"


def _split_spans(
    text: str, separator: re.Pattern, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Split a span into subspans, each including its trailing separator."""
    boundaries = [
        start,
        *(match.end() for match in separator.finditer(text, start, end)),
    ]
    return itertools.pairwise(
        boundaries if boundaries[-1] == end else [*boundaries, end]
    )


def _normalize_unit(unit: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


@dataclass(frozen=True)
class _UnitSplitter:
    """Splits texts into units and sentences, hashes them, and removes duplicates.

    The `place` column encodes position and type: 2 * start for units, 2 * start + 1 for sentences.
    """

    separator: re.Pattern
    min_chars: int
    passage_words: int | None

    def of(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield each unit's span, including the trailing separator, and its normalized text."""
        for start, end in _split_spans(text, self.separator, 0, len(text)):
            normalized = _normalize_unit(text[start:end])
            if normalized and len(normalized) >= self.min_chars:
                yield start, end, normalized

    def _sentences(
        self, text: str, start: int, end: int, normalized: str
    ) -> Iterator[tuple[int, int]]:
        """Yield a unit's sentence spans if it has at least `passage_words` words."""
        if self.passage_words and normalized.count(" ") + 1 >= self.passage_words:
            yield from _split_spans(text, _SENTENCE_END, start, end)

    def _occurrences(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield the encoded position and normalized content of each unit and sentence.

        Sentences are prefixed with a space so they don't collide with an identical unit.
        """
        for start, end, normalized in self.of(text):
            yield 2 * start, normalized
            for sentence_start, sentence_end in self._sentences(
                text, start, end, normalized
            ):
                yield 2 * sentence_start + 1, " " + _normalize_unit(
                    text[sentence_start:sentence_end]
                )

    def digests(self, batch: pa.RecordBatch) -> Columns:
        row_indices, positions, digests = [], [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for position, content in self._occurrences(text):
                row_indices.append(row_index)
                positions.append(position)
                digests.append(
                    hashlib.blake2b(content.encode(), digest_size=16).digest()
                )
        return (
            *batch.select(DOC_KEY).take(pa.array(row_indices, pa.int64())).columns,
            positions,
            digests,
        )

    def keep(self, texts: pa.Array, first_occurrences: pa.ListArray) -> Columns:
        return list(
            zip(
                *map(
                    self._keep_in_one, texts.to_pylist(), first_occurrences.to_pylist()
                )
            )
        )

    def _keep_in_one(
        self, text: str | None, first_occurrences: list[int] | None
    ) -> tuple:
        units = list(self.of(text or ""))
        kept_positions = set(first_occurrences or ())
        removed = [
            span for unit in units for span in self._repeats(text, unit, kept_positions)
        ]
        if removed:
            starts, ends = zip(*removed)
            text = "".join(
                text[start:end] for start, end in zip((0, *ends), (*starts, None))
            )
        return text, len(units), len(removed), removed

    def _repeats(
        self, text: str, unit: tuple, kept_positions: set[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the unit's span if it is a duplicate, else its long runs of duplicate sentences."""
        if 2 * unit[0] not in kept_positions:
            yield unit[:2]
            return
        sentences = self._sentences(text, *unit)
        for is_first, run in itertools.groupby(
            sentences, lambda span: 2 * span[0] + 1 in kept_positions
        ):
            if not is_first:
                spans = list(run)
                word_counts = (len(text[start:end].split()) for start, end in spans)
                if (
                    sum(n for n in word_counts if n >= _MIN_DISTINCTIVE_WORDS)
                    >= self.passage_words
                ):
                    yield spans[0][0], spans[-1][1]


def remove_repeated_units(
    docs: DataFrame,
    separator: str = LINE_SEPARATOR,
    min_chars: int = 1,
    passage_words: int | None = None,
) -> DataFrame:
    """Deduplicate lines or paragraphs, keeping the first occurrence by id and then by offset.

    Units are compared after NFKC normalization, case folding and collapsing whitespace. Units that
    are then blank or shorter than `min_chars` are always kept and are not counted.

    If `passage_words` is set, sentences in units with at least that many words are compared too. A
    run of duplicate sentences is removed from a retained unit if its sentences of four or more
    words total at least `passage_words` words. Each such run counts once in n_removed.

    Returns the documents with the remaining `text`, n_units, n_removed and `removed`: code point
    spans in the original text, each including the unit's trailing separator. Null and empty texts
    are unchanged. Null ids rank last, and different texts with the same id are ranked by hash.
    Duplicate rows get the same result and are not deduplicated against each other.
    """
    splitter = _UnitSplitter(re.compile(separator), min_chars, passage_words)
    occurrences = map_batches(
        docs.select(*key_columns(), text_or_empty()),
        splitter.digests,
        "rank long, text_hash long, place long, digest binary",
    )
    first_occurrences = (
        occurrences.groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY, "place")).alias("earliest"))
        .select("earliest.*")
        .groupBy(DOC_KEY)
        .agg(F.collect_list("place").alias("winners"))
    )
    dedup_udf = make_batch_udf(docs.sparkSession, splitter.keep, _RESULT_SCHEMA)
    with scratch(docs.sparkSession) as store:
        rows = join_results_by_key(docs, checkpoint(store(first_occurrences)))
    return unnest_document(
        rows, dedup_udf(F.col("document.text").cast("string"), "winners")
    )
