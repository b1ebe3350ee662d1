"""Document fingerprints as invertible Bloom lookup tables (IBLTs), using only Spark SQL functions.

Each paragraph digest is inserted into three cells of a sketch. Subtracting two sketches cancels the
paragraphs common to both versions. The difference is decoded by peeling: a digest is recovered from
a pure cell (one with a single digest) and removed from its other cells, which may become pure too.
A fixed-size sketch can therefore diff texts of any length, provided that few paragraphs differ.

A sketch is a sorted array of its non-empty cells, which keeps every step near-linear. All work is
row-local, so there is no shuffle regardless of how many copies a document has.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.llm.documents import unnest_document, document_struct, text_or_empty

# Cells in each of a fingerprint's three subtables. Enough to recover about 30 digests.
DEFAULT_SKETCH_WIDTH = 16
_N_SUBTABLES = 3
_GROWTH_FACTOR = 4
# The width on the final retry exceeds the maximum number of paragraphs in a text.
_MAX_RETRIES = 14
_MAX_PEELING_ROUNDS = 24


def paragraph_digests(text: Column, separator: str = "\n") -> Column:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank paragraphs."""
    paragraphs = F.transform(
        F.split(text, separator), lambda part: F.btrim(part, F.lit(" \t\r\n"))
    )
    return F.array_distinct(
        F.transform(F.array_remove(paragraphs, ""), lambda p: F.xxhash64(p))
    )


def sketch(digests: Column, width: Column | int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Build a sketch from an array of distinct digests."""
    return _sum_by_cell(_entries(_attach_sign(digests, 1), F.lit(width).cast("long")))


def to_fingerprint(cells: Column) -> Column:
    """Serialize a sketch as space-separated cells, each with four hexadecimal fields."""
    fields = ("cell", "count", "digests", "checks")
    encoded = F.transform(
        cells, lambda cell: F.concat_ws(":", *[F.hex(cell[f]) for f in fields])
    )
    return F.array_join(encoded, " ")


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a stored fingerprint into a sketch."""

    def parse_cell(cell: Column) -> Column:
        return _make_cell(
            *[F.conv(F.split(cell, ":")[i], 16, -10).cast("long") for i in range(4)]
        )

    return F.transform(F.array_remove(F.split(fingerprint, " "), ""), parse_cell)


def diff_sketches(
    old: Column, new: Column, width: Column | int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Subtract two sketches and decode the difference into struct(complete, removed, added).

    `removed` and `added` are arrays of digests. If `complete` is false, the sketches were too small
    and only some digests were recovered.
    """
    width = F.lit(width).cast("long")

    def make_state(cells: Column, found: Column, stuck: bool) -> Column:
        return F.struct(
            cells.alias("cells"), found.alias("found"), F.lit(stuck).alias("stuck")
        )

    def peel(state: Column, pure: Column) -> Column:
        cells = _sum_by_cell(
            F.concat(state["cells"], _negate_counts(_entries(pure, width)))
        )
        next_state = make_state(cells, F.concat(state["found"], pure), False)
        return F.when(F.size(pure) > 0, next_state).otherwise(
            state.withField("stuck", F.lit(True))
        )

    def peel_unless_stuck(state: Column, _: Column) -> Column:
        next_state = _let(
            _extract_pure_digests(state["cells"]), lambda pure: peel(state, pure)
        )
        return F.when(state["stuck"], state).otherwise(next_state)

    def finalize(state: Column) -> Column:
        def filter_by_sign(sign: int) -> Column:
            return F.sort_array(
                F.filter(state["found"], lambda x: x["sign"] == sign)["digest"]
            )

        complete = (F.size(state["cells"]) == 0).alias("complete")
        return F.struct(
            complete,
            filter_by_sign(1).alias("removed"),
            filter_by_sign(-1).alias("added"),
        )

    empty_digests = F.array().cast("array<struct<digest: long, sign: long>>")
    initial_state = make_state(
        _sum_by_cell(F.concat(old, _negate_counts(new))), empty_digests, False
    )
    return F.aggregate(
        _one_to_n(_MAX_PEELING_ROUNDS), initial_state, peel_unless_stuck, finalize
    )


def compare_versions(
    docs: DataFrame,
    versions: Mapping[str, str],
    separator: str = "\n",
    width: int = DEFAULT_SKETCH_WIDTH,
) -> DataFrame:
    """Fingerprint each `text` and its other versions, and find the paragraphs that differ.

    `versions` maps output column names to the columns holding the other texts. Adds a `fingerprint`
    column and one struct per version with its fingerprint, the `removed` and `added` digests, the
    sketch `width` needed to decode them, and `likeness` (Jaccard similarity of the paragraph sets).
    If the fingerprints are too small, decoding is retried with wider sketches until it succeeds.

    A null or blank text has no paragraphs and an empty fingerprint; two such texts have a likeness
    of 1. Paragraph order and duplicate paragraphs are ignored. Each row is processed independently,
    regardless of its id or length.
    """
    texts = F.array(*[text_or_empty(column) for column in ("text", *versions.values())])
    digests = F.transform(texts, lambda text: paragraph_digests(text, separator))
    diffs = F.transform(
        F.array(*[F.lit(i + 1) for i in range(len(versions))]).cast("array<int>"),
        lambda i: _diff_version(F.col("digests"), F.col("sketches"), i, width),
    )
    rows = (
        docs.select(document_struct(docs), digests.alias("digests"))
        .withColumn("sketches", F.transform("digests", lambda x: sketch(x, width)))
        .withColumn("compared", diffs)
    )
    diff_columns = [F.col("compared")[i].alias(name) for i, name in enumerate(versions)]
    base_fingerprint = to_fingerprint(F.col("sketches")[0]).alias("fingerprint")
    return unnest_document(rows, F.struct(base_fingerprint, *diff_columns))


def _diff_version(
    digests: Column, sketches: Column, index: Column, width: int
) -> Column:
    """Diff the version at `index` against the base version at index 0."""

    def try_decode(old: Column, new: Column, sketch_width: Column) -> Column:
        return F.struct(
            diff_sketches(old, new, sketch_width).alias("found"),
            sketch_width.alias("width"),
        )

    def retry_unless_complete(state: Column, _: Column) -> Column:
        new_width = state["width"] * _GROWTH_FACTOR
        next_state = try_decode(
            sketch(digests[0], new_width), sketch(digests[index], new_width), new_width
        )
        return F.when(state["found"]["complete"], state).otherwise(next_state)

    def finalize(state: Column) -> Column:
        removed = state["found"]["removed"]
        added = state["found"]["added"]
        n_base = F.size(digests[0])
        similarity = F.try_divide(n_base - F.size(removed), n_base + F.size(added))
        return F.struct(
            to_fingerprint(sketches[index]).alias("fingerprint"),
            removed.alias("removed"),
            added.alias("added"),
            state["width"].alias("width"),
            F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
        )

    initial_state = try_decode(sketches[0], sketches[index], F.lit(width).cast("long"))
    return F.aggregate(
        _one_to_n(_MAX_RETRIES), initial_state, retry_unless_complete, finalize
    )


def _one_to_n(n: int) -> Column:
    return F.sequence(F.lit(1), F.lit(n))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _make_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    """Build a cell from its index, digest count, XOR of digests and XOR of checksums."""
    return F.struct(
        index.alias("cell"),
        count.alias("count"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _attach_sign(digests: Column, sign: int) -> Column:
    sign = F.lit(sign).cast("long").alias("sign")
    return F.transform(digests, lambda digest: F.struct(digest.alias("digest"), sign))


def _entries(signed_digests: Column, width: Column) -> Column:
    """Expand each digest into one cell entry per subtable. Cell hashes depend on the width."""

    def build_entries(signed_digest: Column) -> Column:
        digest = signed_digest["digest"]
        indices = [
            width * subtable + F.pmod(F.xxhash64(width + subtable, digest), width)
            for subtable in range(_N_SUBTABLES)
        ]
        return F.array(
            *[
                _make_cell(i, signed_digest["sign"], digest, _checksum(digest))
                for i in indices
            ]
        )

    return F.flatten(F.transform(signed_digests, build_entries))


def _negate_counts(cells: Column) -> Column:
    return F.transform(
        cells, lambda c: _make_cell(c["cell"], -c["count"], c["digests"], c["checks"])
    )


def _extract_pure_digests(cells: Column) -> Column:
    """Return the signed digests of pure cells, i.e. cells holding exactly one digest."""

    # Deduplicate before attaching the sign: Spark hashes numbers but compares structs pairwise.
    def extract_by_sign(sign: int) -> Column:
        pure = F.filter(
            cells, lambda c: (c["count"] == sign) & (c.checks == _checksum(c.digests))
        )
        return _attach_sign(F.array_distinct(pure["digests"]), sign)

    return F.concat(extract_by_sign(1), extract_by_sign(-1))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell into a sketch, dropping empty cells."""

    def merge(acc: Column, entry: Column) -> Column:
        return _make_cell(
            acc["cell"],
            acc["count"] + entry["count"],
            acc["digests"].bitwiseXOR(entry["digests"]),
            acc["checks"].bitwiseXOR(entry["checks"]),
        )

    def sum_runs(ordered: Column, run_ends: Column) -> Column:
        def sum_run(end: Column, run_index: Column) -> Column:
            start = F.coalesce(F.get(run_ends, run_index - 1) + 1, F.lit(0))
            tail_indices = F.sequence(start + 1, end)
            merged = F.aggregate(
                tail_indices, ordered[start], lambda acc, i: merge(acc, ordered[i])
            )
            return F.when(start == end, ordered[end]).otherwise(merged)

        return F.transform(run_ends, sum_run)

    def aggregate_sorted(ordered: Column) -> Column:
        end_markers = F.transform(
            ordered,
            lambda c, i: F.when(
                ~c["cell"].eqNullSafe(F.get(ordered, i + 1)["cell"]), i
            ),
        )
        run_ends = F.filter(end_markers, lambda i: i.isNotNull())
        return _let(run_ends, lambda ends: sum_runs(ordered, ends))

    cells = _let(F.sort_array(entries), aggregate_sorted)
    return F.filter(
        cells, lambda c: (c["count"] != 0) | (c["digests"] != 0) | (c["checks"] != 0)
    )
