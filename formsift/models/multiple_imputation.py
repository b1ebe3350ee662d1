"""Multiple imputation by chained equations (MICE) for survey answers and salary.

Single imputation treats imputed values as known, and so understates standard errors. Here, each of
several chains samples every missing value from a model conditional on the row's other values,
refits the models on the completed rows, and repeats until the chains converge. The variance between
chains then measures the uncertainty due to missing data.

All chains run in lockstep. Each step resamples the missing values and aggregates a cross-product
matrix whose size depends only on the form. Each chain uses its own Bayesian bootstrap row weights
to account for parameter uncertainty. All random numbers are derived from a row hash, so task
retries and duplicate rows produce the same samples.

The models operate on *terms*: one indicator per choice of each question, then the log salary.
Indicators are stored as answer codes and passed between steps in *blocks*. A block is one Spark row
holding the arrays of many responses, of which either all or none have an observed salary. It stores
the observed codes once, and only the imputed values per chain. Likewise, cross products of observed
values are computed once, and each step computes only those that involve an imputed value.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from formsift.form import Form
from formsift.functions.items import ItemLayout
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import constant, named
from formsift.models.answer_codes import AnswerCodes
from formsift.models.chained_equations import Chain, Question, fit_chain, has_settled
from formsift.operators.lookups import checkpoint_with_stats
from formsift.questionnaire import MULTI_VALUE_COLUMNS
from formsift.sources.storage import Files, checkpoint, resolve_output_folder

# Bin centers for the histogram of log-salary residuals.
_NOISE_POINTS = np.linspace(-10, 10, 4001)
_BLOCK_ROWS = 16_384

# Small row groups let Spark distribute the blocks evenly across tasks.
_BLOCK_FILE_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class Imputations(NamedTuple):
    """The imputed datasets, the number of sampling steps, and whether the chains converged."""

    rows: DataFrame
    n_steps: int
    settled: bool


def impute(
    df: DataFrame,
    form: Form,
    key: str,
    columns: Sequence[str],
    salary: str,
    multi_value: Sequence[str] = MULTI_VALUE_COLUMNS,
    n_imputations: int = 5,
    max_steps: int = 30,
    seed: int = 1,
) -> Imputations:
    """Generate `n_imputations` imputed copies of every row.

    Output rows contain imputation_no, the key, the columns, `salary` and salary_was_filled. Answers
    without a listed choice and salaries that aren't positive numbers are treated as missing.
    Multi-value answers retain only their listed items. Salaries are modelled on the log scale, with
    noise sampled from the observed residuals to preserve long tails, and are clipped to the
    observed range. A column stays null only if it has no observed values.
    """
    layouts = {name: form.layout(name) for name in columns}
    answers = [form.items(n) if n in multi_value else form.choice(n) for n in columns]
    encoded_df = df.select(
        named(key),
        parse_positive_number(df, salary).alias("salary"),
        F.concat(*answers).alias("stated"),
    )
    # Rows are CPU-intensive for their size, so repartition small inputs to use all cores.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if encoded_df.rdd.getNumPartitions() < n_cores:
        encoded_df = encoded_df.repartition(n_cores)
    layout = ItemLayout.joined(layouts)
    log_salary = F.log("salary")
    checkpointed = checkpoint_with_stats(
        encoded_df, least=F.min(log_salary), greatest=F.max(log_salary)
    )
    row_hash = F.xxhash64(named(key), "salary", "stated", F.lit(seed)).alias("row_hash")
    hashed_df = checkpointed.table.select(
        named(key).alias("key"), "salary", "stated", row_hash
    )
    ends = np.cumsum(
        [len(column_layout.names) for column_layout in layouts.values()]
    ).tolist()
    questions = [
        Question(slice(start, end), name in multi_value)
        for name, start, end in zip(columns, [0, *ends], ends)
    ]
    codes = AnswerCodes.of(questions)
    sampler = _Sampler(layout, questions, codes, n_imputations, **checkpointed.figures)

    spark = df.sparkSession
    with Files(spark).staging_folder_beside(
        resolve_output_folder(spark, "chains")
    ) as folder:
        blocks = _checkpoint_blocks(sampler.blocks(hashed_df), folder, 0)
        observed_products, residuals = sampler.sums(blocks, None)
        products, chains, step, converged = (
            observed_products,
            None,
            0,
            not observed_products.any(),
        )
        while step < max_steps and not converged:
            step += 1
            # The first step samples from each question's observed marginal distribution.
            fitted = [
                fit_chain(matrices, questions, alone=step == 1) for matrices in products
            ]
            noise = [
                _residual_distribution(*args)
                for args in zip(residuals, chains or fitted, fitted)
            ]
            blocks = _checkpoint_blocks(
                sampler.redrawn(blocks, fitted, noise, step), folder, step
            )
            chains, previous_products = fitted, products
            imputed_products, residuals = sampler.sums(blocks, chains)
            products = observed_products + imputed_products
            converged = step > 2 and has_settled(previous_products, products)
        imputed_df = sampler.completed(checkpoint(blocks))
    return Imputations(
        _decode_imputations(imputed_df, key, layouts, codes), step, converged
    )


def _checkpoint_blocks(blocks: DataFrame, folder: str, step: int) -> DataFrame:
    """Write a step's blocks to Parquet, overwriting those from two steps ago, and read them back."""
    path = f"{folder}/{step % 2}"
    blocks.write.mode("overwrite").options(**_BLOCK_FILE_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def _residual_distribution(
    weights: np.ndarray, before: Chain, after: Chain
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous model's residuals, rescaled to the new model's spread, and their CDF."""
    if not weights.any() or not before.salary_spread:
        return np.array([-after.salary_spread, after.salary_spread]), np.array(
            [0.5, 1.0]
        )
    probs = weights / weights.sum()
    centered = _NOISE_POINTS - probs @ _NOISE_POINTS
    return centered * (after.salary_spread / before.salary_spread), probs.cumsum()


def _decode_imputations(
    rows: DataFrame, key: str, layouts: dict[str, ItemLayout], codes: AnswerCodes
) -> DataFrame:
    names = [name for layout in layouts.values() for name in layout.names]
    labels = [
        F.get(constant(field.labels(names), "array<string>"), f"code_{i}")
        for i, field in enumerate(codes.fields)
    ]

    def decode_answer(name: str, fields: range) -> Column:
        if len(fields) == 1:
            return labels[fields.start].alias(name)
        return F.nullif(
            F.concat_ws(";", *[labels[i] for i in fields]), F.lit("")
        ).alias(name)

    return rows.select(
        "imputation_no",
        F.col("key").alias(key),
        *map(decode_answer, layouts, codes.of_question),
        F.coalesce("salary", F.exp("log_salary")).alias("salary"),
        F.isnull("salary").alias("salary_was_filled"),
    )


def _uniforms() -> Callable[[np.ndarray, Sequence[int]], np.ndarray]:
    """Build an executor-side SplitMix64 generator: one uniform in (0, 1) per counter and hash."""

    def uniform(row_hashes: np.ndarray, counters: Sequence[int]) -> np.ndarray:
        bits = row_hashes + np.array(counters, np.uint64)[:, None] * np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52

    return uniform


@dataclass(frozen=True)
class _Sampler:
    """Spark passes over the blocks. Task functions are closures, so they are serialized by value."""

    layout: ItemLayout
    questions: Sequence[Question]
    codes: AnswerCodes
    n_chains: int
    least: float | None
    greatest: float | None

    def blocks(self, rows: DataFrame) -> DataFrame:
        """Pack each partition's rows into blocks, with no values imputed yet."""
        unpack = self.layout.unpacker()
        encode = self.codes.encoder()
        block_size = _BLOCK_ROWS
        terms = [field.terms for field in self.codes.fields]
        schema = StructType.fromDDL(
            "drawn binary, drawn_salaries binary, stated binary, salary binary, row_hash binary"
        ).add("keys", ArrayType(rows.schema.toNullable()["key"].dataType))

        def build_block(table: pa.Table) -> pa.RecordBatch:
            keys, salaries, item_sets, hashes = (
                column.combine_chunks() for column in table.columns
            )
            indicators = unpack(item_sets).T
            observed = np.array(
                [encode(i, indicators[span]) for i, span in enumerate(terms)]
            )
            arrays = (
                observed,
                salaries.to_numpy(zero_copy_only=False),
                hashes.to_numpy(),
            )
            cells = [[b""], [b""], *([array.tobytes()] for array in arrays)]
            keys = pa.ListArray.from_arrays([0, len(keys)], keys)
            return pa.record_batch([*cells, keys], schema.names)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = [], []
            for batch in batches:
                masks = batch["salary"].is_null(), batch["salary"].is_valid()
                for buffer, mask in zip(buffers, masks):
                    buffer.append(batch.filter(mask))
                    while sum(map(len, buffer)) >= block_size:
                        table = pa.Table.from_batches(buffer)
                        yield build_block(table[:block_size])
                        buffer[:] = table[block_size:].to_batches()
            for buffer in buffers:
                if any(map(len, buffer)):
                    yield build_block(pa.Table.from_batches(buffer))

        return rows.select("key", "salary", "stated", "row_hash").mapInArrow(
            pack_partition, schema
        )

    def _block_reader(
        self,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[SimpleNamespace]]:
        """Build an executor-side block deserializer. Code arrays have one row per field.

        `gaps` holds the indices of the responses missing each question, and `places` their flat
        indices in the code array. `filled(chain)` returns a chain's codes and log salaries, with 0
        for values that haven't been imputed yet.
        """
        dtype = self.codes.dtype
        n_chains = self.n_chains
        question_fields = self.codes.of_question

        def read_block(row: pa.RecordBatch) -> SimpleNamespace:
            def read_array(name: str, array_dtype: np.dtype) -> np.ndarray:
                return np.frombuffer(row[name][0].as_py(), array_dtype)

            salaries = read_array("salary", np.float64)
            hashes = read_array("row_hash", np.uint64)
            observed = read_array("stated", dtype).reshape(-1, len(hashes))
            has_salary = bool(salaries[0] > 0)
            log_salaries = np.log(salaries) if has_salary else np.zeros(len(hashes))
            imputed_codes = read_array("drawn", dtype).reshape(n_chains, -1)
            imputed_log_salaries = read_array("drawn_salaries", np.float64).reshape(
                n_chains, -1
            )
            missing_rows = [
                np.flatnonzero(~observed[fields].any(axis=0))
                for fields in question_fields
            ]
            missing_cells = np.concatenate(
                [
                    i * len(hashes) + rows
                    for fields, rows in zip(question_fields, missing_rows)
                    for i in fields
                ]
            )

            def fill_missing(chain: int) -> tuple[np.ndarray, np.ndarray]:
                codes = observed.copy()
                if imputed_codes.size:
                    codes.ravel()[missing_cells] = imputed_codes[chain]
                return codes, (
                    imputed_log_salaries[chain]
                    if imputed_log_salaries.size
                    else log_salaries
                )

            return SimpleNamespace(
                row=row,
                hashes=hashes,
                salaries=salaries,
                earns=has_salary,
                stated=observed,
                gaps=missing_rows,
                places=missing_cells,
                filled=fill_missing,
            )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
            return (
                read_block(batch.slice(i, 1))
                for batch in batches
                for i in range(len(batch))
            )

        return read_blocks

    def _product_adder(self, for_imputed: bool) -> Callable[..., None]:
        """Build an executor-side function that accumulates cross products into `half` in place.

        With `for_imputed`, it adds the products that involve an imputed value; otherwise, those of
        observed values only. The full cross-product matrix is `half + half.T`.
        """
        to_terms = self.codes.to_terms()
        question_fields = self.codes.of_question
        terms, sizes, _ = zip(*self.codes.fields)
        offsets = np.cumsum([0, *sizes[:-1]])
        n_codes = sum(sizes)
        all_rows = slice(None)

        def add_products(
            half: np.ndarray,
            block: SimpleNamespace,
            codes: np.ndarray,
            log_salaries: np.ndarray,
            weights: np.ndarray,
        ) -> None:
            weighted_logs = weights * log_salaries
            code_products = np.empty((len(half) - 2, n_codes))
            for fields, missing_rows in zip(question_fields, block.gaps):
                # Missing values in later fields stay 0 to avoid counting a pair of values twice.
                known = np.vstack([codes[: fields.start], block.stated[fields.start :]])
                known = (
                    known.take(missing_rows, axis=1)
                    if for_imputed
                    else known[: fields.stop]
                ).astype(np.intp)
                known += offsets[: len(known), None]
                rows = missing_rows if for_imputed else all_rows
                tiled_weights = np.tile(weights[rows], len(known))
                for i in fields:
                    code = codes[i][rows].astype(np.intp)
                    known[i] = code + offsets[i]
                    cells = (
                        (known if for_imputed else known[: i + 1]) + code * n_codes
                    ).ravel()
                    sums = np.bincount(
                        cells, tiled_weights[: len(cells)], sizes[i] * n_codes
                    )
                    code_products[terms[i]] = to_terms(i, sums.reshape(-1, n_codes))
                    salary_rows = rows if block.earns else all_rows
                    sums = np.bincount(
                        codes[i][salary_rows], weighted_logs[salary_rows], sizes[i]
                    )
                    half[-2, terms[i]] += to_terms(i, sums)
            for i, sums in enumerate(np.split(code_products.T, offsets[1:])):
                pairs = to_terms(i, sums)
                half[-1, terms[i]] += pairs[:, terms[i]].diagonal()
                pairs[:, terms[i]] /= 2
                half[:-2, terms[i]] += pairs.T
            if block.earns != for_imputed:
                half[-2, -2:] += weighted_logs @ log_salaries / 2, weighted_logs.sum()
            if not for_imputed:
                half[-1, -1] += weights.sum() / 2

        return add_products

    def sums(
        self, blocks: DataFrame, chains: Sequence[Chain] | None
    ) -> tuple[np.ndarray, ...]:
        """Compute each chain's cross products and weighted residual histogram over `_NOISE_POINTS`.

        Without `chains`, the products cover the observed values. With `chains`, they cover only the
        additional contribution of the imputed values.
        """
        n_chains = self.n_chains
        width = len(self.layout.names) + 2
        n_bins = len(_NOISE_POINTS)
        shapes = (n_chains, 2, width, width), (n_chains, n_bins)
        read_blocks = self._block_reader()
        uniform = _uniforms()
        add_products = self._product_adder(bool(chains))
        to_codes = self.codes.to_codes()
        models = [(to_codes(chain.salary), chain.salary[-1]) for chain in chains or ()]
        bin_edges = (_NOISE_POINTS[1:] + _NOISE_POINTS[:-1]) / 2

        def add_block(
            block: SimpleNamespace, halves: np.ndarray, residuals: np.ndarray
        ) -> None:
            for chain, weights in enumerate(
                -np.log(uniform(block.hashes, range(n_chains)))
            ):
                codes, log_salaries = block.filled(chain)
                add_products(
                    halves[chain, int(block.earns)], block, codes, log_salaries, weights
                )
                if models and block.earns:
                    lookups, intercept = models[chain]
                    bins = np.searchsorted(
                        bin_edges,
                        log_salaries - sum(map(np.take, lookups, codes), intercept),
                    )
                    residuals[chain] += np.bincount(bins, weights, n_bins)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            halves, residuals = map(np.zeros, shapes)
            for block in read_blocks(batches):
                add_block(block, halves, residuals)
            if halves.any():
                lower = np.tri(width, dtype=bool)
                products = [
                    (half + half.T)[lower] for half in halves.reshape(-1, width, width)
                ]
                parts = [*products, residuals]
                yield pa.record_batch(
                    {"part": range(len(parts)), "sums": list(map(bytes, parts))}
                )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for batch in batches:
                for part, sums in zip(batch["part"].to_pylist(), batch["sums"]):
                    totals[part] += np.frombuffer(sums.as_buffer())
            for part, total in totals.items():
                yield pa.record_batch({"part": [part], "sums": [bytes(total)]})

        schema = "part bigint, sums binary"
        partial_sums = (
            blocks.drop("keys")
            .mapInArrow(aggregate_partition, schema)
            .repartition("part")
        )
        products, residuals = map(np.zeros, shapes)
        matrices = products.reshape(-1, width, width)
        lower = np.tri(width, dtype=bool)
        for part, sums in partial_sums.mapInArrow(merge_partial_sums, schema).collect():
            if part < len(matrices):
                matrices[part][lower] = matrices[part].T[lower] = np.frombuffer(sums)
            else:
                residuals.flat = np.frombuffer(sums)
        return products, residuals

    def redrawn(
        self,
        blocks: DataFrame,
        chains: Sequence[Chain],
        noise: Sequence[tuple],
        step: int,
    ) -> DataFrame:
        """Resample each missing value in turn, conditional on the row's other current values."""
        read_blocks = self._block_reader()
        uniform = _uniforms()
        encode = self.codes.encoder()
        to_codes = self.codes.to_codes()
        questions = [
            (*q, fields) for q, fields in zip(self.questions, self.codes.of_question)
        ]
        offsets = [field.terms.start for field in self.codes.fields]
        n_terms = len(self.layout.names)
        models = [(chain.answers, chain.salary) for chain in chains]
        log_salary_range = self.least or 0, self.greatest or 0

        def sample_choice(log_odds: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
            bounds = np.exp(log_odds - log_odds.max(axis=0))
            for previous, bound in zip(bounds, bounds[1:]):
                bound += previous
            return (bounds < uniforms * bounds[-1]).sum(axis=0) + 1

        def sample_items(
            probs: np.ndarray, item_effects: np.ndarray, uniforms: np.ndarray
        ) -> np.ndarray:
            selected = np.zeros(probs.shape)
            for i in range(len(item_effects)):
                probs[i] += item_effects[:i, i] @ selected[:i]
                selected[i] = uniforms[i] < probs[i]
            # An answer needs at least one item, so fall back to the one closest to being selected.
            items = selected > 0
            empty = np.flatnonzero(~items.any(axis=0))
            items[(probs[:, empty] / uniforms[:, empty]).argmax(axis=0), empty] = True
            return items

        def resample_chain(
            block: SimpleNamespace, chain: int, lookups: list
        ) -> tuple[bytes, bytes]:
            (codes, log_salaries), (answer_models, salary_model) = (
                block.filled(chain),
                models[chain],
            )

            def draw_uniforms(
                rows: np.ndarray | slice, start: int, count: int = 1
            ) -> np.ndarray:
                counters = step * (n_terms + 2) + np.arange(start, start + count)
                return uniform(block.hashes[rows], counters * len(models) + chain)

            for question, missing_rows, effects, field_lookups in zip(
                questions, block.gaps, answer_models, lookups
            ):
                terms, is_multi_value, fields = question
                if effects is None or not len(missing_rows):
                    continue
                scores = (
                    np.column_stack(
                        [log_salaries[missing_rows], np.ones(len(missing_rows))]
                    )
                    @ effects[-2:]
                )
                for i, code in enumerate(codes.take(missing_rows, axis=1)):
                    if i not in fields:
                        scores += field_lookups[i].take(code, axis=0)
                scores = scores.T.copy()
                if is_multi_value:
                    uniforms = draw_uniforms(missing_rows, terms.start, len(scores))
                    items = sample_items(scores, effects[terms], uniforms)
                    chunks = np.split(
                        items, [offsets[i] - terms.start for i in fields[1:]]
                    )
                    for i, chunk in zip(fields, chunks):
                        codes[i][missing_rows] = encode(i, chunk)
                else:
                    codes[fields.start][missing_rows] = sample_choice(
                        scores, draw_uniforms(missing_rows, terms.start)
                    )
            imputed_codes = codes.take(block.places).tobytes()
            if block.earns:
                return imputed_codes, b""
            residuals, cdf = noise[chain]
            log_salaries = residuals[
                np.searchsorted(cdf[:-1], draw_uniforms(slice(None), n_terms)[0])
            ]
            log_salaries += sum(
                map(np.take, to_codes(salary_model), codes), salary_model[-1]
            )
            return imputed_codes, np.clip(log_salaries, *log_salary_range).tobytes()

        def resample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chain_lookups = [
                [
                    None if effects is None else to_codes(effects)
                    for effects in answer_models
                ]
                for answer_models, _ in models
            ]
            for block in read_blocks(batches):
                samples = [
                    resample_chain(block, chain, lookups)
                    for chain, lookups in enumerate(chain_lookups)
                ]
                cells = [[b"".join(buffers)] for buffers in zip(*samples)]
                yield pa.record_batch(
                    [*cells, *block.row.columns[2:]], block.row.column_names
                )

        return blocks.mapInArrow(resample_partition, blocks.schema)

    def completed(self, blocks: DataFrame) -> DataFrame:
        """Return one row per response and chain, with the observed salary, log salary and codes."""
        read_blocks = self._block_reader()
        n_chains = self.n_chains
        code_columns = "".join(f", code_{i} int" for i in range(len(self.codes.fields)))
        schema = StructType.fromDDL(
            f"imputation_no int, salary double, log_salary double{code_columns}"
        ).add("key", blocks.schema["keys"].dataType.elementType)

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches):
                codes, log_salaries = zip(*map(block.filled, range(n_chains)))
                row_indices, chain_indices = np.indices(
                    (len(block.hashes), n_chains), np.int32
                )
                columns = [
                    chain_indices.ravel() + 1,
                    pa.array(block.salaries.repeat(n_chains), from_pandas=True),
                    np.stack(log_salaries, axis=-1).ravel(),
                    *np.stack(codes, axis=-1)
                    .reshape(-1, chain_indices.size)
                    .astype(np.int32),
                    block.row["keys"].flatten().take(row_indices.ravel()),
                ]
                yield pa.record_batch(columns, schema.names)

        return blocks.mapInArrow(explode_blocks, schema)
