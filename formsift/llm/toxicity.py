"""Toxicity scoring with exact k-nearest-neighbour search by TF-IDF cosine similarity.

Abuse is usually a few words in a long text, so neighbours over the full vocabulary match on topic
rather than toxicity. The feature space therefore has one feature for each word or stem associated
with toxicity in the training examples, plus one out-of-vocabulary (OOV) bucket for all other words.
"""

import itertools
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import flat, list_offsets, to_list_array, run_offsets
from formsift.llm.block_max import BlockMaxIndex, SparseVector
from formsift.llm.documents import doc_id, text_or_empty, with_struct_fields
from formsift.llm.runtime import Columns, Store, make_batch_udf, map_batches, scratch
from formsift.llm.texts import Terms, Texts

_STEM_LENGTH = 4
# Minimum G statistic to select a term, which must also occur in at least two toxic examples.
# Occurrences are capped per text so that one text repeating a word can't dominate the test.
_MIN_EVIDENCE = 20
_MAX_COUNTED_OCCURRENCES = 4
# A neighbour's vote is weighted by 1 / (_MIN_DISTANCE + cosine distance).
_MIN_DISTANCE = 0.05
_N_REPORTED_NEIGHBOURS = 3
# Size limit for broadcasting the model. Above it, fitting fails and max_examples must be lowered.
_MAX_POSTINGS = 4_000_000

_PREDICTION_SCHEMA = (
    "score double, toxic_terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier. Examples with equal vectors share an index entry under their smallest id.

    Feature 0 is the OOV bucket, and feature i + 1 corresponds to `terms[i]`.
    """

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex | None
    example_ids: list[int]
    n_examples: np.ndarray
    n_toxic: np.ndarray
    n_neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        n_neighbours: int = 7,
    ) -> "ToxicityModel":
        """Fit the model on the documents that `labels` (doc_id, toxic) marks as 1 or 0.

        At most `max_examples` labelled ids are sampled by hash; IDF is computed over all
        documents. Null labels and ids are ignored. An id with several texts uses the minimum text,
        identical texts are deduplicated, and conflicting labels resolve to 1.
        """
        with scratch(docs.sparkSession) as store:
            examples = store(_sample_training_examples(docs, labels, max_examples))
            toxic_terms = store(_select_toxic_terms(examples, store))
            if (toxic_terms.agg(F.sum("n_docs")).first()[0] or 0) > _MAX_POSTINGS:
                raise ValueError(
                    "The index would be too large to broadcast; lower max_examples"
                )
            terms = toxic_terms.select("term").toArrow()["term"].combine_chunks().sort()
            term_counts = map_batches(
                examples,
                lambda batch: [
                    batch["doc_id"],
                    batch["toxic"],
                    *_count_terms(batch["text"], terms),
                ],
                "doc_id long, toxic int, axes array<long>, counts array<long>",
            ).toArrow()
        idf = _inverse_document_frequencies(docs, terms)
        return cls._indexed(term_counts, terms, idf, n_neighbours)

    @classmethod
    def _indexed(
        cls, term_counts: pa.Table, terms: pa.Array, idf: np.ndarray, n_neighbours: int
    ) -> "ToxicityModel":
        groups = defaultdict(list)
        tfidf = _tfidf_vectors(
            term_counts["axes"].combine_chunks(),
            term_counts["counts"].combine_chunks(),
            idf,
        )
        for (indices, weights), *example in zip(
            tfidf, *term_counts.select([0, 1]).to_pydict().values()
        ):
            groups[tuple(indices.tolist()), tuple(weights.tolist())].append(example)
        # Sort vectors by their highest-weighted feature to keep the block-max bounds tight.
        keys = sorted(
            groups, key=lambda key: (key[0][np.argmax(key[1])], key[1], key[0])
        )
        vectors = [(np.array(indices), np.array(weights)) for indices, weights in keys]
        model = cls(
            terms,
            idf,
            BlockMaxIndex(vectors, len(idf)) if vectors else None,
            [min(groups[key])[0] for key in keys],
            np.array([len(groups[key]) for key in keys]),
            np.array([sum(toxic for _, toxic in groups[key]) for key in keys]),
            n_neighbours,
        )
        return (
            replace(model, calibration=model._calibrate(vectors)) if vectors else model
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is toxic, and columns that explain it.

        `toxic_terms` lists the matched terms (`*` marks a stem) and `neighbours` the nearest
        examples. The score depends only on the text. Null or empty text is scored like any text
        without toxic terms. Ties between neighbours are broken by index position. A model with no
        examples returns a score of 0 and empty lists.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predict_udf = make_batch_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.judge(texts),
            _PREDICTION_SCHEMA,
        )
        return with_struct_fields(docs, predict_udf(text_or_empty()))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below `threshold`, without adding columns."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_batch_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.judge(texts)[:1],
            "score double",
        )
        return docs.filter(score_udf(text_or_empty())["score"] < threshold)

    def judge(self, texts: pa.Array) -> Columns:
        """Compute the columns that `score` adds for a batch of texts. Runs on executors."""
        cache, rows = {}, []
        for indices, weights in _tfidf_vectors(
            *_count_terms(texts, self.terms), self.idf
        ):
            key = indices.tobytes(), weights.tobytes()
            if key not in cache:
                cache[key] = self._verdict((indices, weights))
            rows.append(cache[key])
        return list(zip(*rows))

    def _verdict(self, vector: SparseVector) -> tuple:
        if self.index is None:
            return 0.0, [], []
        nearest, similarities = self.index.search(vector, self.n_neighbours)
        n_examples = self.n_examples[nearest]
        n_toxic = self.n_toxic[nearest]
        slope, intercept = self.calibration
        score = _sigmoid(
            slope * self._vote(similarities, n_examples, n_toxic) + intercept
        )
        reported_ids = [self.example_ids[i] for i in nearest[:_N_REPORTED_NEIGHBOURS]]
        neighbours = list(
            zip(reported_ids, similarities.tolist(), (n_toxic / n_examples).tolist())
        )
        return (
            score,
            [self.terms[feature - 1].as_py() for feature in vector[0][1:]],
            neighbours,
        )

    def _vote(
        self, similarities: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray
    ) -> float:
        """Return the distance-weighted toxic fraction of the nearest examples.

        An index entry gets one vote per example it represents, up to `n_neighbours` votes overall.
        """
        n_votes = np.clip(
            self.n_neighbours - (np.cumsum(n_examples) - n_examples), 0, n_examples
        )
        weights = n_votes / (_MIN_DISTANCE + 1 - similarities)
        return float(
            weights @ (n_toxic / np.maximum(n_examples, 1)) / (weights.sum() or 1)
        )

    def _calibrate(self, vectors: list[SparseVector]) -> tuple[float, float]:
        """Fit Platt scaling to the leave-one-out votes of the training examples."""
        samples = []
        for entry, vector in enumerate(vectors):
            nearest, similarities = self.index.search(vector, self.n_neighbours + 1)
            is_self = nearest == entry
            n_toxic = self.n_toxic[entry]
            for label, n_samples in (
                (0, self.n_examples[entry] - n_toxic),
                (1, n_toxic),
            ):
                if n_samples:
                    other_counts = (
                        self.n_examples[nearest] - is_self,
                        self.n_toxic[nearest] - label * is_self,
                    )
                    samples.append(
                        (self._vote(similarities, *other_counts), label, n_samples)
                    )
        return _fit_platt_scaling(*np.array(samples).T)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select(doc_id(), F.col("toxic").try_cast("int").alias("toxic"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select(doc_id(), text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _encode_words_and_stems(tokens: Terms) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and stems, and a 2-row array of word and stem codes per token."""
    words = tokens.vocabulary.cast(pa.string())
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH).dictionary_encode()
    stem_terms = pc.binary_join_element_wise(stems.dictionary, "*", "")
    stem_codes = len(words) + stems.indices.to_numpy()[tokens.codes]
    return pa.concat_arrays([words, stem_terms]), np.stack([tokens.codes, stem_codes])


def _select_toxic_terms(examples: DataFrame, store: Store) -> DataFrame:
    """Select terms that pass a G-test and have a toxic rate of at least (1 + base rate) / 2."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens = Texts.of(batch["text"]).terms()
        terms, codes = _encode_words_and_stems(tokens)
        pairs = np.sort((tokens.holders << 32 | codes).ravel())
        runs = run_offsets(pairs)
        pairs, occurrences = pairs[runs[:-1]], np.minimum(
            np.diff(runs), _MAX_COUNTED_OCCURRENCES
        )
        toxic = batch["toxic"].to_numpy()[pairs >> 32]
        weights = (None, toxic, occurrences, toxic * occurrences)
        return terms, *[np.bincount(pairs & 0xFFFFFFFF, w, len(terms)) for w in weights]

    count_cols = ("n_docs", "n_toxic_docs", "n_uses", "n_toxic_uses")
    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    sums = [F.sum(name).alias(name) for name in count_cols]
    counts = store(
        map_batches(examples, count_batch, schema).groupBy("term").agg(*sums)
    )
    n, n_toxic = (total or 0 for total in counts.agg(*sums[2:]).first())

    base_rate = n_toxic / max(n, 1)
    n_term = F.col("n_uses")
    n_term_toxic = F.col("n_toxic_uses")
    n_other = n - n_term
    n_other_toxic = n_toxic - n_term_toxic
    observed_and_expected = (
        (n_term_toxic, n_term * base_rate),
        (n_term - n_term_toxic, n_term * (1 - base_rate)),
        (n_other_toxic, n_other * base_rate),
        (n_other - n_other_toxic, n_other * (1 - base_rate)),
    )
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)
        for observed, expected in observed_and_expected
    )
    is_mostly_toxic = (F.col("n_toxic_docs") > 1) & (
        n_term_toxic >= n_term * (1 + base_rate) / 2
    )
    return counts.filter(is_mostly_toxic & (g_statistic >= _MIN_EVIDENCE))


def _count_terms(texts: pa.Array, terms: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return feature indices and counts per text. Feature 0 counts OOV words plus end-of-text."""
    tokens = Texts.of(texts).terms()
    vocabulary, codes = _encode_words_and_stems(tokens)
    indices = (pc.index_in(vocabulary, terms).fill_null(-1).to_numpy() + 1)[codes]
    kinds, positions = np.nonzero(indices)
    oov_pairs = np.arange(len(texts)) << 32
    pairs = np.sort(
        np.r_[oov_pairs, tokens.holders[positions] << 32 | indices[kinds, positions]]
    )
    runs = run_offsets(pairs)
    pairs, counts = pairs[runs[:-1]], np.diff(runs)
    offsets = run_offsets(pairs >> 32)
    counts[offsets[:-1]] += np.bincount(
        tokens.holders[~indices.any(axis=0)], minlength=len(texts)
    )
    return to_list_array(pairs & 0xFFFFFFFF, offsets), to_list_array(counts, offsets)


def _inverse_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        return np.unique(
            flat(_count_terms(batch["text"], terms)[0]), return_counts=True
        )

    batch_counts = map_batches(
        docs.select(text_or_empty()), count_batch, "axis long, n_docs long"
    )
    n_docs = np.zeros(len(terms) + 1)
    for feature, total in batch_counts.groupBy("axis").sum("n_docs").collect():
        n_docs[feature] = total
    return 1 + np.log((1 + n_docs[0]) / (1 + n_docs))


def _tfidf_vectors(
    indices: pa.ListArray, counts: pa.ListArray, idf: np.ndarray
) -> list[SparseVector]:
    """Build L2-normalised TF-IDF vectors with sublinear (log) term frequencies."""
    offsets, indices = list_offsets(indices), flat(indices)
    weights = (1 + np.log(flat(counts))) * idf[indices]
    weights /= np.repeat(
        np.sqrt(np.add.reduceat(weights**2, offsets[:-1])), np.diff(offsets)
    )
    return [
        (indices[a:b], weights[a:b]) for a, b in itertools.pairwise(offsets.tolist())
    ]


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, n_samples: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Smoothed targets keep it finite on separable data."""
    n_toxic = n_samples @ labels
    n_clean = n_samples @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ coefs)
        hessian = design.T * (n_samples * probs * (1 - probs)) @ design + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (n_samples * (targets - probs)))
        coefs += step / max(1, np.abs(step).max() / 4)
    return float(coefs[0]), float(coefs[1])
