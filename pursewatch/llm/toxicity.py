"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a logistic regression on word and stem frequencies. Training adds counterfactual logit
pairing (Garg et al., AIES 2019): every labelled sentence with an identity term is paired with
counterfactuals that name other groups, and the squared logit difference is added to the loss. This
keeps neutral mentions of a group from scoring as toxic when it mostly appears in abusive text.

Feature counting, penalty computation and scoring are distributed with Spark. Only the final fit,
on a bounded number of rows and features, runs on the driver.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.llm import identity_terms
from pursewatch.llm.arrays import (
    SPACE,
    HashSet,
    SpanHasher,
    batch_text_rows,
    pack_letters,
    find_runs,
    iter_chunk_spans,
)
from pursewatch.llm.batches import with_batch_columns, slice_batches, sum_matrices
from pursewatch.llm.frames import TEXT_EXPR, store
from pursewatch.llm.identity_terms import IdentityTermSwapper
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

_STEM_LENGTHS = (4, 5, 6, 7)
_PAIRS_PER_BATCH = 256
_PASSAGE_CHARS = 2000
_LASSO, _RIDGE = 0.1, 0.1
_TRAINING_STEPS = 300

# Split texts after whitespace, or mid-word if there is none within this many characters.
_CHUNK_BOUNDARY_PATTERN = re.compile(r"\S{0,65536}\s?")

# A feature's value is the square root of its count per _PER_WORDS words. Text length is smoothed
# by _ADDED_WORDS so that a single word cannot dominate the score of a very short text.
_PER_WORDS, _ADDED_WORDS = 250, 80


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (log-odds when no feature is present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    identity_groups: Sequence[Sequence[str]] = identity_terms.ENGLISH_IDENTITY_GROUPS,
    swaps: int = 4,
    toxic_weight: float = 3.0,
    max_rows: int = 30_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    ``fairness`` weights the mean squared logit difference over ``swaps`` counterfactuals of each
    sentence; zero disables the penalty. ``toxic_weight`` is the class weight of the rare toxic
    examples relative to clean ones. The fit uses a hash-based sample of at most ``max_rows``
    labels, and the ``max_features`` most informative features plus those of the identity terms.

    Null ids and null labels are ignored. Examples are deduplicated by id: an id is toxic if any of
    its labels is, and keeps its last text in sort order. With no training data, every score is 0.5.
    """
    examples = store(_sample_training_examples(docs, labels, max_rows))
    swapper = IdentityTermSwapper(identity_groups)
    protected = np.unique(_extract_features(list(swapper.alternatives)).hashes)
    features = np.union1d(_select_features(examples, max_features), protected)
    penalty_sums = sum_matrices(
        examples,
        partial(_compute_counterfactual_penalty, swapper, swaps, protected),
        (len(protected) + 1,) * 2,
    )
    vectorise = partial(_vectorise_batch, HashSet(features))
    vectors = with_batch_columns(
        examples, {"text": "text"}, vectorise, "columns array<int>, values array<float>"
    )
    table = vectors.drop("text").toArrow().sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    penalty = (
        fairness * len(table) * penalty_sums[:-1, :-1] / max(penalty_sums[-1, -1], 1)
    )
    weights, bias = _fit(
        _SparseMatrix(*(array.to_numpy() for array in coo_arrays)),
        len(features),
        table["toxic"].to_numpy(),
        toxic_weight,
        np.searchsorted(features, protected),
        penalty,
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 (clean) to 1 (toxic), and ``predicted``, 1 if the score is >= 0.5.

    A long text takes its maximum passage score, so that length cannot dilute toxic content. A null
    or empty text is scored from the bias alone. Rows are scored independently.
    """
    score_fn = partial(_score_batch, HashSet(model.features), model)
    return with_batch_columns(
        docs, {"text": TEXT_EXPR}, score_fn, "score double, predicted int"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = aggregate(valid_labels, ["doc_id"], toxic="max(int(int(toxic) != 0))")
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = aggregate(
        labelled_docs, ["doc_id", "toxic"], text=f"max({TEXT_EXPR})"
    )
    return deduplicated.select("text", "toxic", "doc_id")


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the features most associated with the label, ranked by the chi-squared statistic."""
    total, toxic_rate = examples.selectExpr(
        "count(*)", "coalesce(avg(toxic), 0)"
    ).first()
    counts = examples.mapInArrow(
        _count_features, "feature long, texts long, toxic double"
    )
    feature_totals = aggregate(
        counts, ["feature"], texts="sum(texts)", toxic="sum(toxic)"
    )
    residual = F.col("toxic") - toxic_rate * F.col("texts")
    freq = F.col("texts")
    chi2 = F.try_divide(
        total * residual**2, freq * (total - freq) * toxic_rate * (1 - toxic_rate)
    )
    # The statistic has an expected value of 1 for a feature that is independent of the label.
    top_features = (
        feature_totals.filter(chi2 > 1).orderBy(chi2.desc(), "feature").limit(limit)
    )
    return top_features.toArrow()["feature"].to_numpy()


class _Features(NamedTuple):
    """The row index and hash of every word and stem, and the word count of each text."""

    rows: np.ndarray
    hashes: np.ndarray
    words: np.ndarray


class _SparseMatrix(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _extract_features(texts: Sequence[str]) -> _Features:
    letters = pack_letters(texts)
    starts, ends = find_runs(letters.values != SPACE)
    hasher = SpanHasher(letters.values)
    word_rows = letters.owner(starts)
    # Include the trailing space in a word's hash to distinguish it from an identical stem.
    rows = [word_rows]
    hashes = [hasher(starts, ends + 1)]
    for length in _STEM_LENGTHS:
        eligible = np.flatnonzero(ends - starts >= length)
        rows.append(word_rows[eligible])
        hashes.append(hasher(starts[eligible], starts[eligible] + length))
    word_counts = np.bincount(word_rows, minlength=len(texts))
    return _Features(np.concatenate(rows), np.concatenate(hashes), word_counts)


def _iter_feature_batches(texts: Sequence[str]) -> Iterator[_Features]:
    """Yield features one batch of text chunks at a time, indexed by the original text's row."""
    chunks = (
        (text[start:end], row)
        for row, text in enumerate(texts)
        for start, end in iter_chunk_spans(text, _CHUNK_BOUNDARY_PATTERN)
    )
    for chunk_texts, rows in batch_text_rows(chunks):
        features = _extract_features(chunk_texts)
        word_counts = np.bincount(rows, features.words, len(texts))
        yield _Features(np.take(rows, features.rows), features.hashes, word_counts)


def _build_feature_matrix(known: HashSet, texts: Sequence[str]) -> _SparseMatrix:
    """Build a sparse matrix of the ``known`` features' values in each text, sorted by row."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0)
    num_words = np.zeros(len(texts))
    for features in _iter_feature_batches(texts):
        matches, feature_ids = known.find(features.hashes)
        new_keys, freqs = np.unique(
            features.rows[matches] << 32 | feature_ids, return_counts=True
        )
        keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, freqs))
        num_words += features.words
    rows, columns = keys >> 32, keys & 0xFFFFFFFF
    return _SparseMatrix(
        rows, columns, np.sqrt(_PER_WORDS * counts / (num_words[rows] + _ADDED_WORDS))
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 << 20):
        occurrences = pa.concat_tables(
            _distinct(pa.table({"row": features.rows, "feature": features.hashes}))
            for features in _iter_feature_batches(batch["text"].to_pylist())
        )
        rows, hashes = (column.to_numpy() for column in _distinct(occurrences).columns)
        distinct, inverse = np.unique(hashes, return_inverse=True)
        toxic = np.bincount(inverse, batch["toxic"].to_numpy()[rows]).astype(float)
        yield pa.record_batch(
            {"feature": distinct, "texts": np.bincount(inverse), "toxic": toxic}
        )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _vectorise_batch(known: HashSet, batch: pa.RecordBatch) -> dict[str, pa.Array]:
    rows, columns, values = _build_feature_matrix(known, batch["text"].to_pylist())
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    return {
        "columns": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
    }


def _compute_counterfactual_penalty(
    swapper: IdentityTermSwapper, swaps: int, terms: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Sum ``outer(d, d)``, where d is the change a swap makes to the identity ``terms`` features.

    For weights w, ``w @ outer(d, d) @ w`` is the squared logit difference. The bottom-right entry
    holds the number of counterfactual pairs.
    """
    known = HashSet(terms)
    total = np.zeros((len(terms) + 1,) * 2)
    texts = batch["text"].to_pylist()
    pairs = (pair for text in texts for pair in swapper.counterfactuals(text, swaps))
    while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
        differences = np.zeros((len(pair_batch), len(terms) + 1))
        for sign, sentences in zip((1, -1), zip(*pair_batch, strict=True), strict=True):
            rows, columns, values = _build_feature_matrix(known, sentences)
            differences[rows, columns] += sign * values
        differences[:, -1] = 1
        total += differences.T @ differences
    return total


def _fit(
    matrix: _SparseMatrix,
    num_features: int,
    labels: np.ndarray,
    toxic_weight: float,
    protected: np.ndarray,
    penalty: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by accelerated proximal gradient descent (Beck and Teboulle, 2009).

    The objective is the log loss plus the quadratic ``penalty`` on the ``protected`` weights.
    Elastic net regularisation keeps most weights at zero, so noise features do not affect scores.
    """
    num_rows = len(labels)
    sample_weights = np.where(labels, toxic_weight, 1)
    rows = np.append(matrix.rows, np.arange(num_rows))
    columns = np.append(matrix.columns, np.full(num_rows, num_features))
    values = np.append(matrix.values, np.ones(num_rows, np.float32))

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[columns] * values, num_rows)
        reg_grad = _RIDGE * weights
        reg_grad[protected] += 2 * penalty @ weights[protected]
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + weights @ reg_grad / 2
        )
        errors = sample_weights * (_sigmoid(logits) - labels)
        return (
            loss,
            np.bincount(columns, errors[rows] * values, num_features + 1) + reg_grad,
        )

    curvature = np.bincount(columns, values**2, num_features + 1) / 4 + _RIDGE
    curvature[protected] += 2 * np.diag(penalty)
    lasso = np.append(np.full(num_features, _LASSO), 0)
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(_TRAINING_STEPS):
        loss, grad = loss_and_grad(lookahead)
        curvature = np.maximum(0.9 * curvature, _RIDGE)
        while True:
            candidate = lookahead - grad / curvature
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - lasso / curvature, 0
            )
            delta = candidate - lookahead
            if (
                loss_and_grad(candidate)[0]
                <= loss + grad @ delta + curvature @ delta**2 / 2 + 1e-9
            ):
                break
            curvature = 2 * curvature
        weights, lookahead = candidate, candidate + step / (step + 3) * (
            candidate - weights
        )
    return weights[:-1], float(weights[-1])


def _score_batch(
    known: HashSet, model: ToxicityModel, batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    texts = batch["text"].to_pylist()
    max_logits = np.full(len(batch), -np.inf)
    passages = (
        (passage, row)
        for row, text in enumerate(texts)
        for passage in _split_into_passages(text)
    )
    for passage_batch, doc_indices in batch_text_rows(passages):
        rows, columns, values = _build_feature_matrix(known, passage_batch)
        logits = np.bincount(rows, model.weights[columns] * values, len(passage_batch))
        np.maximum.at(max_logits, list(doc_indices), logits)
    scores = _sigmoid(max_logits + model.bias)
    return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def _split_into_passages(text: str) -> Iterator[str]:
    """Split the text into passages of roughly equal length."""
    size = len(text) // (len(text) // _PASSAGE_CHARS + 1) + 1
    return (
        text[start:end]
        for start, end in iter_chunk_spans(text, _CHUNK_BOUNDARY_PATTERN, size)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
