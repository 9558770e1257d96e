"""Identify languages using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the
cosine-normalised number of letter n-grams of lengths one to four that two strings share. A long
text would contain nearly every n-gram, so it is represented as the weighted mean of its segments.

The Nystrom method restricts the regression to a few landmark segments. Spark sums the normal
equations over the training texts, and solving one small linear system gives each language its
one-versus-rest coefficients. These are premultiplied with the landmark features, so a whole batch
is scored with one matrix product.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.llm.arrays import pack_letters
from pursewatch.llm.batches import with_batch_columns, sum_matrices
from pursewatch.llm.frames import TEXT_EXPR, store, temp_column_name
from pursewatch.primitives.ranking import top_per_group
from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 15
_SEGMENT_CHARS = 4096
_SEGMENTS_PER_BATCH = 32
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a weight matrix over hashed n-grams, with one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def train(
    docs: DataFrame,
    landmarks: int = 256,
    rows_per_language: int = 2000,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a hash sample of at most ``rows_per_language`` distinct texts per language, so
    duplicates count once. ``landmarks`` is split equally among the languages and must be at least
    the number of languages. A landmark is the first segment of a sampled text; the regression
    itself uses the full texts.
    """
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    labelled_df = labelled_df.selectExpr(
        "text", "string(lang) AS lang", "xxhash64(text) AS draw"
    )
    hashes_df = labelled_df.select("lang", "draw").distinct()
    sample_keys_df = store(
        top_per_group(hashes_df, ["lang"], ["draw"], rows_per_language)
    )
    language_rows = sample_keys_df.filter("rank = 1").limit(landmarks + 1).collect()
    languages = tuple(sorted(row.lang for row in language_rows))
    if len(languages) > landmarks:
        raise ValueError(
            f"{landmarks} landmarks are too few to give every language one."
        )
    if not languages:
        return LanguageModel((), np.zeros((1 << _NGRAM_HASH_BITS, 0), np.float32))

    training_df = store(
        labelled_df.join(F.broadcast(sample_keys_df), ["lang", "draw"]).distinct()
    )
    landmarks_df = training_df.filter(f"rank <= {landmarks // len(languages)}")
    segments = landmarks_df.selectExpr(
        f"left(text, {_SEGMENT_CHARS}) AS segment"
    ).collect()
    regression = _KernelRidgeRegression(
        sorted(row.segment for row in segments), languages, ridge
    )
    shape = (len(segments), len(segments) + len(languages))
    equations = sum_matrices(
        training_df.select("text", "lang"), regression.normal_equations, shape
    )
    return LanguageModel(languages, regression.solve(equations))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language, and its ``score``.

    Scores are scaled down to sum to at most one, so they are low for mixed-language texts and for
    scripts not seen in training. A text that is null or has no letters gets 'und' with score zero,
    as does every text if the model has no languages. Ties are broken alphabetically. Each row is
    scored independently.
    """
    predict_fn = partial(_predict_batch, model)
    return with_batch_columns(
        docs, {"text": TEXT_EXPR}, predict_fn, "lang_pred string, score double"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.15
) -> DataFrame:
    """Keep the rows with a language score of at least ``min_score``. Columns are unchanged.

    The default threshold accepts one-word texts, which score low, but rejects unseen scripts.
    A model with no languages cannot score texts, so only the texts without letters are dropped.
    """
    candidates_df = docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    if not model.languages:
        return candidates_df
    row_col = temp_column_name()
    scored_df = identify_languages(
        candidates_df.select(F.struct("*").alias(row_col), "text"), model
    )
    return scored_df.filter(F.col("score") >= min_score).select(f"{row_col}.*")


def _build_ngram_matrix(segments: Sequence[str]) -> np.ndarray:
    """Build a binary presence matrix with one row per segment and one column per n-gram hash."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    letters = pack_letters([f" {padding}{segment}{padding}" for segment in segments])
    row_offsets = np.repeat(
        np.arange(len(segments)) << _NGRAM_HASH_BITS, letters.ends - letters.starts + 1
    )
    features = np.zeros((len(segments), 1 << _NGRAM_HASH_BITS), bool)
    hashes = np.zeros_like(letters.values)
    padding_columns = []
    for offset in range(_MAX_NGRAM_LENGTH):
        codes = letters.values[offset:]
        hashes = (hashes[: len(codes)] + codes) * np.uint32(0x9E3779B1)
        columns = hashes >> 32 - _NGRAM_HASH_BITS
        features.ravel()[row_offsets[: len(codes)] + columns] = True
        padding_columns.append(columns[0])
    features[:, padding_columns] = False
    return features.astype(np.float32)


def _project(texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
    """Multiply each text's feature vector by ``matrix``, weighting segments by n-gram count."""
    segment_starts = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(0, len(text), _SEGMENT_CHARS)
    ]
    products = np.zeros((len(texts), matrix.shape[1]))
    weights = np.zeros(len(texts))
    ones = np.ones(len(matrix), np.float32)
    for batch_start in range(0, len(segment_starts), _SEGMENTS_PER_BATCH):
        batch = segment_starts[batch_start : batch_start + _SEGMENTS_PER_BATCH]
        rows = [row for row, _ in batch]
        features = _build_ngram_matrix(
            [texts[row][start : start + _SEGMENT_CHARS] for row, start in batch]
        )
        ngram_counts = (features @ ones).astype(float)
        np.add.at(products, rows, (features @ matrix) * np.sqrt(ngram_counts)[:, None])
        np.add.at(weights, rows, ngram_counts)
    return products / np.maximum(weights, 1)[:, None]


@dataclass
class _KernelRidgeRegression:
    """Ridge regression from landmark kernel values to one-hot language labels."""

    landmarks: Sequence[str]
    languages: Sequence[str]
    ridge: float

    @cached_property
    def basis(self) -> np.ndarray:
        return _build_ngram_matrix(self.landmarks).T

    def normal_equations(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return ``[K.T @ K | K.T @ Y]`` for the batch's kernel values K and targets Y."""
        kernel = _project(batch["text"].to_pylist(), self.basis)
        label_indices = [
            self.languages.index(language) for language in batch["lang"].to_pylist()
        ]
        return kernel.T @ np.hstack(
            [kernel, np.eye(len(self.languages))[label_indices]]
        )

    def solve(self, equations: np.ndarray) -> np.ndarray:
        """Solve for the landmark coefficients and return each language's n-gram weights."""
        gram_matrix, rhs = np.hsplit(equations, [len(self.landmarks)])
        lhs = gram_matrix + self.ridge * (self.basis.T @ self.basis).astype(float)
        coefficients = np.linalg.lstsq(lhs, rhs, rcond=1e-12)[0]
        # Multiples of 1/4096 sum exactly, so a row's score is independent of its batch position.
        return np.round(self.basis @ coefficients.astype(np.float32) * 4096) / 4096


def _predict_batch(
    model: LanguageModel, batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    if not model.languages:
        return {
            "lang_pred": np.full(len(batch), UNDETERMINED),
            "score": np.zeros(len(batch)),
        }
    has_letters = pc.match_substring_regex(batch["text"], _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    raw_scores = _project(batch["text"].to_pylist(), model.weights)
    predictions = np.array(model.languages, object)[raw_scores.argmax(1)]
    clipped_scores = np.maximum(raw_scores, 0)
    return {
        "lang_pred": np.where(has_letters, predictions, UNDETERMINED),
        "score": has_letters
        * clipped_scores.max(1)
        / np.maximum(clipped_scores.sum(1), 1),
    }
