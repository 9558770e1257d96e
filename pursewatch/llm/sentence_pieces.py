"""Encode text to SentencePiece token IDs with the tokenizers library, and decode IDs to text.

Encoding and decoding each take a single scan. If no piece in the model spans two words, a task
encodes each distinct word once and assembles the results from the cached IDs. This makes it cheap
enough to verify every encoding against the SentencePiece library itself.
"""

import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from pursewatch.llm.arrays import SPACE, batch_text_rows, pack_bytes
from pursewatch.llm.batches import with_batch_columns, slice_batches
from pursewatch.llm.frames import TEXT_EXPR
from pursewatch.llm.piece_model import METASPACE, PieceModel
from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 32 << 20

# The libraries use on the order of 100 bytes per character, so longer words are encoded in chunks.
_PART_CHARS = 1024


def encode(
    docs: DataFrame, model_path: str | None = None, threads: int | None = None
) -> DataFrame:
    """Add ``token_ids`` (without BOS or EOS tokens) and the ``parity`` and ``round_trip`` flags.

    ``parity`` is true if SentencePiece produced the same IDs. On a mismatch, which can happen with
    user-defined pieces, the SentencePiece IDs are returned. ``round_trip`` is true if the IDs decode
    to the exact input. It is false if normalization changes the text or if the text contains the
    space marker '▁'. Null or empty text has no IDs and both flags true. Strings such as '<s>'
    are treated as plain text. Rows are encoded independently.

    The model file is read on the driver and defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.
    ``threads`` is the thread count per task and defaults to ``max(spark.task.cpus, 2)``.
    """
    codec = _Codec(
        _read_model(model_path), threads or _get_task_threads(docs.sparkSession)
    )
    schema = "token_ids array<int>, parity boolean, round_trip boolean"
    return with_batch_columns(
        docs, {"text": TEXT_EXPR}, codec.encode, schema, _SLICE_BYTES
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``token_ids``.

    Null or empty arrays decode to an empty string, and control pieces are skipped. Invalid UTF-8
    becomes U+FFFD, and a null or out-of-vocabulary ID decodes as the unknown piece.
    """
    codec = _Codec(_read_model(model_path), threads=1)
    inputs = {"token_ids": "coalesce(token_ids, array())"}
    return with_batch_columns(
        encoded_df, inputs, codec.decode, "text string", _SLICE_BYTES // 4
    )


def _read_model(path: str | None) -> bytes:
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the path of a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    with open(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL), "rb"
    ) as file:
        model_bytes = file.read()
    PieceModel.parse(model_bytes)
    return model_bytes


def _get_task_threads(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.task.cpus", "1")), 2)


class _Codec:
    """Holds the serialized model and lazily builds the encoder and decoder on the executors."""

    def __init__(self, model_bytes: bytes, threads: int):
        self._serialised = model_bytes
        self._threads = threads

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self._serialised)

    @cached_property
    def _encoder(self) -> "_Encoder":
        return _Encoder(self._model, self._serialised, self._threads)

    @cached_property
    def _decoder(self) -> "_Decoder":
        return _Decoder(self._model)

    def encode(self, batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch["text"].cast(pa.binary())
        ids, parity = self._encoder.encode(texts.to_pylist())
        round_trip = pc.equal(self._decoder.decode(ids), texts)
        return {"token_ids": ids, "parity": parity, "round_trip": round_trip}

    def decode(self, batch: pa.RecordBatch) -> dict[str, list[str]]:
        decoded = self._decoder.decode(batch["token_ids"])
        return {"text": [text.decode(errors="replace") for text in decoded.to_pylist()]}


class _Encoder:
    """Wraps the rebuilt tokenizer with a SentencePiece parity check and a bounded word cache."""

    def __init__(self, model: PieceModel, model_bytes: bytes, threads: int):
        # The tokenizers library reads this variable on first use to size its thread pool.
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        self._model = model
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=model_bytes, num_threads=1)
        self._by_word = model.encodes_words_apart()
        self._seen = self._verified([])

    def encode(self, texts: list[bytes]) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token IDs of each text and whether both libraries agree on them."""
        words, word_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        encodings = (
            self._look_up(dict_encoded.dictionary)
            .select(["ids", "parity"])
            .take(dict_encoded.indices)
        )
        ids = encodings["ids"]
        mismatches = np.flatnonzero(~encodings["parity"].to_numpy(zero_copy_only=False))
        ids_per_text = pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets), ids.values
        )
        return ids_per_text, np.diff(np.searchsorted(mismatches, word_offsets)) == 0

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words and the offset of each text in it, plus an end offset.

        Splitting drops the first space after each word; the model's dummy prefix restores it.
        """
        packed = pack_bytes(texts)
        values = packed.values[: packed.ends[-1] + 1]
        is_boundary = np.zeros(len(values), bool)
        if self._by_word:
            can_end_word = (values != SPACE) & (values != METASPACE.encode()[-1])
            is_boundary[1:] = can_end_word[:-1] & (values[1:] == SPACE)
            is_boundary[packed.ends - 1] = False
        is_boundary[packed.ends] = True
        boundaries = np.flatnonzero(is_boundary)
        byte_offsets = np.append(0, boundaries - np.arange(len(boundaries))).astype(
            np.int32
        )
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(values[~is_boundary])
        word_offsets = np.append(0, np.searchsorted(boundaries, packed.ends) + 1)
        return pa.StringArray.from_buffers(len(boundaries), *buffers), word_offsets

    def _look_up(self, distinct_words: pa.Array) -> pa.RecordBatch:
        if self._seen.nbytes > _REMEMBERED_BYTES:
            self._seen = self._verified([])
        cache_indices = (
            pc.index_in(distinct_words, self._seen["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen) + np.arange(
            len(uncached_words)
        )
        uncached_batches = slice_batches([pa.record_batch({"word": uncached_words})])
        new_entries = [
            self._verified(batch["word"].to_pylist()) for batch in uncached_batches
        ]
        self._seen = pa.concat_batches([self._seen, *new_entries])
        return self._seen.take(cache_indices)

    def _verified(self, words: list[str]) -> pa.RecordBatch:
        ids, parity = self._compared(
            [word if len(word) <= _PART_CHARS else "" for word in words]
        )
        for i, word in enumerate(words):
            if len(word) > _PART_CHARS:
                ids[i], parity[i] = self._in_parts(word)
        columns = (
            pa.array(words, pa.string()),
            pa.array(ids, _TOKEN_IDS_TYPE),
            pa.array(parity),
        )
        return pa.record_batch(list(columns), ["word", "ids", "parity"])

    def _in_parts(self, word: str) -> tuple[np.ndarray, bool]:
        """Encode a long string without spaces, such as Chinese text or base64, in chunks.

        Each chunk is prefixed with the preceding character, which absorbs the dummy prefix. That
        character's tokens are then dropped.
        """
        spans = pairwise([0, *self._model.free_cuts(word, _PART_CHARS), len(word)])
        bounds = ((max(start - 1, 0), start, end) for start, end in spans)
        encoded_chunks, parity = [], True
        for chunks, prefixes in batch_text_rows(
            (word[prefix_start:end], word[prefix_start:start])
            for prefix_start, start, end in bounds
        ):
            ids, chunk_parity = self._compared(list(chunks))
            for chunk_ids, prefix_ids in zip(
                ids, self._original.encode(list(prefixes)), strict=True
            ):
                encoded_chunks.append(np.array(chunk_ids[len(prefix_ids) :], np.int32))
            parity &= chunk_parity.all()
        return np.concatenate(encoded_chunks), parity

    def _compared(self, words: list[str]) -> tuple[list[list[int]], np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        expected_ids = self._original.encode(words) if words else []
        parity = np.ones(len(words), bool)
        if ids != expected_ids:
            parity[:] = [
                actual == expected
                for actual, expected in zip(ids, expected_ids, strict=True)
            ]
        return expected_ids, parity


class _Decoder:
    """Decodes token IDs with a vectorized lookup into a table of each piece's bytes."""

    def __init__(self, model: PieceModel):
        surfaces = [*map(model.surface, model.pieces), model.unknown_surface]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._squeeze_spaces = model.squeeze_spaces
        drops_space = model.dummy_prefix or model.squeeze_spaces
        self._sizes = [len(surface) for surface in surfaces]
        self._marked = [
            drops_space and piece.text[0] == METASPACE for piece in model.pieces
        ]
        self._marked.append(False)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        unknown_id = len(self._surfaces) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        pieces = pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids))
        texts = pc.binary_join(pieces, b"").to_pylist()
        space_counts = map(self._added_spaces, np.split(flat_ids, offsets[1:-1]))
        trimmed = [
            text[count:] for text, count in zip(texts, space_counts, strict=True)
        ]
        return pa.array(trimmed, pa.binary())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces added by the model."""
        count = 0
        for token_id in ids:
            count += self._marked[token_id]
            if self._sizes[token_id] > self._marked[token_id] or (
                count and not self._squeeze_spaces
            ):
                break
        return count
