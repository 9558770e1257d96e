import os
import struct
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from pursewatch.llm import jobs, sentence_pieces
from pursewatch.llm.piece_model import Kind, PieceModel
from pursewatch.sources.tables import create_literal_table
from tests.builders import rows
from tests.llm.made_up import create_documents_df, read_sample_rows

TEXT_FRAGMENTS = [*"  \nabéａ𓀀▁\0", " " * 17, "ab", "the", "12", "<s>", "<0x41>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def model_file(
    algorithm=1, byte_fallback=True, squeeze=False, prefix=True, extra=(), folding=b""
):
    """Build a serialised SentencePiece model protobuf with a synthetic vocabulary."""
    scores = {
        "▁": -2.1,
        "a": -3.2,
        "b": -3.4,
        "ab": -4.8,
        "▁a": -4.3,
        "ba": -7.9,
        "▁the": -5.0,
    }
    pieces = [("<unk>", 0.0, Kind.UNKNOWN), ("<s>", 0.0, Kind.CONTROL), *extra]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, Kind.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, score, Kind.NORMAL) for text, score in scores.items()]
    pieces += [(char, -9.0, Kind.NORMAL) for char in "<>s0x41the"]
    entries = (
        encode_field(1, text.encode()) + encode_field(2, score) + encode_field(3, kind)
        for text, score, kind in pieces
    )
    trainer_spec = encode_field(3, algorithm) + encode_field(35, byte_fallback)
    normaliser_spec = (
        encode_field(2, folding) + encode_field(3, prefix) + encode_field(4, squeeze)
    )
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normaliser_spec)
    )


def folding_model() -> bytes:
    """Build the synthetic model with SentencePiece's built-in NFKC normalisation map."""
    normaliser_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    character_map = PieceModel.parse(model_file() + normaliser_proto).character_map
    return model_file(squeeze=True, folding=character_map)


def published_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL).read_bytes()


MODELS = {
    "published": published_model,
    "unigram": model_file,
    "unigram that squeezes and has unknowns": lambda: model_file(
        byte_fallback=False, squeeze=True
    ),
    "unigram that folds characters": folding_model,
    "pair merges without a prefix": lambda: model_file(algorithm=2, prefix=False),
}


@pytest.fixture(scope="module", params=MODELS)
def both(request):
    model_proto = MODELS[request.param]()
    return sentence_pieces._Codec(model_proto, 2), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    encoded = codec.encode(pa.record_batch({"text": texts}))
    expected = reference.encode(texts)
    assert encoded["token_ids"].to_pylist() == expected
    assert encoded["parity"].all()
    decoded = codec.decode(pa.record_batch({"token_ids": encoded["token_ids"]}))["text"]
    assert decoded == [reference.decode(ids) for ids in expected]
    assert encoded["round_trip"].to_pylist() == [*map(str.__eq__, decoded, texts)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 6))
def test_chunking_long_words_does_not_change_encoding(both, texts, chunk_chars):
    codec, reference = both
    with patch.multiple(sentence_pieces, _PART_CHARS=chunk_chars, _REMEMBERED_BYTES=0):
        encoded = codec.encode(pa.record_batch({"text": texts}))
    assert encoded["token_ids"].to_pylist() == reference.encode(texts)
    assert encoded["parity"].all()


def test_text_without_spaces_is_tokenised_in_small_chunks():
    text = "漢字仮名交じり文。Zm9vYmFy𓀀" * 20_000
    encoder = sentence_pieces._Codec(published_model(), 2)._encoder
    with patch.object(encoder, "_compared", wraps=encoder._compared) as compare_spy:
        ids, parity = encoder.encode([text.encode()])
    assert (
        max(len(chunk) for call in compare_spy.call_args_list for chunk in call.args[0])
        < 2000
    )
    assert ids.to_pylist() == SentencePieceProcessor(
        model_proto=published_model()
    ).encode([text])
    assert parity.all()


def test_parity_mismatch_is_flagged_and_uses_sentencepiece_ids():
    model_proto = model_file(algorithm=2, extra=[("[sep]", 0.0, Kind.USER_DEFINED)])
    texts = ["ab the", "ab [sep]a"]
    encoded = sentence_pieces._Codec(model_proto, 2).encode(
        pa.record_batch({"text": texts})
    )
    assert encoded["parity"].tolist() == [True, False]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert encoded["token_ids"].to_pylist() == expected


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED_BYTES", 0)
    codec = sentence_pieces._Codec(model_file(), 2)
    batch = pa.record_batch({"text": ["a ab a"]})
    assert codec.encode(batch)["token_ids"] == codec.encode(batch)["token_ids"]


@pytest.mark.parametrize("content", [b"", b"not a model", model_file(algorithm=4)])
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError, match="SentencePiece"):
        PieceModel.parse(content)


def test_job_token_ids_match_sentencepiece(spark, samples):
    docs = sorted(read_sample_rows(samples / "sf0.01", "documents"))
    expected = SentencePieceProcessor(model_proto=published_model()).encode(
        [doc[1] for doc in docs]
    )
    actual = rows(jobs.token_ids(spark, str(samples / "sf0.01")))
    assert [row[1:] for row in actual] == [
        (len(ids), ids, True, True) for ids in expected
    ]


def test_decode_round_trips_and_handles_invalid_ids(spark):
    docs_df = create_documents_df(
        spark, [" two  spaces ", "tab\tand\nline", "<s> 𓀀", ""]
    )
    encoded_df = sentence_pieces.encode(docs_df).select("doc_id", "token_ids")
    assert rows(sentence_pieces.decode(encoded_df), "doc_id", "text") == rows(docs_df)
    edge_case_rows = [(0, None), (1, [1, 2]), (2, [-1, None, 10**6]), (3, [3 + 0xFF])]
    decoded_df = sentence_pieces.decode(
        create_literal_table(spark, edge_case_rows, "row int, token_ids array<int>")
    )
    assert [text for _, text in rows(decoded_df, "row", "text")] == [
        "",
        "",
        " ⁇ " * 3,
        "\ufffd",
    ]
