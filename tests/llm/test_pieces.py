"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import random
import struct
from collections import Counter
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from buzzgauge.llm.piece_model import MAX_WORD_LENGTH, PieceModel, default_model_path
from buzzgauge.llm.pieces import decode, encode
from buzzgauge.llm.queries import piece_encoding
from tests.comparing import rows
from tests.llm.corpus import documents, make_edge_case_documents, read_stored_rows


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model without byte fallback, serialized directly as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, piece_type=2),
        *(serialize_piece(text, score, piece_type=1) for text, score in scores.items()),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_matches_reference_tokenizer(encoded, docs, tokenizer) -> None:
    expected = Counter(
        (doc_id, tuple(tokenizer.encode(text or ""))) for doc_id, text in docs
    )
    assert (
        Counter((doc_id, tuple(ids)) for doc_id, ids in rows(encoded, "doc_id", "ids"))
        == expected
    )


def test_sample_encoding_matches_reference_and_round_trips(spark, sample_dir, library):
    encoded = piece_encoding(spark, sample_dir).toArrow()
    assert_matches_reference_tokenizer(
        encoded, read_stored_rows(sample_dir, "documents", "doc_id", "text"), library
    )
    assert all(encoded["round_trip"].to_pylist())


def test_edge_cases_and_merge_ties_match_reference_with_small_blocks_and_fan_out(
    spark, model, library, monkeypatch
):
    monkeypatch.setattr("buzzgauge.llm.pieces._WORDS_AT_ONCE", 1000)
    rng, pieces = random.Random(1), list(model.ids)
    random_texts = [
        "".join(rng.choices(pieces, k=6)).replace("▁", rng.choice(["", " "]))
        for _ in range(500)
    ]
    repetitive_texts = [
        f"x{unit * n}y"
        for unit in [" ", "a", "-", "ab", "\r", "."]
        for n in range(1, 40)
    ]
    docs = [
        *enumerate([*random_texts, *repetitive_texts, "<s> <unk> <0x41>", "▁ literal"]),
        *make_edge_case_documents(),
    ]
    assert_matches_reference_tokenizer(
        encode(documents(spark, docs, 5), model, block_bytes=1000, fan_out=2),
        docs,
        library,
    )


def test_single_task_encodes_multiple_blocks(spark, model, library, no_broadcasts):
    docs = [(n, f"text number {n}") for n in range(20)]
    assert_matches_reference_tokenizer(
        encode(documents(spark, docs, 5), model), docs, library
    )


def test_word_over_max_length_round_trips(spark, model):
    text = "start " + "ab" * 20 * MAX_WORD_LENGTH + "c end"
    assert rows(
        encode(documents(spark, [(1, text)]), model).select(decode("ids", model))
    ) == [(text,)]


def test_words_over_max_length_match_reference(spark, model, library):
    rng = random.Random(3)
    long_words = [unit * 3 * MAX_WORD_LENGTH for unit in [" ", "-", "=", "a", "the"]]
    long_words += [
        "".join(rng.choices(letters, k=5 * MAX_WORD_LENGTH))
        for letters in ["ACGT", "aeinrst"]
    ]
    docs = list(
        enumerate(
            [
                "short",
                *long_words,
                *(f"🙂 𐍈\n{word}é\t{word}" for word in long_words),
                "",
            ]
        )
    )
    assert_matches_reference_tokenizer(
        encode(documents(spark, docs), model), docs, library
    )


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(2)
    ngrams = [
        "".join(letters)
        for size in [1, 2, 3]
        for letters in product("abcdef", repeat=size)
    ]
    pieces = [
        "▁",
        *ngrams[:6],
        *rng.sample(ngrams[6:], 90),
        *(f"▁{text}" for text in ngrams[:20]),
    ]
    model_proto = build_unigram_model({text: -rng.uniform(1, 9) for text in pieces})
    texts = [
        " ".join("".join(rng.sample("abcdef", rng.randint(1, 6))) for _ in range(9))
        for _ in range(60)
    ]
    docs = [*enumerate(texts), (99, "ab?cd")]
    encoded_df = encode(documents(spark, docs), PieceModel(model_proto))
    assert_matches_reference_tokenizer(
        encoded_df, docs, SentencePieceProcessor(model_proto=model_proto)
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 3 + 0xFF],
        [*hello_ids, None],
        [*hello_ids, 10**6],
    ]
    decoded_df = spark.createDataFrame(
        enumerate(id_lists), "n int, ids array<int>"
    ).select("n", decode("ids", model))
    assert [text for _, text in rows(decoded_df)] == [
        None,
        "",
        "hello",
        "hello�",
        "hello ⁇ ",
        "hello ⁇ ",
    ]


def test_encode_handles_empty_input_and_null_or_empty_text(spark, model):
    assert rows(encode(documents(spark, []), model)) == []
    assert rows(encode(documents(spark, [(1, None), (2, "")]), model)) == [
        (1, []),
        (2, []),
    ]
