import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.texts import collect_by_id, make_documents_df, generate_text, table
from tierwise.llm.corpus import read_documents
from tierwise.llm.piece_model import Algorithm, PieceType, PieceModel
from tierwise.llm.tokenization import DEFAULT_MODEL, SentencePieceCodec

TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\n\nb\tc\r\n",
    "<s></s><unk><0x41>",
    "東京 🙂 ñ \x00",
    " " * 100,
    generate_text(1, 30_000),
]


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec.load()


def encode_proto_field(field_number, value):
    """Encode a single protobuf field, for building small test models by hand."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def make_unigram_model(normalizer=b"", extra=()):
    """Return a serialized synthetic unigram model with byte fallback."""
    rng = random.Random(3)
    texts = ["▁", *"abcfi1", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab", "fi"]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256)]
    pieces += [
        *((text, -rng.uniform(1, 6), PieceType.NORMAL) for text in texts),
        *extra,
    ]
    entries = (
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, score)
        + encode_proto_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_proto_field(3, Algorithm.UNIGRAM) + encode_proto_field(35, 1)
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normalizer)
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, codec):
    processor = SentencePieceProcessor(model_proto=codec.serialized)
    encoded_df = codec.encode(make_documents_df(spark, [*TEXTS, None])).cache()
    rows = collect_by_id(encoded_df)
    decoded = collect_by_id(codec.decode(encoded_df))
    for doc_id, text in enumerate([*TEXTS, ""]):
        assert rows[doc_id].token_ids == processor.encode(text)
        assert rows[doc_id].n_tokens == len(rows[doc_id].token_ids)
        assert rows[doc_id].round_trip and decoded[doc_id].text == text


def test_sentencepiece_parity_on_corpus_and_random_strings(spark, codec, sample_dir):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab  \n=-é語▁", k=rng.randrange(400))) for _ in range(500)
    ]
    docs = read_documents(spark, sample_dir).unionByName(
        make_documents_df(spark, random_texts), allowMissingColumns=True
    )
    assert codec.parity(docs).filter("NOT agrees").count() == 0


def test_text_containing_space_marker_is_reported_as_lossy(spark, codec):
    assert not codec.encode(make_documents_df(spark, ["a▁b"])).first().round_trip


def test_decode_skips_null_control_and_out_of_range_ids(spark, codec):
    hello_ids = SentencePieceProcessor(model_proto=codec.serialized).encode("hello")
    rows = [(0, None), (1, []), (2, [1, *hello_ids, None, -5, 10**6, 2])]
    decoded = collect_by_id(
        codec.decode(table(spark, rows, "doc_id long, token_ids array<int>"))
    )
    assert [decoded[doc_id].text for doc_id in range(3)] == ["", "", "hello"]


def test_unknown_token_decoding_matches_sentencepiece(spark, codec):
    processor = SentencePieceProcessor(model_proto=codec.serialized)
    token_ids = [
        processor.unk_id(),
        *processor.encode("an <unk> here"),
        processor.unk_id(),
    ]
    decoded_df = codec.decode(
        table(spark, [(0, token_ids)], "doc_id long, token_ids array<int>")
    )
    assert decoded_df.first().text == processor.decode(token_ids)


def test_encode_handles_duplicate_rows_null_ids_and_empty_input(spark, codec):
    rows = codec.encode(table(spark, [(None, "same"), (None, "same")])).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert codec.encode(table(spark, [])).count() == 0


def test_converts_unigram_model_with_normalizer():
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    serialized = make_unigram_model(
        normalizer_spec
        + encode_proto_field(3, 1)
        + encode_proto_field(4, 1)
        + encode_proto_field(5, 1)
    )
    SentencePieceCodec.from_bytes(serialized)
    tokenizer = PieceModel.parse(serialized).tokenizer()
    processor = SentencePieceProcessor(model_proto=serialized)
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(
            rng.choices([*"aabbcc  \tﬁ①語", "<s>", "<0x41>"], k=rng.randrange(30))
        )
        assert tokenizer.encode(text).ids == processor.encode(text)


@pytest.mark.parametrize("algorithm", list(Algorithm))
def test_user_defined_pieces_are_not_split(spark, codec, algorithm):
    symbols = [
        "<sep>",
        "<sep>+",
        "[a|b]",
        "\n\n" if algorithm is Algorithm.BPE else "\n",
    ]
    entries = b"".join(
        encode_proto_field(
            1,
            encode_proto_field(1, symbol.encode())
            + encode_proto_field(3, PieceType.USER_DEFINED),
        )
        for symbol in symbols
    )
    base_model = (
        codec.serialized
        if algorithm is Algorithm.BPE
        else make_unigram_model(encode_proto_field(4, 0))
    )
    processor = SentencePieceProcessor(model_proto=base_model + entries)
    rng = random.Random(4)
    fragments = [*symbols, *"abc  \n+語", "<se", "p>", "<s>", "<0x41>", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    rows = collect_by_id(
        SentencePieceCodec.from_bytes(base_model + entries).encode(
            make_documents_df(spark, texts)
        )
    )
    assert [rows[doc_id].token_ids for doc_id in range(400)] == processor.encode(texts)
    assert all(row.round_trip for row in rows.values())


def test_rejects_unsupported_or_malformed_models():
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(make_unigram_model(extra=[("<sep>", 0.0, PieceType.UNUSED)]))
    with pytest.raises(ValueError, match="overlap"):
        SentencePieceCodec.from_bytes(
            make_unigram_model(extra=[("\n\n", 0.0, PieceType.USER_DEFINED)])
        )
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    with pytest.raises(ValueError, match="departs from SentencePiece"):
        SentencePieceCodec.from_bytes(
            make_unigram_model(
                normalizer_spec, extra=[("①", 0.0, PieceType.USER_DEFINED)]
            )
        )
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(
            Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()[:1000]
        )
