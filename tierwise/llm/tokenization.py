"""SentencePiece encoding and decoding, backed by the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierwise.llm.piece_model import PieceType, PieceModel
from tierwise.llm.workers import make_batched_udf, make_text_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

_EDGE_CASE_TEXTS = (
    "",
    " two  spaces,\ta tab\nand a line break ",
    "<s> and <unk> and <0x41> are text",
    "naïve ﬁancée 東京 🙂 \x00 ①",
    *(f"a{' ' * width}b" for width in range(40)),
)


@dataclass(frozen=True)
class SentencePieceCodec:
    """A SentencePiece model, unigram or BPE, rebuilt once and sent to the executors along with the tasks."""

    serialized: bytes
    tokenizer_json: str
    control_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str | None = None) -> SentencePieceCodec:
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``."""
        return cls.from_bytes(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
            ).read_bytes()
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SentencePieceCodec:
        """Build a codec from a serialized model.

        Raises ``ValueError`` if its encoding of any vocabulary piece or edge-case text differs from SentencePiece's.
        """
        model = PieceModel.parse(serialized)
        control_ids = tuple(
            token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.kind is PieceType.CONTROL
        )
        codec = cls(serialized, model.tokenizer().to_str(), control_ids)
        user_defined = model.texts_of(PieceType.USER_DEFINED)
        texts = [*_EDGE_CASE_TEXTS, *model.texts_of(PieceType.NORMAL), *user_defined]
        probes = (prefix + text for prefix in ["", *user_defined[:1]] for text in texts)
        tokenizer = _load_tokenizer(codec.tokenizer_json)
        reference = _load_processor(serialized)
        for probe in probes:
            if tokenizer.encode(
                probe, add_special_tokens=False
            ).ids != reference.encode(probe):
                raise ValueError(
                    f"the rebuilt tokenizer departs from SentencePiece on {probe!r}"
                )
        return codec

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning doc_id, token_ids, n_tokens and round_trip.

        Null or empty text yields no tokens, and no BOS or EOS token is added. ``round_trip`` is true if the ids decode
        to the original text. It is false only if the model's normaliser changes the text or the text contains a
        literal U+2581 space marker.
        """
        encoded = make_text_udf(
            self._encode_and_check, "token_ids array<int>, round_trip boolean"
        )("text")
        tokens = docs.select("doc_id", encoded.alias("encoded")).select(
            "doc_id", "encoded.*"
        )
        return tokens.select(
            "doc_id",
            "token_ids",
            sf.size("token_ids").cast("long").alias("n_tokens"),
            "round_trip",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode token_ids, returning doc_id and text. Nulls, control tokens and out-of-range ids are skipped."""
        printable_ids = sf.filter(
            "token_ids", lambda token: (token >= 0) & ~token.isin(*self.control_ids)
        )
        decode_udf = make_batched_udf(
            lambda chunk: self._decode(chunk.to_pylist()), "string"
        )
        return encoded.select(
            "doc_id", decode_udf(sf.coalesce(printable_ids, sf.array())).alias("text")
        )

    def parity(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and whether the token ids match SentencePiece's (``agrees``). Encodes each document twice."""
        return docs.select(
            "doc_id", make_text_udf(self._agrees, "boolean")("text").alias("agrees")
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = _load_tokenizer(self.tokenizer_json).encode_batch_fast(
            texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_and_check(self, texts: list[str]) -> list[tuple[list[int], bool]]:
        ids = self._encode(texts)
        return [
            (tokens, decoded == text)
            for tokens, decoded, text in zip(ids, self._decode(ids), texts, strict=True)
        ]

    def _decode(self, ids: list[list[int]]) -> list[str]:
        return _load_tokenizer(self.tokenizer_json).decode_batch(
            ids, skip_special_tokens=False
        )

    def _agrees(self, texts: list[str]) -> list[bool]:
        reference_ids = map(_load_processor(self.serialized).encode, texts)
        return [
            actual == expected
            for actual, expected in zip(self._encode(texts), reference_ids, strict=True)
        ]


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load and cache the tokenizer. On executors, its thread count defaults to ``spark.task.cpus``."""
    if task_context := TaskContext.get():
        os.environ.setdefault("RAYON_NUM_THREADS", str(task_context.cpus()))
    return Tokenizer.from_str(tokenizer_json)


@lru_cache(maxsize=1)
def _load_processor(serialized: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized)
