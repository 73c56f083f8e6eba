"""Byte-level BPE encoding and decoding through sentencepiece.

A vocabulary of byte sequences with merge ranks is serialised as a sentencepiece
BPE model: every byte is mapped to one character, pieces are scored by their
negative rank, and normalisation is off.  Texts are split into pre-tokens, each is
encoded on its own, and token ids are the ranks.  Decoding joins the ids' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.sources.tables import read_table

#: How texts are split into pre-tokens: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: The character that stands for byte 0; the others follow.  None is white space or changes in a normal form.
_FIRST = 0x2800
#: Encoded pre-tokens that a task remembers.
REMEMBERED = 200_000
_NONE = np.zeros(0, "<u4")


def load_ranks(path: str) -> list[bytes]:
    """The byte sequences of a rank file (base64, space, rank), in rank order."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: a varint, a float or a length and its bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """Serialise ranked byte sequences as a sentencepiece BPE model with the ranks as ids.

    Message fields: pieces 1 (text 1, score 2, type 3), trainer 2 (kind of model
    3, vocabulary size 4, id of the unknown piece 40 and of unused special pieces
    41-43), normaliser 3 (name 1, dummy prefix 3, extra spaces 4, escaped spaces 5).
    """
    mapped = [_field(1, _characters(p).encode()) + _field(2, -float(i)) for i, p in enumerate(pieces)]
    mapped.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    absent = (1 << 64) - 1
    trainer = _field(3, 2) + _field(4, len(mapped)) + _field(40, len(pieces))
    trainer += b"".join(_field(n, absent) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in mapped) + _field(2, trainer) + _field(3, normaliser)


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTER)


_TO_CHARACTER = {b: _FIRST + b for b in range(256)}


class _Encoded(dict):
    """Ids of pre-tokens as little-endian unsigned 32-bit integers, remembered up to a bound."""

    def __init__(self, model: bytes, pieces: list[bytes]):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {p: i for i, p in enumerate(pieces)}

    def __missing__(self, token: str) -> bytes:
        data = token.encode("utf-8")
        # A pre-token in the vocabulary is one token, even where no merges lead to it.
        known = self.whole.get(data)
        ids = [known] if known is not None else self.processor.encode(_characters(data))
        packed = np.array(ids, dtype="<u4").tobytes()
        if len(self) < REMEMBERED:
            self[token] = packed
        return packed


class ByteBPE:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, pieces: list[bytes], pattern: str = SPLIT_PATTERN):
        self.pieces = pieces
        self.split = regex.compile(pattern).findall
        self.encoded = _Encoded(sentencepiece_model(pieces), pieces)

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a whole text; none for a null or empty one."""
        packed = b"".join(map(self.encoded.__getitem__, self.split(text))) if text else b""
        return np.frombuffer(packed, dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; they need not be whole characters."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def with_tokens(documents: DataFrame, pieces: list[bytes], text: str = "text") -> DataFrame:
    """Add ``tokens``, the ids of the whole text as an array (empty for null).

    Other columns stay; one already named ``tokens`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBPE(pieces)
        for texts in batches:
            # Text by text from the Arrow buffer, so that a batch is never held as Python objects.
            ids = [bpe.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([_NONE, *ids]).view(np.int32)))

    return documents.withColumn("tokens", tokens(F.col(text)))


def with_decoded(encoded: DataFrame, pieces: list[bytes], tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of an array column stand for (empty for null)."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([b"".join([pieces[i] for i in x]) if x is not None else b"" for x in ids], dtype=object)

    return encoded.withColumn("decoded", decoded(F.col(tokens)))


def with_round_trip(documents: DataFrame, pieces: list[bytes], text: str = "text") -> DataFrame:
    """Add ``tokenized``: count and SHA-256 of the ids, and SHA-256 of the decoded bytes.

    The ids are hashed as little-endian unsigned 32-bit integers.  Encoding and
    decoding happen in one pass, so that neither leaves the task.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def tokenized(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBPE(pieces)
        for texts in batches:
            rows = []
            for text in texts:
                ids = bpe.encode(text)
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.withColumn("tokenized", tokenized(F.col(text)))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = load_ranks(os.path.join(folder, MULTILINGUAL_RANKS))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_round_trip(documents, pieces).select("doc_id", "tokenized.*")
