"""Byte-level BPE by a sentencepiece model made from the vocabulary alone.

The ranks of a byte-level BPE become a sentencepiece BPE model: each token's
bytes are mapped to characters, its score is its negative rank, and texts are
not normalised. The model merges the same pairs in the same order, so each
pre-token of the split pattern gets the vocabulary's own ids; decoding maps
the ids back to their bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover.llm.staging import read_table
from cellcover.llm.token_ids import WordEncoder, read_text, tokenizer_file

#: Byte b is the character U+0100 + b: 256 letters that no model treats as space.
CHARACTERS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(lines: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 token and rank on each line."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i + 1 is the i-th rank."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        piece = "".join(map(CHARACTERS.__getitem__, token))
        model.pieces.add(piece=piece, score=-float(rank), type=pb.ModelProto.SentencePiece.NORMAL)
    return model.SerializeToString()


class Codec:
    """Encodes texts to packed little-endian unsigned 32-bit ids, and back.

    Each match of the split pattern is encoded on its own; one that is itself
    in the vocabulary is that token.
    """

    def __init__(self, lines: str):
        self.ranks = read_ranks(lines)

    @cached_property
    def encode(self) -> Callable[[str], bytes]:
        from sentencepiece import SentencePieceProcessor

        ranks = self.ranks
        merge = SentencePieceProcessor(model_proto=model_bytes(ranks)).encode
        of_piece = np.array([0, *sorted(ranks.values())], dtype="<u4")

        def of_pre_token(word: str) -> bytes:
            data = word.encode()
            if (rank := ranks.get(data)) is not None:
                return rank.to_bytes(4, "little")
            return of_piece[merge(data.decode("latin-1").translate(CHARACTERS))].tobytes()

        return WordEncoder(of_pre_token, remember=350_000).encode

    @cached_property
    def bytes_of(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join([self.bytes_of[x] for x in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def worker_codec(lines: str) -> Codec:
    """One codec per Python worker, kept between its tasks."""
    return Codec(lines)


def _encoded(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [codec.encode(text) for text in batch[1].to_pylist()]
    return pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.binary())], ["doc_id", "ids"])


def _decoded(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [codec.decode(ids) for ids in batch[1].to_pylist()]
    return pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(found, pa.binary())], ["doc_id", "ids", "decoded"])


def _apply(df: DataFrame, vocabulary: str, schema: str, *steps: Callable) -> DataFrame:
    """Apply the steps to each batch in one Python worker."""
    lines = df.sparkSession.sparkContext.broadcast(read_text(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(lines.value)
        for batch in batches:
            for step in steps:
                batch = step(codec, batch)
            yield batch

    return df.mapInArrow(run, schema)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ids (packed unsigned 32-bit ints) of each text; null texts
    are empty and have no ids."""
    return _apply(_texts(documents), vocabulary, "doc_id long, ids binary", _encoded)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, the ids, and the bytes that they stand for."""
    return _apply(encoded.select("doc_id", "ids"), vocabulary, "doc_id long, ids binary, decoded binary", _decoded)


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """What `decode` returns for what `encode` does, in one pass: half as many
    Python workers hold a vocabulary and its remembered words."""
    return _apply(_texts(documents), vocabulary, "doc_id long, ids binary, decoded binary", _encoded, _decoded)


def round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; the digests of its ids and bytes."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = encode_and_decode(read_table(spark, folder, "documents"), vocabulary)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
