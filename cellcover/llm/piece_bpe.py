"""SentencePiece BPE by a table of last tokens, and decoding back to text.

BPE gives every prefix of a text one encoding, so one last token. An automaton
finds the tokens that end at each character; the last one is that which may
stand after the last token of the prefix before it. Whether two tokens may be
neighbours depends on them alone: replaying their merges shows whether a merge
across their border would have come first. The ids are then read off the table
from the end of the text backwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover.llm.staging import read_table
from cellcover.llm.token_ids import Remembered, tokenizer_file

SPACE = "▁"
#: What a text is cut into if no token holds a space after another character.
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")
NEVER = float("inf")


class PieceModel:
    """A BPE model of the sentencepiece library, read from its file's bytes.

    The model has to use identity normalisation with a space put before the
    text, and byte fallback, so that no text is changed or lost.
    """

    def __init__(self, data: bytes, remember: int = 350_000):
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto.FromString(data)
        rules, kinds = model.normalizer_spec, pb.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != pb.TrainerSpec.BPE or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or not rules.escape_whitespaces):
            raise ValueError("not a BPE model with identity normalisation, a leading space and byte fallback")
        pieces = model.pieces
        self.begin, self.end = (next(i for i, p in enumerate(pieces) if p.piece == x) for x in ("<s>", "</s>"))
        self.bytes_of = [b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode() for p in pieces]
        self.byte_ids = [0] * 256
        for i, p in enumerate(pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(p.piece[3:5], 16)])
        self.text_of = {i: p.piece for i, p in enumerate(pieces) if p.type == kinds.NORMAL}
        self.rank = {p.piece: -p.score for p in pieces if p.type == kinds.NORMAL}
        self.tokens = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        for i, text in self.text_of.items():
            if self.merges_whole(text):
                self.tokens.add_word(text, (i, len(text)))
        self.tokens.make_automaton()
        self.in_units = not any(re.search(f"[^{SPACE}]{SPACE}", x) for x in self.rank)
        self.spines = {i: (self.spine(text, 1), self.spine(text, 0)) for i, text in self.text_of.items()}
        self.neighbours = Remembered(self.may_follow, 4_000_000)
        self.units = Remembered(self.unit_ids, remember)

    def merges_whole(self, text: str) -> bool:
        """Whether merging a token's own characters gives the token; keeps the
        two halves of its last merge."""
        parts = list(text)
        while len(parts) > 1:
            found = min((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if found[0] == NEVER:
                return False
            i = found[1]
            if len(parts) == 2:
                self.halves[text] = (parts[0], parts[1])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return True

    def spine(self, text: str, side: int) -> list[tuple[str, float]]:
        """What the token's last merges made at its border, from one character
        up to all of it, each with its rank."""
        parts = [text]
        while parts[-1] in self.halves:
            parts.append(self.halves[parts[-1]][side])
        return [(x, self.rank[x]) for x in reversed(parts)]

    def may_follow(self, pair: int) -> bool:
        """Whether no merge comes first across the border of two tokens."""
        first, second = divmod(pair, len(self.bytes_of))
        left, right = self.spines[first][0], self.spines[second][1]
        i = j = 0
        while True:
            across = self.rank.get(left[i][0] + right[j][0], NEVER)
            before = left[i + 1][1] if i + 1 < len(left) else NEVER
            after = right[j + 1][1] if j + 1 < len(right) else NEVER
            # Of equal ranks the one further left comes first.
            if before <= across and before <= after and before < NEVER:
                i += 1
            elif across <= after:
                return across == NEVER
            else:
                j += 1

    def last_tokens(self, text: str) -> list[int]:
        """The last token of each prefix; -1 for a character without a token."""
        last, neighbours, n = [-1] * (len(text) + 1), self.neighbours, len(self.bytes_of)
        for at, (token, length) in self.tokens.iter(text):
            if last[at + 1] < 0:
                before = last[at + 1 - length]
                if before < 0 or neighbours[before * n + token]:
                    last[at + 1] = token
        return last

    def unit_ids(self, text: str) -> bytes:
        last, at, found = self.last_tokens(text), len(text), []
        while at:
            token = last[at]
            if token < 0:
                found += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                found.append(token)
                at -= len(self.text_of[token])
        return array("I", found[::-1]).tobytes()

    def encode(self, text: str) -> bytes:
        """Packed little-endian unsigned 32-bit ids, without begin and end."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        return b"".join([self.units[x] for x in UNIT.findall(text)]) if self.in_units else self.unit_ids(text)

    def decode(self, ids: bytes) -> bytes:
        """The text that the ids stand for, in UTF-8, without the space that
        encoding put before it."""
        text = b"".join([self.bytes_of[x] for x in np.frombuffer(ids, "<u4").tolist()])
        return text[1:] if text[:1] == b" " else text


@lru_cache(maxsize=1)
def worker_model(data: bytes) -> PieceModel:
    """One model per Python worker, kept between its tasks."""
    return PieceModel(data)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_and_decode(documents: DataFrame, model: str) -> DataFrame:
    """doc_id, ids (packed unsigned 32-bit ints, between the begin and end id)
    and decoded (the text that the ids stand for, in UTF-8) of each text.

    Null and empty texts have the begin and end id only. A text that holds
    U+2581 decodes with spaces in its place, since the model writes spaces so.
    Repeated rows are encoded one by one; other columns are ignored.
    """
    data = documents.sparkSession.sparkContext.broadcast(read_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_model(data.value)
        begin, end = (x.to_bytes(4, "little") for x in (pieces.begin, pieces.end))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [begin + pieces.encode(text) + end for text in part[1].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part[0], pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    ).mapInArrow(run, "doc_id long, ids binary, decoded binary")


def round_trip(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document; the digests of its ids and text."""
    found = encode_and_decode(read_table(spark, folder, "documents"), model or tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
