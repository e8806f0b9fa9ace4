"""Packing, token files and BPE against the tokenizer libraries themselves."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcover.llm import addressable_codes, byte_bpe, packing, token_ids

# Made up for the test: odd white space, special-token strings, many scripts.
ODD_TEXTS = [
    None, "", " ", "  two  spaces \n\n and\tlines ", "it's we'll 12 345 ... !!", "<|endoftext|> as text",
    "Grüße aus Köln, 東京 と Москва 🎉🎉", "a b  c 　d", "x" * 5000, "word " * 3000, "\x1c \x85 end ", "\r\n \r\n x",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra", i) for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "again", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length long")


def library_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_ids.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_cached_ids_equal_the_librarys():
    encode = token_ids.text_encoder(token_ids.read_text(token_ids.tokenizer_file("byte_bpe_50k.json")), remember=5)
    assert [np.frombuffer(encode(t or ""), "<u4").tolist() for t in ODD_TEXTS] == library_ids(ODD_TEXTS)


def test_pieces_are_packed_gapless_and_close_to_the_least_number(spark, documents):
    pieces = packing.token_pieces(documents, token_ids.tokenizer_file("byte_bpe_50k.json"), capacity=64, keep_ids=True)
    packed = packing.pack(pieces, capacity=64).toPandas()
    expected = library_ids([r.text for r in documents.orderBy("doc_id").collect()])
    assert packed.length.sum() == sum(len(x) + 1 for x in expected)
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert rows.length.sum() <= 64
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 64) + 1
    own = packed[packed.doc_id == 9].sort_values("piece")
    ids = [*library_ids([ODD_TEXTS[9]])[0], 2]
    assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
    assert (own.length.iloc[1:] == 64).all()
    assert own.ids_crc32.tolist() == [
        zlib.crc32(np.array(ids[a : a + n], "<u4").tobytes()) for a, n in zip(own.start, own.length, strict=True)]
    whole = packing.sequences(packing.pack(pieces, capacity=64)).toPandas()
    assert (whole.ids.map(len) == 4 * whole.n_tokens).all() and whole.n_tokens.sum() == packed.length.sum()


def test_fullest_combination_matches_trying_all():
    rng = random.Random(5)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        room = rng.randint(1, 60)
        counts = {x: lengths.count(x) for x in lengths}
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums if s + x <= room}
        used = packing.fullest(counts, room)
        assert sum(k * n for k, n in used.items()) == max(sums)
        assert all(n <= counts[k] for k, n in used.items())


def test_no_documents_give_no_sequences(spark, documents):
    none = documents.where("false")
    pieces = packing.token_pieces(none, token_ids.tokenizer_file("byte_bpe_50k.json"))
    assert packing.pack(pieces).count() == 0
    segments = addressable_codes.token_segments(none, token_ids.tokenizer_file("byte_bpe_50k.json"))
    assert addressable_codes.read_segments(segments).count() == 0


def test_any_token_of_a_segment_is_found_without_decoding():
    rng = random.Random(3)
    parts = [[rng.choice([rng.randrange(256), rng.randrange(50_000), rng.randrange(1 << 32)]) for _ in range(n)] for n in (0, 7, 2000, 1)]
    data = addressable_codes.write_segment([4, 5, 5, 9], [np.array(p, "<u4").tobytes() for p in parts])
    segment = addressable_codes.Segment(data)
    flat = [x for p in parts for x in p]
    assert segment.doc_ids.tolist() == [4, 5, 5, 9] and segment.lengths.tolist() == [0, 7, 2000, 1]
    assert segment.tokens().tolist() == flat
    assert [segment.token(i) for i in range(len(flat))] == flat


def test_token_files_place_documents_in_id_order(spark, documents):
    segments = addressable_codes.token_segments(
        documents, token_ids.tokenizer_file("byte_bpe_50k.json"), segment_tokens=50)
    found = addressable_codes.read_segments(segments).orderBy("start").toPandas()
    texts = [r.text for r in documents.orderBy("doc_id").collect()]
    ids = [[*x, 0] for x in library_ids(texts)]
    assert found.doc_id.tolist() == sorted(found.doc_id)
    assert found.n_tokens.tolist() == [len(x) for x in ids]
    assert found.start.tolist() == [0, *np.cumsum([len(x) for x in ids])[:-1]]
    assert found.ids_crc32.tolist() == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]


def tiktoken_encoding(name):
    import tiktoken

    ranks = byte_bpe.read_ranks(token_ids.read_text(token_ids.tokenizer_file(name)))
    return tiktoken.Encoding("own", pat_str=token_ids.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_sentencepiece_gives_the_vocabularys_ids(spark, documents, name):
    path, encoding = token_ids.tokenizer_file(name), tiktoken_encoding(name)
    found = byte_bpe.decode(byte_bpe.encode(documents, path), path).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_stored_documents_round_trip(spark, sf_dir):
    encoding = tiktoken_encoding("byte_bpe_multi_50k.tiktoken")
    texts = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    for row in byte_bpe.round_trip(spark, sf_dir).join(texts, "doc_id").where(F.col("doc_id") % 7 == 0).collect():
        ids = encoding.encode_ordinary(row.text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
