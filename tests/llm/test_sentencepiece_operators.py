"""SentencePiece encoding and token alignment against the tokenizer libraries."""

import hashlib
import json
import random
from collections import Counter

import numpy as np
import pytest

from cellcover.llm import piece_bpe, token_alignment, token_ids

# Made up for the test: many scripts, odd white space, names of special tokens.
PARTS = ["▁", " ", "  ", "a", "b", "the", "ing", "梦", "東", "\n", "\t", "é", "é", "🎉", "\x00", "\x1c", "\x85", "　", "<s>", "</s>",
         "<0x41>", "<unk>", "�", "0", "12", "...", "=", "----", " the", "aaaa", "​", "<|endoftext|>"]


def odd_texts(seed, n, length=40):
    rng = random.Random(seed)
    return [None, "", " ", "x" * 3000, "word " * 3000, " " * 50] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(length))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=token_ids.tokenizer_file("piece_bpe_32k.model"))


@pytest.mark.parametrize("in_units", [True, False])
def test_last_tokens_give_the_librarys_ids(library, in_units):
    model = piece_bpe.PieceModel(piece_bpe.read_model(token_ids.tokenizer_file("piece_bpe_32k.model")), remember=50)
    model.in_units = in_units
    for text in odd_texts(1, 3000)[1:]:
        ids = model.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
        assert model.decode(ids).decode() == library.decode(library.encode(text))


def test_rows_are_encoded_between_begin_and_end(spark, library):
    texts = odd_texts(2, 60)
    documents = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = token_ids.tokenizer_file("piece_bpe_32k.model")
    found = sorted((r.doc_id, bytes(r.ids), bytes(r.decoded).decode()) for r in piece_bpe.encode_and_decode(documents, path).collect())
    expected = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert found == sorted((i % 50, np.array(ids, "<u4").tobytes(), library.decode(ids)) for i, ids in enumerate(expected))
    assert piece_bpe.encode_and_decode(documents.where("false"), path).count() == 0


def spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def by_brute_force(rows, library):
    from tokenizers import Tokenizer

    file = token_ids.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    names = {i: t for t, i in json.loads(token_ids.read_text(file))["model"]["vocab"].items()}
    byte_of = {c: b for b, c in token_ids.byte_characters().items()}
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = [(i, bytes(byte_of[c] for c in names[i])) for i in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode()) for i in library.encode(text or "") for p in [library.id_to_piece(i)]]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *ends], ends, strict=False))
        counts.update(set(links))
        found.append((doc_id, len(a), len(b), len(ends), links, groups))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return sorted((d, n, m, g, len(x), sum(counts[p] == best[p[0]] for p in x), sum(counts[p] for p in x), t) for d, n, m, g, x, t in found)


def test_alignment_equals_comparing_all_tokens(spark, library, monkeypatch, tmp_path):
    rng = random.Random(3)
    texts = [t and t[:400] for t in odd_texts(3, 80, 25)] + [" ".join(rng.choice(["the", "running", "Übung", "tokens", "été", "of"]) for _ in range(30)) for _ in range(30)]
    rows = list(enumerate(texts)) + [(7, texts[7]), (7, texts[90])]
    monkeypatch.setattr(token_alignment, "AT_ONCE", 500)
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, groups string, a int")
    files = [token_ids.tokenizer_file(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    token_alignment.align(documents, *files).write.parquet(f"{tmp_path}/aligned")
    found = token_alignment.with_link_counts(spark.read.parquet(f"{tmp_path}/aligned"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    expected = by_brute_force(rows, library)
    assert sorted(map(tuple, found.select(columns).collect())) == expected
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    digests = token_alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, digests)) == sorted((*r[:-1], r[-1] and hashlib.sha256(r[-1].encode()).hexdigest()) for r in expected)
    assert token_alignment.align(documents.where("false"), *files).count() == 0
