"""Token ids, token files and packing: equal to plain encoding, exact round trips, best cuts."""

import io
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from lograft.llm import packing, token_store, tokens
from lograft.llm.storage import open_file, shared_folder
from lograft.llm.tokens import Encoder

TEXTS = ["", " ", "a  b", "a \n b\t\tc  d ", "x  y 's it's", "\n\n\nq", "a\x1c b", "é  z", "<b> 12,3  4", "  lead", "trail  ",
         "a\r\n\r\nb", "日本 語　　x", "'s 's  's", "3. a1, b", "it's, x.", "a. b .", " ,", ".", "one two. one, two! One", "<|endoftext|>"]
ROWS = [(i * 5 - 10, t, "z") for i, t in enumerate([*TEXTS, None, "word " * 9000, "x" * 5000, "A sentence here. " * 3000])]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("remembered", [0, 12, 1 << 19])
def test_ids_equal_plain_encoding(vocabulary, plain, remembered):
    encode = Encoder(vocabulary, remembered)
    for text in TEXTS * 2:
        assert encode(text).tolist() == plain(text), text


@pytest.mark.parametrize("at_once", [1, 300, 1 << 23])
def test_many_texts_at_once_equal_plain_encoding(vocabulary, plain, at_once, monkeypatch):
    monkeypatch.setattr(tokens, "AT_ONCE", at_once)
    # Made-up texts of characters on which words and white space border in every way.
    random = np.random.default_rng(5)
    some = [*"  \n\t\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000ab's.,!-1é²ж日…”", "'s", "it", "the", " a"]
    texts = ["".join(random.choice(some, n)) for n in random.integers(0, 30, 4000)]
    texts[5:5], texts[-1:] = [None, "", None], ["end", "", None]
    encode = Encoder(vocabulary)
    for array in (pa.array(texts), pa.array(texts, pa.large_string()), pa.array(["cut", *texts, "off"])[1:-1]):
        assert [ids.tolist() for ids in encode.encode_all(array)] == [plain(t) for t in texts]
    assert list(encode.encode_all(pa.array([], pa.string()))) == []


def test_a_word_of_many_texts_is_encoded_once(vocabulary, monkeypatch):
    encode, asked = Encoder(vocabulary, 0), []
    once = encode._encode
    monkeypatch.setattr(encode, "_encode", lambda word: asked.append(word) or once(word))
    assert len(list(encode.encode_all(pa.array(["new words, new", "other words"] * 50)))) == 100
    assert sorted(asked) == [b" new", b" words", b",", b"new", b"other"]


def test_token_files(spark, vocabulary, plain):
    docs = spark.createDataFrame(ROWS + [ROWS[3], (None, "no id", "z")], "doc_id bigint, text string, ids string")
    files = token_store.save_documents(docs, vocabulary, shared_folder(spark, "test"), end_id=0)
    rows = sorted(token_store.load_documents(files).collect(), key=lambda r: r.start)
    expected = sorted(ROWS + [ROWS[3]], key=lambda r: r[0])
    assert [r.doc_id for r in rows] == [None, *(r[0] for r in expected)]
    start = 0
    for row, text in zip(rows, ["no id", *(r[1] for r in expected)]):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, [*plain(text), 0])
        start += len(ids)
    with open_file(files.first().file) as source:
        assert [i for i, _, _ in token_store.read_tokens(source, [5, 0, 7])] == [0, 5, 5]
        source.seek(0)
        whole = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
        assert whole == b"".join(ids.tobytes() for _, _, ids in token_store.read_tokens(source))
    empty = token_store.save_documents(docs.limit(0), vocabulary, shared_folder(spark, "test"))
    assert token_store.load_documents(empty).count() == 0


def test_damaged_frame_is_noticed():
    out = io.BytesIO()
    token_store.write_tokens(out, [(1, np.arange(50)), (2, np.arange(50, 90))], 2)
    data = bytearray(out.getvalue())
    assert [ids.tolist() for _, _, ids in token_store.read_tokens(io.BytesIO(data))] == [list(range(50)), list(range(50, 90))]
    frames = np.frombuffer(data[-9 - 3 * 12:-9], token_store.FRAME).copy()
    frames["checksum"][1] ^= 1
    data[-9 - 3 * 12:-9] = frames.tobytes()
    with pytest.raises(ValueError, match="document 2"):
        list(token_store.read_tokens(io.BytesIO(data)))


def cut_cost(positions, penalties, chain, size):
    lengths = [positions[j] - positions[i] for i, j in itertools.pairwise(chain)]
    if any(n > size for n in lengths):
        return float("inf")
    return sum(0 if n & n - 1 == 0 else size - n for n in lengths) + sum(penalties[j] for j in chain[1:])


def test_best_cuts_cost_no_more_than_any_others(monkeypatch):
    monkeypatch.setattr(packing, "GRID", 1)
    random = np.random.default_rng(3)
    for _ in range(60):
        positions = np.concatenate(([0], np.cumsum(random.integers(1, 9, 10))))
        penalties = random.integers(0, 4, 11).astype(float)
        inner = range(1, 10)
        best = min(cut_cost(positions, penalties, (0, *some, 10), 16) for n in range(10) for some in itertools.combinations(inner, n))
        assert cut_cost(positions, penalties, packing.best_cuts(positions, penalties, 16), 16) == best


@pytest.mark.parametrize("stretch", [5000, 1 << 19])
def test_packing(spark, vocabulary, plain, stretch, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", stretch)
    documents = [(i, np.array([*plain(t), 1], "<u2")) for i, t, _ in ROWS]
    pieces = list(packing.pack(documents, packing.sentence_marks(vocabulary), 2048, 4.0, 16.0))
    together = {}
    for doc_id, start, ids, total, sequence, offset in pieces:
        assert start == sum(map(len, together.setdefault(doc_id, [])))
        together[doc_id].append(ids)
    assert {i: np.concatenate(p).tolist() for i, p in together.items()} == {i: ids.tolist() for i, ids in documents}
    lengths = []
    for _, group in itertools.groupby(pieces, key=lambda p: p[4]):
        at = 0
        for piece in group:
            assert piece[5] == at
            at += len(piece[2])
        lengths.append(at)
    assert max(lengths) <= 2048
    # A sequence whose length is a power of two needs no padding.
    assert sum(2048 - n for n in lengths[:-1] if n & n - 1) < 0.02 * sum(lengths)


def test_packing_a_table(spark, vocabulary, plain):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, start string")
    rows = packing.pack_documents(docs, vocabulary).collect()
    for doc_id, text, _ in ROWS:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert zlib.crc32(b"".join(r.ids for r in own)) == zlib.crc32(np.array([*plain(text), 1], "<u4").tobytes())
        assert {r.doc_tokens for r in own} == {len(plain(text)) + 1}
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
