"""Token ids, packed sequences and token files against the tokenizer itself."""

import random
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import packing, token_files
from tidemark.llm.tokens import Encoder, encoder, tokenizer_path
from tidemark.llm.words import text_slices
from tidemark.session import fresh_dir

# Texts made up for the test: odd spaces, names of special tokens, combining letters, and a long one.
TEXTS = [None, "", " ", "One two,  three.\n\nFour", "<|endoftext|> a<|startoftext|>b", "café ́x", "a\x1c b\x85c　d",
         "it's I'LL 12345 6.7", "word " * 9000, "\U0001f642 ok", "Σ ΑΣ", "One two,  three.\n\nFour"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 - i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int").repartition(3)


def expected(name, end_id):
    tokenizer = Encoder(tokenizer_path(name)).tokenizer
    return {100 - i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id], dtype="<u4") for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("name", [packing.WORD_TOKENIZER, token_files.BYTE_TOKENIZER])
def test_known_parts_give_the_ids_of_the_whole_text(name):
    rng = random.Random(2)
    letters = [" ", "  ", "\n", "\t", "a", "B", "é", "́", "1", "!", "'s", "\x1c", " ", "<|endoftext|>", "中", ".", "#", "-", "\u0338"]
    encoder = Encoder(tokenizer_path(name))
    for text in ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(2000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_of_a_byte_tokenizer_need_only_its_model():
    encoder = Encoder(tokenizer_path(token_files.BYTE_TOKENIZER))
    tokenizer, encoder.tokenizer = encoder.tokenizer, None
    text = "One" + "".join(f" {chr(c)} Wo{chr(c)}rd" for c in range(0xC0, 0x100) if chr(c).isalpha())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_sequences_hold_every_token_once(docs):
    want = expected(packing.WORD_TOKENIZER, 1)
    rows = packing.pack_documents(docs, tokenizer_path(packing.WORD_TOKENIZER)).collect()
    for doc_id, ids in want.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert b"".join(bytes(r["ids"]) for r in pieces) == ids.tobytes()
        assert [r["length"] for r in pieces[:-1]] == [4096] * (len(pieces) - 1)
        assert [r["start"] for r in pieces] == [4096 * k for k in range(len(pieces))]
    at = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 4096


def test_best_two_fit_is_tight_and_replaces_a_small_piece():
    sequence, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert len(set(sequence)) == 2 and sequence[0] == sequence[2] == sequence[3]
    lengths = np.random.default_rng(4).integers(1, 2500, 5000)
    sequence, offset = packing.best_two_fit(lengths)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 4096 and len(used) <= np.ceil(lengths.sum() / 4096) + 1
    assert (np.bincount(sequence, offset + lengths * 0 == 0) == 1).all()


def test_token_files_round_trip(spark, docs):
    want = expected(token_files.BYTE_TOKENIZER, 2)
    path = token_files.write_token_files(docs, fresh_dir(spark, "token-files"), tokenizer_path(token_files.BYTE_TOKENIZER), 2)
    stored = token_files.read_token_files(spark, path)
    assert {r["doc_id"]: r["ids"] for r in stored.collect()} == {i: ids.tolist() for i, ids in want.items()}
    start = 0
    for r in sorted(token_files.token_digests(stored).collect(), key=lambda r: r["doc_id"]):
        ids = want[r["doc_id"]]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.read_token_files(spark, path, [95, 12345]).select("doc_id").collect() == [(95,)]


def test_an_empty_table_packs_and_stores_nothing(spark, docs):
    nothing = docs.where(F.lit(False))
    assert packing.pack_documents(nothing, tokenizer_path(packing.WORD_TOKENIZER)).count() == 0
    path = token_files.write_token_files(nothing, fresh_dir(spark, "token-files"), tokenizer_path(token_files.BYTE_TOKENIZER), 2)
    assert token_files.token_digests(token_files.read_token_files(spark, path)).count() == 0


def test_a_worker_frees_its_encoders_when_other_operators_read_texts():
    held = weakref.ref(encoder(tokenizer_path(packing.WORD_TOKENIZER)))
    assert held() is not None
    assert [part.num_rows for part in text_slices(pa.record_batch({"text": ["one two", None]}))] == [2]
    assert held() is None
