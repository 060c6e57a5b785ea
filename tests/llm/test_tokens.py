import os
import subprocess
import sys
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from scrubline.llm import pack_sequences, piece_codec, token_shards, word_ids
from scrubline.llm.word_ids import text_encoder, tokenizer_file
from tests.llm.conftest import ODD_TEXTS, passage

PIECES = "piece_bpe_32k.model"


def library_ids(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_the_library(name):
    texts = [*ODD_TEXTS, passage(1), "a\nb \n c\r\nd\u00a0e\u2003f", "end ", " start"]
    for ids, text in zip(text_encoder(tokenizer_file(name))(texts), texts, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() + [0] == library_ids(name, text, 0), repr(text)


def test_words_beyond_the_remembered_ones(monkeypatch):
    monkeypatch.setattr(word_ids, "CHUNK_CHARS", 300)
    encode = word_ids.TextEncoder(tokenizer_file("byte_bpe_50k.json"), 40)
    texts = [passage(k % 7) for k in range(20)]
    assert [np.frombuffer(ids, "<u4").tolist() + [0] for ids in encode(texts)] == [library_ids("byte_bpe_50k.json", t, 0) for t in texts]
    assert len(encode.words) <= 41


@pytest.mark.parametrize(("name", "token", "token_id"), [
    ("byte_bpe_50k.json", "<|endoftext|>", 50256), ("word_bpe_49k.json", "<|startoftext|>", 49406), ("word_bpe_49k.json", "<|endoftext|>", 49407),
])
def test_special_tokens_in_a_text_keep_their_ids(name, token, token_id):
    encode = text_encoder(tokenizer_file(name))
    for text in (token, f"one{token}two", f"one {token} two", f"one\n{token}\ntwo {token}{token}", f"one  {token}\ttwo"):
        ids = np.frombuffer(next(encode([text])), "<u4").tolist()
        assert ids.count(token_id) == text.count(token) and ids + [0] == library_ids(name, text, 0), repr(text)


def test_pieces_equal_the_library_and_decode(documents):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    rows = piece_codec.encode_pieces(documents, tokenizer_file(PIECES)).collect()
    assert len(rows) == documents.count()
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.pieces.ids, "<u4").tolist() == ids, repr(row.text)
        assert row.pieces.decoded == library.decode(ids)


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(1).integers(0, 300, 5000)
    matrix = token_shards.WaveletMatrix.of(values)
    assert (matrix.values() == values).all()
    for i in (0, 1, 511, 512, 513, 4999):
        assert matrix[i] == values[i]
        assert matrix.count(int(values[i]), i) == (values[:i] == values[i]).sum()
    places = np.flatnonzero(values == values[7])
    assert [matrix.find(int(values[7]), k) for k in range(len(places))] == places.tolist()
    assert matrix.count(9999) == 0
    with pytest.raises(IndexError):
        matrix.find(int(values[7]), len(places))


def test_shards_hold_every_document_in_order(spark, documents, empty, scratch, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 200)
    name = tokenizer_file("byte_bpe_50k.json")
    token_shards.write_shards(documents, f"{scratch}/shards", name, 0)
    rows = token_shards.read_documents(spark, f"{scratch}/shards").collect()
    texts = {row.doc_id: row.text for row in documents.collect()}
    assert len(rows) == len(texts)
    start = 0
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        assert row.start == start
        start += row.n_tokens
        assert np.frombuffer(row.ids, "<u4").tolist() == library_ids("byte_bpe_50k.json", texts[row.doc_id], 0)
    token_shards.write_shards(empty, f"{scratch}/none", name, 0)
    assert token_shards.read_documents(spark, f"{scratch}/none").count() == 0


def test_packing_loses_nothing(documents, empty):
    name = tokenizer_file("word_bpe_49k.json")
    rows = pack_sequences.pack(documents, name, end_id=1, room=64).collect()
    parts, sequences = {}, {}
    for row in rows:
        parts.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for row in documents.collect():
        ids = library_ids("word_bpe_49k.json", row.text, 1)
        for piece in parts[row.doc_id]:
            part = ids[piece.start : piece.start + piece.length]
            assert crc32(np.array(part, "<u4").tobytes()) == piece.ids_crc32 and piece.start == 64 * piece.piece
        assert sum(piece.length for piece in parts[row.doc_id]) == len(ids)
    for pieces in sequences.values():
        end = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 64
    assert pack_sequences.pack(empty, name, end_id=1).count() == 0


def test_plan_is_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(2).gamma(2, 400, 20_000).astype(int).clip(1, 4096)
    values, counts = np.unique(lengths, return_counts=True)
    plan = pack_sequences.plan_packing(dict(zip(values.tolist(), counts.tolist(), strict=True)), 4096)
    packed = sum(times * len(pattern) for pattern, times in plan)
    assert packed == len(lengths) and all(sum(pattern) <= 4096 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 4096 + 1


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("a.json", "/somewhere") == os.path.join("/somewhere", "a.json")


def test_a_released_encoder_is_loaded_again():
    path = word_ids.tokenizer_file("byte_bpe_50k.json")
    before = word_ids.text_encoder(path)
    ids = list(before(["one text", None]))
    word_ids.release_encoders()
    assert word_ids.text_encoder(path) is not before
    assert list(word_ids.text_encoder(path)(["one text", None])) == ids


def test_an_encoder_starts_no_threads():
    """Each core of a Spark worker has a task, so threads of one task would hold memory and take time from the others."""
    code = (
        "import os; from scrubline.llm.word_ids import text_encoder, tokenizer_file; "
        "encode = text_encoder(tokenizer_file('word_bpe_49k.json')); before = len(os.listdir('/proc/self/task')); "
        "list(encode(['some words', 'and other words'])); print(len(os.listdir('/proc/self/task')) - before, os.environ['TOKENIZERS_PARALLELISM'])"
    )
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout.split() == ["0", "false"]
