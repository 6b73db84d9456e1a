"""Token files give back every id, and find ids where a plain search finds them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from rows import no_documents, odd_documents, save
from tokenizers import Tokenizer

from voltaic.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tf.TOKENIZER)
ODD_TEXTS = ["It's the 're' 12,5 x\ty\x0bz\x0cq", "a\x1cb \x85c\xa0d <|endoftext|>x", " ́abc ΑΣ Σ İİ", "é é Über, NAÏVE!! straße?!x",
             "ªµº 日本語 \U0001f600\U0001f600 a\U0001f600b", "wort.wort d'or 3rd _x_", ""]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encode_like_whole_texts(plain):
    words = tf.WordIds(PATH)
    rng = random.Random(1)
    letters = "abcdefABCäöÉÑß.,!?'- 12\n"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=200)) for _ in range(200)]
    for text in texts:
        assert np.frombuffer(words.text(text.encode()), words.dtype).tolist() == plain(text)[:-1]


def test_only_the_marks_after_letters_are_split(plain):
    words, split = tf.WordIds(PATH), []
    encode = words.encode
    words.encode = lambda word: split.append(word) or encode(word)
    text = "wort### Maß$$$ wort%&* naïve### x###"
    assert np.frombuffer(words.text(text.encode()), words.dtype).tolist() == plain(text)[:-1]
    assert split == [b"###", b"$$$", b"%&*"]


@pytest.mark.parametrize("n, size", [(1, 5), (64, 2), (1000, 300), (130, 1)])
def test_shard_answers_equal_a_plain_search(n, size):
    ids = np.random.default_rng(n).integers(0, size, n).astype("<u2")
    shard = tf.TokenShard(tf.shard_bytes(3, [5, None], [1, n - 1], ids, 9) + b"\n")
    assert shard.number == 3 and shard.tokens().tolist() == ids.tolist() == shard.access(range(n)).tolist()
    for token in {0, 1, size - 1, size, 511, 512}:
        assert shard.locate(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert shard.count(token, n // 3, n // 2) == np.count_nonzero(ids[n // 3:n // 2] == token)


def test_files_hold_all_documents_in_order(spark, tmp_path, plain):
    docs = odd_documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string"))
    tf.write_tokens(docs, f"{tmp_path}/tokens", PATH, shard_tokens=500)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    want, start = [], 0
    for r in rows:
        ids = plain(r.text)
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert [tuple(r) for r in tf.read_documents(spark, f"{tmp_path}/tokens").orderBy("start").collect()] == want
    token = plain("word")[0]
    found = sorted(map(tuple, tf.find_token(spark, f"{tmp_path}/tokens", token).collect()), key=str)
    assert found == sorted(((r.doc_id, k) for r in rows for k, t in enumerate(plain(r.text)) if t == token), key=str)


def test_whole_table_and_empty_table(spark, tmp_path, plain):
    docs = odd_documents(spark)
    assert tf.index_tokens(spark, save(docs, tmp_path / "a")).count() == docs.count()
    assert tf.index_tokens(spark, save(no_documents(spark), tmp_path / "b")).count() == 0
