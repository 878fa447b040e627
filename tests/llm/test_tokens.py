"""Token ids against the tokenizers library, and exact round trips of the range coder and the files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from supplyscore.llm.bpe import encode_texts, vocabulary_path
from supplyscore.llm.id_coder import decode_blocks, encode_blocks, foresee
from supplyscore.llm.token_files import END_ID, VOCABULARY, IdEncoder, read_token_files, write_token_files
from supplyscore.sources.storage import run_dir

TEXTS = [
    "Hello World, it's 2024!", "a  b \n c   d ", " \n", "x   ", "ΑΣ ΣΑΣ İstanbul\x1c\x1d x\x85y", "é Ǆ ﬁ 12³½ don't I'LL 'S",
    "<|endoftext|>hello <|startoftext|> ", "日本語テキスト 😀😀 ß", "\x00a\x01 b", "", None, "word " * 3000, "á ́b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 13, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (0, TEXTS[0], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)


def test_bpe_equals_the_library(docs):
    library = Tokenizer.from_file(vocabulary_path())
    got = sorted((str(r.doc_id), r.ids, r.decoded) for r in encode_texts(docs).collect())
    expected = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((str(r.doc_id), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert got == sorted(expected)


def test_token_files_hold_all_ids_in_order(spark, docs):
    path = run_dir(spark, "test-token-files")
    write_token_files(docs, path)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    start = 0
    stored = read_token_files(spark, path).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert len(stored) == len(rows)
    for got, row in zip(stored, rows):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, END_ID]
        assert (got.doc_id, got.start, got.n_tokens) == (row.doc_id, start, len(ids))
        assert zlib.crc32(got.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_encoded_apart_give_the_ids_of_whole_texts():
    encoder, random = IdEncoder(vocabulary_path(name=VOCABULARY)), np.random.default_rng(1)
    signs = [*"  \n\t\r\0'.,;!-_aZst19", "'ll", "é", "é", "́", "²", "½", "日", "。", "😀", "\x1c", "\x7f", "\x85", "\xa0", "\u200b", "\u2028", "\u3000"]
    texts = ["".join(random.choice(signs, n)) for n in random.integers(0, 12, 20000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, a, b in zip(texts, encoder.encode(texts), whole, strict=True) if a.tolist() != b.ids]
    assert not wrong


def test_parts_of_words_are_encoded_once():
    encoder = IdEncoder(vocabulary_path(name=VOCABULARY))
    encoder.encode(["ab12.\ncd é7"])
    known = len(encoder.words)
    again = ["12ab.\ncd12 é.\ncd", "ab7cd.\n12"]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in again]
    assert [ids.tolist() for ids in encoder.encode(again)] == whole
    assert len(encoder.words) == known


def test_damaged_block_is_found(spark, docs):
    from pyspark.sql import functions as F

    path = run_dir(spark, "test-damaged-file")
    write_token_files(docs, f"{path}/whole")
    turned = F.concat(F.expr("substring(blocks, 1, length(blocks) - 1)"), F.unhex(F.lit("5A")))
    spark.read.parquet(f"{path}/whole").withColumn("blocks", turned).write.parquet(f"{path}/damaged")
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, f"{path}/damaged").collect()


def test_range_coder_round_trip():
    random = np.random.default_rng(0)
    blocks = [random.integers(0, 2**k, random.integers(0, 300)) for k in random.integers(0, 17, 200)]
    blocks += [np.zeros(0, int), np.zeros(3000, int), np.arange(65536), np.tile([5, 70, 900], 700)]
    coded = encode_blocks(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, decode_blocks(coded, [*map(len, blocks)]), strict=True))
    assert len(coded[-1]) < 300  # a pattern is learnt


def test_predictions_are_found_for_all_steps_at_once():
    random = np.random.default_rng(3)
    slots, ids = random.integers(0, 9, (5, 400)).astype(np.uint16), random.integers(0, 3, (5, 400)).astype(np.uint16)
    trust, is_right = foresee(slots, ids)
    for row in range(5):
        table: dict[int, tuple[int, int]] = {}  # slot: predicted id, trust in it
        for step, (slot, now) in enumerate(zip(slots[row].tolist(), ids[row].tolist())):
            guess, held = table.get(slot, (0, 0))
            assert (trust[row, step], is_right[row, step]) == (held, guess == now)
            table[slot] = now, 1 + (guess == now)


def test_frequent_ids_need_few_bits():
    """Ids in random order, so that only their frequencies tell anything: little above their entropy and one mention of each."""
    chances = 1 / np.arange(1, 201)
    chances /= chances.sum()
    names = np.random.default_rng(2).permutation(50_000)[:200]
    blocks = [np.random.default_rng(i).choice(names, 2048, p=chances) for i in range(20)]
    coded = encode_blocks(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, decode_blocks(coded, [2048] * 20), strict=True))
    bits = 8 * sum(map(len, coded)) / (20 * 2048)
    assert bits < -(chances * np.log2(chances)).sum() + 200 * 16 / 2048 + 0.5
    assert bits < 8 * sum(len(zlib.compress(b.astype("<u2").tobytes(), 9)) for b in blocks) / (20 * 2048)


def test_empty_table(spark, docs):
    empty, path = docs.where("false"), run_dir(spark, "test-no-tokens")
    write_token_files(empty, path)
    assert read_token_files(spark, path).count() == 0 and encode_texts(empty).count() == 0
