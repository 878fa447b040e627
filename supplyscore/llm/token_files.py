"""Write a corpus as files of token ids, and read them back.

The files hold the ids of all documents in ascending doc_id order, each document
closed by an end id. Ids are cut into blocks that are compressed, checksummed and
decoded independently of each other, so a reader can start anywhere and a damaged block is found.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscore.llm.bpe import vocabulary_path
from supplyscore.llm.id_coder import MAX_ID, decode_blocks, encode_blocks

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 2048
ROW_BYTES = 16 << 20  # text held by one row of a file
KEPT_WORDS = 1_000_000  # about 200 MB
CALL_WORDS = 1000
FILE_COLUMNS = (
    "part int, position int, ids_before long, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
    "blocks binary, block_bytes array<int>, block_crc32 array<long>"
)

# White space that is cut into words in a way that depends on more than one space, and the mark between runs.
SPACE = r"[\pZ\x09-\x0D\x1C-\x1F\x{85}]"
UNEVEN_SPACE = rf"{SPACE} (?:{SPACE}|\z)|\x00"
# Places where a vocabulary of this kind always cuts: letters, digits and other signs stand apart, and so does
# single white space between them. An apostrophe may belong to a short form.
SIGN = r"[^\pL\pN\pZ\x00-\x20'\x7F-\x{A0}]"
CUTS = (
    (rf"(\pL)(\pN|{SIGN})", "\\1\0\\2"),
    (rf"(\pN)(\pL|{SIGN})", "\\1\0\\2"),
    (rf"({SIGN})(\n?)([\pL\pN])", "\\1\0\\2\0\\3"),
)
ONE_PIECE = rf"^(?: ?(?:\pL+|\pN+|{SIGN}+)|\n)$"  # words that are not cut before pairs are merged


def pick(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of 16-bit `values` that `codes` name, one after the other, and their offsets."""
    buffers = [None, pa.py_buffer(2 * offsets), pa.py_buffer(values)]
    slices = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(pa.array(codes))
    ends = np.frombuffer(slices.buffers()[1], np.int64, len(codes) + 1) // 2
    return np.frombuffer(slices.buffers()[2] or b"", "<u2", ends[-1]), ends


def spread(parts: pa.ListArray, encode: Callable[[pa.Array], tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of lists of strings, and their offsets. `encode` gives those of distinct strings."""
    strings = parts.flatten().dictionary_encode()
    ids, offsets = pick(*encode(strings.dictionary), strings.indices.to_numpy())
    return ids, offsets[parts.offsets.to_numpy()]


def byte_letters() -> np.ndarray:
    """The letter (UTF-16) that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = np.zeros(256, "<u2")
    letters[shown] = shown
    letters[letters == 0] = np.arange(256, 512 - len(shown))
    return letters


BYTE_LETTERS = byte_letters()


class IdEncoder:
    """Ids of whole texts by the tokenizers library, which rarely meets a word twice.

    Byte-level vocabularies cut a text before every space that a word follows, so runs
    between spaces can be encoded apart; texts where that does not hold, or that
    contain special tokens, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.word_tokenizer = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self.tokenizer, self.word_tokenizer):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > MAX_ID:
            raise ValueError(f"the file format holds ids below {MAX_ID}")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([UNEVEN_SPACE, *map(re.escape, special)])
        # Splits the ids of many words that are encoded in one call.
        self.word_tokenizer.add_special_tokens(["\0"])
        self.mark = self.word_tokenizer.token_to_id("\0")
        cutter = self.tokenizer.pre_tokenizer
        # Whether words of one piece go to the merging of pairs as they are.
        self.keeps_words = self.tokenizer.normalizer is None and isinstance(cutter, ByteLevel) and not cutter.add_prefix_space
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.offsets = pa.array([], pa.large_string()), np.zeros(0, "<u2"), np.zeros(1, np.int64)

    def learn(self, words: pa.Array) -> np.ndarray:
        """Encode words that were not met before. Returns their places among all words."""
        one_piece = pc.match_substring_regex(words, ONE_PIECE).to_numpy(zero_copy_only=False) & self.keeps_words
        order, places = np.concatenate([np.flatnonzero(one_piece), np.flatnonzero(~one_piece)]), np.empty(len(words), np.int64)
        places[order] = np.arange(len(self.words), len(self.words) + len(words))
        words, n = words.take(pa.array(order)), int(one_piece.sum())
        texts = words.to_numpy(zero_copy_only=False).tolist()
        found = [self.merge("\0".join(texts[i : min(i + CALL_WORDS, n)])) for i in range(0, n, CALL_WORDS)]
        found += [self.cut_and_merge("\0".join(texts[i : i + CALL_WORDS])) for i in range(n, len(texts), CALL_WORDS)]
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        ends = np.cumsum(np.concatenate([sizes for _, sizes in found]))
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + ends])
        return places

    def merge(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one piece each, and how many each word has."""
        letters = BYTE_LETTERS[np.frombuffer(words.encode(), np.uint8)].tobytes().decode("utf-16-le")
        tokens = [*map(self.tokenizer.model.tokenize, letters.split(chr(BYTE_LETTERS[0])))]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), "<u2", sizes.sum()), sizes

    def cut_and_merge(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words, and how many each word has."""
        ids = np.array(self.word_tokenizer.encode_batch_fast([words], add_special_tokens=False)[0].ids, np.int64)
        marks = np.flatnonzero(ids == self.mark)
        return ids[ids != self.mark].astype("<u2"), np.diff(marks, prepend=-1, append=len(ids)) - 1

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > KEPT_WORDS:
            self.forget()
        places = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = self.learn(words.take(pa.array(new)))
        return pick(self.ids, self.offsets, places)

    def encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        for place, cut in CUTS:
            runs = pc.replace_substring_regex(runs, place, cut)
        return spread(pc.split_pattern(runs, "\0"), self.encode_words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as 16-bit integers."""
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, self.whole)
        runs = pc.replace_substring(pc.if_else(whole, "", column), " ", "\0 ")
        ids, offsets = spread(pc.split_pattern(runs, "\0"), self.encode_runs)
        encoded = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            encoded[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u2")
        return encoded


@lru_cache(maxsize=1)
def load_encoder(path: str) -> IdEncoder:
    return IdEncoder(path)


def pack(part: int, position: int, before: int, ids: list[int | None], encoded: list[np.ndarray]) -> tuple:
    """One row of a file: the ids of some documents, cut into coded blocks; `before` counts those of earlier rows."""
    end = np.array([END_ID], "<u2")
    stream = np.concatenate([x for e in encoded for x in (e, end)])
    blocks = encode_blocks([stream[i : i + BLOCK_IDS] for i in range(0, len(stream), BLOCK_IDS)])
    sizes = [len(e) + 1 for e in encoded]
    return part, position, before, len(stream), ids, sizes, b"".join(blocks), [*map(len, blocks)], [*map(zlib.crc32, blocks)]


def unpack(row) -> np.ndarray:
    """All ids of one row. Raises ValueError where a block does not match its checksum."""
    ends = np.cumsum(row.block_bytes)
    blocks = [row.blocks[e - n : e] for e, n in zip(ends, row.block_bytes)]
    if [*map(zlib.crc32, blocks)] != list(row.block_crc32):
        raise ValueError(f"damaged block in part {row.part}, row {row.position}")
    sizes = [min(BLOCK_IDS, row.n_ids - i) for i in range(0, row.n_ids, BLOCK_IDS)]
    return np.concatenate(decode_blocks(blocks, sizes))


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write the ids of all documents below `path`, a folder that must not exist.

    Null and empty texts hold the end id alone. Documents without doc_id come first,
    equal doc_ids in the order of their texts. Other columns are ignored.
    """
    vocabulary = vocabulary or vocabulary_path(name=VOCABULARY)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, position = load_encoder(vocabulary), TaskContext.get().partitionId(), 0
        before = 0
        names = [c.split()[0] for c in FILE_COLUMNS.split(", ")]
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            begin = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= ROW_BYTES or i == len(texts) - 1:
                    row = pack(part, position, before, ids[begin : i + 1], encoder.encode(texts[begin : i + 1]))
                    yield pd.DataFrame([row], columns=names)
                    begin, size, position, before = i + 1, 0, position + 1, before + row[3]

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(n, F.asc_nulls_first("doc_id"))
        .sortWithinPartitions(F.asc_nulls_first("doc_id"), "text")
        .mapInPandas(run, FILE_COLUMNS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids (32-bit little-endian), end ids included.

    `start` is the number of ids of all documents before it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = unpack(row).astype("<u4"), np.cumsum(row.doc_sizes)
                starts = ends - row.doc_sizes
                before = row.part_before + row.ids_before
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                        "start": starts + before,
                        "n_tokens": row.doc_sizes,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                    }
                )

    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    # One row per part, of which there are as many as the writer had partitions.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_before"))
    return files.join(F.broadcast(parts), "part").mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")
