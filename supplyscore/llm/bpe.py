"""Encode and decode texts with a word-level byte-pair vocabulary.

Each short word is held as an array of part boundaries beside an array of the
merge ranks of adjacent parts. The smallest rank is found by a scan, its boundary
is deleted and the two neighbouring ranks are refreshed, until no pair merges.
Words repeat, so each worker keeps the encoded form of recent words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from array import array
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from supplyscore.llm.corpus import map_texts

VOCABULARY = "word_bpe_49k.json"
NO_RANK = 1 << 30
NO_MERGE = (0, NO_RANK)
KEPT_WORDS = 200_000
# The characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def little_endian(ids: array) -> bytes:
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class WordBpe:
    """The vocabulary of one tokenizer file, with the words it has met."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.suffix = model["end_of_word_suffix"] or ""
        # A merge is known by its text and by where that text is cut: text -> (cut, rank).
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {a + b: (len(a), rank) for rank, (a, b) in enumerate(pairs)}
        self.letters = byte_letters()
        self.pieces = regex.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"
        )
        self.marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.spaces = re.compile(f"[{SPACE}]+")
        self.words: dict[str, tuple[bytes, str]] = {}
        self.runs: dict[str, tuple[bytes, str]] = {}

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one word, by repeated merging of the pair with the smallest rank."""
        text = "".join([self.letters[b] for b in word.encode()])
        bounds = [*range(len(text)), len(text) + len(self.suffix)]
        text += self.suffix
        merges = self.merges

        def rank(i: int) -> int:
            """Rank of the pair of parts that meet at bounds[i + 1]."""
            cut, found = merges.get(text[bounds[i] : bounds[i + 2]], NO_MERGE)
            return found if cut == bounds[i + 1] - bounds[i] else NO_RANK

        # Single letters can only be cut in one place; the last pair also holds the word end.
        ranks = [merges.get(text[i : i + 2], NO_MERGE)[1] for i in range(len(bounds) - 3)]
        if len(bounds) > 2:
            ranks.append(rank(len(bounds) - 3))
        while ranks and (lowest := min(ranks)) < NO_RANK:
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]

    def known_word(self, word: str) -> tuple[bytes, str]:
        """The word's ids as little-endian 32-bit integers, and its decoded form."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            tokens = self.encode_word(word)
            found = self.words[word] = little_endian(array("I", [self.ids[t] for t in tokens])), " ".join(tokens)
        return found

    def known_run(self, run: str) -> tuple[bytes, str]:
        """As `known_word`, for a run of characters without white space; it may hold several words."""
        found = self.runs.get(run)
        if found is None:
            if len(self.runs) >= KEPT_WORDS:
                self.runs.clear()
            text = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
            parts = [self.known_word(w) for w in self.pieces.findall(text)]
            found = self.runs[run] = b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts])
        return found

    def plain(self, text: str) -> list[tuple[bytes, str]]:
        """Encoded runs of a text without special tokens."""
        get, known = self.runs.get, self.known_run
        return [get(r) or known(r) for r in self.spaces.split(text) if r]

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Ids of a whole text as bytes, and the decoded text. Null counts as empty."""
        if not text:
            return b"", ""
        if self.marks is None or not self.marks.search(text):
            parts = self.plain(text)
        else:
            parts, at = [], 0
            for mark in self.marks.finditer(text):
                parts += self.plain(text[at : mark.start()])
                parts.append((little_endian(array("I", [self.special[mark[0]]])), mark[0]))
                at = mark.end()
            parts += self.plain(text[at:])
        return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts])


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    """The tokenizer of a file, loaded once in each worker."""
    return WordBpe(path)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", vocabulary: str | None = None) -> DataFrame:
    """One row per input row: key, ids as a byte string of 32-bit integers, and the decoded text.

    The vocabulary file must be readable at the same path on every executor. Null and
    empty texts have no ids; repeated rows give repeated results; other columns are ignored.
    """
    path = vocabulary or vocabulary_path()

    return map_texts(docs, key, text, lambda t: load_bpe(path).encode(t), "ids binary, decoded string")


def encode_digests(
    docs: DataFrame, text: str = "text", key: str = "doc_id", vocabulary: str | None = None
) -> DataFrame:
    """As `encode_texts`, with digests in place of the ids and the decoded text."""
    path = vocabulary or vocabulary_path()


    def digest(value: str | None) -> tuple[int, str, str]:
        ids, decoded = load_bpe(path).encode(value)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return map_texts(docs, key, text, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
