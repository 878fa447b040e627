"""Find secrets in texts: known credential forms, and strings that look random.

Known forms are matched by pattern. Beside them, every long string of key
characters is slid through a window whose character counts are kept up to date
one character at a time; where the window's Shannon entropy reaches the limit of
the string's character class, its characters count as a secret. Strings on the
allow list (identifiers, placeholders, alphabets) are never reported by entropy.
"""

from __future__ import annotations

import hashlib
import re
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.corpus import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALLOWED = re.compile(
    r"(?:[a-z]*[=/_-])*[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"  # UUID, also after words of a path or a name
    r"|.*(?:example|placeholder|xxxxxx|abcdefgh|12345678).*"
    r"|[a-z]+(?:[-_/][a-z0-9]{1,12})+",  # words joined to a path or an identifier
    re.I,
)
WINDOW = 20
# Entropy in bits a character that a window must reach, by class of the whole string.
LIMITS = {"hex": 2.9, "mixed": 3.7, "small": 3.4, "capital": 3.3}
# Words reach the limits of a single case too. In random strings letters and digits also stand side by side often.
BESIDE = re.compile(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")
MIN_BESIDE = 3
_TERM = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def character_class(text: str) -> str | None:
    """The class of a string that may be random, or None for words, plain numbers and words with numbers.

    `hex`, `mixed` (capitals, small letters and digits), `small` (small letters and digits)
    or `capital` (capitals and digits).
    """
    has_digit, has_alpha = any(c.isdigit() for c in text), any(c.isalpha() for c in text)
    if not (has_digit and has_alpha):
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    if text.lower() != text and text.upper() != text:
        return "mixed"
    if len(BESIDE.findall(text)) < MIN_BESIDE:
        return None
    return "small" if text.lower() == text else "capital"


def random_spans(text: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Spans of `text` covered by windows whose entropy reaches the limit of their class."""
    limit = LIMITS.get(character_class(text) or "")
    if limit is None or len(text) < window or ALLOWED.fullmatch(text):
        return []
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, new in enumerate(text):
        c = counts.get(new, 0)
        total += _TERM[c + 1] - _TERM[c] if c < window else 0.0
        counts[new] = c + 1
        if i >= window:
            old = text[i - window]
            c = counts[old]
            total += _TERM[c - 1] - _TERM[min(c, window)]
            counts[old] = c - 1
        if i >= window - 1 and log2(window) - total / window >= limit:
            begin = i - window + 1
            if spans and begin <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((begin, i + 1))
    return spans


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all secrets, in code points; kind is an index of KINDS.

    Sorted by start, then kind. Spans of different kinds may overlap. Null has none.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        found += [(m.start() + a, m.start() + b, 3) for a, b in random_spans(m[0])]
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def describe(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def summarise(text: str | None) -> tuple[int, int, int, str, str]:
    spans = find_secrets(text)
    kinds = [kind for _, _, kind in spans]
    base = describe(s for s in spans if s[2] < 3)
    return *(kinds.count(k) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(), describe(spans)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by `mark`; overlapping secrets become one mark."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(text: str | Column = "text") -> Column:
    """A column: the text without its secrets. Null stays null."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return run(text)


def scan_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: its key, counts of the known forms, and all spans as `kind:start:end`.

    Null and empty texts have no secrets; repeated rows give repeated results; other
    columns are ignored, whatever their names.
    """
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, key, text, summarise, schema)
