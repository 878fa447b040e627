"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term, every term has a short vector, and the product of two
vectors is the weight of both terms standing in one text. So an insult beside the
name of a group can count for more than the sum of both words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.corpus import byte_table, split_words, text_udf

HASH_BITS = 20
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
MAX_TRAINING_ROWS = 20_000
MIN_GAIN = 6.0  # log-likelihood ratio that chance alone gives one term in two thousand


def term_slots(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a text: runs of letters, ASCII capitals made small."""
    words = split_words([(text or "").encode().lower()], byte_table(SEPARATORS))
    return np.unique(words.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)


@dataclass
class FactorizationMachine:
    """`column` maps a hashed term to its row in `weights` and `vectors`, or to the last, unused row."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic. Texts without known terms get the chance of the bias alone."""
        found = self.column[term_slots(text)]
        found = found[found < len(self.weights)]
        v = self.vectors[found]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(sigmoid(self.bias + float(self.weights[found].sum()) + pairs))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def term_gains(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much the presence of each hashed term says about the label (log-likelihood ratio), and whether it speaks for toxic."""
    size, none = 1 << HASH_BITS, np.zeros(0, np.int32)
    toxic = np.bincount(np.concatenate([none, *(r for r, y in zip(rows, labels) if y)]), minlength=size)
    clean = np.bincount(np.concatenate([none, *(r for r, y in zip(rows, labels) if not y)]), minlength=size)
    n1, n0 = labels.sum(), len(labels) - labels.sum()

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    share = (toxic + clean) / len(labels)
    gain = part(toxic, n1 * share) + part(clean, n0 * share)
    gain += part(n1 - toxic, n1 * (1 - share)) + part(n0 - clean, n0 * (1 - share))
    return gain, toxic > n1 * share


def telling_terms(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The hashed terms that tell something about the label, alone or beside a term that speaks for toxic.

    The name of a group may be as frequent in clean texts as in toxic ones, and yet tell them apart beside an insult.
    """
    gain, for_toxic = term_gains(rows, labels)
    suspect = (gain >= MIN_GAIN) & for_toxic
    beside = np.array([suspect[r].any() for r in rows])
    if beside.any():
        gain = np.maximum(gain, term_gains([r for r, x in zip(rows, beside) if x], labels[beside])[0])
    return np.flatnonzero(gain >= MIN_GAIN)


def fit(
    rows: list[np.ndarray],
    labels: np.ndarray,
    factors: int = 8,
    epochs: int = 12,
    batch: int = 256,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> FactorizationMachine:
    """Fit by stochastic gradient steps whose size adapts to each weight (Adagrad).

    With rows of one label only, or none, the model is a constant: the share of toxic rows.
    """
    column = np.full(1 << HASH_BITS, np.iinfo(np.int32).max, np.int32)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1e-3
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return FactorizationMachine(column, bias, np.zeros(0), np.zeros((0, factors)))
    chosen = telling_terms(rows, labels)
    column[chosen] = np.arange(len(chosen))
    inputs = [c[c < len(chosen)] for c in (column[r] for r in rows)]
    random = np.random.default_rng(7)
    w, v = np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), factors))
    seen_w, seen_v, seen_b = np.full_like(w, 1e-6), np.full_like(v, 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            x = np.zeros((len(part), len(chosen)))
            for i, r in enumerate(part):
                x[i, inputs[r]] = 1
            sums = x @ v
            guess = sigmoid(bias + x @ w + 0.5 * (sums**2 - x @ v**2).sum(1))
            error = (guess - labels[part]) / len(part)
            grad_w = x.T @ error + decay * w
            grad_v = x.T @ (error[:, None] * sums) - v * (x.T @ error)[:, None] + decay * v
            grad_b = error.sum()
            seen_w += grad_w**2
            seen_v += grad_v**2
            seen_b += grad_b**2
            w -= rate * grad_w / np.sqrt(seen_w)
            v -= rate * grad_v / np.sqrt(seen_v)
            bias -= rate * grad_b / np.sqrt(seen_b)
    return FactorizationMachine(column, float(bias), w, v)


def held_out(key: str = "doc_id") -> Column:
    """One fifth of all documents, by a checksum of the id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, **options) -> FactorizationMachine:
    """Fit on labelled documents outside the held-out fifth.

    At most `max_rows` labelled rows are used, picked by a hash of their id, so the
    model and its training fit the driver however large the corpus is.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    picked = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    terms = text_udf(lambda t: (term_slots(t).tobytes(),), "terms binary")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # at most max_rows small rows
        .select("doc_id", "toxic", terms("text")["terms"].alias("terms"))
        .orderBy("doc_id", "toxic")
        .collect()
    )
    return fit([np.frombuffer(r["terms"], np.int32) for r in rows], np.array([int(r["toxic"] > 0) for r in rows]), **options)


def score_toxicity(model: FactorizationMachine, text: str | Column = "text") -> Column:
    """A column: the chance that the text is toxic, from 0 to 1."""
    return text_udf(lambda t: (model.score(t),), "score double")(text)["score"]


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """One row per document: held_out, score and predicted (1 from a score of 0.5).

    The score depends on the text alone. Null and empty texts get the model's base
    rate; repeated rows give repeated results; other columns are ignored.
    """
    model = train(docs, labels, max_rows)
    scored = docs.select("doc_id", held_out().alias("held_out"), score_toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
