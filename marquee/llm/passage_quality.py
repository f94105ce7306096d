"""Document quality by attention over passages.

A document is a bag of passages of which only the document's label is known. Each passage is
encoded from the shapes of its words and how much it repeats itself. A gated attention learns
from the document labels which passages decide, and the document's score is that of its
attention-weighted passage representation, so a short good opening does not hide pages of junk.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import text_of
from marquee.session import read_table

PASSAGE_WORDS = 64
# Labelled documents the model is fitted on, at most: enough for its few thousand weights, and bounded on the driver.
FIT_DOCUMENTS = 8000
SHAPES = 108
FEATURES = SHAPES + 6
HIDDEN, EPOCHS = 16, 60
MEMO_WORDS = 500_000


def _shape(word: str) -> int:
    """Class of a word by its case, how it ends, its length and whether symbols dominate it."""
    letters = sum(map(str.isalpha, word))
    case = 0 if word.islower() else 1 if word.istitle() else 2 if word.isupper() else 3
    end = 0 if word[-1].isalnum() else 1 if word[-1] in ".,;:?" else 2
    length = 0 if len(word) < 4 else 1 if len(word) < 12 else 2
    mix = 0 if 2 * letters > len(word) + 1 and word[-2:-1].isalnum() or len(word) == 1 and letters else 1 if letters else 2
    return ((case * 3 + end) * 3 + length) * 3 + mix


class WordCodes(dict):
    """A word's hash with its shape in the lowest seven bits."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word) >> 8 << 7 | _shape(word)
        if len(self) < MEMO_WORDS and len(word) < 40:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def _codes() -> WordCodes:
    return WordCodes()


def encode_passages(text: str) -> np.ndarray:
    """Features of every passage of a text (passages x FEATURES); an empty text has one of zeros."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    code = np.fromiter(map(_codes().__getitem__, words), np.int64, len(words))
    passage = np.arange(len(words)) // PASSAGE_WORDS
    n = passage[-1] + 1
    size = np.bincount(passage, minlength=n)
    out = np.zeros((n, FEATURES), np.float32)
    out[:, :SHAPES] = np.bincount(passage * SHAPES + (code & 127), minlength=n * SHAPES).reshape(n, SHAPES)
    for k, lag in enumerate((1, 2, 3)):
        again = np.flatnonzero(code[lag:] == code[:-lag]) if len(words) > lag else np.empty(0, int)
        out[:, SHAPES + k] = np.bincount(passage[again], minlength=n)
    order = np.lexsort((code, passage))
    p, c = passage[order], code[order]
    out[:, SHAPES + 3] = np.bincount(p[np.r_[True, (p[1:] != p[:-1]) | (c[1:] != c[:-1])]], minlength=n)
    out /= size[:, None]
    out[:, SHAPES + 4] = np.log1p(size) / 4
    out[:, SHAPES + 5] = 1
    return out


class AttentionModel:
    """Gated attention over passages with one linear output, fitted by gradient descent."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.weights = {
            "encode": draw(FEATURES, HIDDEN), "content": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN),
            "attend": draw(HIDDEN), "output": draw(HIDDEN), "bias": np.zeros(1)}

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict:
        w, sizes = self.weights, np.diff(np.r_[starts, len(x)])
        h = np.tanh(x @ w["encode"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
        logit = (content * gate) @ w["attend"]
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        pooled = np.add.reduceat(h * share[:, None], starts)
        score = 1 / (1 + np.exp(-(pooled @ w["output"] + w["bias"])))
        return {"h": h, "content": content, "gate": gate, "share": share, "pooled": pooled, "score": score, "sizes": sizes}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        if not bags:
            return np.empty(0)
        return self._forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["score"]

    def _gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict:
        w, f = self.weights, self._forward(x, starts)
        error = (f["score"] - labels) * importance / len(labels)
        pooled = np.repeat(error[:, None] * w["output"], f["sizes"], axis=0)
        share = (f["h"] * pooled).sum(1)
        logit = f["share"] * (share - np.repeat(np.add.reduceat(f["share"] * share, starts), f["sizes"]))
        both = logit[:, None] * w["attend"]
        content = both * f["gate"] * (1 - f["content"]**2)
        gate = both * f["content"] * f["gate"] * (1 - f["gate"])
        h = pooled * f["share"][:, None] + content @ w["content"].T + gate @ w["gate"].T
        return {
            "encode": x.T @ (h * (1 - f["h"]**2)), "content": f["h"].T @ content, "gate": f["h"].T @ gate,
            "attend": (f["content"] * f["gate"]).T @ logit, "output": f["pooled"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> "AttentionModel":
        """Adam over shuffled batches; both labels weigh the same in sum."""
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        rng, step = np.random.default_rng(5), 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(bags))
            for at in np.array_split(order, max(1, len(order) // 256)) if len(order) else []:
                step += 1
                part = [bags[k] for k in at]
                starts = np.cumsum([0, *map(len, part[:-1])])
                for k, g in self._gradients(np.concatenate(part), starts, labels[at], importance[at]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    rate = 0.01 / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = self.weights[k] - rate * first[k] / (1 - 0.9**step)
        return self


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                at_most: int = FIT_DOCUMENTS) -> AttentionModel:
    """Fit the model on up to ``at_most`` rows with label 0 or 1, chosen by the hash of the whole row.

    With an id among the columns, copies of a text are drawn independently and keep their share.
    Without labelled rows the model scores by its initial weights.
    """
    def encode(batches):
        for batch in batches:
            bags = [encode_passages(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.tobytes() for b in bags], pa.binary()), *batch.columns[1:]], names=["passages", "label", "draw"])

    rows = labelled.select(text_of(text_col).alias("text"), F.col(label_col).cast("int").alias("label"),
                           F.xxhash64(*labelled.columns).alias("draw")).where("label in (0, 1)")
    rows = rows.mapInArrow(encode, "passages binary, label int, draw long").orderBy("draw", "label").limit(at_most)
    table = rows.toArrow()
    bags = [np.frombuffer(b.as_buffer(), np.float32).reshape(-1, FEATURES) for b in table.column("passages")]
    model = AttentionModel().fit(bags, table.column("label").to_numpy().astype(float))
    del bags, table
    pa.default_memory_pool().release_unused()
    return model


def scorer(model: AttentionModel):
    """Column function from whole texts to their quality between 0 and 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [texts[s:s + 500] for s in range(0, len(texts), 500)]
        scores = [model.score([encode_passages(t.as_py() or "") for t in p]) for p in parts]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score


def held_out(row_id: Column) -> Column:
    """Whether the row is kept from fitting, a fifth of all by the CRC-32 of its id as text."""
    return F.crc32(row_id.cast("string").cast("binary")) % 5 == 0


def labelled_documents(docs: DataFrame, labels: DataFrame, at_most: int = 4 * FIT_DOCUMENTS) -> DataFrame:
    """Ids and texts with their ``quality`` label, without those held out; up to ``at_most`` by their id's hash."""
    chosen = labels.where("quality is not null").where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id")).limit(at_most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")


def scored_documents(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document and whether it reaches ``threshold``."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    model = fit_quality(labelled_documents(docs, read_table(spark, base, "labels", ["doc_id", "quality"])))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(model)(text_of("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
