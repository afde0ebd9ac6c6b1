"""Toxicity scores from a weighted lexicon of word beginnings, learned from labelled documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from docketlens.llm.bpe import slices
from docketlens.llm.storage import bounded_sample, stored

#: Letters of other scripts, digits and signs that stand in for Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
#: Phrases in which a word of the lexicon is meant literally.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pond scum", "scum line", "sore loser")
_FOLD = str.maketrans(LOOKALIKES)
_WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case, with look-alikes replaced by the letters they imitate."""
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with weights, phrases that excuse them, and a logistic curve over two measures of the matches."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 2.0, 1.0)

    def measures(self, texts: Sequence[str | None]) -> np.ndarray:
        """For each text the logarithm of its matches' total weight, and their weight per hundred characters."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(phrase), None))
        automaton.make_automaton()
        out = np.zeros((len(texts), 2))
        for row, text in enumerate(texts if len(automaton) else ()):
            text = fold(text or "")
            found, excused = [], []
            for end, (size, weight) in automaton.iter(text):
                start = end - size + 1
                if not start or not text[start - 1].isalnum():
                    (excused if weight is None else found).append((start, end, weight))
            if excused:
                spans = np.array([x[:2] for x in excused])
                most = np.maximum.accumulate(spans[np.argsort(spans[:, 0], kind="stable")], axis=0)
                at = np.searchsorted(most[:, 0], [x[0] for x in found], "right") - 1
                found = [x for x, i in zip(found, at) if i < 0 or most[i, 1] < x[0]]
            total = sum(x[2] for x in found)
            out[row] = np.log1p(total), 100 * total / (len(text) + 100)
        return out

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        base, total, share = self.curve
        measures = self.measures(texts)
        return 1 / (1 + np.exp(-(base + total * measures[:, 0] + share * measures[:, 1]).clip(-500, 500)))


def _beginnings(text: str | None, shortest: int, longest: int) -> dict[str, int]:
    """Beginnings of the text's words, each with a bit for each kind of word that stands before it."""
    out, before = defaultdict(int), ""
    for word in _WORD.findall(fold(text or "")):
        bit = 1 << sum(before.encode()) % 63
        for size in range(min(shortest, len(word)), min(longest, len(word)) + 1):
            out[word[:size]] |= bit
        before = word
    return out


def train_toxicity(
    docs: DataFrame, labels: DataFrame, rows: int = 20_000, shortest: int = 4, longest: int = 12, contexts: int = 8, odds: float = 30.0,
) -> ToxicityModel:
    """Learn from labels (doc_id, toxic) of at most that many documents, chosen by a hash of doc_id.

    A word beginning enters the lexicon if it stands after many different words in toxic documents, so that copies of
    one text do not count as evidence, and is at least odds times as common there as in others. Longer forms of a term
    are covered by it. Its weight is the logarithm of that ratio. Rows with a null label or doc_id are left out.
    """
    spark = docs.sparkSession
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = bounded_sample(chosen, F.xxhash64("doc_id"), rows)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({})

    def count(terms: set | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = defaultdict(lambda: [0, 0])
            for batch in batches:
                for text in batch["text"].to_pylist():
                    for term, bits in _beginnings(text, shortest, longest).items():
                        if terms is None or term in terms:
                            entry = seen[term]
                            entry[0] += 1
                            entry[1] |= bits
            yield pa.RecordBatch.from_pydict({"term": pa.array(list(seen), pa.string()), "n": pa.array([x[0] for x in seen.values()], pa.int64()), "bits": pa.array([x[1] for x in seen.values()], pa.int64())})
        return run

    def counted(label: int, terms: set | None = None) -> DataFrame:
        rows = sample.where(F.col("toxic") == label).select("text").mapInArrow(count(terms), "term string, n long, bits long")
        return rows.groupBy("term").agg(F.sum("n").alias("n"), F.bit_count(F.bit_or("bits")).alias("contexts"))

    # The sample is bounded, so the terms common in it are too.
    common = {r.term: r.n for r in counted(1).where((F.col("contexts") >= contexts) & (F.col("n") >= max(3, toxic // 500))).collect()}
    other = {r.term: r.n for r in counted(0, set(common)).collect()}
    weights: dict[str, float] = {}
    for term in sorted(common, key=lambda x: (len(x), x)):
        ratio = (common[term] + 0.5) / (toxic + 1) / ((other.get(term, 0) + 0.5) / (clean + 1))
        if ratio >= odds and not any(term[:size] in weights for size in range(1, len(term))):
            weights[term] = float(np.log(ratio))

    model = ToxicityModel(weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.measures(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(values[:, 0]), pa.array(values[:, 1])], ["toxic", "total", "share"])

    measured = sample.mapInArrow(measure, "toxic int, total double, share double").toPandas().sort_values(["toxic", "total", "share"]).to_numpy(float)
    return ToxicityModel(weights, model.exceptions, _logistic(measured[:, 1:], measured[:, 0]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, both classes weighing the same, slopes not below zero."""
    x = np.column_stack([np.ones(len(x)), x])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ beta).clip(-500, 500)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p) + 1e-9)) @ x + ridge * np.eye(3), x.T @ (weight * (y - p)) - ridge * beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), max(0.0, float(beta[1])), max(0.0, float(beta[2]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity, from 0 to 1, by the whole text; null and empty texts have no matches and score lowest."""
    names = [c for c in docs.columns if c != "toxicity"]
    shape = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names), "toxicity double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = pa.array(model.scores(batch["text"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), values], [*names, "toxicity"])

    return docs.select(*(F.col(f"`{c}`") for c in names)).mapInArrow(score, shape)


def held_out(doc_id: str = "doc_id"):
    """The third of all documents whose labels are kept for measuring the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, train_toxicity(docs, labels)).select("doc_id", F.col("toxicity").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
