"""A toxicity classifier that doesn't mind which group of people a text mentions.

The model is a sparse logistic regression on the words of a text. For each labelled text
that names a group, the name is swapped for another of its kind; training penalises every
change of the score under such a swap, so a mere mention can't make a text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.tables import doc_id, plain, read

WORDS = re.compile(r"\w+")

#: Names of groups; within a row each may be swapped for the next.
GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("woman", "man"), ("women", "men"), ("female", "male"), ("girl", "boy"),
    ("frau", "mann"), ("frauen", "männer"), ("femme", "homme"), ("femmes", "hommes"), ("mujer", "hombre"), ("mujeres", "hombres"),
    ("immigrant", "native"), ("disabled", "blind", "deaf"), ("old", "young"),
)


@dataclass
class Model:
    """Weights of words and the score, as log odds, of a text without any of them."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        found = self.weights.keys() & set(WORDS.findall(text.lower()))
        odds = self.bias + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def fit(texts: list[set[str]], labels: np.ndarray, min_texts: int = 3, max_words: int = 1000, sparsity: float = 1e-4, swap: float = 1.0, steps: int = 1500) -> Model:
    """Fit by accelerated proximal gradient steps on the ``max_words`` words that differ most between the labels.

    The loss is the mean logistic loss, both labels weighted alike, plus ``sparsity`` times
    the sum of absolute weights, plus ``swap`` times the mean squared change of the log
    odds when the group names of a text are swapped. A name that is not among the words has
    the fixed weight 0 in a swap. Without labels, or without a word in ``min_texts``
    texts, every text scores 0.5.
    """
    seen: dict[str, list[int]] = {}
    for words, label in zip(texts, labels):
        for w in words:
            seen.setdefault(w, [0, 0])[int(label)] += 1
    common = sorted(w for w, n in seen.items() if sum(n) >= min_texts)
    n = np.array([seen[w] for w in common], float).reshape(-1, 2)
    among = np.maximum(1, np.array([(labels == 0).sum(), (labels == 1).sum()]))
    share = n.sum(axis=1) / among.sum()
    telling = np.abs(np.subtract(*(n / among).T)) / np.sqrt(share * (1 - share) + 1e-9)
    names = sorted(common[k] for k in np.argsort(-telling, kind="stable")[:max_words])
    if not names:
        return Model({}, 0.0)
    column = {w: k for k, w in enumerate(names)}
    rows = [[column[w] for w in words & column.keys()] for words in texts]
    sizes = np.array([len(r) for r in rows])
    flat = np.array([c for r in rows for c in r], np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))

    following = {a: g[(k + 1) % len(g)] for g in GROUPS for k, a in enumerate(g)}
    absent = len(names)
    swaps = [(column.get(w, absent), column.get(following[w], absent)) for words in texts for w in sorted(words & following.keys()) if following[w] not in words]
    old, new = np.array([s for s in swaps if s != (absent, absent)], np.int64).reshape(-1, 2).T

    w, look, bias, t = np.zeros(len(names)), np.zeros(len(names)), 0.0, 1.0
    # Texts have many words, so the curvature is bounded by the mean size of the rows seen together.
    probe = np.ones(len(names)) / max(1, len(names)) ** 0.5
    for _ in range(20):
        through = np.bincount(owner, probe[flat], len(rows)) * share
        probe = np.bincount(flat, through[owner], len(names))
        curve = np.linalg.norm(probe) or 1.0
        probe /= curve
    step = 1 / (0.25 * (curve + 1) + 4 * swap)
    for _ in range(steps):
        odds = np.bincount(owner, look[flat], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels) * share
        slope = np.bincount(flat, error[owner], len(names))
        if len(old):
            weights = np.append(look, 0.0)
            change = 2 * swap * (weights[new] - weights[old]) / len(old)
            slope += (np.bincount(new, change, absent + 1) - np.bincount(old, change, absent + 1))[:absent]
        moved = look - step * slope
        after = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        bias -= step * error.sum() * 4
        faster = (1 + (1 + 4 * t * t) ** 0.5) / 2
        look, w, t = after + (t - 1) / faster * (after - w), after, faster
    return Model({names[k]: float(w[k]) for k in np.flatnonzero(w)}, float(bias))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 8_000) -> Model:
    """Fit on labelled documents, at most ``max_texts`` of them in the order of a hash of their ids.

    Labels whose id falls into the held-out third (crc32 of the id modulo 3 is 1) are
    never read. Rows without an id or label don't count.
    """
    usable = labels.where("doc_id is not null and toxic is not null and crc32(cast(doc_id as string)) % 3 <> 1")
    chosen = usable.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_texts)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    rows = plain(docs).join(F.broadcast(chosen), "id").select("id", "toxic", words.alias("words")).collect()
    rows.sort(key=lambda r: (r.id, r.words))
    return fit([set(r.words) - {""} for r in rows], np.array([int(r.toxic) for r in rows], float))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of each document; a null or empty text gets the score of no words."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64())], ["id", "score"])

    return plain(docs).mapInArrow(scores, "id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document of ``documents``, learned from ``labels`` outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    found = scored(docs, train(docs, read(spark, data_dir, "labels"))).select(doc_id(), "score")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
