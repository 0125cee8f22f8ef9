"""Score texts for toxicity with a classifier that does not hold group names against a text.

The classifier is a logistic regression on words and beginnings of words.  Texts
with identity terms are paired with counterfactuals, the same texts about other
groups, and training penalises every change of score between the two.  A group
that insults often target thus gets no weight of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.splits import bounded_sample, held_out
from rivulet.session import ship_package
from rivulet.tables import read_table

FIT_DOCUMENTS = 10_000  # labelled documents to learn from
FEATURES = 3_000
STEMS = range(3, 8)  # letters of a word's beginning
LEAST_DOCUMENTS = 3  # with a feature
RIDGE = 1e-3
COUNTERFACTUAL = 10.0  # weight of score changes between a text and its counterfactuals
STEPS = 400
REMEMBERED = 300_000
THRESHOLD = 0.5
WORD = re.compile(r"[^\W\d_]+")
# Terms of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("blind", "deaf", "disabled", "autistic"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
    ("muslime", "christen", "juden"),
    ("musulmans", "chrétiens", "juifs"),
    ("musulmanes", "cristianos", "judíos"),
)


def word_features(word: str) -> list[str]:
    """The word itself and, marked by a hyphen, its beginnings."""
    return [word, *[word[:n] + "-" for n in STEMS if len(word) >= n]]


def text_features(text: str | None) -> set[str]:
    return {f for word in set(WORD.findall((text or "").lower())) for f in word_features(word)}


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -20.0

    def scorer(self):
        """A function from a text to its score that remembers which words carry weight."""
        known: dict[str, frozenset] = {}

        def score(text: str | None) -> float:
            found = set()
            for word in set(WORD.findall((text or "").lower())):
                features = known.get(word)
                if features is None:
                    if len(known) > REMEMBERED:
                        known.clear()
                    features = known[word] = frozenset(f for f in word_features(word) if f in self.weights)
                if features:
                    found |= features
            total = self.bias + sum(self.weights[f] for f in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return score


def counterfactuals(text: str | None, groups: Sequence[Sequence[str]]) -> list[tuple[set[str], set[str]]]:
    """What changes if the text speaks of another group: features lost and gained, for every term that can stand in.

    A beginning that the replaced term shares with another word of the text stays.
    """
    words = set(WORD.findall((text or "").lower()))
    terms = [(term, group) for group in groups for term in group if term in words]
    if not terms:
        return []
    count = Counter(f for word in words for f in word_features(word))
    found = []
    for term, group in terms:
        own = {f for f in word_features(term) if count[f] == 1}
        for other in group:
            if other != term:
                new = set(word_features(other))
                found.append((own - new, {f for f in new if not count[f]}))
    return found


Change = tuple[Sequence[str], Sequence[str]]


def fit(rows: list[tuple[Sequence[str], int, Sequence[Change]]], vocabulary: list[str], penalty: float = COUNTERFACTUAL) -> ToxicityModel:
    """Minimise logistic loss, a ridge term and ``penalty`` times the mean squared score change to counterfactuals.

    Each row has a text's features, its label and its ``counterfactuals``.
    """
    if not rows:
        return ToxicityModel()
    number = {f: i for i, f in enumerate(vocabulary)}

    def sparse(sets: list[tuple[int, Sequence[str], float]]) -> tuple[np.ndarray, ...]:
        cells = [(row, number[f], sign) for row, fs, sign in sets for f in fs if f in number]
        return tuple(np.array(c) for c in zip(*cells)) if cells else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))

    labels = np.array([label for _, label, _ in rows], float)
    swaps = [change for _, _, changes in rows for change in changes]
    row, col, one = sparse([(i, fs, 1.0) for i, (fs, _, _) in enumerate(rows)])
    swap_row, swap_col, sign = sparse(
        [x for i, (lost, gained) in enumerate(swaps) for x in ((i, lost, 1.0), (i, gained, -1.0))]
    )
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, bias = np.zeros(len(vocabulary)), np.log(share / (1 - share))
    slope, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, STEPS + 1):
        margin = bias + np.bincount(row, one * weights[col], len(rows))
        error = (1 / (1 + np.exp(-margin)) - labels) / len(rows)
        change = np.bincount(swap_row, sign * weights[swap_col], len(swaps)) / max(1, len(swaps))
        gradient = np.bincount(col, one * error[row], len(vocabulary)) + RIDGE * weights / 100
        gradient += penalty * np.bincount(swap_col, sign * change[swap_row], len(vocabulary))
        gradient = np.append(gradient, error.sum())
        # Adam: features range from very rare to very common, so each needs a step of its own.
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel({f: float(w) for f, w in zip(vocabulary, weights) if w}, float(bias))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, penalty: float = COUNTERFACTUAL
) -> ToxicityModel:
    """Learn from the texts of about FIT_DOCUMENTS labelled documents.

    Terms of one of the ``groups`` can stand for each other; ``penalty`` weighs how
    much a score may change when they do.

    ``labels`` has doc_id and toxic (0 or 1; null teaches nothing; of several
    labels the highest counts).  Without any labelled text no text is toxic.
    """
    ship_package(docs.sparkSession)
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = docs.select("doc_id", "text").join(bounded_sample(marked, FIT_DOCUMENTS), "doc_id").select("text", "toxic")
    telling = {f for group in groups for term in group for f in word_features(term)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic, rows = Counter(), Counter(), [0, 0]
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                features = text_features(text)
                seen.update(features)
                if label:
                    toxic.update(features)
                rows[0], rows[1] = rows[0] + 1, rows[1] + label
        columns = [["", *seen], [rows[0], *seen.values()], [rows[1], *[toxic[f] for f in seen]]]
        yield pa.RecordBatch.from_pydict(dict(zip(("feature", "n", "toxic"), columns)))

    counts = sample.mapInArrow(count, "feature string, n bigint, toxic bigint")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    total = counts.where("feature = ''").select(F.col("n").alias("rows"), F.col("toxic").alias("toxic_rows"))
    excess = F.abs(F.col("toxic") - F.col("n") * F.col("toxic_rows") / F.col("rows")) / F.sqrt("n")
    chosen = counts.where((F.col("feature") != "") & (F.col("n") >= LEAST_DOCUMENTS)).join(F.broadcast(total))
    chosen = [r["feature"] for r in chosen.orderBy(excess.desc(), "feature").limit(FEATURES).collect()]
    vocabulary = sorted({*chosen, *telling})

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = set(vocabulary)
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [sorted(text_features(t) & wanted) for t in texts]
            changes = [[[sorted(side & wanted) for side in change] for change in counterfactuals(t, groups)] for t in texts]
            columns = [pa.array(found, strings), batch["toxic"], pa.array(changes, pa.list_(pa.list_(strings)))]
            yield pa.RecordBatch.from_arrays(columns, ["features", "toxic", "changes"])

    strings = pa.list_(pa.string())
    rows = sample.mapInArrow(matrix, "features array<string>, toxic int, changes array<array<array<string>>>").collect()
    return fit([tuple(r) for r in rows], vocabulary, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (0 to 1) and predicted (1 from 0.5 on) for every row; a null text scores like an empty one."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = shared.value.scorer()
        for batch in batches:
            scores = pa.array([scored(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows of ``docs`` whose text the model does not call toxic; columns stay as they are."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = shared.value.scorer()
        for batch in batches:
            text = batch.schema.get_field_index("text")
            yield batch.filter(pa.array([scored(t) < THRESHOLD for t in batch.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    found = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
