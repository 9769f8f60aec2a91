"""Toxicity scores by a subsequence string kernel, Nyström landmarks and a linear SVM.

Two strings are similar when they share three-letter subsequences; letters may
lie apart, at a discount for each letter in between, so an insult with inserted
or separated letters still resembles the insult.  Comparing every text with
every other is out of the question, so texts are described by their similarity
to a few landmark strings (Nyström's approximation), and a support vector
machine is trained on those values.

Landmarks are word beginnings that labelled toxic texts hold more often than
others.  Training takes about ``TRAINING_TEXTS`` distinct labelled texts at most; scoring
reads every whole text and never looks at labels, languages, sources or ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.hashing import LOWER, WHITE, span_hashes, word_spans
from streamtally.llm.shared import documents, slices_of, stored, string_bytes

TRAINING_TEXTS = 6_000
LANDMARKS = 64
CANDIDATES = 1000
STEM_BYTES = (4, 5, 6, 7, 8, 10, 12)
TOXIC_SCORE = 0.7
# Distances (first to second, second to third letter) of a subsequence and their weights.
GAPS = {(1, 1): 1.0, (1, 2): 0.6, (2, 1): 0.6, (2, 2): 0.36, (1, 3): 0.36, (3, 1): 0.36}
FEATURES = 1 << 16
# Similarities below this share of a landmark count as none.
LEAST_SHARE = 0.45
BATCH_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[0x80:] = True


def letters_only(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and white space; single letters in a row are joined to a word."""
    lower = LOWER[data]
    for drop_spaces in (False, True):
        if drop_spaces:
            starts, stops, rows = word_spans(lower, ends)
            single = (stops - starts) == 1
            joined = single[:-1] & single[1:] & (rows[:-1] == rows[1:]) & (starts[1:] - stops[:-1] == 1)
            keep = np.ones(len(lower), bool)
            keep[stops[:-1][joined]] = False
        else:
            keep = _LETTER[lower] | WHITE[lower]
        before = np.concatenate([[0], np.cumsum(keep)])
        lower, ends = lower[keep], before[ends]
    return lower, ends


def subsequences(data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
    """Three-letter subsequences of each span: (span number, feature, weight) arrays."""
    sizes = stops - starts
    span = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(span)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    code = data[np.repeat(starts, sizes) + at].astype(np.uint32)
    left = np.repeat(sizes, sizes) - at  # letters from here to the end of the span
    for (near, far), weight in GAPS.items():
        first = np.flatnonzero(left > near + far)
        value = (code[first] * np.uint32(961) + code[first + near] * np.uint32(31) + code[first + near + far])
        yield span[first], (value * np.uint32(2654435761)) >> np.uint32(16), weight


def add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to the rows ``at`` of ``total``; ``at`` ascends."""
    if len(at):
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        total[at[starts]] += np.add.reduceat(rows, starts, axis=0)


def profiles(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence weights of each string, and the features that the columns stand for."""
    sizes = np.array([len(s) for s in strings])
    stops = np.cumsum(sizes)
    found = list(subsequences(np.frombuffer(b"".join(strings), np.uint8), stops - sizes, stops))
    features = np.unique(np.concatenate([feature for _, feature, _ in found]))
    out = np.zeros((len(strings), len(features)), np.float32)
    for span, feature, weight in found:
        np.add.at(out, (span, np.searchsorted(features, feature)), np.float32(weight))
    return out, features


@dataclass
class Landmarks:
    """Landmark strings and what is needed to compare texts with them."""

    strings: list[bytes]

    def __post_init__(self):
        table, features = profiles(self.strings)
        shares = (table / np.maximum((table ** 2).sum(axis=1, keepdims=True), 1e-9)).T
        # Row 0 stands for all subsequences that no landmark has.
        self.table = np.vstack([np.zeros((1, len(self.strings)), np.float32), shares])
        self.row_of = np.zeros(FEATURES, np.uint16)
        self.row_of[features] = np.arange(1, len(features) + 1)
        self.screen = self.table.max(axis=1)[self.row_of]
        own = self._shares(table @ shares)
        values, vectors = np.linalg.eigh((own + own.T) / 2 + 0.1 * np.eye(len(own)))
        # Nyström's map: multiplying by it turns similarities to landmarks into coordinates.
        self.map = (vectors / np.sqrt(np.maximum(values, 0.05))) @ vectors.T

    @staticmethod
    def _shares(similar: np.ndarray) -> np.ndarray:
        return np.clip((similar - LEAST_SHARE) / (1 - LEAST_SHARE), 0, 1) ** 2

    def of_words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that resemble any landmark, and how much they resemble each."""
        possible = np.zeros(len(starts))
        for span, feature, weight in subsequences(data, starts, stops):
            possible += np.bincount(span, self.screen[feature] * weight, minlength=len(starts))
        words = np.flatnonzero(possible >= LEAST_SHARE)
        similar = np.zeros((len(words), len(self.strings)), np.float32)
        for span, feature, weight in subsequences(data, starts[words], stops[words]):
            used = self.screen[feature] > 0
            add_rows(similar, span[used], self.table[self.row_of[feature[used]]] * np.float32(weight))
        return words, self._shares(similar)

    def of_texts(self, column: pa.Array) -> np.ndarray:
        """Coordinates of each text: its words' similarities to the landmarks, added up."""
        data, ends = string_bytes(column)
        return np.concatenate([np.zeros((0, len(self.strings))), *(
            self._of_rows(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]) for a, b in slices_of(ends, BATCH_BYTES))])

    def _of_rows(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        data, ends = letters_only(data, ends)
        starts, stops, rows = word_spans(data, ends)
        long = stops - starts >= 3
        starts, stops, rows = starts[long], stops[long], rows[long]
        total = np.zeros((len(ends) - 1, len(self.strings)))
        if len(starts):
            _, first, word = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
            hits, shares = self.of_words(data, starts[first], stops[first])
            number = np.full(len(first), -1)
            number[hits] = np.arange(len(hits))
            found = number[word]
            seen = found >= 0
            add_rows(total, rows[seen], shares[found[seen]])
        return np.log1p(total) @ self.map


def fit_svm(points: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Linear SVM with squared hinge loss and balanced classes, by Newton steps; the last weight is the bias."""
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) * penalty
    inputs = np.hstack([points, np.ones((len(points), 1))])
    ridge = np.diag([1.0] * points.shape[1] + [1e-3])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        inside = signs * (inputs @ weights) < 1
        active = inputs[inside] * share[inside, None]
        new = np.linalg.solve(ridge + active.T @ inputs[inside], active.T @ signs[inside])
        if np.allclose(new, weights, atol=1e-8):
            break
        weights = new
    return weights


def fit_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn SVM margins into probabilities (Platt)."""
    inputs, goal = np.stack([margins, np.ones(len(margins))], 1), (labels > 0).astype(float)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2),
                               inputs.T @ (goal - chance) - 1e-2 * found)
        found = found + np.clip(step, -2, 2)
    return float(found[0]), float(found[1])


@dataclass
class ToxicityModel:
    landmarks: Landmarks | None
    weights: np.ndarray
    scale: tuple[float, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.landmarks is None:
            return np.full(len(texts), self.scale[1])
        margins = self.landmarks.of_texts(texts) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * margins + self.scale[1], -30, 30)))


STEM_COUNTS = ["toxic_any", "clean_any", "toxic_often", "clean_often"]


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word beginning occurs at all, and repeatedly."""
    for batch in batches:
        data, ends = letters_only(*string_bytes(batch["text"]))
        counts = {name: Counter() for name in STEM_COUNTS}
        for row, label in enumerate(batch["toxic"].to_pylist()):
            held: Counter = Counter()
            for word, count in Counter(data[ends[row]:ends[row + 1]].tobytes().split()).items():
                for size in STEM_BYTES:
                    if size <= len(word):
                        held[word[:size]] += count
            side = "toxic" if label else "clean"
            counts[f"{side}_any"].update(held.keys())
            counts[f"{side}_often"].update(stem for stem, count in held.items() if count > 1)
        stems = list(counts["toxic_any"].keys() | counts["clean_any"].keys())
        yield pa.record_batch({"stem": pa.array(stems, pa.binary()), **{
            name: pa.array([counts[name][stem] for stem in stems], pa.int64()) for name in STEM_COUNTS}})


def choose_landmarks(sample: DataFrame, toxic: int, clean: int) -> list[bytes]:
    """Word beginnings that toxic texts hold more often, each unlike those chosen before.

    A beginning may tell by occurring at all or only by occurring repeatedly.
    """
    held = sample.select("text", "toxic").mapInArrow(
        _stem_counts, "stem binary, " + ", ".join(f"{name} long" for name in STEM_COUNTS))
    counts = held.groupBy("stem").agg(*[F.sum(name).alias(name) for name in STEM_COUNTS])

    def gain(kind: str):
        inside, outside = F.col(f"toxic_{kind}"), F.col(f"clean_{kind}")
        return inside * F.log((inside + 0.1) / toxic / ((outside + 1) / clean))

    best = (counts.where("toxic_any > 2").withColumn("gain", F.greatest(gain("any"), gain("often")))
            .orderBy(F.desc("gain"), "stem").limit(CANDIDATES).select("stem").collect())
    strings = [bytes(row.stem) for row in best]
    if not strings:
        return []
    table, _ = profiles(strings)
    length = np.maximum(np.sqrt((table ** 2).sum(axis=1)), 1e-9)
    chosen: list[int] = []
    for i in range(len(strings)):
        if len(chosen) < LANDMARKS and (not chosen or (
                table[chosen] @ table[i] / length[chosen] / length[i]).max() < 0.75):
            chosen.append(i)
    return [strings[i] for i in chosen]


def train(labelled: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1) of about ``most`` distinct texts at most.

    Rows without a label are left out.  A text counts once, however often it
    is repeated, with the label that most of its rows have (toxic if even).
    Which texts are taken depends on the texts alone.  With examples of one kind
    only, toxic texts can't be told from others and every score is 0.
    """
    known = labelled.where("toxic IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"),
                                                       F.col("toxic").cast("int").alias("toxic"))
    total = known.select(F.xxhash64("text")).distinct().count()
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(total, 1)))
    sample = known.where(share).groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    sides = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sides.get(1, 0), sides.get(0, 0)
    strings = choose_landmarks(sample, toxic, clean) if toxic and clean else []
    if not strings:
        return ToxicityModel(None, np.zeros(0), (0.0, toxic / (toxic + clean) if toxic and clean else 0.0))
    landmarks = Landmarks(strings)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"toxic": batch["toxic"], "at": pa.array(
                list(landmarks.of_texts(batch["text"])), pa.list_(pa.float64()))})

    rows = sample.mapInArrow(described, "toxic int, at array<double>").toArrow()
    points = np.array(rows["at"].to_pylist())
    labels = rows["toxic"].to_numpy()
    weights = fit_svm(points, labels)
    return ToxicityModel(landmarks, weights, fit_scale(points @ weights[:-1] + weights[-1], labels))


def score_texts(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) of each whole text; null counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return df.withColumn("score", scored(text_col))


def held_out() -> Column:
    """Rows whose labels training never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def labelled_texts(spark: SparkSession, docs: DataFrame, folder: str, most: int = TRAINING_TEXTS) -> DataFrame:
    """About ``most`` distinct texts at most, with labels, that a model may learn from.

    They are chosen by ids and hashes; only the chosen texts themselves are
    fetched, and stored once for all that training does with them.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic").where("toxic IS NOT NULL")
    hashed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    known = stored(hashed.where(~held_out()).select("doc_id", "text_hash").join(labels, "doc_id")
                   .groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic")), "labelled_hashes")
    share = F.pmod("text_hash", F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(known.count(), 1)))
    chosen = known.where(share).select("doc_id", "text_hash", (F.col("toxic") >= 0.5).cast("int").alias("toxic"))
    return stored(hashed.join(chosen, ["doc_id", "text_hash"]).select("text", "toxic"), "labelled_texts")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learnt from the labels that are not held out."""
    docs = documents(spark, folder)
    scored = score_texts(docs.select("doc_id", "text"), train(labelled_texts(spark, docs, folder)))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
