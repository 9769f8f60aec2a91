"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1, the same in every task, as it is
computed from the letter.  Three successive letters are bound into one vector
by shuffling the first one's twice and the second one's once and multiplying
all three.  A text's vector is the sum (bundle) over its letters, each with its
neighbours.  A language's prototype is the sum of its texts' vectors at unit
length, counted over all texts whose language is known; a text gets the
language whose prototype points most nearly in its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.hashing import mixed
from streamtally.llm.shared import documents

WORDS = 16  # 64 coordinates each
DIMENSIONS = 64 * WORDS
UNKNOWN = "und"
# Texts are read in pieces of this many characters, so memory does not grow with a text.
PIECE_CHARS = 1 << 18
TEXTS_AT_ONCE = 128
# Prototypes are summed in whole numbers, so that no order of tasks changes them.
UNIT = 1 << 20
# Prototypes go to every executor (8 KB each); more languages than these are an error in the labels.
MOST_LANGUAGES = 10_000
SPACE = 0x20


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space where it is no letter."""
    out = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        sign = chr(code)
        if sign.isalpha():
            low = sign.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def _letter_bits(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter as bits, ``WORDS`` numbers of 64 bits."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, WORDS + 1, dtype=np.uint64)
    return mixed(mixed(seeds))


def _shuffled(bits: np.ndarray) -> np.ndarray:
    """One fixed permutation of the coordinates: words move on by one, bits within them by one."""
    moved = np.roll(bits, 1, axis=1)
    return (moved << np.uint64(1)) | (moved >> np.uint64(63))


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The bound vector (+1 and -1) of each gram, a number that holds three letters."""
    part = lambda shift: _letter_bits((grams >> np.int64(shift)) & np.int64((1 << 21) - 1))
    bits = _shuffled(_shuffled(part(42)) ^ part(21)) ^ part(0)  # multiplying signs is XOR of bits
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter with its two neighbours as one number, and the piece it lies in."""
    text = np.frombuffer((" " + " ".join(pieces) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[text].astype(np.int64)
    at = np.flatnonzero(letters != SPACE)
    ends = np.cumsum([len(p) + 1 for p in pieces])
    return ((letters[at - 1] << np.int64(42)) | (letters[at] << np.int64(21)) | letters[at + 1],
            np.searchsorted(ends, at, side="right"))


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """Groups of pieces with the rows they belong to; words at a cut lose a neighbour at most."""
    pieces, rows, held = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE_CHARS):
            pieces.append(text[start:start + PIECE_CHARS])
            rows.append(row)
            held += len(pieces[-1])
            if len(pieces) == TEXTS_AT_ONCE or held >= PIECE_CHARS:
                yield pieces, rows
                pieces, rows, held = [], [], 0
    if pieces:
        yield pieces, rows


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The bundle of each text at unit length; zero for texts without a letter."""
    total = np.zeros((len(texts), DIMENSIONS), np.float64)
    for pieces, rows in _pieces(texts):
        grams, piece = _grams(pieces)
        if len(grams):
            kinds, kind = np.unique(grams, return_inverse=True)
            counts = np.bincount(piece * len(kinds) + kind, minlength=len(pieces) * len(kinds))
            bundled = counts.reshape(len(pieces), -1).astype(np.float32) @ gram_vectors(kinds)
            np.add.at(total, rows, bundled)
    return total / np.maximum(np.sqrt((total ** 2).sum(axis=1, keepdims=True)), 1e-12)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial prototype per language and task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), object)
        vectors = np.rint(text_vectors(batch["text"].to_pylist()) * UNIT).astype(np.int64)
        for language in set(languages):
            sums[language] = sums.get(language, 0) + vectors[languages == language].sum(axis=0)
    if sums:
        yield pa.record_batch({"lang": pa.array(list(sums)), "at": pa.array(list(sums.values()), pa.list_(pa.int64()))})


class Prototypes:
    """Languages and their unit vectors, without what all languages have in common."""

    def __init__(self, sums: dict[str, np.ndarray]):
        self.languages = sorted(sums)
        unit = np.array([sums[name] for name in self.languages], np.float64).reshape(-1, DIMENSIONS)
        unit /= np.maximum(np.sqrt((unit ** 2).sum(axis=1, keepdims=True)), 1e-12)
        self.common = unit.mean(axis=0) if len(unit) > 1 else np.zeros(DIMENSIONS)
        unit = unit - self.common
        self.vectors = unit / np.maximum(np.sqrt((unit ** 2).sum(axis=1, keepdims=True)), 1e-12)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text and the cosine to it, negative ones as 0."""
        vectors = text_vectors(texts)
        known = (vectors != 0).any(axis=1)
        if not self.languages or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        apart = vectors - self.common
        cosines = apart @ self.vectors.T / np.maximum(np.sqrt((apart ** 2).sum(axis=1, keepdims=True)), 1e-12)
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def learn_languages(labelled: DataFrame) -> Prototypes:
    """Prototypes from all rows of ``text`` and ``lang`` that have both."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    parts = known.mapInArrow(_bundle, "lang string, at array<long>")
    sums = parts.select("lang", F.posexplode("at").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    whole = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("at"))
    found = whole.select("lang", F.col("at.value").alias("at")).limit(MOST_LANGUAGES + 1).collect()
    if len(found) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} distinct languages in the labels")
    return Prototypes({row.lang: np.array(row["at"]) for row in found})


def identify_languages(df: DataFrame, prototypes: Prototypes, text_col: str = "text") -> DataFrame:
    """Add ``language``, a struct of ``lang_pred`` and ``score``, from each whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if no language was learnt.  All other columns pass through.
    """
    shared = df.sparkSession.sparkContext.broadcast(prototypes)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return df.withColumn("language", predicted(text_col))


def held_out() -> Column:
    """Rows whose languages are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored document, learnt from those that are not held out."""
    docs = documents(spark, folder)
    prototypes = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")
