"""Byte-level BPE encoding and decoding of whole texts.

A text of one chunk is encoded where it lies.  A longer one is cut into
overlapping chunks that are split into pre-tokens in parallel.  A chunk that
starts inside a pre-token finds the true boundaries after a few characters;
neighbours are stitched at the first boundary both have found in their
overlap, and the stretches between the stitches are encoded.  Decoding
concatenates the bytes of the ids.

Text before a space that is followed by a visible character never shares a
pre-token with what follows, so encoders look up whole space-separated words
in a bounded cache and run the merges for new words only.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.shared import documents

# How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
CACHED_WORDS = 150_000
MARKS = frozenset(",.;:!?")
# A pre-token this close to the end of a chunk might continue behind it.
LOOKAHEAD_CHARS = 4

_PRE_TOKEN = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                           .replace(r"\s", r"\p{White_Space}"))
_SPACE_PAIR = re.compile(r" \s")
_WORD_START = re.compile(r" (?=\S)")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def _rank_table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


class Codec:
    """Encoder and decoder of one vocabulary, with the ids of words seen before."""

    _made: dict[int, "Codec"] = {}

    def __init__(self, ranks: bytes):
        table = _rank_table(ranks)
        self.ranks = ranks
        # All tokens' bytes in one row, and where each id's bytes begin and end.
        tokens = dict(sorted((number, token) for token, number in table.items()))
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(token) for token in tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.inner, self.first = _Words(self, " "), _Words(self, "")

    @cached_property
    def merges(self) -> tiktoken.Encoding:
        """The merge rules; workers that only decode never build them."""
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_rank_table(self.ranks),
                                 special_tokens={})

    @classmethod
    def of(cls, ranks: bytes) -> "Codec":
        """One codec per vocabulary and worker process."""
        key = hash(ranks)
        if key not in cls._made:
            cls._made[key] = cls(ranks)
        return cls._made[key]

    def encode(self, text: str) -> bytes:
        """The ids of a text as consecutive 32-bit integers."""
        words = _WORD_START.split(text) if _SPACE_PAIR.search(text) else text.split(" ")
        if len(words) > 1 and not words[-1]:
            words[-2:] = [words[-2] + " "]  # a trailing space belongs to the word before
        if len(self.inner) > CACHED_WORDS:
            self.inner.clear()
        if len(self.first) > CACHED_WORDS:
            self.first.clear()
        return self.first[words[0]] + b"".join(map(self.inner.__getitem__, words[1:]))

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


class _Words(dict):
    def __init__(self, codec: Codec, before: str):
        self.codec, self.before = codec, before

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in MARKS and word[:-1].isalpha():  # the mark is a pre-token of its own
            self[word] = both = self[word[:-1]] + self.codec.first[word[-1]]
            return both
        text, merges = self.before + word, self.codec.merges
        # A run of letters is one pre-token and needs no split.
        ids = merges._encode_single_piece(text) if word.isalpha() else merges.encode_ordinary(text)
        self[word] = packed = array("i", ids).tobytes()
        return packed


def boundaries(text: str, last: bool) -> np.ndarray:
    """Offsets where pre-tokens start, without those that text behind the chunk could move."""
    found = np.fromiter((m.start() for m in _PRE_TOKEN.finditer(text)), np.int32)
    return found if last else found[found <= len(text) - LOOKAHEAD_CHARS][:-1]


def stitches(chunks: list[str], starts: list[np.ndarray], step: int) -> list[str]:
    """The text cut at boundaries that neighbouring chunks agree on.

    Where two chunks share no boundary in their overlap, the text stays in one
    piece, so the result encodes like the whole text in any case.  A cut never
    follows white space, which could have joined the next pre-token.
    """
    pieces, begin = [], 0  # begin: where the open piece starts in chunk number `number`
    open_text = ""
    for number, text in enumerate(chunks[:-1]):
        common = np.intersect1d(starts[number] - step, starts[number + 1])
        cut = next((int(c) for c in common if c > 0 and not chunks[number + 1][c - 1].isspace()
                    and c + step >= begin), None)
        if cut is None:
            open_text += text[begin:step]
            begin = 0
        else:
            pieces.append(open_text + text[begin:cut + step])
            open_text, begin = "", cut
    return [*pieces, open_text + chunks[-1][begin:]]


def _ids_array(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_texts(df: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row.

    A null text counts as empty and has no ids.  Identifiers may be null or
    repeated: each row gives one row.  Other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    rows = df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _ids_array([Codec.of(shared.value).encode(t.as_py()) for t in texts])

    def pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [boundaries(t, last).tolist() for t, last in
                     zip(batch["text"].to_pylist(), batch["last"].to_pylist())]
            yield batch.append_column("starts", pa.array(marks, pa.list_(pa.int32())))

    def stitch(table: pa.Table) -> pa.Table:
        found = sorted(zip(*(table[c].to_pylist() for c in ("chunk", "text", "starts"))), key=lambda r: r[0])
        copies = sum(number == 0 for number, _, _ in found)
        found = found[::copies]  # rows repeated as a whole have each chunk as often
        pieces = stitches([r[1] for r in found], [np.array(r[2], np.int32) for r in found], CHUNK_CHARS)
        ids = b"".join(map(Codec.of(shared.value).encode, pieces))
        return pa.table({"doc_id": table["doc_id"].combine_chunks()[:1].take([0] * copies),
                         "ids": _ids_array([ids] * copies)})

    whole = F.char_length("text") <= CHUNK_CHARS + OVERLAP_CHARS
    short = rows.where(whole).select("doc_id", encoded("text").alias("ids"))
    size = F.char_length("text")
    # The last chunk also takes what would be left as an overlap only.
    counts = F.greatest(F.lit(1), F.ceil((size - OVERLAP_CHARS) / CHUNK_CHARS)).cast("int")
    chunks = (rows.where(~whole).withColumn("chunks", counts).withColumn("text_hash", F.xxhash64("text"))
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("doc_id", "text_hash", "chunk", (F.col("chunk") == F.col("chunks") - 1).alias("last"),
                      F.expr(f"substring(text, chunk * {CHUNK_CHARS} + 1, {CHUNK_CHARS + OVERLAP_CHARS})").alias("text"))
              .repartition("doc_id", "text_hash", "chunk"))
    marked = chunks.mapInArrow(
        pre_tokenise, "doc_id long, text_hash long, chunk int, last boolean, text string, starts array<int>")
    long = marked.groupBy("doc_id", "text_hash").applyInArrow(stitch, "doc_id long, ids array<int>")
    return short.unionByName(long)


def decode_ids(df: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary): the concatenated bytes of each row's ids, null ids as empty."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        codec, numbers = Codec.of(shared.value), ids.values.to_numpy()
        ends = ids.offsets.to_numpy()
        return pa.array([codec.decode(numbers[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return df.withColumn("decoded", decoded(ids_col))


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded bytes of every document."""
    ranks = read_ranks(ranks_path)
    coded = decode_ids(encode_texts(documents(spark, folder), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
