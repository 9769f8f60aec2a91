"""Spelling variants: words one edit apart, found by composing finite-state machines.

The vocabulary is an acceptor, minimised so that equal endings share states.
Composed with a transducer that makes exactly one edit and with the acceptor
again, it accepts the pairs of words that lie one edit apart.  Until the edit
both words are read along the same states, so the composition starts at one
state of the acceptor and leaves it in two; afterwards both must go on alike.

An edit lies in the second half of a word or in the first.  In the former case
both words lead to one state after half of the shorter word, in the latter they
do when read backwards.  Each such initial state is a partition of its own with
its own acceptor, so no task holds the vocabulary, and no pair is lost or found
twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shared import stored

LEAST_CHARS = 5
LEAST_COUNT = 3
# A word is a form of a near word that occurs at least this many times as often.
FORM_RATIO = 2
PAIRS_AT_ONCE = 1 << 16


class Acceptor:
    """Minimal automaton of ascending distinct strings; knows how many each state accepts.

    States are numbered so that an arc leads to a smaller number.  A string's
    rank among those that a state accepts identifies it.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []  # letter -> (state, rank of the first string behind it)
        self.final: list[bool] = []
        self.accepts: list[int] = []
        register: dict = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        letters: list[str] = []

        def freeze(depth: int) -> None:
            while len(path) > depth + 1:
                arcs, final = path.pop()
                path[-1][0][letters.pop()] = self._state(arcs, final, register)

        for word in words:
            shared = 0
            while shared < min(len(letters), len(word)) and letters[shared] == word[shared]:
                shared += 1
            freeze(shared)
            for letter in word[shared:]:
                letters.append(letter)
                path.append(({}, False))
            path[-1] = (path[-1][0], True)
        freeze(0)
        self.start = self._state(*path[0], register)

    def _state(self, arcs: dict[str, int], final: bool, register: dict) -> int:
        key = (final, *arcs.items())
        if key not in register:
            ranked, rank = {}, int(final)
            for letter, to in arcs.items():
                ranked[letter] = (to, rank)
                rank += self.accepts[to]
            register[key] = len(self.arcs)
            self.arcs.append(ranked)
            self.final.append(final)
            self.accepts.append(rank)
        return register[key]

    def _alike(self, one: int, other: int, start: int, after: int, but: str | None = None) -> Iterator[tuple[int, int]]:
        """Ranks of equal strings accepted by both states; ``one`` may not begin with ``but``."""
        todo = [(one, other, start, after, but)]
        while todo:
            one, other, start, after, but = todo.pop()
            if one == other and but is None:
                yield from ((start + i, after + i) for i in range(self.accepts[one]))
                continue
            if self.final[one] and self.final[other]:
                yield start, after
            for letter, (to, rank) in self.arcs[one].items():
                if letter != but and letter in self.arcs[other]:
                    across, far = self.arcs[other][letter]
                    todo.append((to, across, start + rank, after + far, None))

    def _edited(self, state: int) -> Iterator[tuple[int, int]]:
        """Ranks of strings that ``state`` accepts and that differ by an edit of the first letter."""
        arcs = list(self.arcs[state].items())
        for i, (letter, (to, rank)) in enumerate(arcs):
            for _, (other, far) in arcs[i + 1:]:  # one letter for another
                yield from self._alike(to, other, rank, far)
            # A letter more; of a run of equal letters the last counts as added.
            yield from self._alike(state, to, 0, rank, but=letter)

    def pairs(self) -> Iterator[tuple[int, int]]:
        """Ranks of all accepted strings that lie exactly one edit apart, each pair once."""
        todo = [(self.start, 0)]
        while todo:
            state, rank = todo.pop()
            yield from ((rank + a, rank + b) for a, b in self._edited(state))
            todo.extend((to, rank + far) for to, far in self.arcs[state].values() if self.accepts[to] > 1)


def _near_in(group: list[tuple], backwards: bool, size: int) -> Iterator[tuple[str, int, str, int]]:
    """Near pairs of one partition whose shorter word has ``size`` letters."""
    half = size // 2
    for a, b in Acceptor([tail for tail, _, _ in group]).pairs():
        (_, one, n), (_, other, m) = group[a], group[b]
        # An edit in a run of letters across the middle is also found forwards.
        if min(len(one), len(other)) == size and not (backwards and one[:half] == other[:half]):
            yield one, n, other, m
            yield other, m, one, n


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by partition and tail; each partition is composed on its own."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        word, _, near, count = zip(*rows)
        return pa.record_batch({"word": pa.array(word), "near": pa.array(near), "near_n": pa.array(count, pa.int64())})

    def groups():
        current, group = None, []
        for batch in batches:
            for backwards, size, key, tail, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (backwards, size, key) != current:
                    if len(group) > 1:
                        yield current, group
                    current, group = (backwards, size, key), []
                group.append((tail, word, n))
        if len(group) > 1:
            yield current, group

    found: list[tuple] = []
    for (backwards, size, _), group in groups():
        for row in _near_in(group, backwards, size):
            found.append(row)
            if len(found) >= PAIRS_AT_ONCE:
                yield batch_of(found)
                found = []
    if found:
        yield batch_of(found)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` one edit apart, in both directions, with the near word's ``n``."""
    length = F.char_length("word")
    sizes = F.explode(F.filter(F.array(length, length - 1), lambda s: s >= LEAST_CHARS)).alias("size")
    half = F.floor(F.col("size") / 2).cast("int")
    head_size = length - (F.col("size") - half)
    sides = F.array(
        F.struct(F.lit(False).alias("backwards"), F.left("word", half).alias("key"),
                 F.substr("word", half + 1).alias("tail")),
        F.struct(F.lit(True).alias("backwards"), F.substr("word", head_size + 1).alias("key"),
                 F.reverse(F.left("word", head_size)).alias("tail")))
    dealt = words.select("word", "n", sizes).select("size", "word", "n", F.inline(sides))
    order = ["backwards", "size", "key"]
    return (dealt.repartition(*order).sortWithinPartitions(*order, "tail").select(*order, "tail", "word", "n")
            .mapInArrow(_near, "word string, near string, near_n long"))


def vocabulary(runs: DataFrame, word_col: str = "word") -> DataFrame:
    """Words long and frequent enough, with their number ``n`` of occurrences."""
    return (runs.where(F.char_length(word_col) >= LEAST_CHARS).groupBy(F.col(word_col).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``root`` of each word to the last; every round doubles the steps taken.

    A form occurs twice as often as its word at least, so chains end.
    """
    while True:
        next_link = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(links.join(next_link, "root", "left"), "spelling_roots")
        links = further.select("word", F.coalesce("further", "root").alias("root"))
        if further.where("further IS NOT NULL").isEmpty():
            return links


def group_spellings(words: DataFrame) -> DataFrame:
    """Each word's near words and the form it is a variant of.

    ``words`` has distinct ``word`` and ``n``.  Returns ``word``, ``form`` (its most
    frequent near word, ties by code points, if at least twice as frequent),
    ``root`` (forms followed to the last), ``n``, ``n_near`` and ``form_n``.
    Words shorter than ``LEAST_CHARS`` take no part; an empty vocabulary gives an
    empty result.
    """
    words = stored(words.select("word", "n"), "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "spelling_forms")
    roots = _roots(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
