"""Grouping spelling variants: words one edit apart, found by composing automata.

The vocabulary is a minimal automaton. Composed with a transducer that makes one edit, and with
itself again, it accepts just the pairs of words that differ by one inserted, deleted or replaced
character. No task sees the whole vocabulary: one edit leaves all pieces of a word but one as they
are, so words are dealt out by their unchanged pieces, which is the state where the composition
starts (and the tail where it ends). Groups that are still too large are cut into more pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.tables import read, saved

#: Letters a word consists of.
LETTERS = "A-Za-zÀ-ÿ"


def vocabulary(docs: DataFrame, min_chars: int = 5, min_count: int = 3, typo_every: int = 97) -> DataFrame:
    """``word, n``: words of at least ``min_chars`` letters found at least ``min_count`` times.

    Words are longest runs of letters with A-Z in lower case. One in ``typo_every`` pairs
    of document and word loses a letter, chosen by a checksum, as a typing error would;
    0 leaves all words as they are. A null doc_id counts as an empty one, a null text has no words.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0)))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), runs.alias("run"))
    word = F.translate("run", ascii_uppercase, ascii_lowercase)
    if typo_every:
        words = words.select(word.alias("run"), F.crc32(F.concat("id", F.lit(":"), word).cast("binary")).alias("h"))
        at = (F.col("h") % F.char_length("run")).cast("int")
        shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
        word = F.when(F.col("h") % typo_every == 0, shorter).otherwise(F.col("run"))
    counted = words.select(word.alias("word")).where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


class Acceptor:
    """The smallest deterministic automaton of some words, given in sorted order without repeats."""

    def __init__(self, words: list[str]):
        #: For each state whether a word ends there, and its arcs: letter to next state.
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.known: dict[tuple, int] = {}
        self.pairs: dict[int, list[tuple[str, str]]] = {}
        open_states: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""
        for word in words:
            same = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self.close(open_states, last, same)
            open_states += [(False, {}) for _ in word[same:]]
            open_states[-1] = (True, open_states[-1][1])
            last = word
        self.close(open_states, last, 0)
        self.start = self.state(open_states[0])

    def close(self, open_states: list, word: str, depth: int) -> None:
        """Replace the open states of ``word`` below ``depth`` by states with the same future."""
        while len(open_states) > depth + 1:
            state = self.state(open_states.pop())
            open_states[-1][1][word[len(open_states) - 1]] = state

    def state(self, new: tuple[bool, dict[str, int]]) -> int:
        found = self.known.setdefault((new[0], *new[1].items()), len(self.states))
        if found == len(self.states):
            self.states.append(new)
        return found

    def shared(self, p: int, q: int) -> list[str]:
        """Endings accepted from both states."""
        found, todo = [], [(p, q, "")]
        while todo:
            p, q, ending = todo.pop()
            (p_ends, p_arcs), (q_ends, q_arcs) = self.states[p], self.states[q]
            if p_ends and q_ends:
                found.append(ending)
            todo += [(p_arcs[c], q_arcs[c], ending + c) for c in p_arcs.keys() & q_arcs.keys()]
        return found

    def edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from a state that differ in their first letter and by one edit, the shorter first."""
        if state not in self.pairs:
            ends, arcs = self.states[state]
            found = [(a + x, b + x) for a, b in combinations(arcs, 2) for x in self.shared(arcs[a], arcs[b])]
            for c, after in arcs.items():
                after_ends, after_arcs = self.states[after]
                if ends and after_ends:
                    found.append(("", c))
                for a in (arcs.keys() & after_arcs.keys()) - {c}:
                    found += [(a + x, c + a + x) for x in self.shared(arcs[a], after_arcs[a])]
            self.pairs[state] = found
        return self.pairs[state]

    def near(self, first: int, last: int) -> Iterator[tuple[str, str]]:
        """Pairs of words one edit apart whose first difference is at position ``first`` to ``last``."""
        todo = [("", self.start)]
        while todo:
            before, state = todo.pop()
            if first <= len(before) <= last:
                for a, b in self.edited(state):
                    yield before + a, before + b
            if len(before) < last:
                todo += [(before + c, after) for c, after in self.states[state][1].items()]


def context(size: Column, pieces: Column, piece: Column) -> Column:
    """Hash of what is left of a word of ``size`` letters (or one more) without one of its pieces."""
    before = F.substring("word", F.lit(1), F.floor(piece * size / pieces).cast("int"))
    after = size - F.floor((piece + 1) * size / pieces)
    return F.xxhash64(before, F.when(after > 0, F.right("word", after.cast("int"))).otherwise(F.lit("")))


def near_words(words: DataFrame, group_words: int = 4000) -> DataFrame:
    """``word, n_near, form_n, form`` of each word with near words: how many, and the most frequent of them.

    ``words`` has distinct words ``word`` with their counts ``n``. Of equally frequent near words the
    smallest in code-point order is the form. Each pair is found in one group only: that of
    the length of its shorter word and the piece with the first difference.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("size", "pieces", "piece", "context", "word", "n")))

        def found() -> Iterator[tuple]:
            for (size, pieces, piece, _), group in groupby(rows(), key=lambda r: r[:4]):
                n = {r[4]: r[5] for r in group}
                if len(n) < 2:
                    continue
                best: dict[str, tuple] = {}
                last = (piece + 1) * size // pieces - (piece + 1 < pieces)
                for a, b in Acceptor(sorted(n)).near(piece * size // pieces, last):
                    if len(a) == size:
                        for x, y in ((a, b), (b, a)):
                            k, *form = best.get(x, (0, 0, ""))
                            best[x] = (k + 1, *min(form, [-n[y], y]))
                yield from ((x, k, -low, form) for x, (k, low, form) in best.items())

        def batched(some: list[tuple]) -> pa.RecordBatch:
            kinds = {"word": pa.string(), "n_near": pa.int64(), "form_n": pa.int64(), "form": pa.string()}
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds.values())], list(kinds))

        some: list[tuple] = []
        for row in found():
            some.append(row)
            if len(some) == 10000:
                yield batched(some)
                some = []
        if some:
            yield batched(some)

    group = ["size", "pieces", "piece", "context"]
    sizes = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("size")
    rest = words.select("word", "n", sizes).where("size > 0").select("*", F.lit(1).alias("pieces"), F.lit(0).alias("piece"))
    near = None
    while True:
        halves = rest.select("word", "n", "size", (F.col("pieces") * 2).alias("pieces"), F.explode(F.array(F.col("piece") * 2, F.col("piece") * 2 + 1)).alias("piece"))
        dealt = halves.withColumn("context", context(F.col("size"), F.col("pieces"), F.col("piece")))
        # Pieces of one letter can't be cut again; there are only as many such words as letters, squared.
        large = dealt.where("size > pieces").groupBy(group).count().where(F.col("count") > group_words).drop("count")
        large = saved(large, "large-word-groups")
        fitting = dealt.join(large, group, "left_anti").repartition(*group).sortWithinPartitions(*group)
        pairs = saved(fitting.mapInArrow(counted, "word string, n_near long, form_n long, form string"), "near-words")
        near = pairs if near is None else near.unionAll(pairs)
        if large.isEmpty():
            break
        rest = saved(dealt.join(large, group, "left_semi").drop("context"), "crowded-words")
    best = F.min(F.struct((-F.col("form_n")).alias("low"), "form")).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.low")).alias("form_n"), F.col("best.form").alias("form"))


def spelling_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word.

    ``form`` is the most frequent near word if it is at least ``times`` as frequent, and ``root``
    where a chain of forms ends. Counts at least double along a chain, so it is short.
    """
    known = words.join(near_words(words), "word", "left")
    frequent = F.col("form_n") >= times * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"))
    known = saved(known, "spellings")
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the length of chain that is followed
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling group of each frequent word of ``documents``."""
    return spelling_groups(saved(vocabulary(read(spark, data_dir, "documents")), "vocabulary"))
