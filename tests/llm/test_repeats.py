"""Lines, strings, passages and near copies against brute force over the same texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fleetrisk.llm import lines, near_copies, passages, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shared_lines_stay_in_the_last_document(docs, texts, empty):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    got = {r.doc_id: (r.kept.decode(), r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs).collect()}
    for k, text in texts.items():
        every = (text or "").split("\n")
        stay = [x for x in every if len(key(x)) < 40 or len(holders[key(x)]) < 5 or k == max(holders[key(x)])]
        assert got[k] == ("\n".join(stay), len(every), len(every) - len(stay))
    assert sum(x[2] for x in got.values()) == 11
    assert lines.drop_shared_lines(empty).count() == 0


def test_strings_of_earlier_documents_go(docs, texts, empty):
    seen: set[bytes] = set()
    want = {}
    for k in sorted(texts):
        text = (texts[k] or "").encode()
        gone, own = bytearray(len(text)), set()
        for i in range(len(text) - 49):
            own.add(text[i : i + 50])
            if text[i : i + 50] in seen:
                gone[i : i + 50] = b"\1" * 50
        seen |= own
        want[k] = (bytes(c for c, g in zip(text, gone) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffixes.drop_repeated_strings(docs).collect()}
    assert got == want
    assert suffixes.drop_repeated_strings(empty).count() == 0


def test_repeated_passages_go_everywhere(docs, texts, empty):
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    count = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for k, w in words.items():
        gone = bytearray(len(w))
        for i in range(len(w) - 34):
            if count[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = b"\1" * 35
        want[k] = (" ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone))
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs).collect()}
    assert got == want
    assert passages.drop_repeated_passages(empty).count() == 0


def test_near_copies_find_every_link(docs, texts, empty):
    def grams(text: str | None) -> frozenset:
        w = WORD.findall(text or "")
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    found = {k: grams(t) for k, t in texts.items()}
    near = {k: {j for j in found if j != k and found[j] and len(found[k] & found[j]) >= 0.8 * len(found[k] | found[j])} for k in found}
    got = {r.id: r for r in near_copies.near_copies(docs).collect()}
    for k in found:
        group, todo = {k}, [k]
        while todo:
            more = near[todo.pop()] - group
            group |= more
            todo += more
        assert got[k].class_id == min(group)
        different = {" ".join(WORD.findall(texts[j] or "")) for j in near[k]} - {" ".join(WORD.findall(texts[k] or ""))}
        assert got[k].n_links == len(different)
    assert len({got[k].class_id for k in range(56, 64)}) == 1
    assert near_copies.near_copies(empty).count() == 0


def test_one_row_of_each_class_stays(docs):
    twice = docs.unionAll(docs.where("doc_id = 1")).withColumn("id", F.lit("extra")).withColumn("words", F.lit(1))
    kept = near_copies.keep_one_of_each(twice)
    assert kept.columns == twice.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and {3, 56, 66, 67} <= set(ids) and not {64, 65, 57, 63} & set(ids)


def test_regular_words_are_told_apart(spark):
    """Strings of two letters by the parity of ones in each position's number have equal sums of powers of two."""
    word, other = ("".join("ab"[(k.bit_count() + turn) % 2] for k in range(2048)) for turn in (0, 1))
    rest = " ".join(f"w{k}" for k in range(34))
    rows = spark.createDataFrame([(1, f"{word} {rest}"), (2, f"{other} {rest}")], "doc_id long, text string")
    assert [r.n_removed for r in passages.drop_repeated_passages(rows).collect()] == [0, 0]
