"""The jobs that read a folder of tables, against plain Python on a small made-up corpus."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from fleetrisk.llm import lines, near_copies, passages, suffixes, tokens, toxicity

BLANKS = b" \t\n\x0b\x0c\r"


def digest(kept: bytes) -> str:
    return hashlib.sha256(kept).hexdigest()


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def encoded(texts) -> dict[int, bytes]:
    return {k: (texts[k] or "").encode() for k in sorted(texts)}


def test_shared_line_digests(spark, folder, encoded):
    def key(line: bytes) -> bytes:
        return re.sub(rb"[A-Z]+", lambda m: m[0].lower(), line.strip(BLANKS))

    holders = defaultdict(set)
    for k, text in encoded.items():
        for line in text.split(b"\n"):
            if len(key(line).decode()) >= 40:
                holders[key(line)].add(k)
    expected = set()
    for k, text in encoded.items():
        before = text.split(b"\n")
        kept = [x for x in before if len(holders[key(x)]) < 5 or k == max(holders[key(x)])]
        expected.add((k, len(before), len(before) - len(kept), digest(b"\n".join(kept))))
    assert sum(n for _, _, n, _ in expected) == 11
    assert {tuple(r) for r in lines.shared_line_digests(spark, folder).collect()} == expected


def test_repeated_string_digests(spark, folder, encoded):
    seen, expected = set(), set()
    for k, text in encoded.items():
        windows = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected.add((k, len(text), len(gone), sum(i - 1 not in gone for i in gone), digest(kept)))
    assert {tuple(r) for r in suffixes.repeated_string_digests(spark, folder).collect()} == expected


def test_repeated_passage_digests(spark, folder, encoded):
    words = {k: re.findall(rb"[^\x20\x09-\x0D]+", text) for k, text in encoded.items()}
    counts = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = set()
    for k, w in words.items():
        gone = {i + j for i in range(len(w) - 34) if counts[tuple(w[i : i + 35])] > 1 for j in range(35)}
        expected.add((k, len(w), len(gone), digest(b" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert {tuple(r) for r in passages.repeated_passage_digests(spark, folder).collect()} == expected


def test_near_copy_classes(spark, folder, texts):
    grams = {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or ""))
        grams[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    near = {k: {j for j in grams if j != k and grams[k] and 5 * len(grams[k] & grams[j]) >= 4 * len(grams[k] | grams[j])} for k in grams}
    found = {r.doc_id: r for r in near_copies.near_copy_classes(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(found[k].class_id == found[j].class_id for k in near for j in near[k])
    assert {k for k in near if near[k]} <= {k for k in found if found[k].n_links or found[k].n_copies > 1}


def test_toxicity_never_reads_held_out_labels(spark, tmp_path):
    def held_out(k: int) -> bool:
        return zlib.crc32(str(k).encode()) % 3 == 1

    rows = [(k, None if k == 0 else f"w{k % 7} w{k % 5} w{k % 11} " + ("nasty fool" if k % 4 == 1 else "kind friend")) for k in range(240)]
    scores = []
    for flip in (0, 1):  # labels of the held-out third are made wrong the second time
        path = f"{tmp_path}/{flip}"
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
        labels = [(k, 1, int(k % 4 == 1) ^ (flip & held_out(k))) for k, _ in rows]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        scores.append({r.doc_id: r for r in toxicity.toxicity_scores(spark, path).collect()})
    assert scores[0] == scores[1] and len(scores[0]) == len(rows)
    for k, r in scores[0].items():
        assert (r.held_out, r.predicted) == (held_out(k), int(k % 4 == 1)) and 0 <= r.score <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_digests_and_pipeline(spark, folder, docs, texts):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(tokens.tokenizer_path(None)), 0, set()
    for k in sorted(texts):
        ids = tokenizer.encode(texts[k] or "", add_special_tokens=False).ids + [2]
        expected.add((k, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert {tuple(r) for r in tokens.tokenized_documents(spark, folder).collect()} == expected

    leaked = " ".join(texts[52].split()[:25])
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids <= texts.keys() and len(ids) > 10
    assert not ids & {52, 66, 67, 68, 69, 70}  # holds the benchmark item; too short or all repeats
    assert len(ids & set(range(56, 64))) <= 1 and len(ids & {3, 64, 65}) <= 1  # near and exact copies
