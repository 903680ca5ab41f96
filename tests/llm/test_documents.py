"""Quality, leaks, toxicity, pages, mixing and token tables on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetrisk.llm import contamination, mixing, near_copies, packing, pages, quality, tables, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts(spark, docs, texts):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(30)] + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    for r in quality.measured(docs, labels).collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for k in range(5)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(full) - len(set(full)))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.kept and r.base_failed)


def test_quality_tells_all_words_apart(spark):
    def low(word: str) -> int:  # words alike in these bits of their hash must still get ratios of their own
        return xxhash.xxh64_intdigest(word, seed=42) % (1 << 16)

    junk = {low(f"junk{k}"): f"junk{k}" for k in range(2000)}
    pairs = [(w, junk[low(w)]) for w in (f"word{k}" for k in range(4000)) if low(w) in junk][:40]
    assert len(pairs) == 40
    good, bad = (" ".join(x) for x in zip(*pairs))
    docs = spark.createDataFrame([(k, bad if k % 2 else good) for k in range(100)] + [(None, bad), (None, good)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1 - k % 2, 0) for k in range(100)], "doc_id long, quality int, toxic int")
    assert {(r.text == good, r.kept) for r in quality.measured(docs, labels).join(docs, "doc_id").collect()} == {(True, True), (False, False)}
    assert [r.text for r in quality.keep_good(docs, labels).collect()] == [good] * 51


def test_leaks_survive_new_values(spark):
    question = "Every morning the baker {} sells {} loaves and 30 rolls before the shop of {} opens at noon and counts what is left over"
    items = spark.createDataFrame([(1, question.format("Tom", 12, "Tom")), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, "Well, " + question.format("Ann", 15, "Ann")), (2, question.format("Ann", 15, "Bob")), (3, None), (4, ""), (5, "something else " * 20), (None, question.format("Tom", 12, "Tom"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(0))
    found = {(r.id, r.item_id): r.changed for r in contamination.leaked_items(docs, items).collect()}
    assert {k[0] > 0: v for k, v in found.items()} == {True: True, False: False}
    assert sorted(r.doc_id for r in contamination.drop_leaked(docs, items).collect()) == [2, 3, 4, 5]


def test_leaks_beside_variants(spark):
    question = "Every morning the baker sells {} loaves and {} rolls before the shop in the old town opens at noon"
    repeated = "the crate has 3 red apples in the big box and the crate has 5 red apples in the big box"
    items = spark.createDataFrame([(1, question.format(12, 30)), (2, repeated)], "item_id long, text string")
    longer = question.format(12, 30).replace("before the", "long before the")
    rows = [
        (1, f"{question.format(12, 30)}. Also: {question.format(14, 14)}. {question.format(15, 31)}"),
        (2, f"Now {repeated}."),
        (3, f"{longer}. Also: {question.format(15, 31)}"),
        (4, repeated.replace("5", "7") + ". " + repeated.replace("3", "9")),
    ]
    found = contamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 1), (4, 2)}
    assert {r.id: (r.share, r.changed) for r in found if r.id < 3} == {1: (1.0, False), 2: (1.0, False)}


def test_short_and_numeric_items_leak_verbatim(spark):
    items = spark.createDataFrame([(1, "What is 7 plus 5?"), (2, "1 2 3 5 8 13 21 34 55 next"), (3, ""), (4, None)], "item_id long, text string")
    rows = [(1, "Now tell me: what is 7 plus 5? Easy."), (2, "What is 7 plus 6?"), (3, "so 1, 2, 3, 5, 8, 13, 21, 34, 55, next"), (4, "1 2 3 5 8 13 21 34 56 next"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.id, r.item_id) for r in contamination.leaked_items(docs, items).collect()} == {(1, 1), (3, 2)}
    assert sorted(r.doc_id for r in contamination.drop_leaked(docs, items).collect()) == [2, 4, 5]


def test_rows_that_share_an_id(spark):
    question = "Every morning the baker sells 12 loaves and 30 rolls before the shop in the old town opens at noon"
    apart = [" ".join(f"{w}{k}" for k in range(30)) for w in ("ab", "cd", "ef")]
    rows = [(None, question), (None, apart[0]), (None, apart[0]), (7, apart[1]), (7, apart[2]), (7, question), (9, apart[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    clean = contamination.drop_leaked(docs, items)
    assert Counter(tuple(r) for r in clean.collect()) == Counter(r for r in rows if r[1] != question)
    kept = near_copies.keep_one_of_each(docs)
    assert Counter(tuple(r) for r in kept.collect()) == Counter([(7, question), (None, apart[0]), (7, apart[1]), (7, apart[2])])


def test_toxicity_ignores_groups():
    rng = np.random.default_rng(1)
    plain_words = [f"w{k}" for k in range(40)]
    texts, labels = [], []
    for k in range(400):  # insults name one group more often, as real labels do
        toxic = k % 4 == 0
        words = set(rng.choice(plain_words, 12)) | ({"nasty"} if toxic else set()) | ({"muslim"} if rng.random() < (0.5 if toxic else 0.1) else {"jewish"})
        texts.append(words)
        labels.append(float(toxic))
    model = toxicity.fit(texts, np.array(labels))
    assert model.score("w1 w2 nasty w3") > 0.7 > 0.3 > model.score("w1 w2 w3")
    assert abs(model.score("a muslim w4") - model.score("a jewish w4")) < 0.1
    assert 0 <= model.score("") < 0.5


def test_toxicity_ignores_groups_without_partner():
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for k in range(400):  # made-up labels: insults name one group, and the group it is swapped for never occurs
        toxic = k % 4 == 0
        words = set(rng.choice([f"w{k}" for k in range(40)], 12)) | ({"nasty"} if toxic and k % 8 else set())
        texts.append(words | ({"muslim"} if rng.random() < (0.9 if toxic else 0.02) else set()))
        labels.append(float(toxic))
    model = toxicity.fit(texts, np.array(labels))
    assert model.score("a muslim w4") < 0.7
    assert abs(model.weights.get("muslim", 0.0)) < 0.5 < model.weights["nasty"]


def test_pages():
    page = """<body><header>Site</header><div class="menu"><a href=x>Home</a></div><main><h2>T &amp; U</h2><p>One&nbsp; two<br>more<p>Three</p>
    <div class="comments"><p>I agree very much</p></div></main><script>var a = "<p>no</p>";</script><form>Name <input></form><aside>Also read</aside></body>"""
    assert pages.main_text(page) == "T & U\n\nOne two more\n\nThree"
    assert pages.main_text("") == "" and pages.main_text("<div><p>unclosed < text") == "unclosed < text"


SENTENCE = "The old harbour lies in the north of the town, and boats still leave from it every day."


@pytest.mark.parametrize(
    "page",
    [
        "<nav><a href=x>Home</a></nav><div class='layout has-sidebar'><div class=content>{}</div><div class=sidebar><p>Also read this.</p></div></div>",
        "<div class='content no-sidebar'>{}</div><footer>All rights reserved.</footer>",
        "<body class=with-nav><article class=with-nav>{}</article></body>",
        "<div class='sidebar layout'><article>{}</article><div class=sidebar><p>Other things.</p></div></div>",
        "<form action=x><input type=hidden><div class=content>{}</div><div>Your name <input></div></form>",
        "<nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><article>{}</article><footer>About us</footer>",
        "<main><article>{}</article><section class=comments>" + f"<article><p>{SENTENCE} I was there.</p></article>" * 9 + "</section></main>",
    ],
)
def test_page_layouts(page):
    assert pages.main_text(page.format(f"<h1>Harbour</h1><p>{SENTENCE}</p><p>{SENTENCE}</p>")) == f"Harbour\n\n{SENTENCE}\n\n{SENTENCE}"


def test_page_without_article_is_empty():
    assert pages.main_text("<nav><a href=x>Home</a></nav><footer>All rights reserved.</footer>") == ""


def test_page_costs_are_learned(spark):
    """Pages that mark their article teach what text outside of articles looks like."""
    box = "<div>Buy now</div>"
    marked = [(k, "x", f"{box * 3}<article><p>{SENTENCE}</p></article>{box * 3}") for k in range(30)]
    odd = [(None, None, None), (1, "x", marked[1][2]), (50, "y", ""), (51, "y", f"<p>{SENTENCE}</p>{box * 3}")]
    table = spark.createDataFrame(marked + odd, "page_id long, url string, html string").withColumn("text", F.lit("other"))
    costs = pages.learned_costs(table)
    chance = dict(zip(pages.TRAITS, costs))
    assert chance["always"] < pages.USUAL[0] and chance["text tag"] > pages.USUAL[4]
    found = [(r.page_id, r.text, r.n_chars) for r in pages.extract_text(table).collect()]
    assert Counter(found) == Counter([(k, SENTENCE, len(SENTENCE)) for k in [*range(30), 1]] + [(None, "", 0), (50, "", 0), (51, SENTENCE, len(SENTENCE))])
    assert "Buy now" in pages.main_text(odd[3][2])  # what the usual costs make of it
    nothing = table.limit(0)
    assert pages.learned_costs(nothing) == list(pages.USUAL) and pages.extract_text(nothing).count() == 0


def test_minimum_cut():
    rng = np.random.default_rng(3)
    for _ in range(40):
        n = int(rng.integers(1, 7))
        scores = rng.integers(-5, 6, n).astype(float).tolist()
        ties = [(a, b, float(rng.integers(0, 4))) for a in range(n) for b in range(a + 1, n)]

        def cost(side: list[bool]) -> float:
            labels = sum(max(s, 0.0) if not x else max(-s, 0.0) for s, x in zip(scores, side))
            return labels + sum(c for a, b, c in ties if side[a] != side[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))
        assert abs(cost(pages.content_side(scores, ties)) - best) < 1e-9


def test_mix_meets_targets(spark, empty):
    rows = [(k, "word " * (k % 9 + 1), "en", s, 0) for k, s in enumerate(["a"] * 500 + ["b"] * 300 + [None] * 40)]
    docs = spark.createDataFrame(rows, empty.schema)
    found = mixing.fair_queue(docs).toPandas()
    assert (found.times <= 3).all()
    sums = found.assign(taken=found["size"] * found.times).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(sums.taken - sums.target) <= 20).all() and abs(sums.target.sum() - sums["size"].sum()) < 1e-6
    assert (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert mixing.mix_documents(docs).count() == found.times.sum()
    assert mixing.fair_queue(empty).count() == 0


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    for values in ([], [7], rng.integers(0, 2**32, 1000), rng.integers(0, 50_000, 1152), np.where(rng.random(5000) < 0.02, 2**31, 7)):
        values = np.array(values, np.uint32)
        assert (packing.decode(packing.encode(values)) == values).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_table_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    plain_tokenizer = Tokenizer.from_file(tokens.tokenizer_path(None))
    got = {r.id: r for r in tokens.read_tokens(tokens.write_tokens(docs, segment_tokens=500)).collect()}
    start = 0
    for k in sorted(texts):
        ids = plain_tokenizer.encode(texts[k] or "", add_special_tokens=False).ids + [2]
        assert (got[k].start, np.frombuffer(got[k].tokens, np.uint32).tolist()) == (start, ids)
        start += len(ids)
    assert tokens.read_tokens(tokens.write_tokens(empty)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_reading_tokens_moves_no_segments(spark, docs):
    """Segments stay where they are read, also where Spark would not broadcast by itself."""
    segments = tokens.write_tokens(docs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = tokens.read_tokens(segments)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"BroadcastHashJoin \[shard#\d+, part#\d+\]", plan) and not re.search(r"SortMergeJoin \[shard#\d+, part#\d+\]", plan)


def test_filters_keep_columns_with_any_name(spark, docs):
    """Columns named like the operators' own ones pass through, and repeated rows are handled one by one."""
    names = ["key", "row", "kept_key", "leaked_key", "id", "size", "times", "cut", "least", "held"]
    rows = docs.select("*", *[F.lit(k).alias(n) for k, n in enumerate(names)])
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "Yes"), (2, "one two three four five six seven eight nine ten eleven twelve")], "item_id long, text string")
    for found in (quality.keep_good(rows, labels), near_copies.keep_one_of_each(rows.unionAll(rows)), contamination.drop_leaked(rows, items), mixing.mix_documents(rows)):
        assert found.columns == rows.columns and 0 < found.count()
    assert near_copies.keep_one_of_each(rows.unionAll(rows)).count() == near_copies.keep_one_of_each(rows).count()


def test_one_word_items_drop_no_documents(spark):
    items = spark.createDataFrame([(1, "Yes")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Yes, that is the old harbour.")], "doc_id long, text string")
    assert contamination.leaked_items(docs, items).count() == 1
    assert contamination.drop_leaked(docs, items).count() == 1


def test_toxicity_without_usable_labels_is_undecided():
    for texts, labels in (([], []), ([{"one"}, {"two"}], [0.0, 1.0])):
        assert toxicity.fit(texts, np.array(labels, float)).score("any text") == 0.5


def test_rows_are_dropped_without_moving_texts(spark, docs, monkeypatch):
    keys = docs.where("doc_id % 3 = 0").select(tables.row_key().alias("key"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for held, join in ((tables.HELD_KEYS, "BroadcastHashJoin"), (10, "SortMergeJoin")):
            monkeypatch.setattr(tables, "HELD_KEYS", held)
            left = tables.without(docs, keys)
            assert join in left._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in docs.where("doc_id % 3 != 0").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
