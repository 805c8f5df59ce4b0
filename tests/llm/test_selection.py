"""Language, quality, near-duplicates and decontamination against brute force and held-out rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import components, decontamination, language, near_duplicates, quality
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, None, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, bands string")


def test_language_on_held_out_rows(corpus):
    found = language.predict_languages(corpus.select("doc_id", "text", "lang"))
    held = found.where(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    right = held.agg(F.avg((F.col("lang") == F.col("language.lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark, corpus):
    net = language.train_on(corpus.limit(200))
    odd = frame(spark, [None, "", "12 !?", "½ ²³ ①", "e", "the of and " * 20_000])
    rows = odd.select("doc_id", language.language_of(spark, F.col("text"), net)).toDF("doc_id", "l").orderBy("doc_id").collect()
    assert [r.l.lang_pred == "und" for r in rows] == [True, True, True, True, False, False]
    assert all(0 <= r.l.score <= 1 for r in rows)
    unlabelled = language.predict_languages(odd)
    assert {r.language.lang_pred for r in unlabelled.collect()} == {"und"}


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \t ", "a", "a b", "a b c", "a a a a a", "x\ny\nx\n\n \nx", "#* <b>|é", "a b c " * 20_000, "\xa0a\x0bb"]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randint(1, 60))) for _ in range(40)]
    rows = quality.base_counts(frame(spark, texts)).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_quality_verdict(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choice(["sun", "moon", "star", "sky", "sea", "hill"]) + str(rng.randint(0, 2)) for _ in range(80)) for _ in range(60)]
    junk = [" ".join("".join(rng.choice("$%&#") for _ in range(4)) for _ in range(80)) for _ in range(10)]
    docs = frame(spark, good + junk)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert kept == set(range(60))
    assert quality.judge(docs.limit(0), labels.limit(0)).count() == 0
    assert quality.judge(docs, labels.limit(0)).where("likeness <> 0").count() == 0


def shingles(text, width):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(texts, width, percent=80):
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
        if not changed:
            return root, [len(s) for s in sets]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(500)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    texts = [None, "", " ", "one two", "ONE two", "one", "one", " ".join(base)]
    for _ in range(60):  # copies around the threshold, some of them copies of copies
        start = rng.choice(texts[7:]).split()
        for _ in range(rng.randint(0, 5)):
            start[rng.randrange(len(start))] = rng.choice(vocabulary)
        texts.append(" ".join(start))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 80))) for _ in range(20)]
    wanted, sizes = brute_components(texts, 4)
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts), width=4).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == wanted
    assert [r.n_shingles for r in rows] == sizes
    assert [r.kept for r in rows] == [i == c for i, c in enumerate(wanted)]
    assert near_duplicates.near_duplicate_groups(frame(spark, texts).limit(0)).count() == 0


def family_components(texts, width, percent=80):
    """Like ``brute_components``, with all pairs compared at once."""
    sets = [shingles(t, width) for t in texts]
    place = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    rows = np.zeros((len(texts), len(place)), np.float32)
    for row, members in zip(rows, sets):
        row[[place[s] for s in members]] = 1
    common, sizes = rows @ rows.T, rows.sum(axis=1)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    root = np.arange(len(texts))
    while True:
        lower = np.where(linked, root, len(texts)).min(axis=1)
        if (lower == root).all():
            return root.tolist()
        root = lower


def test_pairs_grow_with_the_size_of_a_family(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    copies = []
    for i in range(1000):
        copy = list(base)
        for k in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = f"own{i}x{k}"
        copies.append(" ".join(copy))
    counts = []
    for n in (500, 1000):
        docs = frame(spark, copies[:n]).select("doc_id", "text")
        members = docs.selectExpr("doc_id AS id", "doc_id AS component", "true AS apart")
        entries, _ = near_duplicates.family_entries(members, docs, 4, 80)
        counts.append(near_duplicates.pairs_across(entries, 80).count())
    assert counts[1] <= 3 * max(counts[0], 500)


@pytest.mark.parametrize("kind", ["own words behind a template", "edited copies"])
def test_large_families_equal_brute_force(spark, kind):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(1200):
        copy = list(base)
        if kind == "edited copies":
            for k in range(rng.randint(3, 9)):
                copy[rng.randrange(len(copy))] = f"own{i}x{k}"
        else:
            copy += [f"own{i}x{k}" for k in range(rng.randint(17, 45))]
        texts.append(" ".join(copy))
    wanted = family_components(texts, 4)
    assert 1 < len(set(wanted)) < len(texts)
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts), width=4).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == wanted


def test_sketch_coordinates_estimate_similarity():
    rng = np.random.default_rng(0)
    common, own = rng.integers(0, 2**62, 700).astype(np.uint64), rng.integers(0, 2**62, (2, 150)).astype(np.uint64)
    sets = np.concatenate([common, own[0], common, own[1], common[:1]])
    owner = np.repeat([0, 1, 2], [850, 850, 1])
    rows = near_duplicates.sketches(sets, owner, 3, 1000)
    assert (rows != np.uint64(2**64 - 1)).all()
    assert abs((rows[0] == rows[1]).mean() - 0.7) < 0.06


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {90: 90, 100: 90}


def test_leaked_items_under_edits(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [draw(n) for n in (1, 2, 3, 5, 9, 15, 30, 57, 80) for _ in range(4)]
    texts = [None, "", "...", " ".join(draw(20_000))]
    for item in items:
        changed = list(item)
        for _ in range(len(item) // 10):
            changed[rng.randrange(len(changed))] = "edited"
        texts.append(" ".join(draw(40)) + ". " + " ".join(changed).upper() + "! " + " ".join(draw(40)))
    benchmark = spark.createDataFrame(
        [(i, " ".join(t), "x") for i, t in enumerate(items)] + [(99, None, "x"), (98, "", "x")], "item_id long, text string, leaks string"
    )
    rows = decontamination.leaked_items(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    for r, item, i in zip(rows[4:], items, range(len(items)), strict=True):
        found = {leak.item_id: leak for leak in r.leaks}
        assert found[i].edits <= len(item) // 10 and found[i].item_words == len(item)
        assert all(len(items[k]) < 5 for k in found if k != i)
    assert [r.leaks for r in rows[:3]] == [[], [], []]
    assert all(leak.item_words < 5 for leak in rows[3].leaks)
    assert {len(r.leaks) for r in decontamination.leaked_items(frame(spark, texts), benchmark.limit(0)).collect()} == {0}


@pytest.mark.parametrize("size", [15, 48, 60, 200, 500])
def test_long_items_are_found_wherever_the_edits_are(size):
    rng = np.random.default_rng(size)
    draw = lambda n: rng.integers(1, 2**62, n) | 1
    items = [draw(size) for _ in range(40)]
    index, cut = decontamination.ItemIndex(list(range(40)), items), size // 5
    throughout = []
    for item in items:
        changed = item.copy()
        changed[rng.choice(size, cut, replace=False)] = draw(cut)
        throughout.append(changed)
    for passages in ([i[cut:] for i in items], [i[:-cut] for i in items], throughout):
        found = index.leaks([np.concatenate([draw(rng.integers(0, 90)), p, draw(50)]) for p in passages])
        assert [list(f) for f in found] == [[i] for i in range(40)]
        assert all(f[i][0] <= cut for i, f in enumerate(found))


def test_short_items_are_found_without_their_first_word():
    rng = np.random.default_rng(3)
    draw = lambda n: rng.integers(1, 2**62, n) | 1
    items = [draw(n) for n in (5, 6, 7)]
    index = decontamination.ItemIndex([5, 6, 7], items)
    for first in (draw(0), draw(1)):
        found = index.leaks([np.concatenate([draw(9), first, item[1:], draw(9)]) for item in items])
        assert [{i: edits for i, (edits, _) in f.items()} for f in found] == [{0: 1}, {1: 1}, {2: 1}]
