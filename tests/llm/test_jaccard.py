"""Similarity groups against all pairs compared by brute force."""

import random
from itertools import combinations

import pytest

from orderlens.llm import jaccard, storage


def made_up_texts():
    """Invented prose with copies, edited copies in long chains, shared passages and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    passage = rng.choices(words, k=150)
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE\ttwo", "a a a a a a", "a a a a"]
    for size in (9, 11, 14, 25, 40, 80, 200, 400):
        text = rng.choices(words, k=size)
        for _ in range(9):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, max(1, size // 40))):
                text[rng.randrange(len(text))] = rng.choice(words)
    texts += [" ".join(passage + rng.choices(words, k=n)) for n in range(2, 40, 3)]
    return texts


def brute_force(ids, texts, size, threshold):
    sets = [jaccard.shingle_set(t or "", size) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= round(100 * threshold) * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(i for i, h in zip(ids, group, strict=True) if h == g) for g in set(group)}
    return [(len(s), least[g]) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8)])
def test_equals_brute_force(spark, size, threshold):
    texts = made_up_texts()
    random.Random(1).shuffle(texts)
    ids = list(range(100, 100 + len(texts)))
    docs = spark.createDataFrame(
        [(i, t, "extra", 1) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, component string, a int"
    )
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similarity_report(docs, size, threshold).collect()}
    assert [found[i] for i in ids] == brute_force(ids, texts, size, threshold)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near = text.replace("w30", "other")
    rows = [(5, text, "x"), (2, near, "y"), (2, near, "y"), (None, text, "z"), (7, "quite different words", None), (8, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = jaccard.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, near, "y"), (7, "quite different words", None), (8, None, "n")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similarity_report(docs).collect() == []
    assert jaccard.deduplicate(docs).collect() == []


def test_texts_stay_in_place_when_many_rows_are_dropped(spark, monkeypatch):
    """Made-up texts with near copies, exact copies and repeated rows, looked up 30 rows at a time."""
    rows = [(i, " ".join(f"w{i % 40}x{j}" for j in range(60)) + (" end" if i % 3 else "")) for i in range(120)]
    docs = spark.createDataFrame([*rows, *rows[:15], (None, "no id"), (7, None)], "doc_id long, text string")
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 30, raising=False)
    monkeypatch.setattr(storage.broadcast_if_small, "__defaults__", (30,))
    kept = jaccard.deduplicate(docs)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(kept.collect(), key=str) == sorted([*rows[:40], (None, "no id"), (7, None)], key=str)
