"""Repeated passages against a brute-force search for runs."""

import random
import re

import numpy as np

from orderlens.llm import runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(words, least=6, times=4):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, times * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Invented word salads with passages that come again at once, and odd rows."""
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a\tb " * 20, "é ü " * 6 + "é"]
    for letters in (2, 3, 40):
        for _ in range(60):
            words = rng.choices([chr(97 + i) * 2 for i in range(min(letters, 26))] + ["語"], k=rng.randint(1, 60))
            at, period = rng.randrange(len(words)), rng.randint(1, 12)
            passage = (words[at:] + ["x"])[:period]
            words[at:at] = (passage * 9)[: rng.randint(1, 9 * len(passage))]
            texts.append("  ".join(words) + rng.choice(["", " ", "\n"]))
    long = [str(i) for i in range(500)]
    return [*texts, " ".join(long * 5 + ["end"]), " ".join(["so"] * 3000), None, texts[-1]]


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in runs.collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        expected = brute_force(words)
        assert [tuple(r) for r in found[i].runs] == expected, text
        assert found[i].collapsed == collapsed(words, expected)


def test_squares_of_every_length():
    rng = np.random.default_rng(2)
    for size in range(1, 200):
        words = rng.integers(0, 2 + size % 3, size).astype(np.uint64)
        _, found = runs.find_runs(np.zeros(size, dtype=np.int64), words, least=2, times=2)
        assert [tuple(r) for r in found.tolist()] == brute_force(words.tolist(), 2, 2)


def test_report_names_the_run_with_most_periods(spark):
    rows = [(1, "a b a b a b a b x x x x x x x"), (None, None), (1, "a b c d e f g")]
    found = runs.runs_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[1:6] for r in found] == [(2, 8, 7, 1, 7000), (0, None, None, None, None), (0, None, None, None, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert runs.runs_report(docs).collect() == []
