"""Repeated-byte removal against a brute-force search for repeated strings."""

import hashlib
import random
from collections import Counter

from orderlens.llm import repeats


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if strings[d[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def made_up_texts():
    """Invented text with copies, shared passages, edited copies, repeats within a text and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß語 ", k=rng.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(60) for _ in range(4)]
    texts = [None, "", "x", "y" * 199, "z" * 200, "z" * 201, "w" * 1000, "ab" * 400]
    for i in range(60):
        texts.append(prose(rng.randint(5, 90)) + rng.choice(passages)[rng.randint(0, 150) :] + prose(rng.randint(0, 50)))
        if i % 5 == 0:
            texts.append(texts[-1])
        if i % 7 == 0:
            at = rng.randint(0, len(texts[-1]))
            texts.append(texts[-1][:at] + "#" + texts[-1][at + 1 :])
    texts += [passages[0] * 2 + prose(20), passages[1][:198], prose(40) + passages[1][:120]]
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string")
    found = {r.doc_id: tuple(r)[1:] for r in repeats.removal_report(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_chunk_borders_do_not_matter(spark):
    texts = made_up_texts()[:40]
    long = " ".join(str(i * i) for i in range(250_000))
    docs = spark.createDataFrame([(0, long), (1, long[1_040_000:1_060_000]), *enumerate(texts, 2)], "doc_id long, text string")
    found = {r.doc_id: r for r in repeats.removal_report(docs).collect()}
    assert (found[0].n_removed, found[0].n_spans) == (20_000, 1)
    assert found[1].n_removed == 20_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.removal_report(docs).collect() == []
