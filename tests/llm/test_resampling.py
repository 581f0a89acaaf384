"""Importance resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from orderlens.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def brute_force(rows, target, longest, percent):
    source, wanted = Counter(), Counter()
    for counts, texts in ((source, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            counts.update(features(text, longest)[1])
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    out = []
    for doc_id, text in rows:
        n_words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, weight + noise, None, n_words >= 20])
    drawn = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(drawn[: percent * len(drawn) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in out)


def made_up_rows():
    """Invented prose with odd rows: null, blank, marks only, one very long word and a repeated text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abCDé9語", k=rng.randint(1, 12))) for _ in range(300)]
    texts = [None, "", "- ,", "x" * 5000, "A-b_C d" * 9, "語" * 700 + " end"]
    texts += [rng.choice([" ", ", "]).join(rng.choices(words[: rng.choice([50, 300])], k=rng.randint(1, 90))) for _ in range(150)]
    return list(enumerate([*texts, texts[-1]])), [" ".join(words[:40]), None, ""]


def test_equals_plain_python(spark):
    rows, target = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (2, 50)):
        found = resampling.resample(docs, targets, percent, longest).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, target, longest, percent)


def test_checksums_of_spans():
    data = np.frombuffer(random.Random(1).randbytes(3000), dtype=np.uint8)
    starts = np.array([0, 5, 5, 100, 64, 0, 2999])
    ends = np.array([1, 69, 70, 2900, 192, 3000, 3000])
    found = resampling.crc32_of_spans(data, starts, ends)
    assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def test_repeated_and_missing_ids_and_no_rows(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    rows = [(1, text)] * 15 + [(None, text)] * 5
    target = spark.createDataFrame([("a b",)], "text string")
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), target, percent=50).collect()
    assert len(found) == 20 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 11))
    assert resampling.resample(spark.createDataFrame([], "doc_id long, text string"), target).collect() == []
