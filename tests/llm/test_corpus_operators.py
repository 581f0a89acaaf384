"""Corpus operators on small made-up rows, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import archive, mixing, packing, pii, quality_lines, sharding, topk, transcripts

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_docs():
    """Invented prose with repeats, menus, notices, symbols, blanks and null columns."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(80)]
    line = lambda n: " ".join(rng.choices(words, k=n)) + "."
    texts = [None, "", " \n\t", "one", "x " * 40, (line(9) + "\n") * 6, line(30) + "\n" + line(25)]
    texts += ["\n".join(line(rng.randint(1, 30)) for _ in range(rng.randint(1, 9))) for _ in range(30)]
    texts += [line(25) + "\n" + "Home | News | Shop | Help | " * 20, "All rights reserved. " * 9, "a#b$ " * 60]
    texts.append(line(12)[:-1] + " " + " ".join(["q w e r t y u i o p"] * 3) + " " + line(40))
    return [(i, t, "src%d" % (i % 3) if i % 7 else None, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id long, text string, source string, words string")


def test_quality_counts(docs):
    found = {r.doc_id: r for r in quality_lines.quality_report(docs).collect()}
    for doc_id, text, *_ in made_up_docs():
        text, words = text or "", WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words),
        )
        assert tuple(found[doc_id])[1:7] == expected, doc_id
    assert found[6].kept and not any(found[i].kept for i in (0, 1, 37, 38, 39))


def test_long_lines_are_judged_by_most_of_their_text(spark):
    """The texts are invented."""
    prose = (
        "The old mill stood at the river for two hundred years. Nobody in the village knew who had built it. "
        "Last spring a storm took its roof, and the wheel came loose! Now the council wants to restore it"
    )
    notice = (
        "We use cookies to show you the pages you like, and by reading on you agree to our privacy policy and our "
        "terms of use in all their parts, for this and for every later visit to any of our pages and shops."
    )
    texts = {
        prose: True,
        prose + ". Its privacy policy is a locked door.": True,
        notice: False,
        prose.replace(". ", " ").replace("! ", " "): False,
        "The mill is open on Sundays and on all holidays of the year for guests. All rights reserved.": False,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.lines_failed == 0 for r in quality_lines.quality_report(docs).collect()}
    assert [kept[i] for i in range(len(texts))] == list(texts.values())


def test_cleaned_documents_keep_their_columns(docs):
    cleaned = quality_lines.clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert 6 in {r.doc_id for r in cleaned.collect()}


def test_archive_round_trip(spark):
    long = "é" * 60
    rows = [(4, "u", long), (2, "u", long), (2, "u", long), (7, None, "short"), (8, "u", "short"), (9, "u", None), (None, "u", long)]
    found = archive.archive_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == Counter(
        (i, len((t or "").encode()), digest(t)) for i, _, t in rows
    )
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in found)
    assert kinds == {(4, "revisit", 2): 1, (2, "response", None): 1, (2, "revisit", 2): 1, (None, "revisit", 2): 1} | {
        (i, "response", None): 1 for i in (7, 8, 9)
    }


def test_shards(docs):
    found = sharding.shard_report(docs).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: r.text_crc32 for r in found} == {i: zlib.crc32((t or "").encode()) for i, t, *_ in made_up_docs()}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=12).round(1)]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None]), (1050, [float("nan")] * 12), (1002, vectors[0][1])]
    found = defaultdict(list)
    for r in topk.nearest(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors + odd[3:]}
    for query in range(0, 300, 50):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:5]
        assert sorted(found[query]) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert set(found) == set(range(0, 300, 50))


def test_personal_data():
    """All of these addresses and numbers are made up."""
    text = "a.b@x.org_c@d.e.f é 10.0.0.255 1.2.3.999 x 4111 1111 1111 1111 x +1 (234) 555-0100 x 4111111111111112 x GB82 WEST 1234 5698 7654 32"
    spans = [(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)]
    assert spans == [
        ("email", "a.b@x.org"), ("email", "_c@d.e.f"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (234) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert pii.redact("mail x@y.zz now") == "mail <email> now" and pii.redact(None) is None
    assert pii.find_spans("a" * 200_000 + "1" * 200_000 + "@") == []


def test_personal_data_next_to_other_numbers(spark):
    """All of these addresses and numbers are made up."""
    cards = "4111111111111111 5500005555555559"
    phone, account = "+1 (826) 555-4081", "DE89370400440532013000"
    for text, redacted, counted in (
        (f"a {cards} b", "a <card> <card> b", (0, 0, 0, 0)),
        ("a 12 4111 1111 1111 1111 b", "a 12 <card> b", (0, 0, 0, 0)),
        ("a 2500 4111 1111 1111 1111 5500 0055 5555 5559 b", "a 2500 <card> <card> b", (0, 0, 0, 0)),
        (f"a {phone} 190.137.223.204 b", "a <phone> <ip> b", (0, 1, 0, 0)),
        (f"a {phone} 20240115 b", "a <phone> 20240115 b", (0, 0, 0, 0)),
        (f"a {account} EUR 250 b", "a <iban> EUR 250 b", (0, 0, 0, 0)),
        (f"a AB12 {account} b", "a AB12 <iban> b", (0, 0, 0, 0)),
        ("a DE89 3704 0044 0532 0130 00 EUR 250 b", "a <iban> EUR 250 b", (0, 0, 0, 0)),
    ):
        assert pii.redact(text) == redacted
        row = pii.pii_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert tuple(row)[1:5] == counted
        base = [f"{s.kind}:{s.start}:{s.end}" for s in pii.find_spans(text) if s.base]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()


def test_rows_of_numbers_and_plain_words_stay():
    years = " ".join(map(str, range(1900, 2030)))
    prices = " ".join(str(price) for price in range(1005, 9000, 35))
    for text in (years, prices, "1980 1981 1982 1983 1984 1985", "The secret: patience and hard work.", "token: Gratitude"):
        assert pii.redact(text) == text
    for start in range(1950, 2020):
        four = " ".join(map(str, range(start, start + 4)))
        assert pii.redact(four) == four


def test_lines_of_every_script(spark):
    """One clean line in each script, and a row of words without an end."""
    lines = {
        "यह एक साफ वाक्य है।": True, "هل هذا سطر واضح؟": True, "这是一个清楚的句子。": True, "これは文です！": True,
        "นี่คือประโยคที่ชัดเจน": True, "Սա պարզ նախադասություն է։": True, "A clean line.": True, "no end here": False,
        "यह एक साफ वाक्य": False,
    }
    rules = quality_lines.LineRules()
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    found = rows.select("line", quality_lines._line_passes(F.col("line"), rules)).collect()
    assert dict(map(tuple, found)) == lines


def test_doubt_concerns_the_next_number_only():
    """The passwords and numbers are made up."""
    for text, redacted in (
        ("version = 2\npassword = hunter2hunter2", "version = 2\npassword = <credential>"),
        ("in order not to lose it, token: abcdef123456", "in order not to lose it, token: <credential>"),
        ("token for order no: abcdef123456", "token for order no: <credential>"),
        ("version 2 of the form has the ssn 078-05-1120", "version 2 of the form has the ssn <national_id>"),
        ("tax on order no. 078-05-1120", "tax on order no. 078-05-1120"),
    ):
        assert pii.redact(text) == redacted


def test_mix(docs):
    found = mixing.mix_report(docs).collect()
    total, target = sum(r["size"] for r in found), {r.source: r.target for r in found}
    assert sum(target.values()) == pytest.approx(total)
    assert all(r.taken <= 3 * r["size"] for r in found)
    for source, words in target.items():
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - words) <= max(r["size"] for r in own)


def test_packing(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in made_up_docs()}
    sequences, seen = defaultdict(list), Counter()
    for r in packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect():
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert (r.ids_crc32, r.doc_tokens, len(part)) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]), r.length)
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_transcripts(spark):
    """The chat is invented."""
    line = "User: how does this work?\nAssistant: It works like this.\nSecond line.\nUser: thanks?\nAssistant: You are welcome."
    known = [3, 5, 4, 3, 5]
    labelled = spark.createDataFrame([(line, known)] * 20, "transcript string, states array<int>")
    model = transcripts.fit(labelled)
    turns = transcripts.parse(line, model)
    assert [t["role"] for t in turns] == ["user", "assistant"] * 2
    assert turns[1]["text"] == "It works like this.\nSecond line."
    assert transcripts.parse(None, model) == []


def test_turns_keep_openings_that_are_no_speakers(spark):
    """The chats are invented."""
    chat = "User: can I mix them?\nWarning: do not mix.\nUser: and now?\nYes - that works."
    named = "Ann: can I mix them?\nBo: No, never.\nAnn: and now?\nBo: Note: it works."
    rows = [(chat, [3, 5, 3, 5]), (named, [3, 5, 3, 5])] * 20
    model = transcripts.fit(spark.createDataFrame(rows, "transcript string, states array<int>"))
    texts = [[t["text"] for t in transcripts.parse(x, model)] for x in (chat, named)]
    assert texts == [
        ["can I mix them?", "Warning: do not mix.", "and now?", "Yes - that works."],
        ["can I mix them?", "No, never.", "and now?", "Note: it works."],
    ]
