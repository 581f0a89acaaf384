"""All stages on a small folder of invented documents, odd rows included."""

import random
import tempfile

import corpus_pipeline


def prose(rng, sentences=12):
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(300)]
    return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(sentences))


def test_every_stage_takes_effect(spark):
    """The address is made up."""
    rng = random.Random(6)
    texts = {i: prose(rng) for i in range(60)}
    texts[100] = texts[3].replace(texts[3].split()[20], "changed", 1)
    texts[101] = texts[4]
    texts[102] = prose(rng) + "\nWrite to jane.roe@example.org today."
    texts |= {200: None, 201: "", 202: "home | shop | cart | help\n" * 30}
    rows = [(i, text, "en", ("web", "books", None)[i % 3], len(text or "")) for i, text in texts.items()]
    rows += [rows[0], (None, prose(rng), None, "web", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), schema)
        left[name] = [r.doc_id for r in docs.collect()]
        if name == "personal data":
            text = next(r.text for r in docs.collect() if r.doc_id == 102)
            assert "<email>" in text and "example.org" not in text
    clean = {*range(60), 100, 101, 102, None}
    assert set(left["quality rules"]) == clean and len(left["quality rules"]) == len(clean) + 1
    assert sorted(left["near duplicates"], key=str) == sorted(clean - {100, 101}, key=str)
    assert set(left["personal data"]) == set(left["near duplicates"])
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left["source mix"])


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
