"""Exact Jaccard join of documents on word shingles, by prefixes in several global orders.

In any global order of the tokens, two sets with a similarity of at least t share a
token among the first n - ceil(t * n) + 1 of each, n being its size.  The first
order puts rare tokens first and common ones last, so that neither usual phrases nor
a passage in many documents make candidates of them.  How common a token is, is read
from histograms of fixed size over all documents: of the tokens, and of their words.
The prefixes of this order are joined.  The other orders are as good as random.  A
pair must share tokens in the prefixes of each of them too: what two prefixes share,
and how much lies behind them, bounds the intersection.  Only pairs that pass in all
orders are joined with their texts and verified on the words themselves.

Documents with equal sets are one class from the start.  The classes under a token
are compared with one of them, another one each turn, rather than with each other.
Pairs between classes that are still apart at the end are all compared, so no link
is lost.

Null and blank texts have no shingles and no links.  Ids may repeat or be null:
a component's id is the smallest one of all its rows.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from orderlens.llm.bytehash import BASE, SYMBOLS, PrefixHashes, byte_chunks, scramble
from orderlens.llm.components import components
from orderlens.llm.storage import broadcast_if_small, in_part, materialize, part_count

ORDERS = 3
# Tokens and words are counted in 2**BUCKET_BITS buckets each; a token is common if its bucket
# holds over COMMON times the mean.
BUCKET_BITS = 20
COMMON = 4
# Keys shared by more documents than this take part in the turns before the last comparison.
CROWDED = 8
TURNS = 2
WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
# Upper-case letters A-Z hash like their lower-case forms.
FOLDED = SYMBOLS[[LOWER.get(code, code) for code in range(256)]]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every word; words never cross documents."""
    solid = ~BLANK[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(offsets, starts, side="right") - 1, PrefixHashes(data, FOLDED).of(starts, ends)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def _shingles(
    docs: np.ndarray, words: np.ndarray, size: int, levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as sorted hashes per document; a shorter text is one shingle.

    ``levels`` says how common the words of each bucket are, as a logarithm.  The sum
    over a shingle's words becomes the upper byte of its hash.
    """
    begins = np.flatnonzero(np.diff(docs, prepend=-1))
    counts = np.diff(begins, append=len(docs))
    hashes = np.zeros(len(words), dtype=np.uint64)
    common = np.zeros(len(words), dtype=np.uint64)
    of_word = levels[_bucket(words)].astype(np.uint64) if levels is not None else common
    for ahead in range(size):
        # Past the end of a text there is no word to add, which only short texts keep.
        there = np.zeros(len(words), dtype=np.uint64)
        same = docs[ahead:] == docs[: max(len(docs) - ahead, 0)]
        there[: len(same)][same] = words[ahead:][same]
        hashes = scramble(hashes * np.uint64(BASE) + there + np.uint64(1))
        common[: len(same)][same] += of_word[ahead:][same]
    hashes = (np.minimum(common, np.uint64(255)) << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
    place = np.arange(len(docs)) - np.repeat(begins, counts)
    whole = place < np.repeat(np.maximum(counts - size + 1, 1), counts)
    docs, hashes = docs[whole], hashes[whole]
    begins = np.flatnonzero(np.diff(docs, prepend=-1))
    for start, end in zip(begins, np.append(begins[1:], len(docs)), strict=True):
        hashes[start:end].sort()
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return docs[new], hashes[new]


def _counts(size: int):
    """Arrow function: how many words and shingles of a task's documents fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for _, offsets, data in byte_chunks(batch.column("text")):
                if len(data) and not BLANK[data].all():
                    docs, words = _words(data, offsets)
                    for total, hashes in zip(totals, (words, _shingles(docs, words, size)[1]), strict=True):
                        total += np.bincount(_bucket(hashes), minlength=len(total))
        for kind, total in enumerate(totals):
            used = np.flatnonzero(total)
            kinds = np.full(len(used), kind, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(used), pa.array(total[used])], ["kind", "bucket", "n"])

    return count


def _commonness(keyed: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Level of each word bucket and class of each shingle bucket.

    A word's level is the logarithm of its bucket's count.  A shingle's class is 0,
    or for common ones how many times the mean their bucket holds, as a power of two.
    At most one bucket in COMMON can hold over COMMON times the mean, whatever the
    data; with one row per word bucket, that bounds the rows fetched.
    """
    counted = keyed.select("text").mapInArrow(_counts(size), "kind int, bucket long, n long")
    counts = materialize(counted.groupBy("kind", "bucket").agg(F.sum("n").alias("n")), "jaccard-counts")
    words, shingles = counts.where("kind = 0"), counts.where("kind = 1")
    mean = max((shingles.agg(F.sum("n")).first()[0] or 0) / (1 << BUCKET_BITS), 1e-9)
    found = []
    for table, unit in ((words, 1), (shingles.where(F.col("n") > COMMON * mean), mean)):
        rows = table.toArrow()
        level = np.zeros(1 << BUCKET_BITS, dtype=np.uint8)
        level[rows["bucket"].to_numpy()] = 1 + np.log2(rows["n"].to_numpy() / unit).astype(np.uint8)
        found.append(level)
    return found[0], found[1]


def _prefixes(
    docs: np.ndarray, tokens: np.ndarray, classes: np.ndarray, order: int, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first tokens of each document in one of the global orders: documents, tokens and their ranks."""
    if order:
        rank = scramble(tokens ^ np.uint64(order * BASE % (1 << 64))) >> np.uint64(1)
    else:
        # The upper byte of a token tells how common its words are.
        rank = (classes[_bucket(tokens)].astype(np.uint64) << np.uint64(57)) | (tokens >> np.uint64(7))
    begins = np.flatnonzero(np.diff(docs, prepend=-1))
    counts = np.diff(begins, append=len(docs))
    by_rank = np.lexsort((rank, docs))
    place = np.arange(len(docs)) - np.repeat(begins, counts)
    first = place < np.repeat(counts + 1 + (-percent * counts) // 100, counts)
    return docs[first], tokens[by_rank][first], rank[by_rank][first]


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """One list of values for each row; ``owner`` is sorted."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _signatures(size: int, percent: int, common: Broadcast):
    """Arrow function: doc_id, text_hash, set size, set hash and first-order prefix of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, classes = common.value
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            sets = np.zeros(len(batch), dtype=np.uint64)
            owners, keys = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
            for first, offsets, data in byte_chunks(batch.column("text")):
                if not len(data) or BLANK[data].all():
                    continue
                docs, tokens = _shingles(*_words(data, offsets), size, levels)
                begins = np.flatnonzero(np.diff(docs, prepend=-1))
                counts[first + docs[begins]] = np.diff(begins, append=len(docs))
                sets[first + docs[begins]] = np.add.reduceat(scramble(tokens + np.uint64(BASE)), begins)
                owner, key, _ = _prefixes(docs, tokens, classes, 0, percent)
                owners.append(first + owner)
                keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(counts),
                    pa.array(scramble(sets + counts.astype(np.uint64)).view(np.int64)),
                    _lists(np.concatenate(owners), np.concatenate(keys), len(batch)),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_hash", "keys"],
            )

    return sign


def _other_prefixes(size: int, percent: int, common: Broadcast):
    """Arrow function: set_hash, text, set size and the ranks of its prefix in each further order."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, classes = common.value
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            found = [([np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]) for _ in range(1, ORDERS)]
            for first, offsets, data in byte_chunks(batch.column("text")):
                if not len(data) or BLANK[data].all():
                    continue
                docs, tokens = _shingles(*_words(data, offsets), size, levels)
                counts[first : first + len(offsets) - 1] = np.bincount(docs, minlength=len(offsets) - 1)
                for order, (owners, ranks) in enumerate(found, start=1):
                    owner, _, rank = _prefixes(docs, tokens, classes, order, percent)
                    owners.append(first + owner)
                    ranks.append(rank)
            lists = [_lists(np.concatenate(owners), np.concatenate(ranks), len(batch)) for owners, ranks in found]
            names = [f"order{order}" for order in range(1, ORDERS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_hash"), batch.column("text"), pa.array(counts), *lists],
                ["set_hash", "text", "n", *names],
            )

    return add


def shingle_set(text: str, size: int) -> frozenset[tuple[str, ...]]:
    """The distinct runs of ``size`` lower-cased words; a shorter text is one run."""
    words = WORD.findall(text.translate(LOWER))
    return frozenset(zip(*(words[i:] for i in range(size)), strict=False)) or frozenset([tuple(words)] if words else [])


def _sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The pairs (a, b) with the table's columns for each side, named after it."""
    for side in "ab":
        named = table.select(*(F.col(c).alias(f"{c}_{side}") for c in table.columns))
        pairs = pairs.join(named, F.col(side) == F.col(f"set_hash_{side}"))
    return pairs


def _most_shared(order: str) -> Column:
    """How many tokens two sets can share at most, judged by their prefixes in one order.

    Up to the rank at which the shorter reach of the two prefixes ends, both sets
    are known; behind it, no more can be shared than either set has left.
    """
    ranks = [F.col(f"{order}_{side}") for side in "ab"]
    reach = F.least(*(F.element_at(r, -1) for r in ranks))
    left = [F.col(f"n_{side}") - F.size(F.filter(r, lambda x: x <= reach)) for side, r in zip("ab", ranks, strict=True)]
    return F.size(F.array_intersect(*ranks)) + F.least(*left)


def _filtered(pairs: DataFrame, texts: DataFrame, similar: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The materialized pairs (a, b) that ``similar`` keeps once they have the columns of ``texts`` for each side.

    The pairs are taken in parts, and only the texts of a part's pairs are moved.
    """
    parts = part_count(pairs)
    found = []
    for part in range(parts):
        some = pairs.where(in_part(part, parts, "a", "b"))
        wanted = some.select(F.explode(F.array("a", "b")).alias("set_hash")).distinct()
        needed = texts.join(F.broadcast(wanted), "set_hash", "left_semi")
        found.append(materialize(similar(_sides(some, needed)).select("a", "b"), name))
    return functools.reduce(DataFrame.unionByName, found)


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar by their prefixes in all orders and are so on their words."""

    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        known: dict[str, frozenset] = {}
        out = []
        for texts_of_pair in zip(left, right, strict=True):
            if len(known) > 200:
                known.clear()
            a, b = (known.get(t) or known.setdefault(t, shingle_set(t, size)) for t in texts_of_pair)
            both = len(a & b)
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out)

    orders = [f"order{order}" for order in range(1, ORDERS)]

    def may_be_similar(rows: DataFrame) -> DataFrame:
        for order in orders:
            rows = rows.where(_most_shared(order) * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        return rows

    def is_similar(rows: DataFrame) -> DataFrame:
        return rows.where(F.pandas_udf(similar, BooleanType())("text_a", "text_b"))

    open_pairs = _filtered(pairs, texts.select("set_hash", "n", *orders), may_be_similar, "jaccard-filtered")
    return _filtered(open_pairs, texts.select("set_hash", "text"), is_similar, "jaccard-links")


def _pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _can_link(n: str, at: str, other_n: str, other_at: str, percent: int) -> Column:
    """Whether two sets may be similar if the token at these places is the first they share.

    Nothing before it is shared, so what follows bounds the intersection.  A similar
    pair always passes at its first shared token, whatever its other tokens say.
    """
    most = F.least(F.col(n) - F.col(at), F.col(other_n) - F.col(other_at))
    return most * (100 + percent) >= (F.col(n) + F.col(other_n)) * percent


def _linked_classes(members: DataFrame, weights: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of the classes (key, at, set_hash, n, sets): node, component.

    ``sets`` is how many documents share the key, and a class's weight (set_hash, weight)
    is the sum over its keys.  Each turn names one class under every crowded key, and
    compares each other class with one of those named under its keys.  The first turn
    names the heaviest: a text that many others were made from shares more with them
    than they do with each other.  Then all pairs that are still apart are compared.
    """
    crowded = members.where(F.col("sets") > CROWDED)
    found = []
    tried = None

    def compare(pairs: DataFrame) -> None:
        nonlocal tried
        new = pairs.distinct()
        new = materialize(new.join(tried, ["a", "b"], "left_anti") if tried is not None else new, "jaccard-tried")
        tried = tried.unionByName(new) if tried is not None else new
        found.append(_verified(new, texts, size, percent))

    def labelled(rows: DataFrame) -> DataFrame:
        if not found:
            return rows.withColumn("component", F.col("set_hash"))
        links = functools.reduce(DataFrame.unionByName, found)
        labels = broadcast_if_small(components(links).withColumnRenamed("node", "set_hash"))
        return rows.join(labels, "set_hash", "left").withColumn("component", F.coalesce("component", "set_hash"))

    for turn in range(TURNS):
        rows = labelled(crowded)
        first = F.xxhash64("set_hash", F.lit(turn))
        if not turn:
            rows, first = rows.join(weights, "set_hash"), -F.col("weight")
        rows = materialize(rows.withColumn("first", first), "jaccard-crowded")
        centres = rows.groupBy("key").agg(F.min(F.struct("first", "set_hash", "n", "at", "component")).alias("centre"))
        compare(
            rows.join(centres, "key")
            .where(F.col("component") != F.col("centre.component"))
            .where(_can_link("n", "at", "centre.n", "centre.at", percent))
            .groupBy("set_hash")
            .agg(F.min("centre").alias("centre"))
            .select(*_pair("set_hash", "centre.set_hash"))
        )
    rows = materialize(labelled(members), "jaccard-open")
    others = rows.select("key", *(F.col(c).alias(f"other_{c}") for c in ("set_hash", "n", "at", "component")))
    compare(
        rows.join(others, "key")
        .where("component < other_component")
        .where(_can_link("n", "at", "other_n", "other_at", percent))
        .select(*_pair("set_hash", "other_set_hash"))
    )
    return components(functools.reduce(DataFrame.unionByName, found))


def text_key() -> tuple:
    """Columns that identify a text by its content: its hash, and the text with null as empty."""
    text = F.coalesce("text", F.lit(""))
    return F.xxhash64(text, F.length(text)).alias("text_hash"), text.alias("text")


def link_documents(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Per document: doc_id, text_hash, n_shingles, set_hash and component.

    ``component`` names the documents that links connect; it is null without shingles.
    """
    percent = round(threshold * 100)
    keyed = docs.select("doc_id", *text_key())
    common = docs.sparkSession.sparkContext.broadcast(_commonness(keyed, size))
    signed = materialize(
        keyed.mapInArrow(
            _signatures(size, percent, common),
            "doc_id long, text_hash long, n_shingles long, set_hash long, keys array<long>",
        ),
        "jaccard-sets",
    )
    each = signed.select("set_hash", F.col("n_shingles").alias("n"), F.posexplode("keys").alias("at", "key"))
    shared = each.groupBy("key").agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high"), F.count(F.lit(1)).alias("sets"))
    members = materialize(
        each.join(shared.where("low <> high").select("key", "sets"), "key").distinct(), "jaccard-members"
    )
    weights = materialize(members.groupBy("set_hash").agg(F.sum("sets").alias("weight")), "jaccard-candidates")
    candidates = weights.select("set_hash")
    wanted = materialize(
        signed.join(broadcast_if_small(candidates), "set_hash", "left_semi")
        .groupBy("set_hash")
        .agg(F.min("text_hash").alias("text_hash")),
        "jaccard-wanted",
    )
    orders = ", ".join(f"order{order} array<long>" for order in range(1, ORDERS))
    parts = part_count(wanted)
    written = []
    for part in range(parts):
        some = F.broadcast(wanted.where(in_part(part, parts, "text_hash")))
        found = keyed.select("text_hash", "text").join(some, "text_hash").dropDuplicates(["set_hash"])
        signed_texts = found.select("set_hash", "text").mapInArrow(
            _other_prefixes(size, percent, common), f"set_hash long, text string, n long, {orders}"
        )
        written.append(materialize(signed_texts, "jaccard-texts"))
    texts = functools.reduce(DataFrame.unionByName, written)
    found = _linked_classes(members, weights, texts, size, percent)
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_hash"))
    return signed.join(broadcast_if_small(found.withColumnRenamed("node", "set_hash")), "set_hash", "left").select(
        "doc_id", "text_hash", "n_shingles", "set_hash", component.alias("component")
    )


def similarity_report(docs: DataFrame, size: int = 3, threshold: float = 0.9) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id it is linked with."""
    linked = materialize(link_documents(docs, size, threshold), "jaccard-linked")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id")).where("component is not null")
    return linked.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def deduplicate(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each component, that with the smallest id, in the columns of ``docs``.

    A null id comes last.  Of rows that repeat both id and text one stays.
    Documents without words are nobody's copies and all stay.
    """
    linked = materialize(
        link_documents(docs, size, threshold)
        .where("component is not null")
        .groupBy("component", "doc_id", "text_hash")
        .agg(F.count(F.lit(1)).alias("rows")),
        "jaccard-linked",
    )
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    first = linked.groupBy("component").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("texts"))
    is_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    dropped = materialize(
        linked.join(first.where("texts > 1"), "component")
        .where(~is_first)
        .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")),
        "jaccard-dropped",
    )
    repeated = materialize(
        linked.where("rows > 1").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")), "jaccard-repeated"
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key()[0])
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    some_repeated = repeated.limit(1).count()
    parts = part_count(dropped, repeated)

    def kept(part: int) -> DataFrame:
        gone, several = (F.broadcast(t.where(in_part(part, parts, "id", "hash"))) for t in (dropped, repeated))
        left = rows.where(in_part(part, parts, "doc_id", "text_hash")).join(gone, same, "left_anti")
        if some_repeated:
            once = left.join(several, same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
            left = left.join(several, same, "left_anti").unionByName(once)
        return left.select("row.*")

    if parts == 1:
        return kept(0)
    return functools.reduce(DataFrame.unionByName, [materialize(kept(part), "jaccard-kept") for part in range(parts)])
