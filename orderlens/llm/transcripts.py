"""Recover the turns of raw chat transcripts with a hidden Markov model.

A transcript is text in which some lines name their speaker and others do not.
The hidden state of a line is its speaker's role and whether the line begins a
turn; what is seen of it is the kind of speaker marker and a few features of the
line.  Transition and emission counts come from transcripts with known roles.
The Viterbi path then gives every line its role, and turns are written in one
canonical form.

Null and empty transcripts have no turns.  Rows are independent, so repeated ids
and extra columns are no matter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from orderlens.llm.storage import materialize

ROLES = ("system", "user", "assistant")
# Words that name a speaker, by role; any other name before a colon is of kind "name".
SPEAKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|question|q|me|you",
    "assistant": "assistant|ai|bot|agent|answer|a|model|gpt",
}
MARKER = re.compile(r"^\s*[\[<*#]{0,3}\s*([A-Za-z][A-Za-z0-9 _.-]{0,24}?)\s*[\]>*]{0,3}\s*(?::|>|-{1,2}\s)\s*[*]{0,2}\s*")
KINDS = ("none", "name", *SPEAKERS)
STATES = 2 * len(ROLES)  # role * 2 + (1 if the line begins a turn)
SYMBOLS = len(KINDS) * 2 * 3 * 2

_SPEAKER = {role: re.compile(words, re.IGNORECASE) for role, words in SPEAKERS.items()}


def marker(line: str) -> tuple[str, int, str]:
    """Kind of speaker marker at the start of a line, where it ends, and the name in it."""
    found = MARKER.match(line)
    if not found:
        return "none", 0, ""
    name = found[1].strip()
    return next((role for role, words in _SPEAKER.items() if words.fullmatch(name)), "name"), found.end(), name


def observe(lines: Sequence[str]) -> np.ndarray:
    """One symbol per line: marker kind, question or not, length class, after a blank line or not."""
    symbols, blank = np.zeros(len(lines), dtype=int), True
    for i, line in enumerate(lines):
        kind = KINDS.index(marker(line)[0])
        length = (len(line) > 60) + (len(line) > 240)
        symbols[i] = ((kind * 2 + line.rstrip().endswith("?")) * 3 + length) * 2 + blank
        blank = not line.strip()
    return symbols


def viterbi(symbols: np.ndarray, start: np.ndarray, step: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """The most likely states; all parameters are log probabilities."""
    score, back = start + emit[:, symbols[0]], np.zeros((len(symbols), STATES), dtype=int)
    for i in range(1, len(symbols)):
        paths = score[:, None] + step
        back[i] = paths.argmax(axis=0)
        score = paths.max(axis=0) + emit[:, symbols[i]]
    states = np.zeros(len(symbols), dtype=int)
    states[-1] = score.argmax()
    for i in range(len(symbols) - 1, 0, -1):
        states[i - 1] = back[i, states[i]]
    return states


@F.pandas_udf(ArrayType(IntegerType()))
def _codes(transcripts: pd.Series, states: pd.Series) -> pd.Series:
    """Per line: previous state + 1 (0 at the start), state and symbol as one number."""
    out = []
    for text, known in zip(transcripts, states, strict=True):
        known = np.asarray(known, dtype=int)
        before = np.append(0, known[:-1] + 1)
        out.append((before * STATES + known) * SYMBOLS + observe(text.split("\n")))
    return pd.Series(out)


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of start, step and emission from transcripts with known ``states`` per line.

    The counts are one aggregate over all rows; its size is bounded by the model's.
    """
    start, step = np.ones(STATES), np.full((STATES, STATES), 0.1)
    emit = np.full((STATES, SYMBOLS), 0.1)
    codes = labelled.where(F.length("transcript") > 0).select(F.explode(_codes("transcript", "states")).alias("code"))
    for code, count in codes.groupBy("code").count().collect():
        moved, symbol = divmod(code, SYMBOLS)
        before, state = divmod(moved, STATES)
        emit[state, symbol] += count
        if before:
            step[before - 1, state] += count
        else:
            start[state] += count
    # A line inside a turn has the role of the line before it.
    for state in range(0, STATES, 2):
        start[state] = 1e-9
        step[[s for s in range(STATES) if s // 2 != state // 2], state] = 1e-9
    return np.log(start / start.sum()), np.log(step / step.sum(1, keepdims=True)), np.log(emit / emit.sum(1, keepdims=True))


TURN = StructType().add("turn", IntegerType()).add("role", StringType()).add("text", StringType())


def _without_markers(firsts: Sequence[str]) -> list[str]:
    """The first lines of all turns without their speakers.

    Any opening such as "Warning:" looks like a name.  Names are taken for speakers
    only if they recur and together begin a third of the turns.
    """
    markers = [marker(line) for line in firsts]
    times = Counter(name for kind, _, name in markers if kind == "name")
    recurring = {name for name, n in times.items() if n > 1}
    named = 3 * sum(times[name] for name in recurring) >= len(firsts)
    return [
        line[end:] if kind in SPEAKERS or (kind == "name" and named and name in recurring) else line
        for line, (kind, end, name) in zip(firsts, markers, strict=True)
    ]


def parse(transcript: str | None, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[dict]:
    """The turns of one transcript, without speaker markers."""
    if not transcript:
        return []
    lines, turns = transcript.split("\n"), []
    for line, state in zip(lines, viterbi(observe(lines), *model), strict=True):
        if state % 2 or not turns:
            turns.append((ROLES[state // 2], [line]))
        else:
            turns[-1][1].append(line)
    firsts = _without_markers([own[0] for _, own in turns])
    return [
        {"turn": i, "role": role, "text": "\n".join([first, *own[1:]]).strip()}
        for i, (first, (role, own)) in enumerate(zip(firsts, turns, strict=True))
    ]


def recover_turns(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """One row per turn of each row of ``transcripts`` (conv_id, part, transcript).

    Columns: conv_id, part, turn, role, text and rendered, the turn in canonical form.
    Turns are numbered from 0 over all parts of a conversation; for that only one
    narrow row per part is brought together.
    """
    @F.pandas_udf(ArrayType(TURN))
    def turns(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: parse(t, model))

    parsed = transcripts.select("conv_id", "part", turns("transcript").alias("turns"), F.monotonically_increasing_id().alias("row"))
    parsed = materialize(parsed, "parsed-turns")
    earlier = Window.partitionBy("conv_id").orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parsed.select("row", F.coalesce(F.sum(F.size("turns")).over(earlier), F.lit(0)).alias("first"))
    return (
        parsed.join(firsts, "row")
        .select("conv_id", "part", "first", F.explode("turns").alias("t"))
        .select("conv_id", "part", (F.col("first") + F.col("t.turn")).cast("int").alias("turn"), "t.role", "t.text")
        .withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n")))
    )
