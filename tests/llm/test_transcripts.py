"""The transcript parser: best paths against all paths, and turns numbered over all parts."""

import itertools

import numpy as np

from orderlens.llm import transcripts


def test_best_path_equals_the_best_of_all(spark):
    rng = np.random.default_rng(5)
    states = transcripts.STATES
    for length in (1, 2, 4):
        start, step, emit = (np.log(rng.random(shape)) for shape in (states, (states, states), (states, transcripts.SYMBOLS)))
        seen = rng.integers(0, transcripts.SYMBOLS, length)

        def score(path):
            moves = sum(step[a, b] for a, b in itertools.pairwise(path))
            return start[path[0]] + moves + sum(emit[s, o] for s, o in zip(path, seen, strict=True))

        best = max(itertools.product(range(states), repeat=length), key=score)
        assert list(transcripts.viterbi(list(seen), start, step, emit)) == list(best)


def test_turns_are_numbered_over_all_parts(spark):
    """The chat is invented; two conversations have no id."""
    chat = "User: what now?\nAssistant: Wait.\nUser: and then?"
    known = spark.createDataFrame([(chat, [3, 5, 3])] * 20, "transcript string, states array<int>")
    rows = [(i, part, chat) for i in (None, 7) for part in range(3)]
    found = transcripts.recover_turns(spark.createDataFrame(rows, "conv_id long, part long, transcript string"), transcripts.fit(known))
    turns = found.collect()
    for conversation in (None, 7):
        own = sorted((r.part, r.turn, r.role) for r in turns if r.conv_id == conversation)
        assert own == [(i // 3, i, ("user", "assistant", "user")[i % 3]) for i in range(9)]
