"""Conversation repair against a search through all edits, on turns made up for the test."""

import hashlib
import itertools
import random

import pytest

from passflow.llm.conversation_repair import plan_repairs, repaired_turns
from passflow.llm.shared import joined_sha256
from passflow.llm.turn_grammar import SYMBOLS, cheapest_edits, re_pair

SCHEMA = "conv_id long, turn long, role string, text string, piece string, digest int"


def sound(initials):
    rest = initials[1:] if initials[:1] == "s" else initials
    return initials == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def search(symbols):
    """The cheapest edits among all that insert at most two turns in a row."""
    pairs = {letter: pair for pair, letter in SYMBOLS.items()}
    per_turn = []
    for letter in symbols:
        role, fault = pairs[letter]
        options = [("D", "", 3)]
        if fault in "-t":
            options += [("K", role, fault == "t"), ("R", "u", 2 + (fault == "t")), ("R", "a", 2 + (fault == "t"))]
        per_turn.append(options)
    inserts = [("", "", 0), ("I", "u", 2), ("I", "a", 2), ("II", "ua", 4), ("II", "au", 4)]
    steps = [x for options in per_turn for x in (inserts, options)] + [inserts]
    found = [(sum(s[2] for s in way), "".join(s[0] for s in way)) for way in itertools.product(*steps) if sound("".join(s[1] for s in way))]
    return min(found)


def test_edits_of_short_sequences_are_the_cheapest_of_all():
    rows = random.Random(3)
    sequences = ["".join(rows.choices(list(SYMBOLS.values()), k=n)) for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3) for _ in range(6)]
    assert cheapest_edits(sequences) == [search(s) for s in sequences]


def test_grammar_gives_the_sequences_back():
    rows = random.Random(4)
    sequences = ["".join(rows.choices("AEIF", k=rows.randrange(60))) for _ in range(200)] + ["E" * 77, "EI" * 200, ""]
    rules, packed = re_pair(sequences)
    spelled = lambda s: s if isinstance(s, str) else spelled(rules[s][0]) + spelled(rules[s][1])
    assert ["".join(map(spelled, p)) for p in packed] == sequences
    assert sum(map(len, packed)) < sum(map(len, sequences)) / 3


@pytest.mark.parametrize("span", [1000, 3])
def test_known_repairs(spark, span):
    made = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),  # sound
        (2, 0, "user", "Why?"), (2, 3, "user", "Well."), (2, 4, "assistant", "So"),  # an answer is missing, another is cut off
        (3, 0, "user", "A."), (3, 0, "user", "A."), (3, 1, "assistant", " \t"), (3, 2, "assistant", "B."),  # doubled, blank
        (4, None, None, None), (4, 7, "tool", "X."),  # no role that fits
        (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    ]
    made += [(5, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(40)]
    turns = spark.createDataFrame([(*row, "x", 1) for row in made], SCHEMA)
    plan = plan_repairs(turns, span)
    found = {r.conv_id: tuple(r)[1:-1] for r in plan.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 0, 1, 1, 3, "KIKK"),
        3: (0, 1, 1, 0, 2, 6, "KDDK"),
        4: (0, 1, 0, 0, 1, 6, "DD"),
        5: (0, 0, 0, 0, 0, 0, "K" * 40),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repaired_turns(turns, plan, span)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id or 0, r.position)):
        assert r.position == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:Why?", "assistant:", "user:Well.", "assistant:So"]
    assert lines[3] == ["user:A.", "assistant:B."]
    assert lines[5] == [f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(40)]
    assert 4 not in lines
    digests = {r.conv_id: r.sha for r in joined_sha256(repaired, "conv_id", "position", "text", "|", "sha").collect()}
    assert digests[3] == hashlib.sha256(b"A.|B.").hexdigest() and set(digests) == set(lines)


def test_pieces_change_nothing(spark):
    rows = random.Random(5)
    made = [(c, rows.choice([None, *range(30)]), rows.choice(["user", "assistant", "system", ""]), rows.choice(["Yes.", "no", "", None, f"{rows.random()}."]), "x", 1) for c in range(8) for _ in range(40)]
    turns = spark.createDataFrame(made, SCHEMA)
    whole, pieces = plan_repairs(turns), plan_repairs(turns, 4)
    assert sorted(whole.drop("parts").collect()) == sorted(pieces.drop("parts").collect())
    assert sorted(repaired_turns(turns, whole).collect()) == sorted(repaired_turns(turns, pieces, 4).collect())


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plan = plan_repairs(turns)
    assert plan.count() == 0 and repaired_turns(turns, plan).count() == 0
