"""Cheapest edits of turn sequences, worked out once per repeated stretch.

A turn is one symbol: the role it has and the fault it shows. Re-Pair gives
the most frequent pair of neighbouring symbols a symbol of its own, again and
again, so that stretches which many conversations share become single symbols.
Each symbol has one table: for every state a conversation can be in before
the stretch and after it, the least cost and the edits that reach it. The
table of a pair is the min-plus product of its parts' tables.

Edits are kept as ropes: an entry names the two entries it joins. All edits of
a stretch hold one letter per turn besides inserts and end with such a letter,
so none begins another. That lets a table rank its edits by comparing the
ranks of their two parts, and no letters are compared.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

#: Initials that a sound conversation may hold, and the rest.
CLASSES = "sua?"
#: A turn's faults: none, cut off, blank, seen before.
FAULTS = "-tbd"
#: Letter for each role class and fault, in that order.
SYMBOLS = {c + f: chr(65 + 4 * i + j) for i, c in enumerate(CLASSES) for j, f in enumerate(FAULTS)}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "?": {}}
#: Turns to insert to get from one state to another; more would only add cost.
INSERTS = {(0, 0): 0, (0, 2): 1, (0, 3): 2, (1, 1): 0, (1, 2): 1, (1, 3): 2, (2, 2): 0, (2, 3): 1, (3, 3): 0, (3, 2): 1}
SOUND = (0, 3)
END = ""


def _table(found: dict) -> dict:
    """The best entry per pair of states: (cost, rank, left, right), ranks from 0 in the order of the edits."""
    best = {states: min(options, key=lambda o: o[:2]) for states, options in found.items()}
    ranks = {key: i for i, key in enumerate(sorted({o[1] for o in best.values()}))}
    return {states: (cost, ranks[key], left, right) for states, (cost, key, left, right) in best.items()}


def turn_table(symbol: str) -> dict:
    """The edits of one turn, with inserts before it."""
    role, fault = next(pair for pair, letter in SYMBOLS.items() if letter == symbol)
    found = defaultdict(list)
    for (start, at), inserts in INSERTS.items():
        options = [(DELETE, "D", at)]
        if fault in "-t":
            more = TRUNCATED if fault == "t" else 0
            options += [(KEEP + more, "K", STEPS[role][at])] if at in STEPS[role] else []
            options += [(REROLE + more, "R", STEPS[r][at]) for r in "ua" if at in STEPS[r]]
        for cost, letter, end in options:
            edits = "I" * inserts + letter
            found[start, end].append((INSERT * inserts + cost, edits, edits, None))
    return _table(found)


LAST = _table({states: [(INSERT * n, "I" * n, "I" * n, None)] for states, n in INSERTS.items()})


def joined(left: dict, right: dict) -> dict:
    """The table of two stretches in a row."""
    found = defaultdict(list)
    for (start, middle), a in left.items():
        for end in range(4):
            b = right.get((middle, end))
            if b:
                found[start, end].append((a[0] + b[0], (a[1], b[1]), a, b))
    return _table(found)


def letters(entry: tuple) -> str:
    """The edits that a rope stands for."""
    out, rest = [], [entry]
    while rest:
        _, _, left, right = rest.pop()
        if right is None:
            out.append(left)
        else:
            rest += [right, left]
    return "".join(out)


def re_pair(sequences: list[str]) -> tuple[dict, list[list]]:
    """A grammar for all sequences: each rule's pair, and the sequences in the grammar's symbols.

    A rule's symbol is a number; its pair holds letters or earlier numbers.
    Pairs of equal frequency are taken in the order of their first place.
    """
    at: list = [END]
    for sequence in sequences:
        at += [*sequence, END]
    after, before = list(range(1, len(at) + 1)), list(range(-1, len(at) - 1))
    places: dict = defaultdict(dict)
    for i in range(len(at) - 1):
        if at[i] != END != at[i + 1]:
            places[at[i], at[i + 1]][i] = None
    order = {pair: n for n, pair in enumerate(places)}
    heap = [(-len(p), order[pair], pair) for pair, p in places.items() if len(p) > 1]
    heapq.heapify(heap)
    rules: dict = {}
    while heap:
        count, n, pair = heapq.heappop(heap)
        found = places[pair]
        if len(found) != -count:
            if len(found) > 1:
                heapq.heappush(heap, (-len(found), n, pair))
            continue
        new, changed = len(rules), set()
        rules[new] = pair
        for i in sorted(found):
            j = after[i]
            if at[i] != pair[0] or at[j] != pair[1] or i not in found:
                continue
            h, k = before[i], after[j]
            places[at[h], at[i]].pop(h, None)
            places[at[j], at[k]].pop(j, None)
            at[i], at[j] = new, None
            after[i], before[k] = k, i
            for place, left, right in ((h, at[h], new), (i, new, at[k])):
                if left != END != right:
                    places[left, right][place] = None
                    changed.add((left, right))
        del places[pair]
        for other in sorted(changed, key=str):
            if other != pair and len(places[other]) > 1:
                heapq.heappush(heap, (-len(places[other]), order.setdefault(other, len(order)), other))
    packed, i = [], 0
    for _ in sequences:
        packed.append([])
        i = after[i]
        while at[i] != END:
            packed[-1].append(at[i])
            i = after[i]
    return rules, packed


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits that make each sequence sound; of equally cheap edits the first in letter order."""
    rules, packed = re_pair(sequences)
    tables: dict = {letter: turn_table(letter) for letter in set("".join(sequences))}
    for symbol, (left, right) in rules.items():
        tables[symbol] = joined(tables[left], tables[right])
    out = []
    for symbols in packed:
        whole = {(0, 0): (0, 0, "", None)}
        for symbol in symbols:
            whole = joined(whole, tables[symbol])
        whole = joined(whole, LAST)
        best = min((whole[0, end] for end in SOUND if (0, end) in whole), key=lambda entry: entry[:2])
        out.append((best[0], letters(best)))
    return out
