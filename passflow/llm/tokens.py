"""Token ids of whole texts, as numpy arrays, inside tasks.

Tokenizer files are public vocabularies; a path is always an argument. Every
worker process loads a file once.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np

#: What a character is to the word tokenizer. It drops blanks, and takes runs of letters, single digits and runs of marks.
BLANK, LETTER, DIGIT, MARK, UNSURE = range(5)
#: Code points beyond ASCII that Unicode counts as white space.
SPACES = (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Ends of English words that stand for themselves after an apostrophe.
SHORT_FORMS = re.compile("'(?:[stmd]|re|ve|ll)")


def _byte_alphabet() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def character_kinds() -> np.ndarray:
    """The kind of each code point up to U+FFFF, and of all later ones in a last place.

    Characters that combine with others, or that versions of Unicode see
    differently, are UNSURE.
    """
    kinds = np.full(0x10001, UNSURE, np.uint8)
    for point in range(0x10000):
        c = chr(point)
        group = unicodedata.category(c)
        jamo = 0x1100 <= point < 0x1200
        if group == unicodedata.ucd_3_2_0.category(c) and group[0] != "M" and group not in ("Cn", "Cs") and not jamo and unicodedata.is_normalized("NFC", c):
            kinds[point] = {"L": LETTER, "N": DIGIT}.get(group[0], MARK)
    kinds[[*range(9, 14), 32, *SPACES]] = BLANK
    return kinds


class WordTokenizer:
    """A tokenizer that lower-cases text, drops white space and marks the ends of words, run by tiktoken's faster merger.

    A text is laid out with one space after every piece that is merged on its
    own. That space is the mark of a piece's end, since white space is never
    part of one. Texts with UNSURE characters go to the tokenizers library.
    """

    def __init__(self, path: str):
        import json

        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        mark, byte_of, ranks = model["end_of_word_suffix"], _byte_alphabet(), {}
        for piece, i in model["vocab"].items():
            letters = piece.removesuffix(mark)
            ranks[bytes(map(byte_of.__getitem__, letters)) + b" " * (letters != piece)] = i
        # Without a special token, the merger would look for one at every character. Two spaces never occur.
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={"  ": max(ranks.values()) + 1})

    @staticmethod
    def lay_out(text: str) -> str | None:
        """The text's pieces in lower case, each followed by a space; None if a character is UNSURE."""
        text = text.replace("\u03a3", "\u03c3").lower()  # Python's small sigma depends on its place
        try:
            coding, points = "latin-1", np.frombuffer(text.encode("latin-1"), np.uint8)
        except UnicodeEncodeError:
            coding, points = "utf-32-le", np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = character_kinds()[np.minimum(points, 0x10000) if coding != "latin-1" else points]
        if (kinds == UNSURE).any():
            return None
        ends = kinds != BLANK
        ends[:-1] &= (kinds[1:] != kinds[:-1]) | (kinds[:-1] == DIGIT)
        for short in SHORT_FORMS.finditer(text):
            first, last = short.start(), short.end() - 1
            if not first or kinds[first - 1] != MARK:
                ends[first], ends[last] = False, True
        times = (kinds != BLANK).view(np.uint8) + ends
        pieces = np.repeat(points, times)
        pieces[np.cumsum(times)[ends] - 1] = 32
        return pieces.tobytes().decode(coding)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        laid = [self.lay_out(t) for t in texts]
        unsure = [t for t, pieces in zip(texts, laid) if pieces is None]
        others = iter(self.tokenizer.encode_batch_fast(unsure, add_special_tokens=False))
        return [np.array(next(others).ids if p is None else self.merger.encode_to_numpy(p, disallowed_special=()), "<u4") for p in laid]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    return WordTokenizer(path)


#: How the byte-level vocabulary splits text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_tokenizer(path: str):
    """The byte-level BPE of a tokenizers JSON file, run by tiktoken's faster merger.

    Merges come in the order of their ids, so the vocabulary is its ranks.
    """
    import json

    import tiktoken

    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    byte_of = _byte_alphabet()
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in vocabulary.items() if piece != "<|endoftext|>"}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
