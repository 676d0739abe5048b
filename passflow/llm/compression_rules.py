"""Quality rules from plain counts and from how well a text compresses.

Repetitive text compresses far better than prose, and random characters hardly
at all. How far prose compresses depends on its length, so a text's Zstandard
ratio is held against the band for its length. A repetitive or random stretch
inside a longer text is found by compressing fixed chunks on their own, the
shorter last one included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passflow.llm.shared import bound_batches
from passflow.llm.words import word_bounds, word_hashes, words_in_repeated_windows

#: (bytes of UTF-8 from which it holds, least ratio, most). Below the first no ratio rejects a text.
BANDS = (
    (128, 0.0, 2.4),
    (512, 1.2, 2.7),
    (1024, 1.3, 2.9),
    (2048, 1.4, 3.1),
    (4096, 1.5, 3.3),
    (16384, 1.6, 3.7),
    (65536, 1.6, 4.5),
)
CHUNK = 4096
SYMBOLS = re.compile(r"[#*$%&|<>]")
FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double"


def band(size: int, bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple[float, float]:
    """Least and most ratio for a text of this many bytes."""
    return next(((low, high) for start, low, high in reversed(bands) if size >= start), (0.0, float("inf")))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated windows of eight."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    first, _ = word_bounds(data)
    blanks = int(((data == 32) | ((data >= 9) & (data <= 13))).sum())
    seen: set[str] = set()
    lines = 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            lines += line in seen
            seen.add(line)
    words = word_hashes(data)
    return len(first), len(text) - blanks, len(SYMBOLS.findall(text)), lines, words_in_repeated_windows(words, 8)


def compression(data: bytes, compressor, bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple[float, float]:
    """The ratio of the whole text, and the share of its bytes in chunks that are outside the band for their length."""
    if not data:
        return 1.0, 0.0
    ratio, bad = len(data) / len(compressor.compress(data)), 0
    for i in range(0, len(data), CHUNK):
        chunk = data[i : i + CHUNK]
        low, high = band(len(chunk), bands)
        part = ratio if len(chunk) == len(data) else len(chunk) / len(compressor.compress(chunk))
        bad += 0 if low <= part <= high else len(chunk)
    return ratio, bad / len(data)


def judge_texts(docs: DataFrame, bands: Sequence[tuple[int, float, float]] = BANDS, most_bad_chunks: float = 0.25) -> DataFrame:
    """``docs`` with the counts of each text, base_failed and kept.

    Added: n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in
    eight-word windows found twice or more), ratio, bad_chunks (share of bytes in
    4 KB chunks outside their band), base_failed (under 20 words, or over 30 % of
    words repeated) and kept. Columns of ``docs`` with such names are
    replaced. A null text counts as empty and fails. Rows are judged one by
    one, so repeated rows get equal results and an empty table gives no rows.
    """
    bound_batches(docs)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(FIELDS + ", base_failed boolean, kept boolean")
    names = [f.name for f in fields]
    docs = docs.drop(*names)
    schema = StructType(docs.schema.fields + fields.fields)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressor, types = zstandard.ZstdCompressor(level=3), to_arrow_schema(fields)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                data = text.encode("utf-8", "surrogatepass")
                counts = text_counts(text)
                ratio, bad = compression(data, compressor, bands)
                low, high = band(len(data), bands)
                failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
                rows.append((*counts, ratio, bad, failed, not failed and low <= ratio <= high and bad <= most_bad_chunks))
            new = [pa.array(c, f.type) for c, f in zip(zip(*rows), types)] if rows else [pa.array([], f.type) for f in types]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *names])

    return docs.mapInArrow(judge, schema)
