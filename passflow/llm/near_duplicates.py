"""Near-duplicate texts by order MinHash.

A text is its sequence of k-mers of five words, each labelled with how often
it has occurred before. A sketch takes the few k-mers with the smallest hashes
and keeps them in the order of the text, so texts share a sketch if they share
most k-mers in the same order: small edit distance, not just equal contents.

Texts with a common sketch are candidates. A pair counts if a banded alignment
of its k-mers matches enough of them, and linked texts form classes. First the
texts of each sketch are compared with a few centres. The text whose sketches
are the most common goes first: among copies edited one by one that is their
original, so a group of n copies takes about n comparisons. What is then left
are mostly different texts around a common passage. Of these only texts that
share one of their rarest k-mers are compared, as near copies must.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.llm.shared import bound_batches, stored
from passflow.llm.words import WORD_STEP, mix, repeats_before, window_hashes, word_hashes

SKETCH_SCHEMA = "text_id binary, n_kmers long, sketches array<long>, odd array<long>"
#: Centres per sketch in each round.
CENTRES = (1, 8)
#: Whole numbers of 64 bits that hold a text's odd cells.
ODD_PARTS = 16


def labelled_kmers(text: str, k: int = 5) -> np.ndarray:
    """Hashes of the text's k-mers, told apart by occurrence. A text with fewer than ``k`` words is one k-mer."""
    words = word_hashes(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8))
    kmers = window_hashes(words, min(k, len(words))) if len(words) else words
    return mix(kmers + repeats_before(kmers).astype(np.uint64) * WORD_STEP)


def order_sketches(kmers: np.ndarray, sketches: int, picks: int, block: int = 1 << 16) -> list[int]:
    """One value per sketch: its ``picks`` smallest k-mers under that sketch's hash, in text order."""
    out = []
    for i in range(sketches):
        seed = mix(np.array([i + 1], np.uint64))
        places: np.ndarray = np.zeros(0, np.int64)
        for start in range(0, len(kmers), block):
            part = np.concatenate([places, np.arange(start, min(start + block, len(kmers)))])
            ranks = (kmers[part] ^ seed) * WORD_STEP
            ranks ^= ranks >> np.uint64(29)
            places = part[np.argpartition(ranks, picks - 1)[:picks]] if len(part) > picks else part
        chosen = kmers[np.sort(places)]
        value = seed
        for kmer in chosen:
            value = mix(value * WORD_STEP + kmer)
        out.append(int(value.astype(np.int64)[0]))
    return out


def odd_cells(kmers: np.ndarray) -> list[int]:
    """Which of 1024 cells hold an odd number of the text's k-mers, one bit each.

    A k-mer that only one of two texts has flips one cell. So the cells in
    which two texts differ are never more than the k-mers in which they do.
    """
    counts = np.bincount((kmers >> np.uint64(54)).astype(np.int64), minlength=64 * ODD_PARTS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def alignment(a: np.ndarray, b: np.ndarray, band: float = 0.2) -> float:
    """Share of k-mers that a banded alignment of two texts matches: matches / (all k-mers - matches).

    Labelled k-mers are unique in a text, so the best alignment is the longest
    run of common ones that rises in both. Matches further apart than the band
    (a share of the longer text) are left out.
    """
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= max(5, band * max(len(a), len(b)))
    order = np.argsort(i[near])
    tails: list[int] = []
    places = j[near][order]
    if len(places) and (np.diff(places) > 0).all():
        matched = len(places)
    else:
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        matched = len(tails)
    total = len(a) + len(b) - matched
    return matched / total if total else 1.0


def _sketch(k: int, sketches: int, picks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, values, odd = [], [], []
            for text in batch.column("text"):
                kmers = labelled_kmers(text.as_py(), k)
                sizes.append(len(kmers))
                values.append(order_sketches(kmers, sketches, picks) if len(kmers) else [])
                odd.append(odd_cells(kmers))
            longs = pa.list_(pa.int64())
            columns = [batch.column("text_id"), pa.array(sizes, pa.int64()), pa.array(values, longs), pa.array(odd, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "n_kmers", "sketches", "odd"])

    return run


def _verify(k: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kmers = lru_cache(64)(lambda text: labelled_kmers(text, k))
        for batch in batches:
            keep = [
                alignment(kmers(a.as_py()), kmers(b.as_py())) >= least
                for a, b in zip(batch.column("text_a"), batch.column("text_b"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _all_kmers(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kmers = [labelled_kmers(text.as_py(), k).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(kmers, pa.list_(pa.int64()))], ["text_id", "kmers"])

    return run


def shared_sketches(sketched: DataFrame) -> DataFrame:
    """The texts of each sketch that several have: sketch, place (from 0), text_id, n_kmers and odd.

    Pairs of neighbouring sketches serve as sketches too; they hold closer
    texts. Places go by how many texts share a text's sketches, most first.
    Of sketches that the same texts have, one is kept.
    """
    n = F.size("sketches")
    after = F.concat(F.slice("sketches", 2, n), F.slice("sketches", 1, 1))
    both = F.zip_with("sketches", after, lambda x, y: F.xxhash64(x, y))
    keyed = sketched.where(n > 0).select("text_id", F.explode(F.array_distinct(F.concat("sketches", both))).alias("sketch"))
    common = keyed.groupBy("sketch").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = stored(keyed.join(common, "sketch"), "shared")
    spread = shared.groupBy("text_id").agg(F.sum("texts").alias("spread"))
    members = [F.sum(F.xxhash64(F.lit(seed), "text_id").cast("decimal(38,0)")).alias(f"members_{seed}") for seed in (1, 2)]
    of_sketch = shared.groupBy("sketch", "texts").agg(*members)
    one_of_each = of_sketch.groupBy("texts", "members_1", "members_2").agg(F.min("sketch").alias("sketch")).select("sketch")
    about = sketched.select("text_id", "n_kmers", "odd").join(spread, "text_id")
    places = Window.partitionBy("sketch").orderBy(F.desc("spread"), "text_id")
    return shared.drop("texts").join(one_of_each, "sketch").join(about, "text_id").withColumn("place", F.row_number().over(places) - 1).drop("spread")


def _could_match(least: float):
    """Whether texts ``a`` and ``b`` are of two classes and may be similar enough.

    They can't be if their numbers of k-mers, or their odd cells, differ too much.
    """
    size, other = F.col("a.n_kmers"), F.col("b.n_kmers")
    apart = sum((F.bit_count(F.col("a.odd")[i].bitwiseXOR(F.col("b.odd")[i])) for i in range(ODD_PARTS)), F.lit(0))
    similar = (F.least(size, other) >= least * F.greatest(size, other)) & (apart * (1 + least) <= (size + other) * (1 - least) + 1e-6)
    return (F.col("a.class_text") != F.col("b.class_text")) & similar


def _pairs(a: DataFrame, b: DataFrame, met) -> DataFrame:
    return a.alias("a").join(b.alias("b"), met).select(F.col("a.text_id").alias("a"), F.col("b.text_id").alias("b")).distinct()


def centre_pairs(shared: DataFrame, first: int, end: int, least: float) -> DataFrame:
    """Pairs (a, b) of text ids to compare: centres at places from ``first`` to before ``end``, and texts after them."""
    met = (F.col("a.sketch") == F.col("b.sketch")) & (F.col("a.place") < F.col("b.place"))
    return _pairs(shared.where((F.col("place") >= first) & (F.col("place") < end)), shared, met & _could_match(least))


def rare_pairs(shared: DataFrame, texts: DataFrame, k: int, least: float) -> DataFrame:
    """Pairs (a, b) of text ids to compare: those that share one of their rarest k-mers.

    Two texts that match in a share ``least`` have at least that share of
    either's k-mers in common. So in any one order they share a k-mer among
    the first ``n - least * n + 1`` of each. Taking the rarest first, a passage
    that many texts share brings none of them together.
    """
    about = shared.select("text_id", "class_text", "n_kmers", "odd").dropDuplicates(["text_id"])
    held = texts.join(about.select("text_id"), "text_id", "left_semi").mapInArrow(_all_kmers(k), "text_id binary, kmers array<long>")
    # Dealt out once, for the counts and for the rows that they join.
    kmers = held.select("text_id", F.explode("kmers").alias("kmer")).repartition("kmer")
    common = kmers.groupBy("kmer").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    repeated = stored(kmers.join(common, "kmer"), "kmers").join(about, "text_id")
    # K-mers of one text alone are the rarest. They link nothing, so only their number is needed.
    in_text = Window.partitionBy("text_id")
    alone = F.col("n_kmers") - F.count(F.lit(1)).over(in_text)
    rank = alone + F.row_number().over(in_text.orderBy("texts", "kmer"))
    ranked = repeated.withColumn("rank", rank)
    rare = stored(ranked.where(F.col("rank") <= F.col("n_kmers") * (1 - least) + 1 + 1e-6).drop("texts", "rank"), "rare")
    mixed = rare.groupBy("kmer").agg(F.min("class_text").alias("low"), F.max("class_text").alias("high")).where("low != high").select("kmer")
    rare = rare.join(mixed, "kmer")
    return _pairs(rare, rare, (F.col("a.kmer") == F.col("b.kmer")) & (F.col("a.text_id") < F.col("b.text_id")) & _could_match(least))


def _matching(pairs: DataFrame, texts: DataFrame, k: int, least: float) -> DataFrame:
    """The pairs whose texts an alignment links."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    shown = stored(texts.join(wanted, "text_id", "left_semi"), "texts")
    compared = pairs.join(shown.toDF("a", "text_a"), "a").join(shown.toDF("b", "text_b"), "b")
    return stored(compared.mapInArrow(_verify(k, least), "a binary, b binary"), "links")


def compared_classes(shared: DataFrame, texts: DataFrame, k: int, least: float) -> DataFrame:
    """text_id and class_text of all texts that an alignment links to another.

    After each round of centres, sketches whose texts are all in one class, or
    have all been centres, are done. The rest is compared by rare k-mers.
    """
    left = stored(shared.withColumn("class_text", F.col("text_id")), "shared")
    links = left.select(F.col("text_id").alias("a"), F.col("text_id").alias("b")).limit(0)
    classes = links.toDF("text_id", "class_text")
    first = 0
    for centres in CENTRES:
        found = _matching(centre_pairs(left, first, first + centres, least), texts, k, least)
        if not found.isEmpty():
            links = links.union(found)
            classes = linked_classes(links)
            left = left.drop("class_text").join(classes, "text_id", "left").withColumn("class_text", F.coalesce("class_text", "text_id"))
        first += centres
        ends = left.groupBy("sketch").agg(F.max("place").alias("last"), F.min("class_text").alias("low"), F.max("class_text").alias("high"))
        left = stored(left.join(ends.where((F.col("last") > first) & (F.col("low") != F.col("high"))), "sketch", "left_semi"), "shared")
    if left.isEmpty():
        return classes
    found = _matching(rare_pairs(left, texts, k, least), texts, k, least)
    return classes if found.isEmpty() else linked_classes(links.union(found))


def linked_classes(links: DataFrame) -> DataFrame:
    """The class of each linked id: the smallest id it can reach. Links have ``a`` and ``b``.

    Every round ties each id's larger neighbours to its smallest one, then
    each id and its smaller neighbours to the smallest. Links end as stars
    around the smallest ids, in about log(longest chain) rounds.
    """
    least, most = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.select(most.alias("b"), least.alias("a")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select("b", F.col("m").alias("a"))
        large = stored(large.distinct(), "links")
        smallest = large.groupBy("b").agg(F.min("a").alias("m"))
        tied = large.join(smallest, "b")
        small = tied.select("b", F.col("m").alias("a")).union(tied.select(F.col("a").alias("b"), F.col("m").alias("a")))
        links = stored(small.where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if now == state:
            return links.select(F.col("b").alias("text_id"), F.col("a").alias("class_text"))
        state = now


def _text_id():
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _doc_key():
    """doc_id as two columns that are never null, so that rows without one can be joined too."""
    return F.coalesce("doc_id", F.lit(0)).alias("_doc"), F.col("doc_id").isNull().alias("_none")


def near_duplicates(
    docs: DataFrame, least: float = 0.8, k: int = 5, sketches: int = 16, picks: int = 3
) -> DataFrame:
    """The class of each document: doc_id, class_id, text_id, copies and first.

    class_id is the smallest doc_id among the documents whose texts are equal
    or linked by an alignment of at least ``least``; ``copies`` counts them,
    and ``first`` marks the text that class_id stands for. A document without
    near copies is a class of its own. Null and empty texts are equal to each
    other. Texts of under ``k`` words are only linked if their words are
    equal. An empty table gives no rows; other columns play no part.
    """
    bound_batches(docs)
    members = stored(docs.select("doc_id", _text_id().alias("text_id")), "members")
    texts = docs.select(_text_id().alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    one_of_each = stored(texts.mapInArrow(_sketch(k, sketches, picks), SKETCH_SCHEMA), "sketches").dropDuplicates(["text_id"])
    shared = stored(shared_sketches(one_of_each), "shared")
    wanted = shared.select("text_id").distinct()
    # Copies of a text are told by one document's row, so that each text travels once.
    bearers = members.join(wanted, "text_id").groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    bearers = bearers.select("text_id", *_doc_key())
    shown = stored(
        docs.select(*_doc_key(), _text_id().alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
        .join(bearers, ["_doc", "_none", "text_id"])
        .select("text_id", "text")
        .dropDuplicates(["text_id"]),
        "texts",
    )
    classes = compared_classes(shared, shown, k, least)
    grouped = members.join(classes, "text_id", "left").withColumn("class_text", F.coalesce("class_text", "text_id"))
    heads = grouped.groupBy("class_text").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_id")).alias("head"), F.count(F.lit(1)).alias("copies"))
    return grouped.join(heads, "class_text").select(
        "doc_id", F.col("head.doc_id").alias("class_id"), "text_id", "copies", (F.col("text_id") == F.col("head.text_id")).alias("first")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the smallest doc_id.

    Of rows that repeat that doc_id and text, one stays. Null doc_ids come last.
    """
    found = near_duplicates(docs, **options)
    kept = found.where((F.col("doc_id").eqNullSafe(F.col("class_id"))) & F.col("first")).select("doc_id", "text_id").distinct()
    kept = kept.select(*_doc_key(), F.col("text_id").alias("_text"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keys = docs.select(row, *_doc_key(), _text_id().alias("_text"))
    return keys.join(kept, ["_doc", "_none", "_text"]).dropDuplicates(["_doc", "_none", "_text"]).select("row.*")
