"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its distinct word shingles. Each shingle is hashed once; the high end
of the hash picks a bucket and the bucket keeps its smallest remaining hash as a 16-bit register:
the number of leading zeros and the mantissa bits after them. Runs of registers are banding
keys. Documents that share a band are compared by the last four bits of their registers,
corrected for those that agree by chance, and every link is then confirmed on the full shingle
sets. Only texts that this last check needs are shuffled.

A large band is not compared pair by pair: its members first meet a drawn one, which forms most
groups, and then the groups meet each other. What is still apart meets by its rarest shingles,
which finds every link left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.exact_duplicates import BITMAP_BITS, bitmap_rows, in_bitmap
from tillroll.llm.skew import join_groups
from tillroll.llm.tables import saved
from tillroll.llm.tokens import WordHashes, words_of

BUCKETS = 200
BAND = 5  # registers in a band; the 40 bands miss a pair at similarity 0.8 once in 8 million
MANTISSA = 10
MARGIN = 0.2  # seven standard errors of an estimate from the registers
COUNTERS = 1 << 20  # shingle counts that order the shingles of a text; they share counters in a large corpus
FILTER_BITS = 1 << 28  # most bits of the filter of wanted ids: 32 MB at any corpus size
EDGES = np.array([(i << 64) // BUCKETS for i in range(BUCKETS)], np.uint64)
# For each bucket, the order in which it looks for a filled one when it is empty.
LOOKUP = np.random.default_rng(5).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words, ASCII case ignored.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.full(len(ids) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = mixed(rolled * np.uint64(0x9E3779B97F4A7C15) + ids[i : len(ids) - width + 1 + i])
    return np.unique(rolled)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed bucket minima of a non-empty sorted set, as 16-bit numbers.

    An empty bucket takes the register of another one, drawn in the same order for every
    document, so that short texts agree in as many registers as their similarity says.
    """
    first = np.searchsorted(shingles, EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    least = (shingles[np.minimum(first, len(shingles) - 1)] - EDGES) >> np.uint64(5)  # 52 bits, exact as doubles
    mantissa, exponent = np.frexp(least.astype(np.float64) + 1.0)
    zeros = np.clip(53 - exponent, 0, 62).astype(np.uint16)
    bits = ((mantissa - 0.5) * (2 << MANTISSA)).astype(np.uint16)
    packed = (zeros << np.uint16(MANTISSA)) | bits
    empty = np.flatnonzero(~filled)
    packed[empty] = packed[LOOKUP[empty, filled[LOOKUP[empty]].argmax(axis=1)]]
    return packed


def sketch(packed: np.ndarray) -> np.ndarray:
    """The last four mantissa bits of each register, two registers in a byte."""
    last = (packed & np.uint16(15)).astype(np.uint8)
    return last[::2] | (last[1::2] << np.uint8(4))


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two rows of sketches, less the agreements due to chance.

    Two different minima agree in their last four bits once in 16 times.
    """
    apart = a ^ b
    equal = ((apart & 15 == 0).mean(axis=1) + (apart >> 4 == 0).mean(axis=1)) / 2
    return np.clip((equal - 1 / 16) / (1 - 1 / 16), 0.0, 1.0)


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``shape`` (hash of the whole set), ``registers``, ``sketch``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"].fillna(""):
                found = shingle_set(text, width, hashes)
                packed = registers(found) if len(found) else None
                shape = xxhash.xxh3_128_digest(found.tobytes())
                rows.append((len(found), shape, *((None, None) if packed is None else (packed.tobytes(), sketch(packed).tobytes()))))
            made = pd.DataFrame(rows, columns=["n_shingles", "shape", "registers", "sketch"])
            made.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield made

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_shingles bigint, shape binary, registers binary, sketch binary"
    )


def shared_bands(classes: DataFrame) -> DataFrame:
    """``(band, id, members)`` for every band that a document shares with ``members - 1`` others."""
    step = 2 * BAND
    keys = classes.select(
        F.col("doc_id").alias("id"),
        F.explode(
            F.expr(f"transform(sequence(0, {BUCKETS // BAND - 1}), b -> xxhash64(b, substring(registers, b * {step} + 1, {step})))")
        ).alias("band"),
    )
    shared = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return join_groups(keys, shared, "band")


def first_partners(bands: DataFrame) -> DataFrame:
    """Each document with one other, ``(id, other)``: the one it meets in most of its bands.

    The members of a band all meet one that is drawn from it. The draw is a minimum of hashes, so
    it aggregates before the shuffle however large the band, and the number of meetings grows
    with the band, not with its square.
    """
    centres = bands.groupBy("band").agg(F.min(F.struct(F.xxhash64("id"), "id"))["id"].alias("centre"))
    met = join_groups(bands.select("band", "id"), centres, "band").where("id != centre").groupBy("id", "centre").agg(F.count("*").alias("times"))
    return met.groupBy("id").agg(F.max(F.struct("times", F.xxhash64("centre"), "centre"))["centre"].alias("other"))


def open_bands(bands: DataFrame, group_of: DataFrame) -> DataFrame:
    """The bands that still hold several groups, with the ``component`` of each member."""
    placed = bands.select("band", "id", "members").join(group_of.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    return join_groups(placed, several.select("band"), "band", "left_semi")


def group_meetings(bands: DataFrame, turn: int) -> DataFrame:
    """Pairs of documents of different groups, ``(id, other, a, b)`` with their groups.

    In each open band every group sends one member, drawn anew in each turn, to meet the first
    that was drawn of all. So a group counts once in a band, however many of its documents are
    there, and most groups meet the largest one.
    """
    drawn = F.min(F.struct(F.xxhash64("id", "band", F.lit(turn)), "id", "component")).alias("drawn")
    sent = bands.groupBy("band", "component").agg(drawn).select("band", "drawn")
    centres = sent.groupBy("band").agg(F.min("drawn").alias("centre"))
    pairs = join_groups(sent, centres, "band").select("drawn.id", "drawn.component", "centre").where("component != centre.component")
    ends = F.when(F.col("id") > F.col("centre.id"), F.array("id", "centre.id", "component", "centre.component")).otherwise(F.array("centre.id", "id", "centre.component", "component"))
    return pairs.select(ends.alias("ends")).distinct().select(*(F.col("ends")[i].alias(name) for i, name in enumerate(("id", "other", "a", "b"))))


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose set sizes and registers allow a link, with their estimated ``similarity``."""
    known = classes.select("doc_id", F.struct("n_shingles", "sketch").alias("set"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1) for c in ("a", "b"))
                rated = batch[["id", "other"]].assign(similarity=estimated_similarity(a, b))
                yield rated[rated["similarity"] >= percent / 100 - MARGIN]

    return (
        pairs.join(known.toDF("id", "a"), "id")
        .join(known.toDF("other", "b"), "other")
        .where(100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
        .select("id", "other", F.col("a.sketch").alias("a"), F.col("b.sketch").alias("b"))
        .mapInPandas(run, "id bigint, other bigint, similarity double")
    )


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents with these ids, and of few others.

    A filter with 16 bits for each id goes to all tasks, so nearly all other texts stay where
    they are. Its size has a bound; past it more texts pass.
    """
    bits = min(FILTER_BITS, max(BITMAP_BITS, 1 << (16 * ids.count()).bit_length()))
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("cell")
    marks = bitmap_rows(ids.toDF("doc_id").select(cell))
    rows = documents.select("doc_id", "text", cell).withColumn("part", F.expr(f"cell div {BITMAP_BITS}"))
    return rows.join(F.broadcast(marks), "part").where(in_bitmap()).groupBy("doc_id").agg(F.min("text").alias("text"))


def confirmed(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    texts = texts_of(documents, pairs.select("id").union(pairs.select("other")).distinct())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            kept = []
            for a, b in zip(batch["a"], batch["b"]):
                x, y = shingle_set(a, width, hashes), shingle_set(b, width, hashes)
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[kept, ["id", "other"]]

    return (
        pairs.join(texts.toDF("id", "a"), "id")
        .join(texts.toDF("other", "b"), "other")
        .select("id", "other", "a", "b")
        .mapInPandas(run, "id bigint, other bigint")
    )


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often the shingles of each counter occur in ``texts``; single ones of a task are left out.

    The counts only order shingles, so any error costs time and never a link.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[shingle_set(text, width, hashes) % np.uint64(COUNTERS)] += 1
        cells = np.flatnonzero(counts > 1)
        yield pd.DataFrame({"cell": cells, "n": counts[cells]})

    found = texts.select("text").mapInPandas(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["cell"].to_numpy(np.int64)] = found["n"]
    return counts


def rarest_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(shingle, id, size, place, leads)`` of the rarest shingles of each text, the rarest at place 0.

    Two sets that overlap by ``percent`` of their union have their rarest common shingle among
    these. ``leads`` marks those that are enough for the smaller set of a pair.
    """
    counts = shingle_counts(texts, width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width, hashes)
                size = len(found)
                reach = size + 1 + -percent * size // 100
                lead = size + 1 + -2 * percent * size // (100 + percent)
                first = found[np.lexsort((found, counts[found % np.uint64(COUNTERS)]))[:reach]]
                place = np.arange(len(first))
                yield pd.DataFrame({"shingle": first.view(np.int64), "id": doc_id, "size": size, "place": place, "leads": place < lead})

    return texts.mapInPandas(run, "shingle bigint, id bigint, size bigint, place bigint, leads boolean")


def pairs_apart(texts: DataFrame, group_of: DataFrame, width: int, percent: int) -> DataFrame:
    """Every pair of texts in different groups that can overlap by ``percent``, by rare shingles and size.

    One group of each shingle is drawn by its share of the texts. Only texts outside it look for
    partners, so a large group never meets itself.
    """
    rare = rarest_shingles(texts, width, percent).join(group_of.toDF("id", "component"), "id", "left")
    rare = saved(rare.withColumn("component", F.coalesce("component", "id")))
    groups = rare.groupBy("shingle").agg(
        F.min(F.struct(F.xxhash64("id", "shingle"), "component"))["component"].alias("drawn"),
        F.min("component").alias("a"),
        F.max("component").alias("b"),
        F.max("leads").alias("led"),
    )
    shared = saved(join_groups(rare, groups.where("a != b and led").select("shingle", "drawn"), "shingle"))
    outside, partners = shared.where("component != drawn").alias("x"), shared.alias("y")
    possible = F.expr(
        f"x.shingle = y.shingle and x.component != y.component"
        f" and {100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"
        f" and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
    )
    pair = [F.greatest("x.id", "y.id").alias("id"), F.least("x.id", "y.id").alias("other")]
    leading = outside.where("x.leads").join(partners, possible).select(pair)
    return leading.union(outside.where("not x.leads").join(partners.where("y.leads"), possible).select(pair)).distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    ``documents`` needs ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to. Null and
    empty texts have no shingles and stay alone, as do rows without an id; rows that repeat an
    id share its group.

    Documents with the same set count once. Where a band still holds several groups, these meet
    until few of them are linked; then all pairs that can still link two groups of these bands
    are checked. Pairs that are already in one group, or were checked before, need
    no check.
    """
    signed = saved(signatures(documents, width))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("shape").agg(F.min(F.struct("doc_id", "n_shingles", "registers", "sketch")).alias("first"))
    classes = saved(classes.select("shape", "first.*"))
    compared = classes.dropDuplicates(["doc_id"])
    bands = saved(shared_bands(compared))

    def links_among(pairs: DataFrame) -> DataFrame:
        return saved(confirmed(pairs, documents, width, percent))

    # Most groups form at once, by the closest of the drawn partners of each document.
    checked = saved(likely(first_partners(bands), compared, percent).select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct())
    group_of = connected_components(links_among(checked))
    bands = saved(open_bands(bands, group_of))
    # Another turn pays only while it links many of the groups that meet.
    turn, links, meetings = 0, 1, 1
    while 10 * links >= meetings > 0:
        turn += 1
        met = group_meetings(bands, turn)
        rated = met.join(likely(met.select("id", "other"), compared, percent), ["id", "other"]).join(checked, ["id", "other"], "left_anti")
        new = saved(likeliest(rated))
        found = links_among(new)
        links, meetings = found.count(), new.count()
        checked = checked.unionByName(new)
        if links:
            group_of = joined(group_of, found)
            bands = saved(open_bands(bands, group_of))
    # Draws can miss a link, so the end is exact: two members of a band are one pair, and those of
    # larger bands meet by their rarest shingles.
    pairs = bands.where("members = 2").groupBy("band").agg(F.max("id").alias("id"), F.min("id").alias("other")).select("id", "other").distinct()
    crowded = bands.where("members > 2").select("id").distinct()
    texts = saved(texts_of(documents, crowded).join(crowded.toDF("doc_id"), "doc_id", "left_semi"))
    apart = pairs.union(pairs_apart(texts, group_of, width, percent)).distinct()
    apart = saved(across(likely(apart, compared, percent).join(checked, ["id", "other"], "left_anti"), group_of))
    # One link joins two groups: the likeliest pair of each two goes first and spares most others.
    found = links_among(saved(likeliest(apart)))
    if not found.isEmpty():
        group_of = joined(group_of, found)
        apart = saved(across(apart.select("id", "other"), group_of))
    found = links_among(apart.select("id", "other"))
    if not found.isEmpty():
        group_of = joined(group_of, found)
    first = classes.select("shape", F.col("doc_id").alias("node"))
    return (
        signed.join(first, "shape", "left")
        .join(group_of, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def across(pairs: DataFrame, group_of: DataFrame) -> DataFrame:
    """The pairs whose ends are not yet in one group, with the groups ``a`` and ``b`` of the ends."""
    return (
        pairs.join(group_of.toDF("id", "a"), "id", "left")
        .join(group_of.toDF("other", "b"), "other", "left")
        .withColumns({"a": F.coalesce("a", "id"), "b": F.coalesce("b", "other")})
        .where("a != b")
    )


def likeliest(pairs: DataFrame) -> DataFrame:
    """The most similar pair of documents of each two groups ``a`` and ``b``."""
    best = F.max(F.struct("similarity", "id", "other")).alias("best")
    return pairs.groupBy(F.least("a", "b"), F.greatest("a", "b")).agg(best).select("best.id", "best.other")


def joined(group_of: DataFrame, links: DataFrame) -> DataFrame:
    """``group_of`` after new links: only the groups that they touch are connected again."""
    merged = connected_components(across(links, group_of).select("a", "b"))
    moved = join_groups(group_of, merged.toDF("component", "into"), "component", "left")
    added = merged.join(group_of, "node", "left_anti").select("node", "component")
    return saved(moved.select("node", F.coalesce("into", "component").alias("component")).unionByName(added))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id; every other column is kept."""
    groups = near_duplicates(documents, width, percent)
    dropped = groups.where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for the one
    document of each group that stays).
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    groups = near_duplicates(documents, width=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
