"""Near duplicates by min-max hashing, confirmed on full shingle sets.

A document is the set of its word shingles. Each permutation of the shingles
gives two signature values, its minimum and its maximum, at the price of one.
Groups of values form bands, and documents that agree in a band are
candidates. Documents with equal sets are joined at once and go on as one.

Candidates are compared in rounds, so that a group's pairs are never listed.
Every bucket of agreeing documents has a hub, the document that agrees with most
others, and its members are compared with the hub alone. Two of them that are
similar, but not both to the hub, must share shingles that the hub lacks. Those
shingles form the next round's buckets. Rounds end when every bucket lies within
one component, and no similar pair has been passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import free_name
from tallyspark.llm.components import connected_components
from tallyspark.llm.stored import stored
from tallyspark.llm.words import word_hashes

# A-Z in lower case and all white space as blanks; other characters are parts of words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]

PERMUTATIONS = 32
BAND = 4  # values in a band: 16 bands of two permutations' minima and maxima
_SMALL = 256
_PARITY = 512  # bits in which two documents' sets are compared roughly
_SLOTS = 1 << 16  # counters for how common shingles are
# Stands for the size of a bucket's smallest document where nothing is left to compare. Above every
# real size, so that a pair that also meets in a bucket with more to compare goes on with that one's.
_ALL = 1 << 62
_FACTORS = (np.random.default_rng(17).integers(1, 1 << 31, PERMUTATIONS, np.uint32) * 2 + 1).astype(np.uint32)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; a shorter text is one shingle, one without words has none."""
    words = text.encode("utf-8", "replace").translate(_FOLD).split(b" ") if text else []
    words = [w for w in words if w]
    if not words:
        return np.zeros(0, np.uint64)
    h = word_hashes.of(words)
    n = max(1, len(h) - size + 1)
    out = np.full(n, len(h) if len(h) < size else size, np.uint64)
    for k in range(min(size, len(h))):
        out = (out ^ h[k : k + n]) * _MIX[0]
        out ^= out >> np.uint64(29)
    return np.unique(out * _MIX[1])


def bands(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a document's min-max signature."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least, most = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for i in range(0, len(low), 4096):  # long documents piece by piece
        values = low[i : i + 4096, None] * _FACTORS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(least, values.min(axis=0), out=least)
        np.maximum(most, values.max(axis=0), out=most)
    signature = np.concatenate([least, most]).reshape(2, -1, BAND // 2).transpose(1, 0, 2).reshape(-1, BAND).astype(np.uint64)
    key = np.arange(len(signature), dtype=np.uint64)
    for column in signature.T:
        key = (key ^ column) * _MIX[2]
        key ^= key >> np.uint64(31)
    return key


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, size) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([bands(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n", "set", "bands"],
            )

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, size) for text in batch.column(1).to_pylist()]
            columns = [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "set", "parity"])

    return run


def _parity(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of the shingles falls on each of ``_PARITY`` bits.

    Two sets differ in at least as many shingles as these bits differ in places.
    """
    odd = np.bincount((found & np.uint64(_PARITY - 1)).astype(np.int64), minlength=_PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_alike(similarity: int) -> Column:
    """Whether documents ``id`` and ``hub`` can be similar, by their numbers of shingles and their parity bits."""
    both = F.col("n") + F.col("hub_n")
    apart = reduce(add, [F.bit_count(F.get("parity", i).bitwiseXOR(F.get("hub_parity", i))) for i in range(_PARITY // 64)])
    alike = 100 * F.least("n", "hub_n") >= similarity * F.greatest("n", "hub_n")
    return alike & ((both - apart) * (100 + similarity) >= 2 * similarity * both)


def _slot(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64(_SLOTS - 1)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SLOTS, np.int64)
    for batch in batches:
        for found in batch.column(0).to_pylist():
            counts += np.bincount(_slot(np.frombuffer(found, np.uint64)), minlength=_SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], names=["slot", "count"])


def _how_common(sets: DataFrame) -> np.ndarray:
    """About how many documents have a shingle, by slot: a table of fixed size, whatever the corpus holds.

    Shingles that share a slot count together, so only those of large groups stand out.
    """
    found = sets.select("set").mapInArrow(_slot_counts, "slot int, count long").groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_SLOTS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("count").to_numpy()
    return counts


def _compare(similarity: int, common_slots: np.ndarray):
    """Compare documents with their hubs: whether they are similar, and which shingles to go on with.

    Any document that x is similar to has at least ``size`` shingles, so it shares at least
    ``need`` with x outside the hub, and of x's shingles there, in a fixed order, the last
    ``need - 1`` can be left out: a shared one remains. Common shingles come last, so that
    few documents meet for nothing. Where the hub covers so much of x that ``need`` is
    not positive, x also goes on with a shingle, 0, that all such documents have in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, beyond = [], []
            for a, b, least in zip(*[batch.column(c).to_pylist() for c in ("hub_set", "set", "least")]):
                hub, own = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                at = np.minimum(np.searchsorted(hub, own), len(hub) - 1)
                rest = own[hub[at] != own]
                common = len(own) - len(rest)
                similar.append(100 * common >= similarity * (len(own) + len(hub) - common))
                if least == _ALL:
                    beyond.append([])
                    continue
                size = max(least, -(-similarity * len(own) // 100))
                need = -(-similarity * (len(own) + size) // (100 + similarity)) - common
                rest = rest[np.argsort(common_slots[_slot(rest)], kind="stable")]
                rest = rest[: max(0, len(rest) - max(need, 1) + 1)].view(np.int64)
                beyond.append(rest if need > 0 else np.append(rest, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hub"), batch.column("id"), pa.array(similar, pa.bool_()), pa.array(beyond, pa.list_(pa.int64()))],
                names=["hub", "id", "similar", "beyond"],
            )

    return run


def _compared_with(members: DataFrame, turn: int, similarity: int) -> DataFrame:
    """``hub``, ``id`` and the size ``least`` of the smallest document, for buckets of more than one component.

    In the first turn, the hub is the member that shares buckets with most others, and a
    bucket takes over the best hub of its members' other buckets, so a whole group has one.
    After that it is the smallest member: a long one could cover many short documents
    without being similar to any, and would tell nothing about them.
    Later, small buckets are settled at once: of their pairs, only those of different components
    that can be similar by their parity bits are listed. What counts as small grows with every
    turn, so that the turns come to an end.
    """
    buckets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"),
        F.min("n").alias("least"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("who"),
    )
    # Of buckets with the same members one is enough.
    several = buckets.where("low != high").groupBy("who", "size").agg(F.min(F.struct("bucket", "least")).alias("b"))
    several = several.select("b.bucket", "size", "b.least")
    kept = ["bucket", "id", "n", "component", "size", "least", *(["parity"] if turn else [])]
    rows = stored(members.join(several, "bucket").select(*kept), "near_duplicates")
    if turn:
        most = _SMALL * 4 ** (turn - 1)
        small = rows.where(F.col("size") <= most)
        other = small.select(
            "bucket", F.col("id").alias("hub"), F.col("n").alias("hub_n"), F.col("component").alias("reached"), F.col("parity").alias("hub_parity")
        )
        apart = (F.col("id") > F.col("hub")) & (F.col("component") != F.col("reached"))
        pairs = small.join(other, "bucket").where(apart & _may_be_alike(similarity))
        others = pairs.select("hub", "id", "n", F.lit(_ALL).cast("long").alias("least"))
        rows = rows.where(F.col("size") > most)
    first = F.sum("size") if turn == 0 else -F.min("n")
    ranks = rows.groupBy("id").agg(F.struct(first.alias("rank"), F.sum("size").alias("weight"), F.col("id").alias("hub")).alias("top"))
    for _ in range(1 if turn else 2):
        tops = rows.join(ranks, "id").groupBy("bucket").agg(F.max("top").alias("top"))
        ranks = rows.join(tops, "bucket").groupBy("id").agg(F.max("top").alias("top"))
    pairs = rows.join(tops, "bucket").select(F.col("top.hub").alias("hub"), "id", "n", "least").where("id != hub")
    pairs = pairs.union(others) if turn else pairs
    return stored(pairs.groupBy("hub", "id", "n").agg(F.min("least").alias("least")), "near_duplicates")


def _components(texts: DataFrame, members: DataFrame, shingle_words: int, similarity: int) -> DataFrame | None:
    """``node`` and ``component`` of similar documents among those that share a bucket; None without candidates."""
    pairs = _compared_with(members.withColumn("component", F.col("id")), 0, similarity)
    if pairs.isEmpty():
        return None
    wanted = pairs.select(F.explode(F.array("hub", "id")).alias("id")).distinct()
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(_shingle_sets(shingle_words), "id long, set binary, parity array<long>")
    sets, reached, turn = stored(sets, "near_duplicates"), None, 0
    common_slots = _how_common(sets)
    while not pairs.isEmpty():
        compared = stored(
            pairs.join(sets, "id")
            .join(sets.select(F.col("id").alias("hub"), F.col("set").alias("hub_set")), "hub")
            .select("hub", "id", "set", "hub_set", "least")
            .mapInArrow(_compare(similarity, common_slots), "hub long, id long, similar boolean, beyond array<long>"),
            "near_duplicates",
        )
        links = compared.where("similar").select(F.col("hub").alias("node"), F.col("id").alias("component"))
        reached = connected_components(links if reached is None else links.union(reached), "node", "component")
        members = (
            compared.select("hub", "id", F.explode("beyond").alias("shingle"))
            .select(F.xxhash64("hub", "shingle").alias("bucket"), "id")
            .join(sets.select("id", (F.octet_length("set") / 8).cast("long").alias("n"), "parity"), "id")
            .join(reached.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("component", "id"))
        )
        turn += 1
        pairs = _compared_with(members, turn, similarity)
    return reached


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets share at least ``similarity`` percent of their
    union are linked; ``component_id`` is the smallest id reachable over links, and
    its document is the one kept. A null text, or one without words, has no
    shingles and stays alone. Rows that share an id count as one document where
    they are linked with others. A null id is never a component's id unless alone.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(shingle_words), "id long, n long, set binary, bands array<long>"), "near_duplicates")
    # Equal sets: the smallest id stands for all of them from here on.
    first = signed.where("n > 0").groupBy("set").agg(F.min("id").alias("first"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands")).where("first is not null")
    members = first.select(F.col("first").alias("id"), "n", F.explode("bands").alias("bucket"))
    reached = _components(texts, members, shingle_words, similarity)
    groups = first.select("set", "first")
    if reached is not None:
        groups = groups.join(reached, F.col("first") == F.col("node"), "left").select("set", F.coalesce("component", "first").alias("first"))
    # Read back from files, so that Spark can split the rows of a set that very many documents have.
    groups = stored(groups, "near_duplicates")
    component = F.coalesce("first", "id")
    return signed.join(groups, "set", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stay, one document of each component, with their columns, whatever their names."""
    found = near_duplicates(docs, shingle_words, similarity, id_col, text_col)
    other = free_name(docs, "gone")
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias(other))
    return docs.join(gone, F.col(id_col).cast("long") == F.col(other), "left_anti")
