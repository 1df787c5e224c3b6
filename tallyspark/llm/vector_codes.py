"""Short codes for embedding vectors: every part of a vector becomes the number of its nearest codebook entry.

A vector is cut into equal parts, and each part position has a codebook, fitted
by Lloyd's rounds over all vectors. All sums are over integers, so a codebook
doesn't depend on how rows are spread.

Parts live with the codebook entry that they belong to: they are partitioned by
position, entry and a salt that splits large entries. In a round, every entry's
owners add up the parts that stay with them and send on only those whose nearest
entry changed. Parts are never written again where they stay: who has left an
entry follows from the codebooks since, which are small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.stored import stored

SCALE = 4096  # steps in one unit of a component
_LARGEST = 1 << 27  # larger scaled components count as this, so that sums of squares stay exact
_ROWS = 10_000  # parts whose distances are worked out at once
_MEMBERS = "slot int, salt int, since int, total long, part array<long>"


@dataclass
class Codebooks:
    """Entries by part position and number, each with the part's components, as integers."""

    entries: np.ndarray

    @property
    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


def _nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first one among equals, and its squared distance."""
    best, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    own = (codebook * codebook).sum(axis=1)
    for i in range(0, len(parts), _ROWS):
        some = parts[i : i + _ROWS]
        # Squared distances without the part's own square, which is the same for all entries.
        apart = own - 2 * (some @ codebook.T)
        best[i : i + _ROWS] = found = apart.argmin(axis=1)
        error[i : i + _ROWS] = apart[np.arange(len(some)), found] + (some * some).sum(axis=1)
    return best, error


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` scaled integers; shorter lists end in zeros, longer ones are cut."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(column)), sizes)
    out = np.zeros((len(column), width), np.int64)
    scaled = np.clip(np.floor(values * SCALE), -_LARGEST, _LARGEST).astype(np.int64)
    out[row[place < width], place[place < width]] = scaled[place < width]
    return out


def _whole(vectors: DataFrame, vector_col: str, *columns: Column) -> DataFrame:
    """``columns`` and ``vector`` of the rows whose vector is whole: not null, every component a finite number."""
    rows = vectors.select(*columns, F.col(vector_col).cast("array<double>").alias("vector"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.where(F.col("vector").isNotNull() & ~F.exists("vector", odd))


def _first_members(first: np.ndarray):
    """Every part of every vector, with the entry that it starts in."""
    positions, size, width = first.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch.column("vector"), positions * width).reshape(-1, positions, width)
            for p in range(positions):
                entry, _ = _nearest(parts[:, p], first[p])
                yield _members(p * size + entry, batch.column("salt").to_numpy(), 1, 0, parts[:, p])

    return run


def _members(slot: np.ndarray, salt: np.ndarray, since: int, total: int | np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(0, parts.size + 1, parts.shape[1], dtype=np.int32)
    columns = [slot.astype(np.int32), salt.astype(np.int32), np.full(len(slot), since, np.int32), np.zeros(len(slot), np.int64) + total]
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(parts).reshape(-1)))
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], names=["slot", "salt", "since", "total", "part"])


def _round(codebooks: list[np.ndarray]):
    """Of the parts that still belong to their entry, send on those that the newest codebook moves, and add up the rest.

    ``codebooks`` are those that parts were assigned by, one for each round so far
    and the newest. Rows with a ``total`` stand for that many staying parts.
    """
    positions, size, width = codebooks[0].shape
    now = len(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((positions * size, width), np.int64), np.zeros(positions * size, np.int64)
        for batch in batches:
            slot, salt, since = (batch.column(c).to_numpy() for c in ("slot", "salt", "since"))
            parts = batch.column("part").flatten().to_numpy().reshape(-1, width)
            for p in np.unique(slot // size):
                here = np.flatnonzero(slot // size == p)
                for turn in range(2, now):  # those that a former round moved on live elsewhere by now
                    older = since[here] < turn
                    entry, _ = _nearest(parts[here[older]], codebooks[turn - 1][p])
                    gone = np.zeros(len(here), bool)
                    gone[older] = p * size + entry != slot[here[older]]
                    here = here[~gone]
                entry, _ = _nearest(parts[here], codebooks[-1][p])
                found = p * size + entry
                moved = found != slot[here]
                stay = here[~moved]
                np.add.at(sums, slot[stay], parts[stay])
                counts += np.bincount(slot[stay], minlength=len(counts))
                if moved.any():
                    yield _members(found[moved], salt[here[moved]], now, 0, parts[here[moved]])
        held = np.flatnonzero(counts)
        yield _members(held, np.zeros(len(held)), now, counts[held], sums[held])

    return run


def _settled(members: DataFrame, width: int, before: np.ndarray) -> np.ndarray:
    """The next codebook: every entry's mean over its parts, rounded down; entries without parts stay."""
    sums = [F.sum(F.col("part")[i]).alias(f"s{i}") for i in range(width)]
    number = F.sum(F.when(F.col("total") > 0, F.col("total")).otherwise(1)).alias("number")
    after = before.reshape(-1, width).copy()
    for row in members.groupBy("slot").agg(number, *sums).collect():  # one row per codebook entry
        after[row.slot] = [row[f"s{i}"] // row.number for i in range(width)]
    return after.reshape(before.shape)


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", positions: int = 8, size: int = 16, rounds: int = 6
) -> Codebooks:
    """Codebooks of ``size`` entries for each of ``positions`` equal parts, after ``rounds`` rounds over all vectors.

    They start as the parts of the vectors with the smallest ids, of equal ids
    those with the smaller components first; a null id comes first. Rows with a null
    vector, or with a component that is null or not finite, are left out. Vectors
    shorter than the longest end in zeros, as do those whose length isn't a multiple
    of ``positions``. With fewer than ``size`` vectors there are as few entries.
    """
    whole = _whole(vectors, vector_col, F.col(id_col).alias("id"))
    number, longest = whole.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, -(-(longest or 0) // positions))
    first = whole.orderBy(F.col("id").asc_nulls_first(), "vector").limit(size).select("vector").toArrow().column(0)
    entries = np.concatenate([np.zeros((0, positions * width), np.int64), *[_matrix(c, positions * width) for c in first.chunks]])
    codebooks = [np.ascontiguousarray(entries.reshape(-1, positions, width).transpose(1, 0, 2))]
    if not number:
        return Codebooks(codebooks[0])
    # About 60,000 parts at most to a position, entry and salt on average, however many vectors there are.
    salts = 16 + number // 1_000_000
    spread = whole.select(F.pmod(F.xxhash64("id", "vector"), F.lit(salts)).cast("int").alias("salt"), "vector")
    moved, homes = spread.mapInArrow(_first_members(codebooks[0]), _MEMBERS), []
    for _ in range(rounds):
        homes.append(stored(moved.repartition("slot", "salt"), "vector_codes"))
        codebooks.append(_settled(homes[-1], width, codebooks[-1]))
        moved = reduce(DataFrame.union, homes).where("total = 0").mapInArrow(_round(codebooks), _MEMBERS)
    return Codebooks(codebooks[-1])


def _encoded(entries: np.ndarray):
    positions, _, width = entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch.column("vector"), positions * width).reshape(-1, positions, width)
            found = [_nearest(parts[:, p], entries[p]) for p in range(positions)]
            code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            said = pa.array([row.tobytes().hex() for row in code], pa.string())
            error = pa.array(np.sum([e for _, e in found], axis=0, dtype=np.int64))
            names = [n for n in batch.schema.names if n != "vector"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], said, error], names=[*names, "code", "error"])

    return run


def encode(vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding", keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The columns ``keep``, ``code`` (two hex digits for each part's entry) and ``error``, its squared distance in all.

    Rows without a whole vector are left out, as in ``fit_codebooks``.
    """
    rows = _whole(vectors, vector_col, *keep)
    schema = StructType([f for f in rows.schema if f.name != "vector"]).add("code", "string").add("error", "long")
    return rows.mapInArrow(_encoded(codebooks.entries), schema)
