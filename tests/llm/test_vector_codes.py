"""Vector codes against Lloyd's rounds in plain numpy. All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.vector_codes import encode, fit_codebooks

_SCHEMA = "vec_id long, embedding array<float>, code string"


def _lloyd(x: np.ndarray, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    book = x[:size].transpose(1, 0, 2).copy()
    nearest = lambda: ((x[:, :, None] - book[None]) ** 2).sum(-1)
    for _ in range(rounds):
        entry = nearest().argmin(-1)
        for p in range(x.shape[1]):
            for e in range(book.shape[1]):
                members = x[entry[:, p] == e, p]
                if len(members):
                    book[p, e] = members.sum(axis=0) // len(members)
    return book, nearest().argmin(-1), nearest().min(-1).sum(-1)


@pytest.mark.parametrize("number", [5, 700])
def test_codes_equal_plain_lloyd(spark, number):
    # A third of the vectors are copies of one.
    vectors = np.random.default_rng(2).normal(0, 0.3, (number, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, ""), (-2, [0.5] * 31 + [float("nan")], ""), (-3, [None] * 32, ""), (-4, [float("inf")] * 32, None)]
    table = spark.createDataFrame(rows + odd, _SCHEMA).repartition(5)
    books = fit_codebooks(table)
    book, entries, errors = _lloyd(np.floor(vectors.astype(float) * 4096).astype(int).reshape(number, 8, 4), 16, 6)
    assert np.array_equal(books.entries, book)
    assert books.sha256 == hashlib.sha256(",".join(map(str, book.reshape(-1))).encode()).hexdigest()
    found = {r.vec_id: (r.code, r.error) for r in encode(table, books).collect()}
    assert found == {i: (bytes(entries[i].tolist()).hex(), int(errors[i])) for i in range(number)}


def test_odd_lengths_repeats_and_no_vectors(spark):
    rows = [(1, [0.5] * 10, "a"), (1, [0.5] * 10, "a"), (None, [0.25], "b"), (2, [], "c"), (3, [1e30] * 10, None)]
    table = spark.createDataFrame(rows, _SCHEMA)
    books = fit_codebooks(table)
    assert books.entries.shape == (8, 5, 2) and encode(table, books).where("error = 0").count() == 5
    empty = table.where(F.lit(False))
    assert encode(empty, fit_codebooks(empty)).count() == 0
