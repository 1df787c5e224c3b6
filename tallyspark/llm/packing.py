"""Packing by concatenation: all documents' tokens in one line, cut into windows of equal length.

A first pass tokenizes each partition and gives every document its offset
within the partition; the partitions' token totals, summed up in order, then
give global offsets without gathering any rows. A window's boundary falls
inside a document where it must, so only the very last window has room left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored

# About 200 MB in each Python worker.
_CACHED_PIECES = 900_000
# Texts encoded before the number of pieces in memory is looked at again.
_TEXTS = 200
_PUNCTUATION = '.,;:!?"*$%&#|()[]{}=+<>/\\'


def _pieces(text: str) -> list[str]:
    """Parts of a text between spaces, in lower case as the tokenizer reads them.

    A final sigma and the names of special tokens depend on case, so such texts stay as they are.
    """
    return (text if "Σ" in text or "<|" in text else text.lower()).replace("\n", " ").split(" ")


class TokenIds(dict):
    """Token ids of text between spaces, as little-endian unsigned 32-bit bytes.

    The tokenizer file must ignore case, drop white space and split at it, so that
    a text's ids are those of its pieces in turn. Pieces met before come from memory.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._encoder = Tokenizer.from_file(path)
        self._model = self._encoder.model if self._keeps_letters() else None

    def _keeps_letters(self) -> bool:
        """Whether a word of the letters a-z reaches the tokenizer's model as it is, in one part."""
        before, split = self._encoder.normalizer, self._encoder.pre_tokenizer
        same = before is None or before.normalize_str(ascii_lowercase) == ascii_lowercase
        whole = split is not None and [part for part, _ in split.pre_tokenize_str(ascii_lowercase)] == [ascii_lowercase]
        names = [token.content for token in self._encoder.get_added_tokens_decoder().values()]
        return same and whole and self._encoder.post_processor is None and not any(name.isalpha() for name in names)

    def __missing__(self, piece: str) -> bytes:
        """Encode a piece not met before: a word of the letters a-z by the model alone, all else by the whole tokenizer."""
        # Letters and a run of punctuation after them are always separate tokens, but for those of special tokens' names.
        core = piece if "<|" in piece else piece.rstrip(_PUNCTUATION)
        if core != piece and core[-1:].isalpha():
            ids = self[core] + self[piece[len(core) :]]
        elif self._model is not None and piece.isascii() and piece.isalpha() and piece.islower():
            ids = b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(piece)])
        else:
            ids = np.array(self._encoder.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[piece] = ids
        return ids

    def of(self, texts: list[str]) -> list[bytes]:
        if len(self) > _CACHED_PIECES:
            self.clear()
        return [b"".join(map(self.__getitem__, _pieces(text))) for text in texts]


@cache
def _token_ids(path: str) -> TokenIds:
    """One encoder per Python worker, kept between tasks."""
    return TokenIds(path)


def _tokenized(path: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _token_ids(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = [x + end for i in range(0, len(texts), _TEXTS) for x in encoder.of(texts[i : i + _TEXTS])]
            lengths = [len(x) // 4 for x in ids]
            starts = []
            for length in lengths:
                starts.append(at)
                at += length
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "part", "part_start", "doc_tokens", "ids"],
            )

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents laid end to end in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``
    (with the closing ``end_id``), ``sequence_id`` and ``offset`` within it.
    Each token is in exactly one piece. A null or empty text is its ``end_id``
    alone; a repeated row is packed again; a null id stays null.
    """
    tokens = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            _tokenized(tokenizer_path, end_id), "doc_id long, part int, part_start long, doc_tokens long, ids binary"
        ),
        "packing",
    )
    # One row per partition: a prefix sum over these totals needs no document rows, and summing them up reads no ids.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("part_start"))
    pieces = placed.select(
        "*",
        F.explode(F.expr(f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")).alias("sequence_id"),
    )
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    stop = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return pieces.select("*", (begin - F.col("first")).alias("start"), (stop - begin).alias("length"), begin.alias("_begin")).select(
        "doc_id",
        "start",
        "length",
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("_begin") - F.col("sequence_id") * length).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its token ids (binary), how many, and the documents in it, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        )
        .withColumn("n_tokens", F.expr("octet_length(ids) div 4"))
    )
