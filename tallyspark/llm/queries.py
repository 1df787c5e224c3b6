"""Jobs that apply the corpus operators to whole tables.

Each takes a session and the folder of the tables. They return compact
results (ids, counts, digests); the operators themselves return texts, spans
and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import benchmark_leaks
from tallyspark.llm.exact_duplicates import exact_duplicates
from tallyspark.llm.lexical_search import build_index, search
from tallyspark.llm.licenses import scan_licenses
from tallyspark.llm.near_duplicates import near_duplicates
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.personal_data import PATTERNS, fit_candidates, personal_data
from tallyspark.llm.quality import fit_quality, score_quality
from tallyspark.llm.quality_rules import quality_rules
from tallyspark.llm.repeated_spans import without_repeated_spans
from tallyspark.llm.stored import stored
from tallyspark.llm.toxicity import fit_toxicity, score_toxicity
from tallyspark.llm.url_filter import judge_urls, page_links
from tallyspark.llm.vector_codes import encode, fit_codebooks
from tallyspark.operators.joins import bounded
from tallyspark.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document with the same text that stays: the one with the largest id."""
    return exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def _remainder(n: int) -> Column:
    """The part of the documents, 0 to n - 1, that a document belongs to by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a model that has not seen the labels of a quarter of them."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder(4) == 2
    weights = fit_toxicity(docs, _table(spark, data_dir, "labels"), F.when(~held_out, F.col("toxic")))
    return _judged(score_toxicity(docs, weights), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, by a model that has not seen the labels of a fifth of them."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder(5) == 0
    model = fit_quality(docs, _table(spark, data_dir, "labels"), F.when(~held_out, F.col("quality")))
    return _judged(score_quality(docs, model), held_out)


# Which parts of the web to take pages from: action, host with its subdomains, beginning of the path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest rule for its address or else by its aliases."""
    pages = _table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return judge_urls(pages, rules, page_links(pages))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the three plain phrases."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    every = F.array_sort(F.array_union("base_labels", "spans.label"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), "score",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages cut that an earlier document, or itself, already holds."""
    return without_repeated_spans(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_sentences")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and how much of it they hold."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of documents that share 85 percent of their three-word shingles with each other."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, similarity=85)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data(docs, fit_candidates(docs))
    said = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(said("base"), 256).alias("base_sha256"), said("spans").alias("spans"))


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats in every document, and whether they are usual for its language and source."""
    return quality_rules(_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight bytes for every embedding, with what they lose of it, alone and over all embeddings of its label."""
    vectors = _table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    codes = stored(encode(vectors, codebooks, keep=["vec_id", "label"]), "vector_codes")
    of_label = bounded(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256).alias("codebooks_sha256")
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents whose words fit each benchmark item best."""
    return search(build_index(_table(spark, data_dir, "documents")), _table(spark, data_dir, "benchmark"))
