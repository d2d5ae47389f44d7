"""Corpus jobs of ``(spark, location)`` with production settings.

``location`` is a folder with ``documents.parquet`` (``doc_id``, ``text``,
``lang``, ``source``) and, where a job needs them, ``benchmark.parquet`` and
``labels.parquet``. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.alignment import aligned_tokens
from taskpulse.llm.boilerplate import without_boilerplate
from taskpulse.llm.bpe import decoding, encode_documents, gathered
from taskpulse.llm.decontamination import benchmark_overlap
from taskpulse.llm.language import predicted_languages
from taskpulse.llm.lexical_search import ranked_search
from taskpulse.llm.near_duplicates import near_duplicate_groups
from taskpulse.llm.personal_data import personal_data
from taskpulse.llm.quality import quality_verdicts
from taskpulse.llm.repeated_passages import without_repeated_passages
from taskpulse.llm.rows import with_row_key
from taskpulse.llm.shards import shard_documents
from taskpulse.llm.token_totals import TokenTotals
from taskpulse.llm.toxicity import toxic_severity
from taskpulse.operators.numbering import work_dir


def tokenizer_file(name: str) -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document's text without lines that ten or more sources share."""
    return without_boilerplate(table(spark, location, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 80 % alike."""
    groups = near_duplicate_groups(table(spark, location, "documents"), size=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_totals(spark: SparkSession, location: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version, over every row of the table."""
    documents, key = with_row_key(table(spark, location, "documents"))
    rows = documents.select(F.col(key).alias("doc_id"), "source", "lang", "text", F.lit(False).alias("deleted"))
    totals = TokenTotals(spark, work_dir(spark, "token-totals"))
    totals.commit("documents", rows, tokenizer_file("byte_bpe_50k.tiktoken"), "byte_bpe_50k")
    return totals.totals()


def _token_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token count, SHA-256 of the ids joined by commas, and SHA-256 of the text."""
    for batch in batches:
        ids = batch.column("ids").flatten().to_numpy(zero_copy_only=False)
        sizes = batch.column("ids").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        names = [b"%d," % i for i in range(int(ids.max(initial=0)) + 1)]
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        data = gathered(np.frombuffer(b"".join(names), np.uint8), np.cumsum(lengths)[ids] - lengths[ids], lengths[ids])
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        listed = [hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(ends, ends[1:])]
        texts = [hashlib.sha256(t.as_buffer()).hexdigest() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(listed, pa.string()), pa.array(texts, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    description = tokenizer_file("byte_bpe_50k.json").decode()
    return encode_documents(
        table(spark, location, "documents"), description, then=(decoding(description), _token_digests),
        schema="doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    return toxic_severity(table(spark, location, "documents"), table(spark, location, "labels"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a digest of the rest."""
    rest = without_repeated_passages(table(spark, location, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256("kept").alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items."""
    found = benchmark_overlap(table(spark, location, "documents"), table(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def shard_plan(spark: SparkSession, location: str) -> DataFrame:
    """Forty shards of as many documents each, give or take one, with equal texts together."""
    return shard_documents(table(spark, location, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Counts that quality rules use, and whether every document is kept."""
    return quality_verdicts(table(spark, location, "documents"), table(spark, location, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Places of personal data and secrets in every document."""
    return personal_data(table(spark, location, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", _sha256("exact").alias("base_sha256"), "spans"
    )


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_search(table(spark, location, "documents"), table(spark, location, "benchmark"), k=50)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, by its letters alone."""
    return predicted_languages(table(spark, location, "documents"))


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document."""
    found = aligned_tokens(
        table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    )
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
