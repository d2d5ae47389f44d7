"""From raw documents to token ids: the steps that a training corpus goes through.

``run(spark, location)`` filters toxic documents, removes boilerplate lines,
keeps one of each group of near duplicates, drops what overlaps the benchmark
and encodes the rest. Each stage's result is written to the shared checkpoint
folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.boilerplate import without_boilerplate
from taskpulse.llm.bpe import decoding, encode_documents
from taskpulse.llm.decontamination import without_benchmark
from taskpulse.llm.jobs import table, tokenizer_file
from taskpulse.llm.near_duplicates import without_near_duplicates
from taskpulse.llm.rows import free_name
from taskpulse.llm.toxicity import without_toxic
from taskpulse.operators.numbering import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without toxic language."""
    return without_toxic(docs, table(spark, location, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Texts without lines that many sources share; documents of nothing else go."""
    removed = free_name(docs.columns, "n_removed")
    rest = without_boilerplate(docs).where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast("bigint"))
    return rest.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group whose sets of five-word runs are at least 80 % alike."""
    return without_near_duplicates(docs, size=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, table(spark, location, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the ``text`` decoded from them."""
    description = tokenizer_file("byte_bpe_50k.json").decode()
    return encode_documents(
        docs, description, then=(decoding(description),), schema="doc_id long, ids array<int>, text string"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("tokens", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """The last stage's result over ``documents`` of ``location``."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
