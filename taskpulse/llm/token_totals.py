"""Token totals per source, language and tokenizer version, kept up by signed changes.

Each batch of inserted, changed or deleted documents is written with its
effect on the totals: what the documents counted before is taken off, what they
count now is added. The totals are the sum over all committed batches.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before merging, for rank files that don't say.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEYS = ["source", "lang", "version"]
_ENTRY = "doc_id long, source string, lang string, version string, n_tokens long, deleted boolean"
_TOTAL = "source string, lang string, version string, documents long, tokens long"


def token_counter(ranks: bytes, name: str = "counter") -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


#: White space so long that the pattern can't be matched against it; the last character goes with what follows.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def ordinary_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text in which names of special tokens are plain text, however long its gaps are."""
    if len(text) < 10_000:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for gap in _LONG_BLANK.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        ids += encoding.encode_ordinary(text[at : gap.start()]) + encoding._encode_single_piece(text[gap.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def with_token_counts(changes: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``deleted`` and ``n_tokens`` (null and deleted texts: 0)."""
    columns = ["doc_id", "source", "lang", "deleted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = token_counter(ranks)
        for batch in batches:
            counts = [len(ordinary_ids(encoding, t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(columns).columns, pa.array(counts, pa.int64())], [*columns, "n_tokens"]
            )

    rows = changes.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"), F.coalesce("deleted", F.lit(False)).alias("deleted"),
        F.when(~F.coalesce("deleted", F.lit(False)), F.col("text")).alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, source string, lang string, deleted boolean, n_tokens long")


class TokenTotals:
    """Totals in ``folder``, which every executor must reach. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        spark.createDataFrame([], "batch string, place long, part string").write.mode("ignore").parquet(self._commits)

    @property
    def _commits(self) -> str:
        return f"{self.folder}/commits"

    def _committed(self) -> list:
        """One short row per batch, in order."""
        return self.spark.read.parquet(self._commits).orderBy("place").collect()

    def commit(self, batch: str, changes: DataFrame, ranks: bytes, version: str) -> bool:
        """Apply ``changes`` once; false if ``batch`` was committed before.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and
        ``deleted``; a document that is there already is replaced. Of several
        rows with one id (null is an id of its own), one that isn't deleted
        counts before one that is, then the one with the most tokens. A batch
        takes effect with its entry in the list of commits, written last; what
        an interrupted run has left behind is never read.
        """
        done = self._committed()
        if any(c.batch == batch for c in done):
            return False
        part = f"{self.folder}/parts/{uuid.uuid4().hex}"
        best = F.max(F.struct((~F.col("deleted")).alias("there"), "n_tokens", "source", "lang")).alias("best")
        rows = with_token_counts(changes, ranks).groupBy("doc_id").agg(best)
        rows.select(
            "doc_id", "best.source", "best.lang", F.lit(version).alias("version"), "best.n_tokens",
            (~F.col("best.there")).alias("deleted"),
        ).write.parquet(f"{part}/entries")
        now = self.spark.read.schema(_ENTRY).parquet(f"{part}/entries")
        signed = now.where("not deleted").select(*KEYS, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))
        if done:
            signed = signed.unionByName(self._before(done, now))
        totals = signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        totals.write.parquet(f"{part}/totals")
        entry = self.spark.createDataFrame([(batch, len(done), part)], "batch string, place long, part string")
        entry.coalesce(1).write.mode("append").parquet(self._commits)
        return True

    def _before(self, done: list, now: DataFrame) -> DataFrame:
        """What the documents of ``now`` have counted so far, with a minus sign."""
        parts = [
            self.spark.read.schema(_ENTRY).parquet(f"{c.part}/entries").withColumn("place", F.lit(c.place)) for c in done
        ]
        touched = now.select(F.col("doc_id").alias("touched"))
        old = reduce(DataFrame.unionByName, parts).join(touched, F.col("doc_id").eqNullSafe(F.col("touched")), "left_semi")
        last = old.groupBy("doc_id").agg(F.max_by(F.struct(*KEYS, "n_tokens", "deleted"), "place").alias("last"))
        return last.where("not last.deleted").select(
            *[f"last.{k}" for k in KEYS], F.lit(-1).alias("documents"), F.negative("last.n_tokens").alias("tokens")
        )

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``version``, ``documents`` and ``tokens`` of all that is there now."""
        parts = [f"{c.part}/totals" for c in self._committed()]
        if not parts:
            return self.spark.createDataFrame([], _TOTAL)
        return (
            self.spark.read.schema(_TOTAL).parquet(*parts)
            .groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0")
        )
