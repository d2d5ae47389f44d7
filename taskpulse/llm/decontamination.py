"""Benchmark passages in documents, by a prefix-filtered join on rare words.

A benchmark item is cut into windows of a few consecutive words. For a whole
window to lie in a document, every one of its words must, so the join needs
one word of each window: its rarest in the corpus. Where that word meets a
document, the window's place follows from the word's place, and the words
there are compared with the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.rows import keyed_documents, saved, texts_of, with_row_key

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _runs_of(characters: str) -> str:
    """A pattern for runs of ``characters`` (ASCII) and all characters beyond ASCII.

    It names every other character singly: Java looks these up in one table,
    but tries ranges one after the other, which takes several times as long.
    """
    return "[^" + "".join(f"\\x{c:02X}" for c in range(128) if chr(c) not in characters) + "]+"


#: Digits, a-z and all characters beyond ASCII make words.
WORD = _runs_of("0123456789" + _LOWER)
WORD_ANY_CASE = _runs_of("0123456789" + _LOWER + _UPPER)
#: Windows that are broadcast at once (about 200 bytes each); a larger benchmark is joined in blocks.
BLOCK_WINDOWS = 50_000


def words_of(text: str) -> Column:
    """The words of a text column, A-Z in lower case."""
    # lower() is much faster, but changes letters beyond ASCII too.
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def word_count(text: str) -> Column:
    """How many words :func:`words_of` finds; A-Z can stay as they are for that."""
    return F.size(F.regexp_extract_all(text, F.lit(WORD_ANY_CASE), F.lit(0))).cast("bigint")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``window`` (its words) and ``items`` (ids as strings) of every distinct run of ``size`` item words."""
    words = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of("text").alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), F.lit(size)).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def _blocks(windows: DataFrame) -> list[DataFrame]:
    count = windows.count()
    n = -(-count // BLOCK_WINDOWS)
    if n < 2:
        return [windows] if count else []
    return [windows.where(F.pmod(F.xxhash64("window"), F.lit(n)) == k) for k in range(n)]


def contaminated_words(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """Per ``row`` with a hit: ``n_hit`` words in found windows, and the sorted ``items`` they belong to."""
    windows = saved(benchmark_windows(benchmark, size))
    words = docs.select("row", words_of("text").alias("words"))
    found = []
    for block in _blocks(windows):
        own = block.select("window", F.posexplode("window").alias("offset", "word"))
        vocabulary = own.select("word").distinct()
        # The outer form keeps Spark from finding the words once more for a filter on empty lists.
        counts = (
            words.select(F.explode_outer("words").alias("word"))
            .join(F.broadcast(vocabulary), "word")
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        rarest = (
            own.join(counts, "word", "left")
            .groupBy("window")
            .agg(F.min(F.struct("count", "word", "offset")).alias("rare"), F.count("count").alias("known"))
            # A word that no document has rules its window out.
            .where(F.col("known") == F.size("window"))
            .select("window", "rare.word", "rare.offset")
        )
        probes = saved(rarest.join(block, "window"))
        start = F.col("position") - F.col("offset")
        length = F.size("window")
        found.append(
            words.select("row", "words", F.posexplode_outer("words").alias("position", "word"))
            .join(F.broadcast(probes), "word")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
            .select("row", F.struct(start.alias("start"), (start + length).alias("end")).alias("place"), "items")
        )
    if not found:
        return docs.select("row", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    def joined(seen: Column, place: Column) -> Column:
        new = place["end"] - F.greatest(seen["end"], place["start"])
        return F.struct(
            F.greatest(seen["end"], place["end"]).alias("end"), (seen["n"] + F.greatest(new, F.lit(0))).alias("n")
        )

    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("row")
        .agg(F.collect_set("place").alias("places"), F.collect_set("items").alias("items"))
        .select(
            "row",
            F.aggregate(F.sort_array("places"), none, joined)["n"].cast("bigint").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document stands in the benchmark.

    Words are runs of digits, letters a-z (A-Z count as these) and characters
    beyond ASCII. A document word is hit when it lies in an occurrence of
    ``size`` consecutive words of an item, or of a whole shorter item. Returns
    ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids of the items found, as
    strings, sorted) and ``contaminated``.

    Null and wordless texts have no words and no hits; neither does any
    document when the benchmark is empty. A null item id counts as "", and
    items with equal ids as one. Repeated documents each get a row.
    """
    docs = keyed_documents(documents)
    hits = contaminated_words(docs, benchmark, size)
    counted = docs.select("row", "doc_id", word_count("text").alias("n_words"))
    return counted.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``documents``, all columns, without those that hold a window of the benchmark."""
    keyed, key = with_row_key(documents)
    hits = contaminated_words(texts_of(keyed, key), benchmark, size)
    return keyed.join(hits.select(F.col("row").alias(key)), key, "left_anti").select(documents.columns)
