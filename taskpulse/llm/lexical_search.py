"""The best documents for each query by the words they share (Best Position Algorithm).

For each word, a shard of documents has a list of impacts, the largest first.
The lists of a query's words are read side by side. Every document met is
looked up in all of them at once, which gives its score and marks its place in
each list. A list is known up to its best position, before which every place is
marked. No unmarked document can score more than the sum of the impacts at
those positions, so reading stops once that sum is below the k-th best score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.rows import keyed_documents
from taskpulse.operators.numbering import stored_once, with_dense_ids

#: Letters of queries that one pass over the documents answers.
QUERY_CHARS = 1 << 18
#: Places for direct access that a shard has: its documents times the queries' words.
SHARD_PLACES = 1 << 24
#: Documents that a task searches at least.
TASK_DOCUMENTS = 20_000
#: Bytes of a text that are split into words at once.
PART_BYTES = 1 << 24

# Runs of ASCII letters, digits and all characters beyond ASCII.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def terms(text: str) -> Iterator[list[bytes]]:
    """The words of a text with A-Z in lower case, in parts."""
    data, at = text.encode().lower(), 0
    while at < len(data):
        gap = _GAP.search(data, at + PART_BYTES)
        end = gap.start() if gap else len(data)
        yield _TERM.findall(data, at, end)
        at = end


def _indexed(numbers: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                length, seen = 0, Counter()
                for part in terms(text.as_py()):
                    length += len(part)
                    seen.update(map(numbers.get, part))
                seen.pop(None, None)
                lengths.append(length)
                found.append(list(seen))
                counts.append(list(seen.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.select(["row", "doc_id"]).columns, pa.array(lengths, pa.int64()),
                    pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())),
                ],
                ["row", "doc_id", "length", "terms", "counts"],
            )

    return run


class ImpactLists:
    """Per word, the documents of a shard by falling impact, with direct access to each one's place."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        term, self.doc, self.impact = term[order], doc[order], impact[order]
        self.starts = np.searchsorted(term, np.arange(n_terms + 1))
        self.place = np.full((n_terms, n_docs), -1, np.int32)
        self.place[term, self.doc] = np.arange(len(term)) - self.starts[term]

    def best(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all of the ``k`` best that reach ``floor``; ties are complete."""
        first, sizes = self.starts[query][:, None], np.diff(self.starts)[query]
        query, first, sizes = query[sizes > 0][:, None], first[sizes > 0], sizes[sizes > 0]
        if not len(query):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # One place more than the longest list, never marked, ends each list.
        marked = np.zeros((len(query), sizes.max() + 1), bool)
        met, docs, scores = np.zeros(self.place.shape[1], bool), [], []
        depth, step = 0, 32
        while True:
            read = depth + np.arange(step)
            new = np.unique(self.doc[(first + read)[read < sizes[:, None]]])
            new = new[~met[new]]
            met[new] = True
            place = self.place[query, new]
            there = place >= 0
            scores.append(np.where(there, self.impact[first + np.maximum(place, 0)], 0).sum(0))
            docs.append(new)
            marked[np.nonzero(there)[0], place[there]] = True
            depth, step = depth + step, 2 * step
            positions = np.argmin(marked, axis=1)
            limit = np.where(positions < sizes, self.impact[first[:, 0] + np.maximum(positions, 1) - 1], 0).sum()
            every = np.concatenate(scores)
            if len(every) >= k:
                floor = max(floor, int(np.partition(every, -k)[-k]))
            if limit < floor or (positions >= sizes).all():
                good = every >= max(floor, 1)
                return np.concatenate(docs)[good], every[good]


def _searched(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, words: int, k: int):
    """Each task's ``k`` best documents per query."""
    shard = max(1, SHARD_PLACES // max(1, len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Score, doc_id and row of the best so far.
        best = {number: np.zeros((0, 3), np.int64) for number, _ in queries}
        for batch in batches:
            for start in range(0, batch.num_rows, shard):
                part = batch.slice(start, shard)
                length, ids, rows = (
                    part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "doc_id", "row")
                )
                sizes = part.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(part.num_rows), sizes)
                term = part.column("terms").flatten().to_numpy(zero_copy_only=False)
                count = part.column("counts").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                norm = 50 + 50 * length * documents // words
                impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[doc]))
                lists = ImpactLists(term, doc, impact, len(weights), part.num_rows)
                for number, query in queries:
                    old = best[number]
                    found, scores = lists.best(query, k, int(old[-1, 0]) if len(old) == k else 0)
                    if len(found):
                        every = np.concatenate([old, np.stack([scores, ids[found], rows[found]], axis=1)])
                        best[number] = every[np.lexsort((every[:, 2], every[:, 1], -every[:, 0]))[:k]]
        for number, found in best.items():
            columns = [np.full(len(found), number), found[:, 0], found[:, 1], found[:, 2]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "score", "doc_id", "row"])

    return run


def ranked_search(documents: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for every row of ``queries``.

    ``queries`` has ``key`` and ``text``. Returns ``key``, ``rank`` (from 1),
    ``doc_id`` and ``score``. A query's words count once each, whatever their
    order. A word's impact grows with its occurrences in the document, less so
    in long ones, and with its rarity over all documents. Documents without any
    of the words aren't ranked; of equal scores the smaller ``doc_id`` comes
    first. Null texts have no words. A query that is there twice gets its
    documents twice, and so do repeated documents. Empty tables give an empty
    result.

    All documents are indexed for the queries' words once per ``QUERY_CHARS``
    letters of queries. Tasks search their documents in shards and pass on
    ``k`` rows per query.
    """
    docs = keyed_documents(documents)
    asked = with_dense_ids(queries.select(F.col(key).alias("key"), "text"), [F.asc("key"), F.asc("text")], id_col="query")
    asked = stored_once(asked, "queries")
    letters = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = letters // QUERY_CHARS + 1
    found = None
    for part in range(parts):
        some = asked.where(F.pmod(F.col("query"), F.lit(parts)) == part) if parts > 1 else asked
        ranked = _ranked(docs, [(r.query, r.text or "") for r in some.select("query", "text").collect()], k)
        found = ranked if found is None else found.unionByName(ranked)
    return asked.select("query", F.col("key").alias(key)).join(found, "query").select(key, "rank", "doc_id", "score")


def _ranked(docs: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    words = [
        (number, np.array(sorted({numbers.setdefault(t, len(numbers)) for part in terms(text) for t in part}), np.int64))
        for number, text in queries
    ]
    index = stored_once(
        docs.mapInArrow(_indexed(numbers), "row long, doc_id long, length long, terms array<int>, counts array<int>")
        .where("length > 0"),
        "word-index",
    )
    total, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(1))).first()
    # One row per word of the queries.
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(numbers))], np.int64
    )
    best = index.where(F.size("terms") > 0).coalesce(total // TASK_DOCUMENTS + 1).mapInArrow(
        _searched(words, weights, total, length, k), "query long, score long, doc_id long, row long"
    )
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"), F.asc("row"))
    return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).drop("row")


# --- SQL statement of the same result, for tests -----------------------------

_WORDS_SQL = (
    "regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)
RANKED_SEARCH_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_WORDS_SQL}) AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM lengths),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM counts, corpus GROUP BY term, docs
),
asked AS (SELECT DISTINCT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
           CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words)))) AS BIGINT) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
