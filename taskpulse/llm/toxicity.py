"""Severity of toxic language, by a cumulative-link (ordinal) regression on the words of a text.

One weight per feature (a word or its beginning) serves all grades: with the score ``s`` of a text and the
thresholds ``c[1] < c[2] < ...``, the chance of a grade of at least ``k`` is
``sigmoid(s - c[k])``. Weights that the data don't call for are exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.calibration import best_threshold
from taskpulse.llm.rows import hashed_sample, keyed_documents, saved, texts_of, with_row_key
from taskpulse.llm.words import find_words, lower_ascii, range_hashes, text_chunks
from taskpulse.operators.numbering import stored_once

#: Labelled documents of each class (toxic, not toxic) that the model is fitted on.
FIT_ROWS = 5_000
#: Words in fewer fitted documents have no weight.
MIN_DOCUMENTS = 5
#: Price of weights (keeps them sparse), and steps of the fit.
PENALTY, STEPS = 1e-4, 1_000
#: Features that the fit starts from: the most telling ones, at least so many standard deviations beyond chance.
FEATURES, SURPRISE = 2_000, 4

#: Lengths in bytes of the word beginnings that count as features next to whole words.
BEGINNINGS = (4, 5)

#: Stands for "the text has !! at least three times".
SHOUTING = np.uint64(1)

#: White space and ASCII punctuation separate words.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _word_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of each text's words and of their beginnings, which inflected and compound words share."""
    for texts in text_chunks(column):
        data = lower_ascii(texts.data)
        texts.data = data
        starts, ends, bounds = find_words(texts, _SEPARATORS)
        hashes = range_hashes(data, starts, ends)
        kinds = [hashes]
        for size in BEGINNINGS:
            longer = ends - starts > size
            begun = range_hashes(data, starts, np.where(longer, starts + size, ends)) ^ np.uint64(size)
            kinds.append(np.where(longer, begun, hashes))
        hashes = np.stack(kinds, axis=1)
        loud = np.append((data[1:] == 33) & (data[:-1] == 33), False)
        loud = np.add.reduceat(np.append(loud, False), texts.offsets[:-1], dtype=np.int64) * (np.diff(texts.offsets) > 0)
        for first, last, n in zip(bounds[:-1].tolist(), bounds[1:].tolist(), loud.tolist()):
            own = hashes[first:last].ravel()
            yield np.append(own, SHOUTING) if n >= 3 else own


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(s).view(np.int64) for s in _word_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("toxic"), pa.array(sets, pa.list_(pa.int64()))], ["row", "toxic", "words"]
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class OrdinalModel:
    """Weights of ``words`` (sorted hashes) and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sets: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
        """Proximal gradient descent with momentum on the likelihood of ``grades`` (0, 1, ...)."""
        if not len(sets):
            return cls(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
        sizes, every = np.array([len(s) for s in sets], np.int64), np.concatenate(sets)
        words, index, seen = np.unique(every, return_inverse=True, return_counts=True)
        row, n, top = np.repeat(np.arange(len(sets)), sizes), len(sets), int(grades.max(initial=1))
        # Features that come with higher grades more than chance explains.
        share, part = seen / n, (grades > 0).mean()
        extra = np.bincount(index, grades[row] > 0, len(words)) - part * seen
        surprise = extra / np.sqrt(np.maximum(n * share * (1 - share) * part * (1 - part), 1e-9))
        best = np.argsort(-surprise, kind="stable")[:FEATURES]
        number = np.full(len(words), -1)
        best = np.sort(best[(surprise[best] >= SURPRISE) & (seen[best] >= MIN_DOCUMENTS)])
        number[best] = np.arange(len(best))
        use = number[index] >= 0
        column, row, words = number[index][use], row[use], words[best]
        shares = [np.clip((grades >= k).mean(), 1e-3, 1 - 1e-3) for k in range(1, top + 1)]
        thresholds = np.array([-np.log(p / (1 - p)) for p in shares]) + np.arange(top) * 1e-3
        weights = ahead = np.zeros(len(words))
        # The longest step per weight that is safe when all of them move at once.
        rate = 4 * n / np.maximum(np.bincount(column, np.bincount(row, minlength=len(sets))[row], len(words)), 1)
        for step in range(STEPS):
            score = np.bincount(row, ahead[column], len(sets))
            # Bounds of each document's grade; the outer ones are infinitely far.
            cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
            low, high = _sigmoid(score - cuts[grades]), _sigmoid(score - cuts[grades + 1])
            slope = 1 - low - high
            new = ahead + rate * np.bincount(column, slope[row], len(words)) / n
            new = np.sign(new) * np.maximum(np.abs(new) - rate * PENALTY, 0)
            ahead = new + step / (step + 3) * (new - weights)
            weights = new
            both = low * (1 - low), high * (1 - high), np.maximum(low - high, 1e-9)
            for k in range(top):
                gain = np.where(grades == k + 1, -both[0] / both[2], 0) + np.where(grades == k, both[1] / both[2], 0)
                thresholds[k] += gain.mean()
            thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-6)
        if len(words):
            # The first threshold may come down to where the fitted rows' verdicts are best.
            score = np.bincount(row, weights[column], len(sets))
            thresholds[0] = min(thresholds[0], max(best_threshold(score, grades == 0), 1e-3))
        used = weights != 0
        return cls(words[used], weights[used], thresholds)

    def score(self, words: np.ndarray) -> float:
        """Sum of the weights of the distinct words."""
        if not len(self.words) or not len(words):
            return 0.0
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return float(self.weights[np.unique(at[self.words[at] == words])].sum())

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Per text, the chance of a grade of at least 1, 2, ..."""
        return _sigmoid(scores[:, None] - self.thresholds)


def severity_grades(telltales: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (not toxic), 1 and 2 from yes-or-no labels and each document's number of telltale words.

    The toxic documents with more telltale words than half of them get 2.
    """
    if not toxic.any() or toxic.all():
        return toxic.astype(np.int64)
    return toxic.astype(np.int64) + (toxic & (telltales > np.median(telltales[toxic])))


def telling_words(listed: DataFrame, toxic: int, others: int) -> DataFrame:
    """Words that come with toxic documents: ``word``, ``telltale`` and ``feature``.

    ``listed`` has each document's distinct words (``toxic``, ``word``). A
    telltale word is in at least 1 % of toxic documents and 20 times as common
    there as in others. Features are what :meth:`OrdinalModel.fit` starts from.
    """
    n, part = toxic + others, toxic / max(toxic + others, 1)
    share, inside = F.col("seen") / n, F.col("harsh") / max(toxic, 1)
    outside = (F.col("seen") - F.col("harsh")) / max(others, 1)
    spread = F.greatest(n * share * (1 - share) * part * (1 - part), F.lit(1e-9))
    words = listed.groupBy("word").agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("harsh"))
    words = words.select(
        "word", "seen", ((F.col("harsh") - part * F.col("seen")) / F.sqrt(spread)).alias("surprise"),
        ((inside >= 0.01) & (inside >= 20 * outside)).alias("telltale"),
    )
    words = stored_once(words.where(F.col("telltale") | (F.col("surprise") >= SURPRISE)), "telling-words")
    best = words.where(F.col("surprise") >= SURPRISE).orderBy(F.desc("surprise"), "word").limit(FEATURES)
    best = best.where(F.col("seen") >= MIN_DOCUMENTS).select("word", F.lit(True).alias("feature"))
    return words.select("word", "telltale").join(best, "word", "left").na.fill(False, ["feature"])


def fit_severity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """A model from about ``fit_rows`` toxic and as many other labelled documents, picked by a hash.

    Spark counts their words; the driver gets only those that can have a weight.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sides = [hashed_sample(known.where(F.col("toxic") == t), "doc_id", fit_rows) for t in (0, 1)]
    sample = saved(sides[0].unionByName(sides[1]))
    rows = docs.join(F.broadcast(sample), "doc_id").select("row", "toxic", "text")
    found = stored_once(rows.mapInArrow(_distinct_words, "row long, toxic int, words array<long>"), "word-sets")
    sizes = {r.toxic: r["count"] for r in found.groupBy("toxic").count().collect()}
    if not sizes:
        return OrdinalModel.fit([], np.zeros(0, np.int64))
    listed = found.select("row", "toxic", F.explode("words").alias("word"))
    # There are at most a hundred times as many telltale words as a document has words.
    marked = listed.join(F.broadcast(telling_words(listed, sizes.get(1, 0), sizes.get(0, 0))), "word").groupBy("row").agg(
        F.count_if("telltale").alias("telltales"), F.collect_list(F.when(F.col("feature"), F.col("word"))).alias("features")
    )
    fitted = found.select("row", "toxic").join(marked, "row", "left").na.fill(0, ["telltales"]).toArrow().sort_by("row")
    sets = [np.sort(np.array(s or [], np.int64).view(np.uint64)).view(np.int64) for s in fitted["features"].to_pylist()]
    return OrdinalModel.fit(sets, severity_grades(fitted["telltales"].to_numpy(), fitted["toxic"].to_numpy() == 1))


def severity_of_rows(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``row``, ``severity`` (expected grade), ``grade`` (likeliest side of each threshold) and ``toxic``."""
    model = fit_severity(docs, labels, fit_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = OrdinalModel(model.words.view(np.uint64), model.weights, model.thresholds)
        order = np.argsort(own.words)
        own.words, own.weights = own.words[order], own.weights[order]
        for batch in batches:
            scores = np.array([own.score(s) for s in _word_sets(batch.column("text"))])
            chances = own.chances(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(chances.sum(1)), pa.array((chances >= 0.5).sum(1), pa.int32())],
                ["row", "severity", "grade"],
            )

    out = docs.select("row", "text").mapInArrow(run, "row long, severity double, grade int")
    return out.withColumn("toxic", F.col("grade") > 0)


def toxic_severity(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Expected severity of every document: ``doc_id``, ``severity`` (0 to 2), ``grade`` and ``toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); rows with a null label
    are left out, and a repeated id counts as toxic if any of its rows is.
    Null and empty texts have no words and get the severity that the
    thresholds alone give. Without labels nothing is toxic and all severities are 0.
    """
    docs = keyed_documents(documents)
    return docs.select("row", "doc_id").join(severity_of_rows(docs, labels, fit_rows), "row").drop("row")


def without_toxic(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``documents``, all columns, without those of grade 1 or more."""
    keyed, key = with_row_key(documents)
    toxic = severity_of_rows(texts_of(keyed, key), labels, fit_rows).where("toxic")
    return keyed.join(toxic.select(F.col("row").alias(key)), key, "left_anti").select(documents.columns)
