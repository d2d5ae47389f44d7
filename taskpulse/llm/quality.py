"""Documents of odd make-up, by an isolation forest over counts that text rules use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.calibration import best_threshold
from taskpulse.llm.rows import keyed_documents, saved
from taskpulse.llm.words import Texts, find_words, mix, range_hashes, shingles, text_chunks

#: Trees, and cuts on the way to each of their leaves.
TREES, DEPTH = 100, 8
#: Decimal places of scores, so that the threshold can be found from counts per score.
PLACES = 4
#: A document with fewer words, or a larger percentage of repeated ones, fails outright.
MIN_WORDS, MAX_REPEATED = 20, 30
#: Words in a repeated passage.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_digits", "n_lone", "n_lines", "n_upper")


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _DIGITS, _UPPER = _table(b"#*$%&|<>"), _table(b"0123456789"), _table(bytes(range(65, 91)))
_LETTERS = _table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[ends] - sums[starts]


def _distinct(keys: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each owner has."""
    _, first = np.unique(mix(keys ^ mix(owners.astype(np.uint64))), return_index=True)
    return np.bincount(owners[first], minlength=n)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text."""
    data, offsets, n = texts.data, texts.offsets, len(texts)
    starts, ends, bounds = find_words(texts)
    hashes, words = range_hashes(data, starts, ends), np.diff(bounds)
    owner = np.repeat(np.arange(n), words)

    runs, run_bounds = shingles(hashes, bounds, WINDOW)
    counts = np.where(words >= WINDOW, np.diff(run_bounds), 0)
    whole = np.repeat(words >= WINDOW, np.diff(run_bounds))
    runs, own = runs[whole], np.repeat(np.arange(n), counts)
    keys = mix(runs ^ mix(own.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    at = (bounds[:-1][own] + np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts))[twice]
    cover = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + WINDOW, minlength=len(starts) + 1)[: len(starts) + 1]
    repeated = _sums(np.cumsum(cover)[: len(starts)] > 0, bounds[:-1], bounds[1:])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts, len(data))[1:]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    lines = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[lines], line_ends[lines]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    n_lines = np.bincount(line_owner, minlength=n)
    dup_lines = n_lines - _distinct(range_hashes(data, line_starts, line_ends), line_owner, n)

    inside = _sums((data & 0xC0) != 0x80, starts, ends)
    lone = _sums(_LETTERS[data], starts, ends) == 0
    return {
        "n_words": words,
        "word_chars": _sums_by(inside, bounds),
        "n_symbols": _sums_by(_SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "n_distinct": _distinct(hashes, owner, n),
        "n_digits": _sums_by(_DIGITS[data], offsets),
        "n_lone": _sums_by(lone, bounds),
        "n_lines": n_lines,
        "n_upper": _sums_by(_UPPER[data], offsets),
    }


def _sums_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _sums(values, bounds[:-1], bounds[1:])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            counts = text_counts(texts)
            rows = batch.column("row").slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([rows, *[pa.array(counts[c], pa.int64()) for c in COUNTS]], ["row", *COUNTS])


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: shares and lengths, one row per document."""
    words = np.maximum(c["n_words"], 1)
    chars = np.maximum(c["word_chars"], 1)
    return np.stack(
        [
            c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
            c["n_repeat_words"] / words, c["n_distinct"] / words**0.8, c["n_digits"] / chars, c["n_lone"] / words,
            c["n_upper"] / words,
        ],
        axis=1,
    )


class IsolationForest:
    """Random cuts; rows that few of them set apart from all good rows are anomalies.

    Cuts are drawn from the range between ``low`` and ``high``, which labelled
    rows of either kind cover. So a value that no good row has is still set
    apart, by a cut that leaves no good row on its side.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 11):
        random, self.depth = np.random.default_rng(seed), depth
        self.column, self.split = np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf)
        self.lengths, self.usual = np.zeros((trees, 2**depth)), 1.0
        for tree in range(trees):
            held = {0: (low, high)}
            for node in range(2**depth - 1):
                left, right = held.pop(node)
                middle_high, middle_low = right.copy(), left.copy()
                wide = np.flatnonzero(right > left)
                if len(wide):
                    column = random.choice(wide)
                    cut = random.uniform(left[column], right[column])
                    self.column[tree, node], self.split[tree, node] = column, cut
                    middle_high[column] = middle_low[column] = cut
                held[2 * node + 1], held[2 * node + 2] = (left, middle_high), (middle_low, right)

    @staticmethod
    def usual_path(n: np.ndarray) -> np.ndarray:
        """Average splits that it takes to set one of ``n`` rows apart."""
        more = np.maximum(n, 3)
        return np.where(n > 2, 2 * (np.log(more - 1) + 0.5772156649) - 2 * (more - 1) / more, n == 2)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of every row."""
        for column, split in zip(self.column, self.split):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), column[node]] > split[node])
            yield node - len(split)

    def learn(self, good: np.ndarray) -> None:
        """Set path lengths by the number of good rows in each leaf of each tree."""
        self.lengths = self.depth + self.usual_path(good)
        for level in reversed(range(self.depth)):
            inside = good.reshape(len(good), 2**level, -1).sum(2)
            self.lengths[np.repeat(inside < 2, 2 ** (self.depth - level), axis=1)] = level
        self.usual = float(self.usual_path(good[0].sum())) or 1.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; anomalies are near 1."""
        total = np.zeros(len(rows))
        for lengths, leaf in zip(self.lengths, self.leaves(rows)):
            total += lengths[leaf]
        return np.round(2 ** (-total / len(self.lengths) / self.usual), PLACES)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = features({c: batch.column(c).to_numpy() for c in COUNTS})
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), batch.column("teaches"), pa.array(list(values), pa.list_(pa.float64()))],
            ["good", "teaches", "features"],
        )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def fitted_forest(labelled: DataFrame) -> tuple[IsolationForest | None, float]:
    """A forest and the score above which documents are odd, from all rows of ``labelled``.

    These have ``COUNTS``, ``good`` and ``teaches``: the forest learns from rows
    that teach, the others set the threshold. Spark counts rows per leaf and
    per score, and only these counts go to the driver.
    """
    rows = saved(labelled.select("good", "teaches", *COUNTS).mapInArrow(_measured, "good boolean, teaches boolean, features array<double>"))
    taught, others = rows.where("teaches"), rows.where("not teaches")
    if taught.where("good").limit(2).count() < 2:
        return None, 1.0
    # Rounded values are few, so exact quantiles take little memory.
    number = len(features({c: np.ones(1) for c in COUNTS})[0])
    ranges = taught.agg(*[F.percentile(F.round(F.col("features")[k], 3), [0.005, 0.995]) for k in range(number)]).first()
    forest = IsolationForest(*np.array(ranges, float).T)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(forest.lengths.shape, np.int64)
        for batch in batches:
            for own, leaf in zip(counts, forest.leaves(_matrix(batch))):
                own += np.bincount(leaf, minlength=len(own))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used])], ["leaf", "n"])

    found = taught.where("good").mapInArrow(counted, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    good = np.zeros(forest.lengths.size, np.int64)
    good[found["leaf"].to_numpy()] = found["n"].to_numpy()
    forest.learn(good.reshape(forest.lengths.shape))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(forest.scores(_matrix(batch))), batch.column("good")], ["score", "good"])

    verdicts = others.mapInArrow(scored, "score double, good boolean").groupBy("score")
    verdicts = verdicts.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toArrow()
    if not len(verdicts):
        return forest, 1.0
    return forest, best_threshold(*(verdicts[c].to_numpy() for c in ("score", "good", "bad")))


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every document, and whether it is kept.

    Returns ``doc_id``, ``COUNTS``, ``base_failed`` (fewer than 20 words, or
    over 30 % of them in 8-word passages that the text repeats), ``score`` of
    the isolation forest and ``kept``. ``labels`` has ``doc_id`` and
    ``quality`` (1: good). The forest learns how good documents look from one
    half of all labelled ones, and the other half sets the threshold; a hash of
    the id tells the halves apart. Without labelled rows, only the two rules decide.
    A null text counts as empty and fails.
    """
    docs = keyed_documents(documents)
    counts = saved(docs.select("row", "text").mapInArrow(_counted, "row long, " + ", ".join(f"{c} long" for c in COUNTS)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = docs.select("row", "doc_id")
    labelled = known.join(ids, "doc_id").join(counts.where(~failed), "row")
    teaches = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    forest, threshold = fitted_forest(labelled.withColumns({"good": F.col("quality") == 1, "teaches": teaches}))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {c: batch.column(c).to_numpy() for c in COUNTS}
            score = forest.scores(features(values)) if forest else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    out = counts.mapInArrow(scored, "row long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double")
    return ids.join(out, "row").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), "score", (~failed & (F.col("score") <= threshold)).alias("kept")
    )
