"""The language of texts, from how the order of their most frequent letter groups compares.

Every language has a profile: its most frequent groups of one to three letters
in order. A text is ordered the same way. Its distance to a profile is the sum,
over its groups, of how many places each is off, and the nearest profile wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.rows import keyed_documents
from taskpulse.llm.words import mix
from taskpulse.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if, row_count_at_most

#: Groups in a profile, and those of a text that are compared.
PROFILE_SIZE = 300
#: Labelled documents that a language's profile is learned from, about.
FIT_ROWS = 2_000
#: Letters that are handled at once, few enough for a processor's cache; a longer text is handled alone.
CHUNK_LETTERS = 1 << 16
#: The same where letter groups are added up: larger chunks give fewer rows.
COUNTED_LETTERS = 1 << 20
UNKNOWN = "und"

# Groups are told apart by this many bits of a hash.
_BITS = 40


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point 2 if it is a letter, 1 if it is a mark on letters, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def letter_groups(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, group and number of occurrences of the letter groups in each text, ordered by owner, then group.

    Letters are taken in lower case. All between two words counts as one space.
    """
    codes = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le"), np.uint32) for t in texts]
    sizes = np.array([*map(len, codes)], np.int64)
    starts = np.cumsum(sizes) - sizes
    letters = np.concatenate([*codes, np.zeros(0, np.uint32)])
    kinds = _kinds()[letters]
    inside = kinds > 0
    # Marks count only in a text that has letters.
    written = np.logical_or.reduceat(kinds == 2, starts) if texts else np.zeros(0, bool)
    if not written.all():
        inside &= np.repeat(written, sizes)
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    keep[starts] = True
    # A space is 1, so that it counts at the beginning of a group.
    letters = (letters * inside + np.uint32(1))[keep].astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(_BITS), sizes)[keep]
    group, keys = letters, []
    for size in (1, 2, 3):
        if size > 1:
            group = group[:-1] << np.uint64(21) | letters[size - 1 :]
        own = owner[: len(group)]
        whole = (own == owner[len(owner) - len(group) :]) & (group > 1)
        keys.append((own | mix(group) >> np.uint64(64 - _BITS))[whole])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first].astype(np.int64)
    return keys >> _BITS, keys & ((1 << _BITS) - 1), counts


def _narrow(values: np.ndarray) -> np.ndarray:
    """``values`` in the smallest type that holds them; numpy sorts types of up to 16 bits in linear time."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _chunks(batch: pa.RecordBatch, letters: int) -> Iterator[tuple[int, list[str]]]:
    first, texts, size = 0, [], 0
    for k, text in enumerate(batch.column("text")):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= letters:
            yield first, texts
            first, texts, size = k + 1, [], 0
    if texts:
        yield first, texts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter groups per language."""
    for batch in batches:
        for first, texts in _chunks(batch, COUNTED_LETTERS):
            names, place = np.unique(np.array(batch.column("lang").slice(first, len(texts)).to_pylist()), return_inverse=True)
            owner, group, counts = letter_groups(texts)
            keys, at = np.unique(place[owner] << _BITS | group, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names[keys >> _BITS].tolist(), pa.string()), pa.array(keys & ((1 << _BITS) - 1)),
                    pa.array(np.bincount(at, counts, len(keys)).astype(np.int64)),
                ],
                ["lang", "letters", "n"],
            )


def language_profiles(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> dict[str, list[int]]:
    """The most frequent letter groups of each ``lang``, in order, from about ``fit_rows`` rows of each.

    ``labelled`` has ``row``, ``lang`` and ``text``. Rows are picked by a hash.
    """
    known = labelled.where("lang is not null and text <> ''")
    share = known.groupBy("lang").agg((F.lit(float(fit_rows)) / F.count(F.lit(1))).alias("share"))
    # Few rows: one per language.
    share = broadcast_if(share, row_count_at_most(share, BROADCAST_ROW_LIMIT))
    picked = known.join(share, "lang").where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = picked.select("lang", "text").mapInArrow(_counted, "lang string, letters long, n long")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), F.asc("letters"))
    ranked = counts.groupBy("lang", "letters").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(by_count))
    profiles: dict[str, list[int]] = {}
    for row in ranked.where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.letters)
    return profiles


def _predicted(profiles: dict[str, list[int]]):
    names = sorted(profiles)
    groups = np.unique(np.array([g for own in profiles.values() for g in own], np.int64))
    # Place of each group in each profile; a group that isn't there is as far off as can be.
    places = np.full((len(groups) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(groups, profiles[name]), k] = np.arange(len(profiles[name]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _chunks(batch, CHUNK_LETTERS):
                owner, group, counts = letter_groups(texts)
                # The sort is stable, so equally frequent groups stay in order.
                order = np.lexsort((_narrow(counts.max(initial=0) - counts), _narrow(owner)))
                owner, group = owner[order], group[order]
                rank = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(texts)))[owner]
                top = rank < PROFILE_SIZE
                owner, group, rank = owner[top], group[top], rank[top]
                at = np.minimum(np.searchsorted(groups, group), max(len(groups) - 1, 0))
                at = np.where(groups[at] == group, at, len(groups)) if len(groups) else np.full(len(group), 0)
                seen = places[at]
                off = np.where(seen >= 0, np.abs(seen - rank[:, None]), PROFILE_SIZE)
                worst = np.bincount(owner, minlength=len(texts)) * PROFILE_SIZE
                far = np.stack([np.bincount(owner, off[:, k], len(texts)) for k in range(len(names))], axis=1) if names else None
                sure = (worst > 0) & bool(names)
                pick = far.argmin(axis=1) if names else np.zeros(len(texts), np.int64)
                near = 1 - far.min(axis=1) / np.maximum(worst, 1) if names else np.zeros(len(texts))
                langs = [names[k] if ok else UNKNOWN for k, ok in zip(pick.tolist(), sure.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.select(["doc_id", "held_out"]).slice(first, len(texts)).columns,
                        pa.array(langs, pa.string()), pa.array(np.where(sure, near, 0.0)),
                    ],
                    ["doc_id", "held_out", "lang_pred", "score"],
                )

    return run


def predicted_languages(documents: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The language of every document, learned from those that aren't held out.

    Returns ``doc_id``, ``held_out`` (the CRC-32 of the id as text is divisible
    by 5), ``lang_pred`` and ``score``: 1 if the text's letter groups come in
    exactly the order of the profile, 0 if the profile has none of them.
    Profiles come from ``lang`` and ``text`` of documents not held out, about
    ``fit_rows`` per language; predictions use the text alone. A text that is
    null or has no letters is ``und`` with score 0, and so is every text if no
    document has a language. Repeated rows each get a row; a null id isn't held
    out. An empty table gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = keyed_documents(documents, "lang").withColumn("held_out", held_out)
    profiles = language_profiles(docs.where("not held_out").select("row", F.col("lang").cast("string"), "text"), fit_rows)
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        _predicted(profiles), "doc_id long, held_out boolean, lang_pred string, score double"
    )
