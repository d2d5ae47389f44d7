"""Byte passages that stand earlier in the corpus too, by suffix arrays over the places where texts meet.

A passage of ``LENGTH`` bytes counts as repeated when the same bytes start
earlier. To avoid sorting all suffixes of the corpus, each passage is filed
under an anchor: the 24 bytes inside it with the smallest hash. Equal passages
have equal anchors. Neighbouring passages with one anchor form a span of about
140 bytes. Where all spans of an anchor are equal, the first one stays and the
rest is repeated. Only anchors whose spans differ, at the ends of shared text,
need a closer look: their spans are dealt to shards, each shard builds the
suffix array of its spans with the common prefixes of neighbours, and reads off
which passages repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.rows import keyed_documents, saved
from taskpulse.llm.words import range_hashes, text_chunks

#: Bytes of a repeated passage, and of an anchor inside it.
LENGTH, ANCHOR = 100, 24
#: Bytes of spans in one suffix array.
SHARD_BYTES = 4 << 20


def anchored_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, length, anchor hash and content hash of every span in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    grams = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hashes(data, grams, grams + ANCHOR)
    bits = np.uint64(int(len(hashes)).bit_length())
    # The smallest hash wins, of equal ones the leftmost.
    least = (hashes >> bits << bits) | grams.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    before = np.cumsum(counts) - counts
    starts = np.repeat(offsets[:-1] - before, counts) + np.arange(counts.sum())
    if not len(starts):
        return none, none, none, none
    anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)))
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + LENGTH
    return begin, end - begin, hashes[anchors[first]].view(np.int64), range_hashes(data, begin, end).view(np.int64)


def joined(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals of each row, with those that touch or overlap as one."""
    if not len(rows):
        return rows, starts, ends
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    group = np.cumsum(np.append(0, rows[1:] != rows[:-1]))
    # A running maximum that starts anew with every row.
    stride = int(ends.max()) + 1
    reach = np.maximum.accumulate(ends + group * stride) - group * stride
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (starts[1:] > reach[:-1])))
    return rows[new], starts[new], reach[np.append(new[1:], len(rows)) - 1]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans by anchor; those that this batch holds earlier too come as repeated text, without an anchor."""
    for batch in batches:
        rows, parts = batch.column("row").to_numpy(), []
        for texts in text_chunks(batch.column("text")):
            begin, length, anchor, content = anchored_spans(texts.data, texts.offsets)
            text = np.searchsorted(texts.offsets, begin, "right") - 1
            parts.append((rows[texts.first + text], begin - texts.offsets[text], length, anchor, content))
        if not parts:
            continue
        row, start, length, anchor, content = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((start, row, content))
        again = np.zeros(len(row), bool)
        again[order[1:]] = content[order[1:]] == content[order[:-1]]
        r, s, e = joined(row[again], start[again], start[again] + length[again])
        own = ~again
        columns = [
            pa.array(np.append(row[own], r)),
            pa.array(np.append(start[own], s), pa.int32()),
            pa.array(np.append(length[own], e - s), pa.int32()),
            # Repeated text is filed under its row, away from the anchors of others.
            pa.array(np.append(anchor[own], r)),
            pa.array(np.append(content[own], s)),
            pa.array(np.append(np.zeros(own.sum(), bool), np.ones(len(r), bool))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["row", "start", "length", "anchor", "content", "repeated"])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are sorted by 8 bytes first. Each round sorts groups of still equal
    suffixes by the group of the suffix that begins where the compared bytes
    end, which doubles these; groups of one are left alone (Larsson and Sadakane).
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    done = 8
    while done < depth:
        alone = new & np.append(new[1:], True)
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        own = order[at]
        after = rank[np.minimum(own + done, n)]
        inside = np.lexsort((after, rank[own]))
        own, after = own[inside], after[inside]
        order[at] = own
        new[at] |= np.append(True, (after[1:] != after[:-1]) | (rank[own][1:] != rank[own][:-1]))
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
        done *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one before it in ``order``.

    After Kasai: the next suffix of a text shares at least one byte less than
    this one, if the suffix before it has moved on in the same order (it may not
    have where both are equal beyond the sorted depth). All texts
    ``starts[i]:ends[i]`` advance side by side.
    """
    n, place = len(data), np.empty(len(data), np.int64)
    place[order] = np.arange(n)
    padded, shared = np.append(data, np.zeros(most, np.uint8)), np.zeros(n, np.int64)
    at, end, height = starts.copy(), ends, np.zeros(len(starts), np.int64)
    last = np.full(len(starts), -1)
    while len(at):
        height[place[np.minimum(last + 1, n - 1)] >= place[at]] = 0
        previous = np.where(place[at] > 0, order[place[at] - 1], -1)
        height = np.where(previous < 0, 0, height)
        open_ = np.flatnonzero((previous >= 0) & (height < most))
        while len(open_):
            a, b = at[open_] + height[open_], previous[open_] + height[open_]
            open_ = open_[(padded[a] == padded[b]) & (a < n) & (b < n)]
            height[open_] += 1
            open_ = open_[height[open_] < most]
        shared[place[at]] = height
        left = at + 1 < end
        at, end, height, last = at[left] + 1, end[left], np.maximum(height[left] - 1, 0), previous[left]
    return shared


def _shard_repeats(table: pa.Table) -> pa.Table:
    """Repeated passages among the spans of one shard; of split anchors also what has been found once."""
    column = table["span"].combine_chunks().cast(pa.large_binary())
    sizes = np.array([len(v.as_buffer()) for v in column], np.int64)
    data = np.frombuffer(b"".join(v.as_buffer() for v in column), np.uint8)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = suffix_array(data, LENGTH)
    group = np.cumsum(common_prefixes(data, order, starts, ends, LENGTH) < LENGTH)
    span = np.searchsorted(ends, order, "right")
    whole = order + LENGTH <= ends[span]
    order, group, span = order[whole], group[whole], span[whole]
    row = table["row"].to_numpy()[span]
    start = table["start"].to_numpy()[span] + order - starts[span]
    by = np.lexsort((start, row, group))
    later = np.append(False, group[by][1:] == group[by][:-1])
    again = by[later]
    r, s, e = joined(row[again], start[again].astype(np.int64), start[again].astype(np.int64) + LENGTH)
    once = by[~later]
    once = once[table["split"].to_numpy(zero_copy_only=False)[span[once]]]
    passages = [data[k : k + LENGTH].tobytes() for k in order[once]]
    return pa.table(
        {
            "row": pa.array(np.append(r, row[once])),
            "start": pa.array(np.append(s, start[once]), pa.int32()),
            "length": pa.array(np.append(e - s, np.full(len(once), LENGTH)), pa.int32()),
            "passage": pa.array([None] * len(r) + passages, pa.binary()),
        }
    )


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, out = batch.column("row"), {"row": [], "start": [], "anchor": [], "span": []}
        for k, row in enumerate(rows.to_pylist()):
            text = memoryview(batch.column("text")[k].as_buffer())
            for place in batch.column("places")[k].as_py():
                out["row"].append(row)
                out["start"].append(place["start"])
                out["anchor"].append(place["anchor"])
                out["span"].append(bytes(text[place["start"] : place["start"] + place["length"]]))
        yield pa.RecordBatch.from_pydict(
            {
                "row": pa.array(out["row"], pa.int64()), "start": pa.array(out["start"], pa.int32()),
                "anchor": pa.array(out["anchor"], pa.int64()), "span": pa.array(out["span"], pa.binary()),
            }
        )


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, places in zip(batch.column("text"), batch.column("places")):
            raw, places = text.as_buffer(), places.as_py() or []
            starts = np.array([p["start"] for p in places], np.int64)
            ends = starts + np.array([p["length"] for p in places], np.int64)
            _, starts, ends = joined(np.zeros(len(places), np.int64), starts, ends)
            at, parts, view = 0, [], memoryview(raw)
            for start, end in zip(starts.tolist(), ends.tolist()):
                parts.append(view[at:start])
                at = end
            kept.append(b"".join([*parts, view[at:]]))
            removed.append(int((ends - starts).sum()))
            spans.append(len(starts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_removed", "n_spans", "kept"],
        )


def repeated_places(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``row``, ``start`` and ``length`` of text that stands earlier too; places may overlap."""
    spans = docs.select("row", "text").mapInArrow(
        _spans, "row long, start int, length int, anchor long, content long, repeated boolean"
    )
    # One shuffle by anchor serves both windows. A batch sends equal spans once, so no anchor is hot.
    same = "PARTITION BY anchor, repeated, content ORDER BY row, start"
    marked = spans.repartition("anchor").select(
        "row", "start", "length", "anchor", "repeated",
        F.expr(f"row_number() OVER ({same})").alias("place"),
        F.expr("min(content) OVER (PARTITION BY anchor, repeated) <> max(content) OVER (PARTITION BY anchor, repeated)").alias("differ"),
    )
    marked = saved(
        marked.where("repeated OR place > 1 OR differ").select(
            "row", "start", "length", F.when(~F.col("repeated") & (F.col("place") == 1), F.col("anchor")).alias("anchor")
        )
    )
    open_spans = marked.where("anchor IS NOT NULL")
    sizes = open_spans.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    large = sizes.where(F.col("bytes") > shard_bytes).select("anchor", F.ceil(F.col("bytes") / shard_bytes).alias("pieces"))
    total = open_spans.agg(F.sum("length")).first()[0] or 0
    places = open_spans.groupBy("row").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("places"))
    shards = 2 * (total // shard_bytes) + 1
    piece = F.pmod(F.xxhash64("row", "start"), F.coalesce("pieces", F.lit(1)))
    found = saved(
        docs.select("row", "text").join(places, "row")
        .mapInArrow(_cut_spans, "row long, start int, anchor long, span binary")
        .join(large, "anchor", "left")
        .select(
            "row", "start", "span", F.col("pieces").isNotNull().alias("split"),
            F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(shards)))
            .otherwise(F.xxhash64("anchor", piece)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(_shard_repeats, "row long, start int, length int, passage binary")
    )
    # Shards that share an anchor: passages are put in order over all of them.
    once = found.where("passage IS NOT NULL")
    firsts = once.groupBy("passage").agg(F.min(F.struct("row", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    across = once.join(firsts.where("n > 1"), "passage").where("struct(row, start) <> first")
    columns = ["row", "start", "length"]
    return (
        marked.where("anchor IS NULL").select(columns)
        .unionByName(found.where("passage IS NULL").select(columns))
        .unionByName(across.select(columns))
    )


def without_repeated_passages(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus.

    A byte goes if it lies in a string of 100 bytes that starts earlier too: in
    a document with a smaller ``doc_id`` or before in the same one. Strings don't
    cross documents and are judged on the whole input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (gaps left) and ``kept`` (the
    remaining bytes; a cut may fall inside a character).

    A null text counts as empty. Repeated rows are in the order that
    :func:`~taskpulse.llm.rows.with_row_key` gives them.
    """
    docs = keyed_documents(documents)
    places = repeated_places(docs, shard_bytes).groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    out = docs.join(places, "row", "left").select("doc_id", "text", "places").mapInArrow(
        _keep_rest, "doc_id long, n_removed long, n_spans long, kept binary"
    )
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes")
    return out.select("doc_id", n_bytes, "n_removed", "n_spans", "kept")
