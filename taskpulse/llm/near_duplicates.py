"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

A document is the set of its distinct runs of a few words. Documents with one
and the same set form one node. Nodes that agree in a whole band of MinHash
values are candidates. A candidate pair's signatures are compared some values
at a time, and it is dropped as soon as the chance that its similarity reaches
the threshold falls below ``MISS``. Survivors are confirmed on the full sets.

Groups of near copies don't turn into all their pairs: first, each node of a
band is compared with the band's smallest node only. Then just the pairs whose
nodes are still in different components are compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.components import connected_components
from taskpulse.llm.rows import keyed_documents, saved, texts_of, with_row_key
from taskpulse.llm.words import find_words, lower_ascii, mix, range_hashes, shingles, text_chunks

#: Bands and MinHash values in each: two documents of similarity 0.8 share no band in 2 of 100,000 cases.
BANDS, BAND_VALUES = 36, 6
#: Signature values compared before the chance of a similar pair is looked at again.
STEP = 24
#: A pair is dropped when the chance that it is similar enough is below this.
MISS = 1e-6
#: Parts that sets are divided into by hash; the parts' sizes bound what two sets can share.
PARTS = 256
#: Nodes of one band that are compared in one go; larger bands are split into pairs of blocks.
BLOCK = 2048

_RANDOM = np.random.default_rng(71)
_FACTORS = (_RANDOM.integers(0, 1 << 31, BANDS * BAND_VALUES, dtype=np.uint32) * 2 + 1).astype(np.uint32)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words (A-Z in lower case)."""
    for texts in text_chunks(column):
        texts.data = lower_ascii(texts.data)
        starts, ends, bounds = find_words(texts)
        runs, bounds = shingles(range_hashes(texts.data, starts, ends), bounds, size)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(runs[first:last])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Bytes ``offsets[i]:offsets[i + 1]`` of ``values`` as binary value ``i``."""
    data = np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    )


def _signatures(size: int):
    def signed(rows: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        counts = np.array([len(s) for s in sets])
        values, starts = np.concatenate(sets), np.cumsum(counts) - counts
        digests = [np.add.reduceat(mix(values ^ np.uint64(k)), starts).view(np.int64) for k in (1, 2)]
        short = (values >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat(short * f + s, starts) for f, s in zip(_FACTORS, _SHIFTS)])
        banded = least.reshape(BANDS, BAND_VALUES, -1).astype(np.uint64)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(sets), 1)
        for k in range(BAND_VALUES):
            keys = mix(keys * np.uint64(31) + banded[:, k] + np.uint64(1))
        marks = (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
        # The short forms of the band keys tell in which band a pair meets first.
        short_keys = np.ascontiguousarray(keys.T.astype(np.uint32)).view(np.uint8)
        part = np.repeat(np.arange(len(sets)), counts) * PARTS + (values % np.uint64(PARTS)).astype(np.int64)
        sizes = np.minimum(np.bincount(part, minlength=len(sets) * PARTS), 255).astype(np.uint8)
        marks = np.concatenate([marks.T, short_keys.reshape(len(sets), -1), sizes.reshape(-1, PARTS)], axis=1)
        each = np.arange(len(sets) + 1, dtype=np.int32)
        bands = pa.ListArray.from_arrays(pa.array(each * BANDS), pa.array(keys.T.ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(counts), *map(pa.array, digests), bands, _binary(marks, each * marks.shape[1])],
            ["row", "n_shingles", "digest_a", "digest_b", "bands", "signature"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own, sets, held = batch.column("row").to_numpy(), [], [], 0
            for row, values in zip(rows, shingle_sets(batch.column("text"), size)):
                if len(values):
                    own.append(row)
                    sets.append(values)
                    held += len(values)
                if held > 1 << 18:
                    yield signed(np.array(own), sets)
                    own, sets, held = [], [], 0
            if sets:
                yield signed(np.array(own), sets)

    return run


@lru_cache(maxsize=8)
def fewest_matches(values: int, percent: int, miss: float) -> list[int]:
    """For 1, 2, ... compared steps, the fewest equal values with which a pair stays in.

    With a uniform prior, a pair of ``m`` equal values among ``n`` reaches the
    threshold ``t`` with the chance that at most ``m`` of ``n + 1`` draws of
    chance ``t`` succeed.
    """
    t, out = percent / 100, []
    for n in range(STEP, values + 1, STEP):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def plausible(a: np.ndarray, b: np.ndarray, first: np.ndarray, second: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs ``a[first[i]]``, ``b[second[i]]`` of signatures stay in after all steps.

    Those that do, but whose sets can't share enough by the sizes of their
    parts, are left out as well; that bound is never wrong.
    """
    keep, equal = np.arange(len(first)), np.zeros(len(first), np.int32)
    for k, least in enumerate(fewest_matches(BANDS * BAND_VALUES, percent, MISS)):
        part = slice(k * STEP, (k + 1) * STEP)
        equal = equal + (a[first[keep], part] == b[second[keep], part]).sum(1)
        stay = equal >= least
        keep, equal = keep[stay], equal[stay]
    x, y = a[first[keep], -PARTS:], b[second[keep], -PARTS:]
    common, total = np.minimum(x, y).sum(1, dtype=np.int64), x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64)
    # A part of 255 may be larger, so it bounds nothing.
    return keep[(100 * common >= percent * (total - common)) | (np.maximum(x, y) == 255).any(1)]


def _matrix(column: pa.Array) -> np.ndarray:
    """Signatures as rows of bytes: a mark per MinHash value, four bytes per band key, the sizes of the parts."""
    width = BANDS * (BAND_VALUES + 4) + PARTS
    first = column.offset * width
    return np.frombuffer(column.buffers()[2], np.uint8)[first : first + len(column) * width].reshape(-1, width)


def _compare_signatures(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = np.arange(batch.num_rows)
            a, b = (_matrix(batch.column(c).cast(pa.binary())) for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).take(pa.array(plausible(a, b, each, each, percent)))

    return run


def _compare_blocks(percent: int):
    """Plausible pairs of rows with the same group and different components; groups come sorted."""

    def pairs(t: pa.Table) -> Iterator[pa.RecordBatch]:
        groups = np.stack([t[c].to_numpy() for c in ("band", "left", "right")])
        new = np.append(True, (groups[:, 1:] != groups[:, :-1]).any(0))
        after = np.append(np.flatnonzero(new)[1:], t.num_rows)[np.cumsum(new) - 1]
        node, part, n, block = (t[c].to_numpy() for c in ("node", "component", "n_shingles", "block"))
        marks = _matrix(t["signature"].combine_chunks())
        keys, band = np.ascontiguousarray(marks[:, BANDS * BAND_VALUES : -PARTS]).view(np.uint32), groups[0].astype(np.uint32)
        at, step = np.arange(t.num_rows), 1
        while len(at := at[at + step < after[at]]):
            other = at + step
            # Pairs inside a block belong to the group of that block alone.
            fits = (part[at] != part[other]) & ((block[at] != block[other]) | (groups[1, at] == groups[2, at]))
            fits &= 100 * np.minimum(n[at], n[other]) >= percent * np.maximum(n[at], n[other])
            first, second = at[fits], other[fits]
            # A pair is looked at in the first band it shares only.
            shared = np.argmax(keys[first] == keys[second], axis=1)
            now = keys[first, shared] == band[first]
            first, second = first[now], second[now]
            keep = plausible(marks, marks, first, second, percent)
            x, y = node[first[keep]], node[second[keep]]
            if len(keep):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"]
                )
            step += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            t = pa.Table.from_batches(held).combine_chunks()
            same = np.ones(t.num_rows, bool)
            for c in ("band", "left", "right"):
                own = t[c].to_numpy()
                same &= own == own[-1]
            cut = t.num_rows - int(same.sum())
            if cut:
                yield from pairs(t.slice(0, cut).combine_chunks())
            held = t.slice(cut).to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held).combine_chunks())

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, sets, held = batch.column("row"), 0, [], 0
            for k, values in enumerate(shingle_sets(batch.column("text"), size)):
                sets.append(values)
                held += len(values)
                if held > 1 << 18 or k == len(rows) - 1:
                    offsets = np.concatenate([[0], np.cumsum([8 * len(s) for s in sets])])
                    yield pa.RecordBatch.from_arrays(
                        [rows.slice(first, len(sets)), _binary(np.concatenate(sets), offsets)], ["node", "shingles"]
                    )
                    first, sets, held = k + 1, [], 0

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _both_ends(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    for end in ("a", "b"):
        own = nodes.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns])
        pairs = pairs.join(own, end)
    return pairs


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Each document's set size and group of near duplicates.

    Words are what stands between white space, with A-Z in lower case. Two
    documents are linked when the Jaccard similarity of their sets of
    ``size``-word runs is at least ``percent`` / 100; a group is what links
    connect. Returns ``row``, ``doc_id``, ``n_shingles``, ``component_id``
    (smallest ``doc_id`` of the group) and ``kept`` (true for one document of
    each group: the first in the order of ``doc_id``).

    A null or blank text has an empty set and a group of its own. Repeated
    rows are copies of each other. See :func:`with_row_key` for null and
    repeated ids. An empty table gives an empty result.
    """
    return groups_of_rows(keyed_documents(documents), size, percent, block)


def groups_of_rows(docs: DataFrame, size: int, percent: int, block: int = BLOCK) -> DataFrame:
    """:func:`near_duplicate_groups` for a table with ``row``, ``doc_id`` and ``text``."""
    signed = saved(
        docs.select("row", "text").mapInArrow(
            _signatures(size),
            "row long, n_shingles long, digest_a long, digest_b long, bands array<long>, signature binary",
        )
    )
    digest = ["digest_a", "digest_b"]
    nodes_of = saved(signed.groupBy(*digest).agg(F.min("row").alias("node")))
    nodes = signed.join(nodes_of.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("members"))
    members = saved(bands.join(shared.where("members > 1"), "band"))
    nodes = saved(
        nodes.select("node", "n_shingles", "signature").join(members.select("node").distinct(), "node", "left_semi")
    )
    sets = saved(
        docs.select("row", "text")
        .join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
        .mapInArrow(_sets(size), "node long, shingles binary")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        return saved(_both_ends(pairs, sets, "shingles").mapInArrow(_confirm(percent), "a long, b long"))

    pairs = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    sized = _both_ends(pairs, nodes, "n_shingles", "signature").where(
        100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    )
    near_leader = confirmed(sized.mapInArrow(_compare_signatures(percent), "a long, b long"))
    groups = saved(connected_components(near_leader))

    # What is left: nodes of one band in different groups.
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_bands = (
        placed.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("band")
    )
    blocks = F.ceil(F.col("members") / block).cast("int")
    rest = (
        placed.join(open_bands, "band")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
            "block", "node", "component",
        )
        .join(nodes, "node")
    )
    key = ["band", "left", "right"]
    across = (
        rest.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare_blocks(percent), "a long, b long").distinct()
    )
    links = near_leader.unionByName(confirmed(across))
    groups = connected_components(links)

    classes = nodes_of.join(groups, "node", "left").select(*digest, F.coalesce("component", "node").alias("component"))
    found = signed.select("row", "n_shingles", *digest).join(classes, digest).select("row", "n_shingles", "component")
    ids = docs.select("row", "doc_id")
    out = ids.join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    firsts = ids.select(F.col("row").alias("component"), F.col("doc_id").alias("component_id"))
    return out.join(firsts, "component").select(
        "row", "doc_id", F.coalesce("n_shingles", F.lit(0)).cast("bigint").alias("n_shingles"),
        "component_id", (F.col("row") == F.col("component")).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents``, all columns, with the first row of each group of near duplicates; blank texts all stay."""
    keyed, key = with_row_key(documents)
    groups = groups_of_rows(texts_of(keyed, key), size, percent)
    return keyed.join(groups.where("kept").select(F.col("row").alias(key)), key, "left_semi").select(documents.columns)
