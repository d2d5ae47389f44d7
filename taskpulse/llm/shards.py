"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.rows import keyed_documents, saved
from taskpulse.operators.numbering import with_dense_ids

#: Rounds after which propagation ends even if documents still want to move.
ROUNDS = 12


def own_shard(shards: int) -> Column:
    """The shard in which a document starts, drawn for its ``row`` alone."""
    return F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")


def propagate_shards(linked: DataFrame, shards: int, capacity: float, rounds: int = ROUNDS) -> DataFrame:
    """``linked`` with ``shard``, where propagation has brought a document, and ``home``, where its group is drawn.

    ``linked`` has ``row`` and ``hub``; rows with the same hub are neighbours of
    each other. Every document starts in its own shard. In each round it asks
    for the shard where most of its group is; a hash decides between equals,
    the same way for the whole group. Requests between two shards are granted in
    equal numbers both ways, beyond that only into the room left under
    ``capacity`` linked rows, as documents without links give way; a hash picks
    whose. A group that a full shard has refused next asks for another one where
    it has members. It ends when nobody asks or no request can be granted.
    """
    labels, full = linked.withColumn("shard", own_shard(shards)), []
    for number in range(rounds + 1):
        votes = labels.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("votes"))
        order = [(~F.col("shard").isin(full)).alias("open"), "votes", F.xxhash64("hub", "shard").alias("luck"), "shard"]
        best = F.max(F.struct(*order)).alias("best")
        homes = votes.groupBy("hub").agg(best).select("hub", F.col("best.shard").alias("home"))
        labels = saved(labels.drop("home").join(homes, "hub"))
        # At most shards x shards sums.
        sums = {(r.shard, r.home): r["count"] for r in labels.groupBy("shard", "home").count().collect()}
        asked = {pair: n for pair, n in sums.items() if pair[0] != pair[1]}
        load, wanted = [0] * shards, [0] * shards
        for (source, target), n in sums.items():
            load[source] += n
            wanted[target] += n * (source != target)
        granted = []
        for (source, target), n in asked.items():
            swaps = min(n, asked.get((target, source), 0))
            room = max(0.0, capacity - load[target]) * n / wanted[target]
            granted.append((source, target, min(1.0, (swaps + room) / n)))
        refused = {target for _, target, share in granted if share < 1}
        known, full = full, [s for s in range(shards) if load[s] >= capacity and (s in refused or s in full)]
        if number == rounds or not asked or (full == known and not any(share for *_, share in granted)):
            break
        grants = labels.sparkSession.createDataFrame(granted, "shard int, home int, share double")
        luck = F.pmod(F.xxhash64("row", F.lit(number)), F.lit(1_000_000)) / 1_000_000
        moved = F.when(luck < F.col("share"), F.col("home")).otherwise(F.col("shard"))
        labels = labels.join(F.broadcast(grants), ["shard", "home"], "left").withColumn("shard", moved).drop("share")
    return labels


def packed(blocks: list[tuple[int, int, int]], sizes: list[int]) -> list[tuple[int, int, int]]:
    """Runs ``(start, shard, slot)`` that fill shards of the given sizes with groups, whole where one has room.

    ``blocks`` has ``(copies, home, rows)``: that many rows in groups of
    ``copies``, largest groups first. Rows are numbered through from 0 in this
    order, and each run reaches to the next one's start. Groups go home, and if
    there is no room left, to the emptiest shard. Those larger than any shard
    fill whole shards first. Those that fit nowhere are divided when all others
    are placed. Single rows come last and take what is left.
    """
    room, runs, late, start = list(sizes), [], [], 0

    def put(at: int, rows: int, shard: int) -> None:
        runs.append((at, shard, sizes[shard] - room[shard]))
        room[shard] -= rows

    def divide(at: int, rows: int) -> None:
        while rows:
            fits = [s for s, r in enumerate(room) if r >= rows]
            shard = min(fits, key=room.__getitem__) if fits else room.index(max(room))
            part = min(rows, room[shard])
            put(at, part, shard)
            at, rows = at + part, rows - part

    for copies, same in groupby([*blocks, (1, 0, 0)], key=lambda b: b[0]):
        if copies == 1:
            for at in late:
                divide(*at)
        rest = []
        for _, home, rows in same:
            stay = min(rows, room[home] // copies * copies)
            if stay:
                put(start, stay, home)
            rest.append((start + stay, rows - stay))
            start += rows
        for at, rows in rest:
            while rows and max(room) >= copies:
                shard = room.index(max(room))
                part = min(rows, room[shard] // copies * copies)
                put(at, part, shard)
                at, rows = at + part, rows - part
            # Fewer groups than shards, as no shard has room for one more.
            for group in range(at, at + rows, copies):
                if copies > max(sizes):
                    divide(group, copies)
                else:
                    late.append((group, copies))
    return sorted(runs)


def even_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, in shards whose sizes are at most one row apart.

    ``rows`` has ``row``, ``hub`` (null without links), ``home`` (the shard it
    should be in) and ``copies`` (how many of its group should be there, 1
    without links). See :func:`packed` for who goes elsewhere.
    """
    order = [F.desc("copies"), F.asc("home"), F.asc("hub"), F.asc("row")]
    placed = with_dense_ids(rows, order, id_col="number")
    # Few rows: a shard has groups of many different sizes only if they hold many more documents.
    counts = placed.groupBy("copies", "home").count().collect()
    blocks = sorted(((r.copies, r.home, r["count"]) for r in counts), key=lambda b: (-b[0], b[1]))
    have = [sum(n for _, home, n in blocks if home == s) for s in range(shards)]
    total = sum(have)
    large = set(sorted(range(shards), key=lambda s: (-have[s], s))[: total % shards])
    runs = packed(blocks, [total // shards + (s in large) for s in range(shards)])
    starts, targets, slots = np.array(runs, np.int64).reshape(-1, 3).T
    kept = [c for c in rows.columns if c not in ("row", "hub", "copies", "home")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy() - 1
            at = np.searchsorted(starts, number, "right") - 1
            found = [pa.array(targets[at].astype(np.int32)), pa.array(slots[at] + number - starts[at])]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *found], [*kept, "shard", "slot"])

    types = dict(rows.dtypes)
    schema = ", ".join([*[f"{c} {types[c]}" for c in kept], "shard int", "slot bigint"])
    return placed.select("number", *kept).mapInArrow(run, schema)


def shard_documents(documents: DataFrame, shards: int = 40, rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of every document; equal texts are linked and stay together where sizes allow.

    Documents are placed where propagation has brought them after ``rounds``
    rounds. Only what is too much for a shard goes elsewhere: single documents
    first, else all that a shard has of a group.

    Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, ... in each shard). Shards differ by at most
    one row. A null text counts as empty and is equal to other empty texts. An
    empty table gives an empty result.
    """
    docs = keyed_documents(documents)
    raw = F.col("text").cast("binary")
    facts = saved(
        docs.select(
            "row", "doc_id", (F.octet_length("text") + 16).cast("bigint").alias("size"),
            F.crc32(raw).alias("text_crc32"), F.xxhash64("text").alias("hash"),
        )
    )
    same = ["hash", "text_crc32", "size"]
    hubs = facts.groupBy(*same).agg(F.min("row").alias("hub"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    linked = saved(facts.join(hubs, same).select("row", "hub", "copies"))
    labels = propagate_shards(linked, shards, facts.count() / shards, rounds).drop("copies", "home")
    parts = labels.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("copies"))
    rows = facts.drop("hash").join(labels.join(parts, ["hub", "shard"]), "row", "left").select(
        "row", "doc_id", "size", "text_crc32", "hub", F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("shard", own_shard(shards)).alias("home"),
    )
    return even_shards(rows, shards)
