"""Byte-level BPE encoding and decoding of documents with a given tokenizer file.

The corpus's most frequent words are encoded once and compiled into a
:class:`~taskpulse.llm.lexicon.Lexicon`; every other word is merged on the spot
by the tokenizer's own rules, so the ids don't depend on the lexicon.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.lexicon import Lexicon
from taskpulse.llm.rows import keyed_documents
from taskpulse.operators.numbering import stored_once

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: Words compiled into the lexicon: the most frequent ones of the whole corpus.
LEXICON_WORDS = 100_000
#: Words that a worker remembers, with their ids or counts, before it starts afresh.
REMEMBERED = 400_000
#: Characters of text encoded together.
CHUNK_CHARS = 1 << 21

#: Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
#: A word with the space before it, or white space that belongs to no word. No token crosses these borders.
PIECE = f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: How byte-level BPE splits text before merging.
TOKEN_RUN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """Encodes and decodes with the vocabulary and merges of a tokenizer's JSON description."""

    def __init__(self, description: str):
        model = json.loads(description)
        letters, vocabulary = byte_letters(), model["model"]["vocab"]
        as_bytes = {t: bytes(letters[c] for c in t) for t in vocabulary}
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.tokens = {i: as_bytes[t] for t, i in vocabulary.items()}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.of_byte = [0] * 256
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault(vocabulary[a] << 32 | vocabulary[b], rank)
            self.merged.append(vocabulary[a + b])
        # The same tables as arrays, pairs in order.
        self.byte_ids, self.merged_ids = np.array(self.of_byte, np.int64), np.array(self.merged, np.int64)
        pairs = np.fromiter(self.ranks, np.int64, len(self.ranks))
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.pair_ranks = np.fromiter(self.ranks.values(), np.int64, len(self.ranks))[order]
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(names)})") if names else None
        self.pieces, self.runs = re.compile(PIECE), regex.compile(TOKEN_RUN)
        self.known: dict[str, list[int]] = {}

    def split(self, text: str) -> list[str]:
        """``text`` in pieces that are encoded on their own."""
        if not any(name in text for name in self.special):
            return self.pieces.findall(text)
        parts = self.cut.split(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self.pieces.findall(part))]

    def merge(self, run: str) -> list[int]:
        """Token ids of one run: the pair of lowest rank is merged first, the leftmost of equal ones."""
        ids = [self.of_byte[b] for b in run.encode()]
        if len(ids) > 100:
            return self._merge_long(ids)
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while ranks:
            rank = min(ranks)
            if rank == none:
                break
            k = ranks.index(rank)
            ids[k : k + 2] = [self.merged[rank]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of(ids[k - 1] << 32 | ids[k], none)
            if k < len(ranks):
                ranks[k] = rank_of(ids[k] << 32 | ids[k + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for long runs, with a heap of pairs over a linked list."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] >= 0:
                rank = self.ranks.get(ids[k] << 32 | ids[after[k]])
                if rank is not None:
                    heapq.heappush(heap, (rank, k, ids[k], ids[after[k]]))

        for k in range(len(ids)):
            offer(k)
        while heap:
            rank, k, a, b = heapq.heappop(heap)
            other = after[k]
            if ids[k] != a or other < 0 or ids[other] != b:
                continue
            ids[k], ids[other], after[k] = self.merged[rank], -1, after[other]
            if after[k] >= 0:
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [i for i in ids if i >= 0]

    def merge_many(self, runs: list[str]) -> list[list[int]]:
        """:meth:`merge` for many runs: each round merges the best pair of every run that has one."""
        raw = [r.encode() for r in runs]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        if not len(raw) or sizes.max() > 100 or sizes.sum() >= 1 << 24:
            return [self.merge(r) for r in runs]
        ids, run = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], np.repeat(np.arange(len(raw)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none, low = len(self.merged), (1 << 24) - 1

        def ranks_at(at: np.ndarray) -> np.ndarray:
            """Ranks of the pairs that begin at ``at``; the last token of a run begins none."""
            after = np.minimum(at + 1, len(ids) - 1)
            pair = ids[at] << 32 | ids[after]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = (self.pairs[found] == pair) & (run[after] == run[at]) & (after > at)
            return np.where(known, self.pair_ranks[found], none)

        ranks = ranks_at(np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
            # The lowest rank of each run, and of equal ones the leftmost.
            best = np.minimum.reduceat(ranks << 24 | np.arange(len(ids)), first)
            going = best >> 24 < none
            keep = np.repeat(going, np.diff(np.append(first, len(ids))))
            done.append((run[~keep], ids[~keep]))
            at = best[going] & low
            ids[at] = self.merged_ids[best[going] >> 24]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, run, ranks, at = ids[keep], run[keep], ranks[keep], place[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = ranks_at(changed)
        run, ids = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(run, kind="stable")
        ends = np.cumsum(np.bincount(run, minlength=len(raw))).tolist()
        flat = ids[order].tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """:meth:`encode_piece` for many pieces together."""
        # A line feed between pieces without white space at their ends is a run of its own.
        runs = self.runs.findall("\n".join(pieces))
        if runs.count("\n") != len(pieces) - 1 or any(p in self.special for p in pieces):
            return [self.encode_piece(p) for p in pieces]
        new = {r for r in runs if r not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(runs)
        new_runs = list(new)
        self.known.update(zip(new_runs, self.merge_many(new_runs)))
        out: list[list[int]] = [[]]
        for run in runs:
            if run == "\n":
                out.append([])
            else:
                out[-1] += self.known[run]
        return out

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of a piece; its runs are remembered for a while."""
        if piece in self.special:
            return [self.special[piece]]
        out = []
        for run in self.runs.findall(piece):
            ids = self.known.get(run)
            if ids is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                ids = self.known[run] = self.merge(run)
            out += ids
        return out


@lru_cache(maxsize=1)
def loaded(description: str) -> ByteBpe:
    """The tokenizer, read once per worker process and not for each task or step."""
    return ByteBpe(description)


def _counted(description: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, counts = loaded(description), Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"piece": list(counts), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                counts.update(bpe.split(text.as_py()))
                if len(counts) > REMEMBERED:
                    yield out()
                    counts.clear()
        yield out()

    return run


def frequent_lexicon(docs: DataFrame, description: str, words: int = LEXICON_WORDS) -> Lexicon:
    """The corpus's most frequent pieces, at most ``words``, and their ids.

    Pieces are cut off at a count, which a histogram of counts gives: at most a
    few hundred sums go to the driver before the pieces themselves.
    """
    counts = docs.select("text").mapInArrow(_counted(description), "piece string, n long")
    # Pieces found once gain nothing from being known.
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).where("n > 1 and length(piece) <= 64")
    top = stored_once(top.withColumn("level", F.floor(8 * F.log2("n")).cast("int")), "pieces")
    level, held = None, 0
    for row in top.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > words:
            break
        level = row["level"]
    rows = top.where(F.col("level") >= level).select("piece").collect() if level is not None else []
    bpe = ByteBpe(description)
    return Lexicon.build({piece.encode(): bpe.encode_piece(piece) for piece in sorted(r.piece for r in rows)})


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[starts[i]:starts[i] + lengths[i]]``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def encode_documents(
    documents: DataFrame,
    description: str,
    words: int = LEXICON_WORDS,
    then: Sequence[BatchStep] = (),
    schema: str = "doc_id long, ids array<int>",
) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text) of every document.

    ``then`` are steps that take the encoded batches further in the same
    worker, such as :func:`decoding`; ``schema`` is what the last one gives.

    ``description`` is the content of a tokenizer's JSON file of the byte-level
    kind. Strings of its special tokens in a text become those tokens. A null
    text counts as empty and has no ids. Repeated rows each get a row.
    """
    docs = keyed_documents(documents)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lexicon(docs, description, words).to_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, lexicon = loaded(description), Lexicon.mapped(shared.value)
        bpe.known.clear()
        bounds, known_ids = lexicon.arrays["id_bounds"], lexicon.arrays["ids"]

        def encoded(ids: list, texts: list[str]) -> pa.RecordBatch:
            numbers: dict[str, int] = defaultdict(count().__next__)
            pieces, ends = [], [0]
            for text in texts:
                own = bpe.split(text)
                pieces.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
                ends.append(ends[-1] + len(own))
            distinct = list(numbers)
            found = lexicon.numbers([p.encode() for p in distinct])
            seen = np.maximum(found, 0)
            starts = bounds[seen]
            lengths = bounds[np.minimum(seen + 1, len(bounds) - 1)] - starts
            new: list[int] = []
            unseen = np.flatnonzero(found < 0).tolist()
            blank = [k for k in unseen if distinct[k][-1].isspace() or distinct[k] in bpe.special]
            for part, encode in ((blank, lambda own: [bpe.encode_piece(p) for p in own]), (sorted({*unseen} - {*blank}), bpe.encode_pieces)):
                for k, own in zip(part, encode([distinct[k] for k in part])):
                    starts[k], lengths[k] = len(known_ids) + len(new), len(own)
                    new += own
            order = np.concatenate(pieces)
            tokens = gathered(np.append(known_ids, np.array(new, np.int64)), starts[order], lengths[order])
            cuts = np.concatenate([[0], np.cumsum(lengths[order])])[ends]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens, pa.int32()))],
                ["doc_id", "ids"],
            )

        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > CHUNK_CHARS:
                    yield encoded(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield encoded(ids, texts)
        # The worker outlives this task, and what runs in it next may need the memory.
        bpe.known.clear()

    def all_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(lambda done, step: step(done), then, run(batches))

    return docs.select("doc_id", "text").mapInArrow(all_steps, schema)


def decoding(description: str) -> BatchStep:
    """Adds to batches of ``doc_id`` and ``ids`` the ``text`` that the ids stand for.

    Bytes that are no UTF-8 become U+FFFD. Null ids give an empty text; an id
    that the tokenizer lacks is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = loaded(description).tokens
        lengths = np.full(max(tokens) + 2, -1, np.int64)
        for i, token in tokens.items():
            lengths[i] = len(token)
        starts = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)
        data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

        def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
            column = batch.column("ids")
            ids = column.flatten().to_numpy(zero_copy_only=False)
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            if len(ids) and (ids.min() < 0 or ids.max() >= len(lengths) or lengths[ids].min() < 0):
                raise ValueError("the tokenizer has no token for some id")
            text = gathered(data, starts[ids], lengths[ids])
            cuts = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
            out = pa.Array.from_buffers(
                pa.string(), len(column), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text)]
            )
            try:
                out.validate(full=True)
            except pa.ArrowInvalid:
                raw = text.tobytes()
                out = pa.array([raw[a:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])], pa.string())
            return pa.RecordBatch.from_arrays([*batch.select(["doc_id", "ids"]).columns, out], ["doc_id", "ids", "text"])

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                yield decoded(batch.slice(first, 500))

    return run


def decode_documents(encoded: DataFrame, description: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` of the ids; see :func:`decoding`."""
    return encoded.select("doc_id", "ids").mapInArrow(decoding(description), "doc_id long, ids array<int>, text string")
