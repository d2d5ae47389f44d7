"""Which tokens of two tokenizers stand for the same bytes, and how usual each pairing is.

Both tokenizers cut a text wherever a single space stands between two words, so
each different word of a block of documents is aligned once. The byte offsets at
which tokens end are the keys of one dictionary per tokenizer, which gives the
token's place in the id list. As offsets are small numbers, these dictionaries
are arrays. Keys that both have, in order, slice the two id lists into groups.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.bpe import gathered
from taskpulse.llm.rows import keyed_documents
from taskpulse.llm.token_totals import ordinary_ids, token_counter
from taskpulse.operators.numbering import stored_once

#: Bytes of text whose documents share one row between the steps; a longer text is alone in one.
BLOCK_BYTES = 1 << 20
#: Bytes of such rows that a task holds at once when it stores or reads them.
GROUP_BYTES = 8 << 20

_CUT = re.compile(r"(?<=\S) (?=\S)")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_LISTS = {"of_doc": "int", "doc_units": "int", "unit_pairs": "int", "of_unit": "int", "pairs": "long", "holding": "int"}
_BLOCK = (
    "block long, doc_id array<long>, groups_sha256 array<string>, "
    + ", ".join(f"{c} array<int>" for c in _COUNTS)
    + ", "
    + ", ".join(f"{name} array<{kind}>" for name, kind in _LISTS.items())
)


@dataclass
class AlignedWords:
    """What tokens of A and B make up each of some words, in the words' order."""

    #: Numbers of tokens, groups and links per word; all are 0 where the tokens don't give back the word.
    sizes: np.ndarray
    #: Groups of each word as ``a1,a2|b1;a3|b2,b3;``.
    groups: list[bytes]
    #: Pairs of overlapping tokens: A's id times 2**32 plus B's.
    links: np.ndarray


def _ends(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token ends, and the dictionary from these ends to the number of tokens up to there."""
    ends = np.cumsum(sizes[ids])
    places = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    places[ends] = np.arange(1, len(ends) + 1)
    return ends, places


class Aligner:
    """Aligns words as tokenizer A (ranks of a byte-level kind) and B (a model of pieces) split them."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = token_counter(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("some pieces span several words")
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        # Every id followed by each separator.
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.names = [b"%d%c" % (i, mark) for i in ids for mark in b",|;"]
        self.name_sizes = np.array([*map(len, self.names)])

    def words(self, words: list[str]) -> AlignedWords:
        """Align words, each with a space before it."""
        a, b = [ordinary_ids(self.a, f" {w}") for w in words], self.b.encode(words, num_threads=1) if words else []
        text = "".join([f" {w}" for w in words]).encode()
        if any(b"".join([tokens[i] for own in ids for i in own]) != text for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            for k, word in enumerate(words):
                a_text, b_text = (b"".join([tokens[i] for i in ids[k]]) for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b)))
                if not a_text == b_text == f" {word}".encode():
                    a[k] = b[k] = []
        n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64, n) for ids, n in ((a, n_a.sum()), (b, n_b.sum())))
        (a_ends, a_places), (b_ends, b_places) = _ends(a_ids, self.a_sizes), _ends(b_ids, self.b_sizes)
        common = np.flatnonzero((a_places > 0) & (b_places > 0))
        last_a, last_b = a_places[common], b_places[common]
        # Each end of any token closes the overlap of one token of A with one of B.
        ends = np.flatnonzero((a_places > 0) | (b_places > 0))
        links = a_ids[np.searchsorted(a_ends, ends)] << 32 | b_ids[np.searchsorted(b_ends, ends)]

        # A group lists its tokens of A, then those of B.
        of_a, of_b = (np.searchsorted(last, np.arange(1, len(ids) + 1)) for last, ids in ((last_a, a_ids), (last_b, b_ids)))
        listed = np.zeros(len(a_ids) + len(b_ids), np.int64)
        before = np.append(0, last_b)
        listed[np.arange(len(a_ids)) + before[of_a]] = 3 * a_ids + (last_a[of_a] == np.arange(1, len(a_ids) + 1))
        listed[np.arange(len(b_ids)) + last_a[of_b]] = 3 * b_ids + 2 * (last_b[of_b] == np.arange(1, len(b_ids) + 1))
        written = b"".join([self.names[k] for k in listed.tolist()])
        cuts = np.append(0, np.cumsum(self.name_sizes[listed]))[np.append(0, np.cumsum(n_a + n_b))].tolist()
        # Both tokenizers end a token where a word ends.
        word_ends = np.append(0, np.append(0, a_ends)[np.cumsum(n_a)])
        counts = [np.diff(np.searchsorted(found, word_ends, "right")) for found in (common, ends)]
        return AlignedWords(
            np.stack([n_a, n_b, *counts], axis=1), [written[i:j] for i, j in zip(cuts, cuts[1:])], links
        )


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return totals[ends] - totals[ends - sizes]


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def _block(aligner: Aligner, rows: list[int], ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """One row for all these documents: their words by number, and the id pairs of each word."""
    numbers: dict[str, int] = {}
    docs = [[numbers.setdefault(w, len(numbers)) for w in _CUT.split(t)] if t else [] for t in texts]
    words = aligner.words(list(numbers))
    lost = {k for k in np.flatnonzero(words.sizes[:, 0] == 0).tolist()}
    docs = [[] if lost and not lost.isdisjoint(own) else own for own in docs]
    of_doc = np.array([*map(len, docs)], np.int64)
    order = np.fromiter(chain.from_iterable(docs), np.int64, of_doc.sum())
    of_unit = words.sizes[:, 3]
    pairs, unit_pairs = np.unique(words.links, return_inverse=True)

    # How many of the documents hold each pair.
    own_words = _distinct(np.repeat(np.arange(len(docs)), of_doc) << 32 | order)
    word = own_words & 0xFFFFFFFF
    starts = np.cumsum(of_unit) - of_unit
    held = gathered(unit_pairs, starts[word], of_unit[word])
    held = _distinct(np.repeat(own_words >> 32, of_unit[word]) << 32 | held) & 0xFFFFFFFF
    groups = [hashlib.sha256(b"".join([words.groups[k] for k in own])[:-1]).hexdigest() if own else "" for own in docs]
    lists = {
        "doc_id": pa.array(ids, pa.int64()), "groups_sha256": pa.array(groups, pa.string()),
        **{c: _sums(words.sizes[order, k], of_doc) for k, c in enumerate(_COUNTS)},
        "of_doc": of_doc, "doc_units": order, "unit_pairs": unit_pairs, "of_unit": of_unit, "pairs": pairs,
        "holding": np.bincount(held, minlength=len(pairs)),
    }
    kinds = dict.fromkeys(_COUNTS, "int") | _LISTS
    columns = [pa.array([rows[0]], pa.int64())]
    for name, values in lists.items():
        if isinstance(values, np.ndarray):
            values = pa.array(values.astype(np.int64 if kinds[name] == "long" else np.int32))
        columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
    return pa.RecordBatch.from_arrays(columns, ["block", *lists])


def _blocks(ranks: bytes, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        rows, ids, texts, size = [], [], [], 0
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
                rows.append(row.as_py())
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield _block(aligner, rows, ids, texts)
                    rows, ids, texts, size = [], [], [], 0
        if rows:
            yield _block(aligner, rows, ids, texts)

    return run


def _scored(block: pa.Table, counts: pa.Table) -> pa.Table:
    """One row per document of a block, with sums over its links."""
    held = {name: block.column(name).combine_chunks().flatten() for name in block.column_names if name != "block"}
    of_doc, order, unit_pairs, of_unit, pairs = (
        held[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("of_doc", "doc_units", "unit_pairs", "of_unit", "pairs")
    )
    place = np.searchsorted(pairs, counts.column("pair").to_numpy())
    documents, is_best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    documents[place] = counts.column("documents").to_numpy()
    is_best[place] = counts.column("is_best").to_numpy()
    sums = {
        name: _sums(_sums(values[unit_pairs], of_unit)[order], of_doc)
        for name, values in (("n_best", is_best), ("count_sum", documents))
    }
    return pa.table(
        {"doc_id": held["doc_id"], **{c: held[c].cast(pa.int64()) for c in _COUNTS}, **sums, "groups_sha256": held["groups_sha256"]}
    )


def aligned_tokens(documents: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """How two tokenizers' tokens match in every document.

    ``ranks`` is a rank file of a byte-level tokenizer (A), ``model`` that of a
    piece tokenizer which puts a space before the text (B); A gets the text with
    that space too. Strings of special tokens are plain text. Returns ``doc_id``,
    the numbers of tokens (``n_a``, ``n_b``), of groups between common token
    ends and of links (pairs of tokens that overlap), ``groups_sha256`` over the
    groups, ``n_best`` (links whose id pair is, of all pairs of its A id, found
    in the most documents, ties included) and ``count_sum`` (documents that
    hold the pair, summed over links).

    Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have zeros and an empty digest. Repeated rows each get a row and count
    as documents of their own. An empty table gives an empty result.
    """
    docs = keyed_documents(documents)
    blocks = stored_once(docs.mapInArrow(_blocks(ranks, model), _BLOCK), "aligned", GROUP_BYTES)
    counts = (
        blocks.select(F.inline(F.arrays_zip("pairs", "holding")))
        .groupBy(F.col("pairs").alias("pair"))
        .agg(F.sum("holding").alias("documents"))
    )
    # An A id has at most as many pairs as B has tokens.
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.withColumn("is_best", (F.col("documents") == F.max("documents").over(of_a)).cast("int"))
    wanted = blocks.select((F.col("block") + 0).alias("of_block"), F.explode("pairs").alias("pair")).join(counts, "pair")
    schema = ", ".join(["doc_id long", *[f"{c} long" for c in _COUNTS], "n_best long", "count_sum long", "groups_sha256 string"])
    return blocks.drop("holding").groupBy("block").cogroup(wanted.groupBy("of_block")).applyInArrow(_scored, schema)
