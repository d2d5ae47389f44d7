"""Lexical search, language detection and token alignment against plain versions, on texts made up here."""

from __future__ import annotations

import collections
import hashlib
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from taskpulse.llm import jobs, language, lexical_search
from taskpulse.llm.alignment import Aligner, aligned_tokens
from taskpulse.llm.language import letter_groups, predicted_languages
from taskpulse.llm.lexical_search import RANKED_SEARCH_SQL, ranked_search
from taskpulse.operators.numbering import require_checkpoint_dir
from tests.conftest import data_root, rows_of

ODD_TEXTS = [
    None, "", " ", "\n", "one", "ONE two", "a  b   c", " lead", "trail ", "tab\tand\nline \n next", "<|endoftext|> <s> </s>",
    "é é ñ ﬁ 日本語 text 🙂🙂", "a▁b c", "x\x00y z", "it's we'll 123,456.78", "　wide\xa0space\x1c end", "word " * 400,
    " " * 3_000 + "x", "x" * 3_000, "?! ?! ?!",
]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 6))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, weights=range(1, 151), k=draw.randint(1, 90))) for _ in range(400)]
    texts += texts[:40] + ODD_TEXTS
    rows = [(k, t, "en", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4).cache()


@pytest.fixture(scope="module")
def items(documents):
    texts = [r.text for r in documents.where("doc_id % 37 = 0 or doc_id > 440").select("text").collect()]
    return documents.sparkSession.createDataFrame([(k, t) for k, t in enumerate(texts)], "item_id long, text string")


def searched_by_sql(documents, items):
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    con.register("benchmark", items.toPandas())
    return collections.Counter(con.execute(RANKED_SEARCH_SQL).fetchall())


@pytest.mark.parametrize("places,letters", [(1 << 24, 1 << 18), (3_000, 1_000)])
def test_search_matches_its_statement(documents, items, monkeypatch, places, letters):
    """Also with many small shards, and with queries dealt over several passes."""
    monkeypatch.setattr(lexical_search, "SHARD_PLACES", places)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", letters)
    assert rows_of(ranked_search(documents, items)) == searched_by_sql(documents, items)


def test_search_stops_before_the_end_of_the_lists(monkeypatch):
    """A document that leads every list by far is found without reading on."""
    n = 5_000
    term = np.repeat([0, 1], n)
    doc = np.tile(np.arange(n), 2)
    impact = np.where(doc < 3, 1_000, 10) - np.minimum(doc, 9)
    lists = lexical_search.ImpactLists(term, doc, impact, 2, n)
    found, scores = lists.best(np.array([0, 1]), 2, 0)
    assert sorted(zip(scores.tolist(), found.tolist()))[-2:] == [(1998, 1), (2000, 0)] and len(found) < 100


def test_parts_of_a_long_text_cut_no_word(monkeypatch):
    text = "Some words, and SOME more " * 20
    whole = [t for part in lexical_search.terms(text) for t in part]
    monkeypatch.setattr(lexical_search, "PART_BYTES", 7)
    assert [t for part in lexical_search.terms(text) for t in part] == whole and len(whole) == 100


def test_search_of_empty_tables(spark, documents, items):
    assert ranked_search(documents.where("false"), items).count() == 0
    assert ranked_search(documents, items.where("false")).count() == 0
    assert ranked_search(documents, items.withColumn("text", items.text.substr(1, 0))).count() == 0


def plain_alignment(texts: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """Every pair of tokens compared by its byte range, with the other library for tokenizer A."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_kind = Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode())
    a_kind.encode_special_tokens = True
    b_kind = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_file("piece_bpe_32k.model"))
    aligner = Aligner(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), jobs.tokenizer_file("piece_bpe_32k.model"))
    found = {}
    for doc_id, text in texts:
        raw = f" {text}".encode()
        a = a_kind.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_kind.encode(text) if text else []
        a_bytes, b_bytes = [aligner.a.decode_single_token_bytes(i) for i in a], [aligner.b_bytes[i] for i in b]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            found[doc_id] = ([], [], [], [])
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]), np.cumsum([*map(len, b_bytes)])
        a_from, b_from = a_ends - [*map(len, a_bytes)], b_ends - [*map(len, b_bytes)]
        links = [(x, y) for k, x in enumerate(a) for m, y in enumerate(b) if a_from[k] < b_ends[m] and b_from[m] < a_ends[k]]
        groups, i, j = [], 0, 0
        for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
            k, m = int(np.searchsorted(a_ends, end)) + 1, int(np.searchsorted(b_ends, end)) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        found[doc_id] = (a, b, groups, links)
    holding = collections.Counter(p for *_, links in found.values() for p in set(links))
    highest = collections.Counter()
    for (x, _), n in holding.items():
        highest[x] = max(highest[x], n)
    return {
        d: (
            len(a), len(b), len(groups), len(links), sum(holding[p] == highest[p[0]] for p in links),
            sum(holding[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for d, (a, b, groups, links) in found.items()
    }


@pytest.mark.parametrize("block", [4 << 20, 500])
def test_alignment_matches_all_pairs(documents, monkeypatch, block):
    from taskpulse.llm import alignment

    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    some = documents.where("doc_id % 8 = 0 or doc_id >= 440")
    got = aligned_tokens(some, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), jobs.tokenizer_file("piece_bpe_32k.model"))
    expected = plain_alignment([(r.doc_id, r.text) for r in some.collect()])
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got.collect()} == expected
    assert sum(v[0] == 0 for v in expected.values()) == 3


def test_aligned_blocks_are_stored_in_small_groups(spark, monkeypatch):
    """Row groups must not grow with the table, as tasks hold them whole."""
    from taskpulse.llm import alignment

    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(alignment, "GROUP_BYTES", 40_000, raising=False)
    folder = Path(require_checkpoint_dir(spark).removeprefix("file:"))
    files = lambda: {*folder.glob("taskpulse-aligned-*/*.parquet")}
    texts = spark.range(0, 90, 1, 1).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 400), k -> sha1(string(k * id))), ' ') AS text")
    before = files()
    got = aligned_tokens(texts, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), jobs.tokenizer_file("piece_bpe_32k.model"))
    assert got.count() == 90
    (stored,) = files() - before
    meta = pq.ParquetFile(stored).metadata
    sizes = [meta.row_group(k).total_byte_size for k in range(meta.num_row_groups)]
    assert meta.num_rows == 90 and max(sizes) < sum(sizes) / 10


def test_letter_groups():
    owner, group, counts = letter_groups(["Ab, ab!", "12 !?", "", "́"])
    # " ", which doesn't count alone; a, b; " a", "ab", "b "; " ab", "ab "; and "b a".
    assert set(owner.tolist()) == {0} and sorted(counts.tolist()) == [1, 2, 2, 2, 2, 2, 2, 2] and len(set(group.tolist())) == 8


def test_groups_are_ranked_by_number_then_hash_in_small_pieces():
    draw = random.Random(3)
    texts = ["", "12", "\u0301", *("".join(draw.choices("abcdefghij \u00e9", k=draw.choice([3, 40, 3_000]))) for _ in range(150))]
    ranked = []
    for text in texts:
        _, group, counts = letter_groups([text])
        ranked.append([g for _, g in sorted(zip((-counts).tolist(), group.tolist()))][:300])
    profiles = {"x": ranked[-1], "y": ranked[-2][:50]}
    expected = []
    for own in ranked:
        far = {k: sum(abs(p.index(g) - r) if g in p else 300 for r, g in enumerate(own)) for k, p in profiles.items()}
        best = min(far, key=far.get)
        expected.append((best, 1 - far[best] / (300 * len(own))) if own else ("und", 0.0))
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "held_out": pa.array([False] * len(texts)), "text": texts})
    got = [*language._predicted(profiles)(iter([batch]))]
    assert [(r["lang_pred"], r["score"]) for b in got for r in b.to_pylist()] == expected
    # Arrays over all letters of a batch don't fit a processor's cache.
    assert sum(map(len, texts)) > 100_000 and len(got) > 1


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(str(data_root() / "sf0.01" / "documents.parquet"))
    got = predicted_languages(documents).join(documents.select("doc_id", "lang", "text"), "doc_id").toPandas()
    assert len(got) == documents.count() and got["score"].between(0, 1).all()
    asked = got[got["held_out"] & got["lang"].notna() & (got["lang_pred"] != "und")]
    assert len(asked) > 100 and (asked["lang"] == asked["lang_pred"]).mean() > 0.97
    assert set(got["lang_pred"]) <= {*got["lang"].dropna(), "und"}


def test_languages_of_odd_texts(spark):
    rows = [(k, "the cat sat on the mat with that hat", "en") for k in range(1, 30)] + [(100, None, "en"), (101, "123 !", "en"), (None, "the", None)]
    got = predicted_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {(r.doc_id, r.lang_pred) for r in got if r.doc_id is None or r.doc_id >= 100} == {(100, "und"), (101, "und"), (None, "en")}
    unlabelled = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in predicted_languages(unlabelled).collect()] == [("und", 0.0)]
    assert predicted_languages(unlabelled.where("false")).count() == 0
