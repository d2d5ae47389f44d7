"""Digests, very long texts and the whole pipeline, on texts made up here.

Addresses, numbers, passwords and harsh words are invented for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

import corpus_pipeline
from taskpulse.llm import jobs
from taskpulse.llm.boilerplate import without_boilerplate
from taskpulse.llm.calibration import best_threshold
from taskpulse.llm.near_duplicates import near_duplicate_groups
from taskpulse.llm.personal_data import candidates, personal_data
from taskpulse.llm.quality import quality_verdicts, text_counts
from taskpulse.llm.rows import hashed_sample
from taskpulse.llm.words import text_chunks

SCHEMA = "doc_id long, text string, lang string, source string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with a documents table of prose, symbols, personal data and odd texts."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    texts += ["a@b.co and c.d@e.f.org\n1.2.3.4 #1 $5 <b> |x|", "call +49 (30) 1234 5678", "4111 1111 1111 1111", None, "", "  \n "]
    texts += ["<|endoftext|> it's ½ 日本", "a" * 700, "&&&& %%%% " * 20]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", f"site{k % 7}") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder, {k: t or "" for k, t in enumerate(texts)}


def test_digests_of_ids_and_decoded_text(spark, stored):
    folder, texts = stored
    library = tokenizers.Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode())
    for r in jobs.bpe_round_trip(spark, folder).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_digests_of_personal_data(spark, stored):
    folder, texts = stored
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert got.keys() == texts.keys()
    assert got[60].base_sha256 == sha("email:0:6,email:11:22,ip:23:30") and (got[60].n_email, got[60].n_ip) == (2, 1)
    assert got[61].base_sha256 == sha("phone:5:23") and got[62].base_sha256 == sha("card:0:19") and got[63].base_sha256 == sha("")


def test_token_totals_with_real_merges(spark, stored):
    folder, texts = stored
    library = tokenizers.Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode())
    library.encode_special_tokens = True
    expected = collections.Counter()
    for k, text in texts.items():
        expected[f"site{k % 7}"] += len(library.encode(text, add_special_tokens=False).ids)
    assert {r.source: r.tokens for r in jobs.token_totals(spark, folder).collect()} == expected


def test_very_long_gaps_are_counted(spark, tmp_path):
    text = "a" + " " * 1_000_000 + "b"
    spark.createDataFrame([(1, text, "en", "x")], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.token_totals(spark, str(tmp_path)).first().tokens == 1_000_001


def test_boilerplate_matches_a_plain_version(spark):
    draw = random.Random(4)
    lines = [f"line {k}" for k in range(30)] + ["", "  ", " line 1 "]
    weights = [60] * 5 + [1] * 25 + [20] * 3
    rows = [(k, "\n".join(draw.choices(lines, weights, k=draw.randint(1, 12))), f"site{draw.randint(0, 14)}") for k in range(80)]
    rows += [(90, None, "site1"), (91, "", None)]
    sites, first = collections.defaultdict(set), {}
    for k, text, site in rows:
        for place, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites[line.strip()].add(site or "")
                first.setdefault(line.strip(), (k, place))
    expected = {}
    for k, text, _ in rows:
        own = (text or "").split("\n")
        kept = [x for p, x in enumerate(own) if len(sites.get(x.strip(), ())) < 10 or first[x.strip()] == (k, p)]
        expected[k] = (None if text is None else "\n".join(kept), len(own) - len(kept))
    got = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == expected
    assert sum(n for _, n in expected.values()) > 50


def test_time_for_removed_lines_grows_with_their_number(spark):
    def seconds(copies: int) -> float:
        rows = [(k, "shared\n" * (copies if k == 11 else 1) + f"own {k}", f"site{k}") for k in range(12)]
        started = time.monotonic()
        frame = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        assert sorted(r.n_removed for r in frame.select("n_removed").collect())[-1] == copies
        assert frame.where("doc_id = 11").first().text == "own 11"
        return time.monotonic() - started

    seconds(10)
    assert seconds(200_000) < 4 * seconds(50_000) + 5


def test_patterned_long_words_differ(spark):
    """Words of two letters in the order of the Thue-Morse sequence, and the same with letters swapped."""
    bits = [bin(k).count("1") % 2 for k in range(4096)]
    one, other = "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)
    groups = near_duplicate_groups(spark.createDataFrame([(1, one), (2, other), (3, one)], "doc_id long, text string"), 4, 80)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 2, 3: 1}
    counts = text_counts(next(text_chunks(pa.array([f"{one}\n{other}\n{one}"]))))
    assert counts["n_dup_lines"].tolist() == [1]


def test_symbols_and_words_are_counted(spark, stored):
    folder, texts = stored
    labels = spark.createDataFrame([(k, 0) for k in texts], "doc_id long, quality int")
    got = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), labels).collect()
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        # With bad examples only, there is nothing to compare with, so just the rules reject.
        assert r.kept == (not r.base_failed)
    assert best_threshold(np.array([0.2, 0.6]), np.array([False, False])) == 0.6


def test_long_numbers_and_short_secrets(spark):
    text = "password: hunter2, api_key='x y' token = abcdefgh1234567890."
    assert [text[a:b] for a, b in candidates(text)] == ["hunter2", "x", "abcdefgh1234567890"]
    frame = spark.createDataFrame([(1, "0" * 5_000 + "1.2.3.4"), (2, "9" * 5_000 + ".2.3.4")], "doc_id long, text string")
    assert {r.doc_id: r.n_ip for r in personal_data(frame).collect()} == {1: 1, 2: 0}


def test_samples_are_about_as_large_as_asked(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert 850 < hashed_sample(rows, "doc_id", 1_000).count() < 1_150
    assert hashed_sample(rows, "doc_id", 20_000).count() == hashed_sample(rows, "doc_id", 10**9).count() == 20_000


@pytest.mark.parametrize("extra", [False, True])
def test_pipeline_keeps_clean_documents(spark, tmp_path, extra):
    """Planted: harsh texts, a line that all sites share, a near copy and a benchmark passage."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(2_000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    harsh = ["vilewretch", "scumface", "filthlord"]
    texts = {k: f"{prose(60)}\nall rights reserved by us\n{prose(40)}" for k in range(200)}
    for k in range(100, 160):
        texts[k] = f"{prose(20)} {' '.join(draw.choices(harsh, k=6))} {prose(20)}"
    item = prose(25)
    texts[190] = f"{prose(30)} {item} {prose(30)}"
    texts[191] = texts[20].replace("\nall rights reserved by us", "") + " and more"
    rows = [(k, t, "en", f"site{k % 20}", len(t)) for k, t in texts.items()] + [(300, None, None, None, None), (301, "", "en", "x", 0)]
    documents = spark.createDataFrame(rows, f"{SCHEMA}, n_chars long")
    if extra:
        documents = documents.selectExpr("*", "1 AS row", "'x' AS n_removed", "true AS toxic")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    marks = [(k, 1, int(100 <= k < 160)) for k in range(0, 190, 2)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got.keys() == {*range(200), 300, 301} - {*range(100, 160), 190, 191}
    assert "reserved" in got[0].text and not any("reserved" in got[k].text for k in range(1, 100))
    assert got[5].text == texts[5].replace("\nall rights reserved by us", "") and not got[300].ids
