"""BPE encoding against the tokenizers library, and the lexicon behind it."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from taskpulse.llm import bpe
from taskpulse.llm.bpe import ByteBpe, decode_documents, encode_documents
from taskpulse.llm.lexicon import Lexicon

TEXTS = [
    "", None, "Plain words, plain words; it's fine.", "<|endoftext|>x <|endoftext|> y", "  a\n\n b  　c\x1c d\x85e",
    "a" * 5000 + "bcd" * 3000, " 'S it's we'll\t\tx  ", "日本語 ١٢٣ ½ ²", "\x00\x7f  \r\n x​z é", " " * 300 + "x", "é" * 300,
]


@pytest.fixture(scope="module")
def description() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


@pytest.mark.parametrize("words", [3, 1000])
def test_round_trip_equals_the_library(spark, description, words):
    library = tokenizers.Tokenizer.from_str(description)
    docs = spark.createDataFrame([*enumerate(TEXTS), (2, TEXTS[2])], "doc_id long, text string")
    got = decode_documents(encode_documents(docs, description, words), description).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.text == library.decode(ids, skip_special_tokens=False)


def test_ids_that_are_no_text(spark, description):
    half = ByteBpe(description).of_byte[0xC3]
    frame = spark.createDataFrame([(1, [half]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in decode_documents(frame, description).collect()} == {1: "�", 2: "", 3: ""}


def test_tasks_of_a_worker_share_the_tokenizer(description, monkeypatch):
    made = []
    monkeypatch.setattr(bpe, "ByteBpe", lambda text: (made.append(1), ByteBpe(text))[1])
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "ids": [[0, 1]]})
    texts = [next(bpe.decoding(description)(iter([batch]))).column("text") for _ in range(3)]
    assert texts[0] == texts[1] == texts[2] and len(made) <= 1


def test_lexicon_numbers_its_words():
    entries = {w: [k, k + 1] for k, w in enumerate(sorted([b"walked", b"talked", b"walks", b"talk", b"a", "é".encode()]))}
    lexicon = Lexicon.mapped(Lexicon.build(entries).to_bytes())
    assert lexicon.numbers([*entries, b"", b"wal", b"walkedx", b"z"]).tolist() == [*range(6), -1, -1, -1, -1]
    # "walked" and "talked" share their ends.
    assert len(lexicon.arrays["final"]) < sum(map(len, entries))
    assert Lexicon.build({}).numbers([b"a"]).tolist() == [-1]
