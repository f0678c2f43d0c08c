"""Packed sequences hold every token of every document once, and are few."""

from __future__ import annotations

import array
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


TEXTS = [None, "", " ", "Hello, World!", "it's  We'LL\n\tdon't.\r\nE = mc2...", "Ünïcode ÉÈ ß İ Σας ὈΔΥΣΣΕΎΣ. 漢字かな", "é x́. ́a",
         "Straße&&& ÉTÉ!! naïve, ΟΔΟΣ. İstanbul's ǅ ﬁn Å e\u0301t\u00e9 \u1e9e ñandú***",
         "<|endoftext|> a<|startoftext|>.", "a\x1cb\x85c\xa0d e", "word " * 9000, "x" * 3000, "12 345.", "Hello, World!"]


def test_pieces_are_the_tokenizers_ids(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    rows = packing.pieces(docs, vocabulary, capacity=1000).orderBy("doc_id", "piece").collect()
    tokenizer, got = Tokenizer.from_file(vocabulary), {}
    for row in rows:
        assert row["start"] == len(got.setdefault(row["doc_id"], [])) == row["piece"] * 1000
        ids = array.array("I", bytes(row["ids"]))
        assert len(ids) == row["length"] <= 1000
        got[row["doc_id"]] += ids
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(TEXTS)}


def test_other_tokenizers_get_whole_texts():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(folder, "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    assert not words.by_word
    text = "Two  words,\nthen more."
    assert list(array.array("I", words.encoded(text))) == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def check(rows, capacity):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for members in by_sequence.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(5)
    parts = [(i, rng.choice([1, 5, 40, 64, rng.randint(1, 64)]), "kept") for i in range(5000)] + [(1, 7, None)] * 20
    table = spark.createDataFrame(parts, "id long, length long, offset string").repartition(40)
    packed = packing.pack(table, capacity=64).collect()
    assert sorted((r["id"], r["length"]) for r in packed) == sorted(p[:2] for p in parts)
    least = sum(p[1] for p in parts) / 64
    assert check(packed, 64) <= 1.02 * max(least, sum(p[1] > 32 for p in parts)) + 2
    assert packing.pack(table.limit(0)).count() == 0


def test_bins_are_best_fit_and_the_fullest_closes():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (6, 7, 8)] == [(2, 0), (3, 0), (4, 0)]
    assert bins.open == 2 and bins.place(4) == (2, 6)
    assert bins.place(3) == (5, 0)  # bin 3 had room but was closed for bin 4


def test_packing_job(spark, odd_dir, vocabulary):
    packed = packing.packed_documents(spark, odd_dir, vocabulary)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = packed.collect()
    assert check(rows, packing.CAPACITY) <= sum(r["length"] for r in rows) / packing.CAPACITY + 3
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert packed.where("piece = 0").count() == docs.count()
    assert packed.where(F.col("start") != F.col("piece") * packing.CAPACITY).count() == 0
