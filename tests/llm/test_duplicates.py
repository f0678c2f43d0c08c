"""SimHash fingerprints, near-duplicate classes and connected components against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from creditlens.llm import simhash
from creditlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, component string, fp string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints: dict[int, int], bits: int) -> dict[int, int]:
    of: dict[int, int] = {}
    for start in sorted(prints):
        todo = [] if start in of else [start]
        while todo:
            at = todo.pop()
            if at not in of:
                of[at] = start
                todo += [i for i in prints if i not in of and (prints[i] ^ prints[at]).bit_count() <= bits]
    return of


def near_copies(rng: random.Random) -> list[tuple[int, str | None]]:
    texts: list[str | None] = [None, "", " \n", "one two", "ONE  two", "É É É é " * 900]
    for _ in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(150)]
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("dense_key", [2000, 1], ids=["pairs", "centres"])
def test_classes_match_brute_force(spark, dense_key):
    rows = near_copies(random.Random(5))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {r["id"]: (r["fp"] % (1 << 64), r["component"]) for r in simhash.near_duplicates(docs, dense_key=dense_key).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    classes = plain_classes(prints, simhash.MAX_BITS)
    assert got == {i: (prints[i], classes[i]) for i, _ in rows}
    assert len(set(classes.values())) < len(rows) - 10


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e", "x", "y"), (1, "a b c d e", "x", "y"), (2, "A b c d e", "x", "y"), (3, "other words stand here", "x", "y"),
            (None, "a b c d e", "x", "y"), (3, "an id given twice names two texts", "x", "y"), (None, "no id and no copy", "x", "y"),
            (None, "no id and no copy", "z", "y")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 3]
    assert kept.columns == ["doc_id", "text", "component", "fp"]
    assert simhash.keep_one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 4), (100, 101)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 230)} | {
        k: v for k, v in got.items() if k == v}
    assert connected_components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0
