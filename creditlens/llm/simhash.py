"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import documents, filter_by_key, row_key, saved
from creditlens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = 16
#: A key shared by more fingerprints than this is linked through common centres instead of by pairs.
DENSE_KEY = 2000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the whole text.

    Words are runs without ASCII white space, A-Z lower-cased.  Each run of
    ``shingle_words`` words, repeats included, votes with its XXH64; a bit is set when
    more than half of the hashes have it.  A shorter text is one shingle; a text without
    words, or a null, gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(line, HASH_SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts = [0, *(gaps[: 1 - shingle_words or None] + 1).tolist()]
        ends = [*gaps[shingle_words - 1 :].tolist(), len(line)]
        hashes = [digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends, strict=True)]
    votes = np.zeros(64, np.int64)
    packed = np.array(hashes, ">u8")
    for at in range(0, len(packed), 65536):  # bounds the unpacked bits of a very long text
        votes += np.unpackbits(packed[at : at + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column as a BIGINT column."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return run(text)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, dense_key: int = DENSE_KEY) -> DataFrame:
    """Links that join all fingerprints within ``max_bits`` differing bits of each other.

    ``prints`` has one distinct BIGINT ``fp`` a row.  Returns pairs ``a``, ``b`` whose
    connected components are those of all pairs within the distance.

    - Two fingerprints that differ in at most k bits agree on at least two of k + 2 blocks,
      so equal block pairs propose every close pair.
    - Each fingerprint carries its distances to ``PIVOTS`` fixed reference fingerprints.  By
      the triangle inequality a pair whose distances to any one reference differ by more than
      k is too far apart, and is dropped before its own distance is computed.
    - A key shared by more than ``dense_key`` fingerprints is not compared by pairs.  Any two
      of its members within k bits have a common centre at most ceil(k / 2) bits from both, so
      each member joins the smallest member around every such centre: work stays in proportion
      to the members.  This applies where k is even, so that members of a centre are close.
    """
    blocks = _blocks(max_bits + 2)
    keys = list(combinations(range(len(blocks)), 2))
    masks = [blocks[i] | blocks[j] for i, j in keys]
    keyed = prints.select("fp", *_pivot_columns()).select(
        "*",
        F.explode(F.array(*(
            F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
            for k, m in enumerate(masks)
        ))).alias("key"),
    ).select("fp", "near", "far", "key.k", "key.bits")
    crowded = None
    if max_bits % 2 == 0:
        crowded = saved(keyed.groupBy("k", "bits").count().where(F.col("count") > dense_key).drop("count"), "dense-keys")
        if crowded.isEmpty():
            crowded = None
    pairs = keyed if crowded is None else keyed.join(crowded, ["k", "bits"], "left_anti")
    x, y = pairs.alias("x"), pairs.alias("y")
    close = (F.col("x.k") == F.col("y.k")) & (F.col("x.bits") == F.col("y.bits")) & (F.col("x.fp") < F.col("y.fp"))
    for side in ("near", "far"):
        for shift in range(0, 64, 8):
            close &= F.abs(_byte(f"x.{side}", shift) - _byte(f"y.{side}", shift)) <= max_bits
    close &= F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits
    links = x.join(y, close).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    if crowded is None:
        return links
    return links.union(_centre_links(keyed.join(crowded, ["k", "bits"]).select("fp", "k", "bits"), masks, max_bits // 2))


def _centre_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Link each member of a dense key to the smallest member around each centre within ``radius`` bits."""
    by_key = None
    for k, mask in enumerate(masks):
        free = [1 << i for i in range(64) if not mask >> i & 1]
        flips = [0] + [_signed(sum(c)) for r in range(1, radius + 1) for c in combinations(free, r)]
        flips_of = F.when(F.col("k") == k, F.lit(np.array(flips, np.int64)))
        by_key = flips_of if by_key is None else F.coalesce(by_key, flips_of)
    around = members.select("fp", "k", F.explode(by_key).alias("flip")).select(
        "fp", "k", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre")
    )
    lowest = around.groupBy("k", "centre").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    return around.join(lowest, ["k", "centre"]).where("fp <> low").select(F.col("low").alias("a"), F.col("fp").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, dense_key: int = DENSE_KEY,
) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    Returns ``id``, ``fp`` (BIGINT) and ``component``: the smallest id reachable
    over links of at most ``max_bits`` differing bits, the document itself included.  Equal
    fingerprints are reduced to one before any comparison, so a group of copies costs no
    pairs.  Texts without words (null, empty, blank) share fingerprint 0 and are linked like
    any other.  Repeated rows stay repeated; rows with a null id keep a component only if a
    document with an id is in it.  Other columns are ignored; an empty table gives an empty one.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "prints")
    lowest = saved(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-prints")
    classes = connected_components(near_links(lowest.select("fp"), max_bits, dense_key))
    # components are named by a fingerprint; rename them by their smallest document id
    member = lowest.join(classes, lowest["fp"] == classes["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("class")
    )
    named = member.groupBy("class").agg(F.min("first").alias("component"))
    named = saved(member.join(named, "class").select(F.col("fp").alias("of"), "component"), "print-classes")
    return prints.join(named, prints["fp"] == named["of"]).select("id", "fp", "component")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with all but the first (by ``doc_id``) of each near-duplicate group removed.

    All columns of ``docs`` are kept.  Rows that repeat an id count as documents of their own, and
    so do rows with a null id, which come last in their group.  Of rows equal in id and text one stays.
    """
    found = near_duplicates(docs.select(row_key().alias("key"), "text"), "key", "text", shingle_words, max_bits)
    kept = filter_by_key(docs, found.where("id <> component").select("id"), keep=False)
    repeated = saved(found.where("id = component").groupBy("id").count().where("count > 1").select("id"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = filter_by_key(kept, repeated, keep=True).dropDuplicates(["doc_id", "text"])
    return filter_by_key(kept, repeated, keep=False).union(once)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate job: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _blocks(n: int) -> list[int]:
    """Masks of ``n`` disjoint blocks that cover the 64 bits."""
    edges = [64 * i // n for i in range(n + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]


def _pivot_columns() -> list[Column]:
    """Distances to the reference fingerprints, a byte each, in two BIGINT columns."""
    pivots = [xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(PIVOTS)]
    columns = []
    for name, own in (("near", pivots[:8]), ("far", pivots[8:])):
        packed = F.lit(0).cast("long")
        for at, pivot in enumerate(own):
            distance = F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(pivot)))).cast("long")
            packed = packed.bitwiseOR(F.shiftleft(distance, 8 * at))
        columns.append(packed.alias(name))
    return columns


def _byte(column: str, shift: int) -> Column:
    return F.shiftright(F.col(column), shift).bitwiseAND(F.lit(127))
