"""License notices in text: exact phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import documents, saved

#: Phrases that name a license wherever their words stand together.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))
#: Wordings of notices, at most BLOCK_WORDS / 2 words each, by label.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "subject to the terms of the mozilla public license"),
)
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Text blocks are this long and start every half length, so a notice lies whole in one of them.
BLOCK_WORDS = 32
CONTAINMENT = 0.8
#: Most candidate blocks that are broadcast (about 32 MB); more are joined by a shuffle.
BROADCAST_BLOCKS = 1_000_000


def _phrase_places(phrase: str) -> Column:
    """Positions where the phrase's words follow each other, from the ordered column ``hits``."""

    def starts(hit: Column, i: Column) -> Column:
        fits = F.lit(True)
        for k, word in enumerate(phrase.split()):
            other = F.get("hits", i + k)
            fits = fits & F.coalesce((other["word"] == word) & (other["at"] == hit["at"] + k), F.lit(False))
        return F.when(fits, hit["at"].cast("long"))

    return F.filter(F.transform("hits", starts), lambda at: at.isNotNull())


def template_matches(found: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``row``, ``label`` and ``containment`` for every text block that holds enough of a template's words.

    ``found`` has a ``row``, its length ``n`` and ``hits``: its template words with their places.
    Template words are ordered from rare to frequent by their counts over all texts.  A block that
    contains the threshold share of a template must hold one of its first few words (prefix filter),
    be long enough (length filter), and have enough words from the first shared one on, as must the
    template (positional filter).  The words of blocks that pass are intersected with the template.
    """
    spark, half = found.sparkSession, BLOCK_WORDS // 2
    placed = found.select("row", "n", F.explode_outer("hits").alias("hit")).where("hit IS NOT NULL").select("row", "n", "hit.*")
    # as many counts as there are template words
    frequency = {r["word"]: r["count"] for r in placed.groupBy("word").count().collect()}
    rank = {w: i for i, w in enumerate(sorted({w for _, t in templates for w in t.split()}, key=lambda w: (frequency.get(w, 0), w)))}
    rows = []
    for label, template in templates:
        own = sorted({rank[w] for w in template.split()})
        need = ceil(CONTAINMENT * len(own))
        rows += [(r, i, need, own, label) for i, r in enumerate(own[: len(own) - need + 1])]
    prefixes = F.broadcast(spark.createDataFrame(rows, "rank int, at_template int, need int, template array<int>, label string"))
    ranks = F.broadcast(spark.createDataFrame(list(rank.items()), "word string, rank int"))
    block = F.floor(F.col("at") / half)
    in_blocks = placed.join(ranks, "word").select("row", "n", "rank", F.explode(F.array(block, block - 1)).alias("block")).where(
        "block >= 0 OR n <= 16")
    long_enough = F.least(F.lit(BLOCK_WORDS), F.col("n") - F.col("block") * half) >= F.col("need")
    candidates = saved(in_blocks.join(prefixes, "rank").where(long_enough).select("row", "block").distinct(), "license-blocks")
    if candidates.count() <= BROADCAST_BLOCKS:
        candidates = F.broadcast(candidates)
    blocks = in_blocks.join(candidates, ["row", "block"], "left_semi").groupBy("row", "block").agg(
        F.sort_array(F.collect_set("rank")).alias("ranks"))
    shared = blocks.select("*", F.posexplode("ranks").alias("at_block", "rank")).join(prefixes, "rank").where(
        (F.size("template") - F.col("at_template") >= F.col("need")) & (F.size("ranks") - F.col("at_block") >= F.col("need")))
    held = F.size(F.array_intersect("ranks", "template"))
    return shared.where(held >= F.col("need")).groupBy("row", "label").agg(F.max(held / F.size("template")).alias("containment"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every text.

    Returns for each input row ``id``, ``n_words``, ``places`` (positions of the phrases), ``named``
    (their labels), ``noticed`` (labels of matched templates) and ``score`` (1 for a phrase, else the
    best containment, else 0).  Null and empty texts have no words and no license; repeated ids stay
    separate rows; other columns are ignored.
    """
    vocabulary = sorted({w for _, t in (*TEMPLATES, *PHRASES) for w in t.split()} | {w for p, _ in PHRASES for w in p.split()})
    split = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(
        F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(f"({WORD})")).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word")))), lambda h: h.isNotNull())
    # the texts are read once; phrases and templates work on the few words kept here
    found = saved(split.select("id", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n"), hits.alias("hits")), "license-words")
    noticed = template_matches(found).groupBy("row").agg(
        F.sort_array(F.collect_set("label")).alias("noticed"), F.max("containment").alias("containment"))
    phrases = found.select("row", "id", "n", *(_phrase_places(p).alias(label) for p, label in PHRASES))
    named = F.filter(F.array(*(F.when(F.size(F.col(f"`{label}`")) > 0, label) for _, label in PHRASES)), lambda x: x.isNotNull())
    return phrases.join(noticed, "row", "left").select(
        "id", F.col("n").alias("n_words"), F.concat(*(F.col(f"`{label}`") for _, label in PHRASES)).alias("places"),
        F.array_sort(named).alias("named"), F.coalesce("noticed", F.array().cast("array<string>")).alias("noticed"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License scan job: phrase counts and places, and all license labels, of every document."""
    return find_licenses(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", "noticed")), ",").alias("labels"), "score",
    )
