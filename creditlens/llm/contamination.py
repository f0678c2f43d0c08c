"""Benchmark passages inside training documents, found by spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import documents, filter_by_id, filter_by_key, row_key, saved

#: A passage counts from this many words on, or when it is the whole item.
MIN_WORDS = 13
MIN_AGREEMENT = 0.8
#: Documents are removed only for passages from this many words on: shorter ones are everyday phrases.
MIN_REMOVED_WORDS = 8
#: Seed of the items from each length on: word positions compared (1) and ignored (0).  However the
#: differing words that MIN_AGREEMENT allows are placed, the seed fits between them somewhere.
MASKS = {MIN_WORDS: "11101", 6: "111", 2: "11", 1: "1"}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most seed hashes that are broadcast (about 64 MB); a larger benchmark is joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))


def _placed_seeds(table: DataFrame, name: str, lengths: list[int]) -> DataFrame:
    """``name``, ``length`` (key of the mask), ``at`` and ``seed`` of the seeds of ``words`` under some masks.

    At the end of a text a seed has fewer words; what it proposes in excess fails the comparison.
    """

    def hashes(length: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.xxhash64(
            F.lit(length), *(F.get("words", i + at) for at, used in enumerate(MASKS[length]) if used == "1")
        ))

    seeds = F.when(F.col("n") > 0, F.concat(*map(hashes, lengths)))
    hashed = table.select(name, F.size("words").alias("n"), "words").select(name, "n", seeds.alias("seeds"))
    # the outer form: else a filter on the array moves below the word split and repeats it at every position
    return hashed.select(name, "n", F.posexplode_outer("seeds").alias("at", "seed")).where("seed IS NOT NULL").select(
        name, "seed", (F.col("at") % F.col("n")).alias("at"),
        F.get(F.array(*map(F.lit, lengths)), F.floor(F.col("at") / F.col("n")).cast("int")).alias("length"),
    )


def _longest_passage(same: Column, least: Column) -> Column:
    """``n_words``, ``agreement`` and ``before`` (minus the start) of the longest stretch that counts, or null.

    ``same`` tells for each aligned word whether it agrees.  A stretch goes from the start of one
    agreeing run to the end of the same or a later one.
    """
    places = F.sequence(F.lit(0), F.size(same) - 1)
    starts = F.filter(places, lambda i: F.get(same, i) & ~F.coalesce(F.get(same, i - 1), F.lit(False)))
    ends = F.filter(places, lambda i: F.get(same, i) & ~F.coalesce(F.get(same, i + 1), F.lit(False)))
    runs = F.reduce(
        F.arrays_zip(starts.alias("start"), ends.alias("last")),
        F.array().cast("array<struct<start:int,end:int,before:int,agreed:int>>"),
        lambda seen, run: F.concat(seen, F.array(F.struct(
            run["start"].alias("start"), (run["last"] + 1).alias("end"),
            F.coalesce(F.get(seen, F.size(seen) - 1)["agreed"], F.lit(0)).alias("before"),
            (F.coalesce(F.get(seen, F.size(seen) - 1)["agreed"], F.lit(0)) + run["last"] + 1 - run["start"]).alias("agreed"),
        ))),
    )

    def stretches(runs: Column) -> Column:
        return F.flatten(F.transform(runs, lambda a: F.transform(
            F.filter(runs, lambda b: (b["start"] >= a["start"])
                     & ((b["agreed"] - a["before"]) / F.greatest(b["end"] - a["start"], F.lit(1)) >= MIN_AGREEMENT)
                     & ((b["agreed"] - a["before"]) / least >= MIN_AGREEMENT)),
            lambda b: F.struct(
                (b["end"] - a["start"]).cast("long").alias("n_words"),
                ((b["agreed"] - a["before"]) / (b["end"] - a["start"])).alias("agreement"),
                (-a["start"]).alias("before"),
            ),
        )))

    # bound once as a lambda variable: the runs are read many times
    return F.array_max(F.get(F.transform(F.array(runs), stretches), F.lit(0)))


def overlaps(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """Benchmark passages in documents: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``agreement``.

    Hashes of a few neighbouring words, equal in document and item, propose alignments of the two;
    then all their aligned words are compared.  A passage counts when at least ``MIN_WORDS`` aligned
    words (or the item's whole length, if shorter) agree to ``MIN_AGREEMENT``, wherever the differing
    words stand.  The longest is reported for each document and item, from its first to its last
    agreeing word; where the outermost words differ it is that much shorter than ``MIN_WORDS``.

    Words are runs of letters and digits in lower case.  Null texts, and texts and items without
    words, have no overlaps.  Rows that repeat an id count as one document; a null id is skipped, for
    nothing could refer to it.  Other columns are ignored.
    """
    own = F.coalesce(*(F.when(F.size("words") >= least, least) for least in sorted(MASKS, reverse=True)))
    items = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("long").alias("item"), _words(F.col(text_col)).alias("words"))
    items = saved(items.distinct().select("*", own.alias("own"), F.monotonically_increasing_id().alias("key")), "benchmark-items")
    lengths = [r["own"] for r in items.where("own IS NOT NULL").select("own").distinct().collect()] or [MIN_WORDS]
    seeds = _placed_seeds(items, "key", lengths).join(items.select("key", F.col("own").alias("length")), ["key", "length"]).select(
        "key", "seed", F.col("at").alias("item_at")
    )
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text_col).alias("text"))
    placed = _placed_seeds(texts.select("doc_id", _words(F.col("text")).alias("words")), "doc_id", lengths)
    hits = saved(placed.join(seeds, "seed").select("doc_id", "key", (F.col("at") - F.col("item_at")).alias("shift")).distinct().join(
        items.select("key", F.size("words").alias("item_words")), "key"
    ).groupBy("doc_id").agg(F.collect_list(F.struct("key", "shift", "item_words")).alias("hits")), "benchmark-hits")

    # only texts with a hit are read again, split after the join (words take several times the room), and each
    # alignment takes along just its own words
    proposed = filter_by_id(texts, hits.select("doc_id"), keep=True).join(hits, "doc_id").withColumn("words", _words(F.col("text")))

    def start(h: Column) -> Column:
        return F.greatest(h["shift"], F.lit(0))

    aligned = proposed.select("doc_id", F.size("words").alias("n"), "words", "hits").select("doc_id", F.explode(F.transform("hits", lambda h: F.struct(
        h["key"].alias("key"), start(h).alias("start"), (start(h) - h["shift"]).alias("item_start"),
        F.slice("words", start(h) + 1, F.least(h["item_words"] + h["shift"], F.col("n")) - start(h)).alias("words"),
    ))).alias("part")).select("doc_id", "part.*")
    least = F.least(F.lit(MIN_WORDS), F.size("item_words"))
    compared = aligned.join(items.select("key", "item", F.col("words").alias("item_words")), "key").select(
        "doc_id", "item", "start", least.alias("least"),
        F.zip_with("words", F.slice("item_words", F.col("item_start") + 1, F.size("words")), lambda a, b: a == b).alias("same"),
    ).where((F.size("same") >= F.col("least")) & (F.size(F.filter("same", lambda s: s)) / F.col("least") >= MIN_AGREEMENT))
    found = compared.select("doc_id", "item", "start", _longest_passage(F.col("same"), F.col("least")).alias("run")).where("run IS NOT NULL")
    best = found.groupBy("doc_id", "item").agg(F.max(F.struct(
        "run.n_words", "run.agreement", (F.col("run.before") - F.col("start")).cast("long").alias("before")
    )).alias("best"))
    return best.select(
        "doc_id", F.col("item").alias("item_id"), (-F.col("best.before")).alias("first_word"), "best.n_words", "best.agreement",
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: int = MIN_REMOVED_WORDS) -> DataFrame:
    """The documents that hold no benchmark passage of ``least`` words or more, with all their columns.

    ``overlaps`` also reports shorter items, for a person to judge.  Each row is judged by its own text,
    also where ids are null or repeated.  Null and empty texts stay.
    """
    found = overlaps(docs.select(row_key().alias("key"), "text"), benchmark, doc_id="key")
    return filter_by_key(docs, found.where(F.col("n_words") >= least).select("doc_id"), keep=False)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decontamination job: every benchmark passage found in the corpus."""
    return overlaps(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
