"""Training mixtures: source weights by temperature, realised as budgeted block permutations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from creditlens.llm.common import documents, saved

#: Each source is cut into this many blocks, the units that are permuted.
BLOCKS = 1024
#: Exponents tried in one pass; three passes place the exponent within 1 / 64**3.
SECTIONS = 64
#: Most draws (source, block, epoch) that are broadcast, about 64 MB.
BROADCAST_DRAWS = 500_000
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Tokens of a text, counted as words; 0 for a null or blank one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def temperature(totals: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """Exponent in [0, 1] for the source shares of ``totals`` (columns ``source``, ``tokens``).

    1 keeps the natural shares and 0 makes all sources equal.  With ``max_repeats`` it is the
    smallest exponent at which no source is read more often than that while the largest is read
    once; with ``entropy`` (0 to 1, relative to equal shares), the largest at which the weights reach
    it.  The interval is narrowed by evaluating ``SECTIONS`` exponents in each pass over the totals.
    """
    totals = totals.where("tokens > 0")
    largest, smallest, n = totals.agg(F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if not n or largest == smallest:
        return 1.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(largest))
    for _ in range(3):
        step = (high - low) / SECTIONS
        tried = totals.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(SECTIONS)))).withColumn("a", F.lit(low) + F.col("i") * step)
        weight = F.pow(share, F.col("a"))
        met = tried.groupBy("i").agg(
            F.max(weight / share).alias("repeats"), F.sum(weight).alias("z"), F.sum(weight * F.ln(weight)).alias("wlnw")
        )
        if entropy is None:
            fits = met.where(F.col("repeats") <= F.lit(max_repeats) * (1 + 1e-12)).agg(F.min("i")).first()[0]
            fits = SECTIONS if fits is None else fits
            low, high = low + max(fits - 1, 0) * step, low + fits * step
        else:
            reached = (F.ln("z") - F.col("wlnw") / F.col("z")) / F.ln(F.lit(float(n)))
            fits = met.where(reached >= entropy).agg(F.max("i")).first()[0] or 0
            low, high = low + fits * step, low + min(fits + 1, SECTIONS) * step
    return high if entropy is None else low


def mix(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
        budget: int | None = None, seed: int = 0) -> DataFrame:
    """The training mixture of ``docs`` (``doc_id``, ``text``, ``source`` and any other columns).

    Every source gets its weight's part of ``budget`` tokens.  By default the budget is the least at
    which every source is read in full, so each document comes at least once.  A source is read epoch
    by epoch; each epoch visits its blocks in another order, and the last ends where the budget does.
    The repetition limit also holds beside an ``entropy``, which the weights then may not reach.

    A row comes back for each reading of a document, with the columns of ``docs`` and ``epoch``
    (from 0), ``n_tokens`` and ``place`` (0 to 1).  Read in the order of ``place``, the sources keep
    their weights throughout.  A null source is a source of its own; texts without words cost nothing
    and come with their block; repeated rows are read each; columns named like the added ones are replaced.
    """
    docs = docs.drop("epoch", "n_tokens", "place")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")
    within = F.xxhash64(F.lit(seed + 1), "doc_id")
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    sizes = saved(docs.select(key.alias("of"), block.alias("block"), within.alias("within"), word_count(F.col("text")).alias("n")), "token-counts")
    blocks = saved(sizes.groupBy("of", "block").agg(F.sum("n").alias("tokens")), "blocks")
    totals = saved(blocks.groupBy("of").agg(F.sum("tokens").alias("tokens")), "source-totals")
    exponent = temperature(totals, max_repeats)
    if entropy is not None:
        wanted = temperature(totals, entropy=entropy)
        exponent = wanted if max_repeats is None else max(exponent, wanted)
    raw = totals.withColumn("raw", F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))).otherwise(0.0))
    sums = raw.agg(F.sum("raw"), F.max(F.when(F.col("raw") > 0, F.col("tokens") / F.col("raw")))).first()
    rate = float(budget) / sums[0] if budget is not None and sums[0] else sums[1] or 0.0
    goals = raw.select("of", F.col("tokens").alias("total"), F.round(F.col("raw") * rate).cast("long").alias("goal"))

    # one row for each reading of a block, with the tokens read before it
    order = Window.partitionBy("of").orderBy("epoch", F.xxhash64(F.lit(seed), "epoch", "block"), "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = F.greatest(F.ceil(F.col("goal") / F.greatest("total", F.lit(1))) - 1, F.lit(0)).cast("int")
    draws = blocks.join(goals, "of").withColumn("epoch", F.explode(F.sequence(F.lit(0), last))).withColumn(
        "before", F.sum("tokens").over(order) - F.col("tokens")
    ).where("before < goal OR (epoch = 0 AND before <= goal AND tokens = 0)").select(
        "of", "block", "epoch", (F.col("before") / F.greatest("goal", F.lit(1))).alias("place"),
        F.when(F.col("before") + F.col("tokens") > F.col("goal"), F.col("goal") - F.col("before")).alias("left"),
    )
    draws = saved(draws, "draws")
    # the block in which a budget ends is cut between documents
    inside = Window.partitionBy("of", "block", "epoch").orderBy("within").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = sizes.join(draws.where("left IS NOT NULL").select("of", "block", "epoch", "left"), ["of", "block"]).withColumn(
        "read", F.sum("n").over(inside)
    ).where("read <= left").groupBy("of", "block", "epoch").agg(F.max("within").alias("cut"))
    draws = saved(draws.join(cuts, ["of", "block", "epoch"], "left").select(
        F.col("of").alias("drawn_of"), F.col("block").alias("drawn_block"), "epoch", "place",
        F.when(F.col("left").isNull(), F.lit(2**63 - 1)).otherwise(F.coalesce("cut", F.lit(-(2**63)))).alias("cut"),
    ), "cut-draws")
    if draws.count() <= BROADCAST_DRAWS:
        draws = F.broadcast(draws)
    read = (key == F.col("draw.drawn_of")) & (block == F.col("draw.drawn_block")) & (within <= F.col("draw.cut"))
    return docs.alias("doc").join(draws.alias("draw"), read).select(
        "doc.*", "draw.epoch", "draw.place", word_count(F.col("doc.text")).alias("n_tokens"))


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixing job: every reading of every document, without the texts."""
    return mix(documents(spark, data_dir)).select("doc_id", "source", "epoch", "place", "n_tokens")
