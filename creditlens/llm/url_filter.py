"""URL filter: explicit rules first, then a model of character n-grams of host and path."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import ascii_lower

#: Verdict, host and path prefix; a rule covers its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Labelled addresses the model learns from: invented hosts in the style of wanted and unwanted sites.
ALLOWED_URLS = (
    "https://www.city-library.net/catalogue/new", "https://blog.garden-notes.com/en/tomatoes",
    "https://news.morning-herald.com/en/2021/economy", "http://www.river-museum.net/visit.html",
    "https://docs.open-compiler.net/manual/types", "https://m.weather-station.com/en/forecast",
    "https://www.math-lectures.net/algebra/rings", "https://recipes.kitchen-table.com/soup/42",
    "https://www.history-journal.com/articles/815", "http://forum.bike-repair.net/en/brakes",
    "https://university-press.com/books/physics", "https://blog.travel-diary.net/es/andes",
    "https://www.language-school.com/fr/verbes", "https://health-service.net/en/vaccines",
    "https://www.science-daily-notes.com/space/moon", "https://code-examples.net/python/lists",
    "https://m.train-timetable.com/de/berlin", "http://www.bird-watching.net/en/heron.html",
    "https://parliament-records.net/debates/1999", "https://www.chess-club.com/openings/12",
)
BLOCKED_URLS = (
    "http://casino-royal.com/en/slots", "https://www.online-casino-bonus.net/win", "http://free-spins-casino.com/7",
    "https://cheap-meds.net/pills", "http://www.buy-pills-online.com/en/cheap", "https://diet-pills-shop.net/order",
    "http://sports-bets.com/free", "https://www.best-bets-today.net/odds", "http://free-bets-now.com/en/win",
    "https://adult-video.net/x", "http://www.adult-chat-x.com/live", "https://xxx-adult.com/free",
    "http://ads-server.net/track/click", "https://track.ads-network.com/pixel", "http://www.ads-click-track.net/id",
    "https://spam-links.com/farm", "http://link-farm.net/spam/1", "https://www.content-spam-farm.com/en/9",
    "http://win-prizes-now.com/claim", "https://www.free-money-win.net/cash",
)
NGRAM = 4
HASH_SIZE = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (ascii_lower(F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null; ties go to the first in text order."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))
    return F.coalesce(*(
        F.when(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix),
               F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, rule_host, prefix in ordered
    ))


def ngrams(host: Column, path: Column, n: int = NGRAM) -> Column:
    """Character n-grams of the host and of the path, told apart by a mark."""
    def cut(mark: str, text: Column) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))), lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n)))
        )
    return F.concat(cut("h", host), cut("p", path))


def fit(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed n-grams from a small table of ``url`` and ``label`` (1: block)."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.select(ngrams(host, path).alias("ngrams"), F.col("label").cast("double").alias("label"))
    hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=HASH_SIZE, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=0.001, standardization=False)]).fit(rows)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table."""
    rows = [(u, 0) for u in ALLOWED_URLS] + [(u, 1) for u in BLOCKED_URLS]
    return spark.createDataFrame(rows, "url string, label int")


def judge(pages: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` of every URL.

    A fitting rule decides; elsewhere a score of at least 0.5 blocks.  Null and malformed URLs have
    empty parts and are judged like any other.  Rows stay as they are repeated; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    cut = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(cut.withColumn("ngrams", ngrams(F.col("host"), F.col("path"))))
    block_score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
        block_score.alias("block_score"),
    ).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL filter job: allow or block every page."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), fit(labelled_urls(spark)))
