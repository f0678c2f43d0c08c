"""Credentials in text: strong patterns alone, weak parts only where their counterparts stand nearby."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import documents, filter_by_key, row_key, saved

#: Reported on their own: kind, pattern, group whose length counts, least length.
STRONG = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 8),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 16),
    ("hex", r"([0-9a-f]{32,})", 1, 32),
)
#: What a weak secret has that an ordinary word after a colon has not.
MARK = r"\d@#$%^&*_+=~|\\<>"
MARKED, WORD = rf"(?=[^\s\"',;]*[{MARK}])", rf"[^\s\"',;{MARK}]{{4,}}(?![^\s\"',;])"
ASSIGNED = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(?![A-Za-z0-9+/_.=-]{8})"
NAMED = r"(?i:pwd|passphrase|pin|auth|credentials?)[\"']?\x20*[:=]\x20*[\"']?"
#: Reported only next to a counterpart: kind, pattern, part of a credential that it is.
WEAK = (
    ("value", rf"({NAMED}{MARKED}[^\s\"',;]{{4,}})", "secret"),
    ("identity", r"((?i:user|username|login|client_?id|account_?id)[\"']?\x20*[:=]\x20*[\"']?[^\s\"',;]{3,})", "identifier"),
    ("endpoint", r"((?i:https?|ftp|sftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s\"'<>]+)", "endpoint"),
    # a value that the strong assignment leaves: short, or with other characters among its first eight
    ("short", rf"({ASSIGNED}{MARKED}[^\s\"',;]{{4,}})", "secret"),
    ("userinfo", r"((?<=://)[^\s\"'<>/?#:@]*:[^\s\"'<>/?#]+@)", "secret"),
    ("word", rf"((?:{ASSIGNED}|{NAMED}){WORD})", "word"),
)
#: The parts that complete each part.  A plain word is a password only next to a user's name: addresses are everywhere.
COMPLETED_BY = {"secret": ("identifier", "endpoint"), "word": ("identifier",), "identifier": ("secret", "word"), "endpoint": ("secret",)}
SECRETS = ("secret", "word")
#: Matches whose positions are added up together; longer lists are cut, so time grows in step with the matches.
TOGETHER = 256
#: Parts at most this many characters apart belong to one scope.
REACH = 200


def spans(text: Column, pattern: str, group: int = 1, least: int = 0) -> Column:
    """``start`` and ``end`` (code points, end exclusive) of the leftmost non-overlapping matches.

    ``pattern`` must match at least one character and hold its whole match in group 1.  Matches
    whose ``group`` is shorter than ``least`` are dropped after matching, so they still use up
    their characters.  A text without any match is searched once.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern)), F.length)
    judged = whole if group == 1 else F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    empty = F.array().cast("array<struct<start:int,end:int,judged:int>>")

    def walk(matches: Column, start: Column) -> Column:
        return F.reduce(matches, F.struct(start.alias("at"), empty.alias("found")), lambda seen, m: F.struct(
            (seen["at"] + m["gap"] + m["whole"]).alias("at"),
            F.concat(seen["found"], F.array(F.struct(
                (seen["at"] + m["gap"]).alias("start"), (seen["at"] + m["gap"] + m["whole"]).alias("end"), m["judged"].alias("judged"),
            ))).alias("found"),
        ), lambda seen: seen["found"])

    def cut(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / TOGETHER).cast("int")),
                           lambda i: F.slice(matches, i * TOGETHER + 1, TOGETHER))

    def starts(parts: Column) -> Column:
        """Where each part of the matches starts, and the last one ends."""
        return F.reduce(parts, F.array(F.lit(0)), lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + F.reduce(
            part, F.lit(0), lambda total, m: total + m["gap"] + m["whole"]))))

    matches = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), judged.alias("judged"))
    walked = _once(matches, lambda all_matches: _once(cut(all_matches), lambda parts: F.flatten(
        F.zip_with(parts, F.slice(starts(parts), F.lit(1), F.size(parts)), walk))))
    kept = F.transform(F.filter(walked, lambda m: m["judged"] >= least), lambda m: F.struct(m["start"], m["end"]))
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """All credential spans of every text: ``id``, ``strong`` and ``linked`` (arrays of start, rank, end, kind).

    Strong patterns are always reported.  Identifiers, endpoints and short secrets are common in
    harmless text, so each is reported only if a part that completes it (``COMPLETED_BY``) stands at
    most ``reach`` characters away.  That is an interval join: positions are cut into bins of ``reach`` characters,
    counterparts are reduced to their outermost positions per bin, and each weak part looks at the
    bins it can reach, so a text full of parts makes no pairs.

    One row comes back for each input row; a null text counts as empty; repeated ids are searched
    separately; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for kind, pattern, group, least in STRONG:
        own = own.withColumn(kind, spans(text, pattern, group, least))
    weak_secrets = [(kind, pattern) for kind, pattern, role in WEAK if role in SECRETS]
    for kind, pattern in weak_secrets:
        own = own.withColumn(kind, spans(text, pattern))
    secret = F.greatest(*(F.size(kind) for kind, *_ in (*STRONG, *weak_secrets))) > 0
    for kind, pattern, role in WEAK:
        if role not in SECRETS:  # without a secret in the text nothing can complete them
            own = own.withColumn(kind, F.when(secret, spans(text, pattern)).otherwise(F.array()))
    # one search of the texts; what follows reads positions only
    own = saved(own.drop("text").withColumn("row", F.monotonically_increasing_id()), "secret-spans")

    def listed(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind")))

    def part(rank: int, kind: str, role: str, weak: bool) -> Column:
        return F.transform(listed(rank, kind), lambda s: F.struct(s.alias("span"), F.lit(role).alias("role"), F.lit(weak).alias("weak")))

    strong = F.sort_array(F.concat(*(listed(i, kind) for i, (kind, *_) in enumerate(STRONG))))
    parts = own.select("row", F.explode_outer(F.concat(
        *(part(i, kind, "secret", False) for i, (kind, *_) in enumerate(STRONG)),
        *(part(len(STRONG) + i, kind, role, True) for i, (kind, _, role) in enumerate(WEAK)),
    )).alias("p")).where("p IS NOT NULL").select("row", "p.*")
    counterparts = parts.select(
        "row", "role", "span", F.explode(F.sequence(F.floor(F.col("span.start") / reach), F.floor(F.col("span.end") / reach))).alias("bin")
    ).groupBy("row", "role", "bin").agg(F.min("span.start").alias("first"), F.max("span.end").alias("last"))
    completing = F.create_map(*(F.lit(x) for role, others in COMPLETED_BY.items() for x in (role, list(others))))
    linked = parts.where("weak").select("row", "span", F.explode(completing[F.col("role")]).alias("role")).select(
        "row", "role", "span",
        F.explode(F.sequence(F.floor((F.col("span.start") - reach) / reach), F.floor((F.col("span.end") + reach) / reach))).alias("bin"),
    ).join(counterparts, ["row", "role", "bin"]).where(
        (F.col("first") <= F.col("span.end") + reach) & (F.col("last") >= F.col("span.start") - reach)
    ).groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("linked"))
    return own.withColumn("strong", strong).join(linked, "row", "left").select(
        "id", "strong", F.coalesce("linked", F.array().cast(linked.schema["linked"].dataType)).alias("linked")
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents in which no credential is found, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated.  Null and empty texts stay.
    """
    found = find_secrets(docs.select(row_key().alias("key"), "text"), "key").where((F.size("strong") > 0) | (F.size("linked") > 0))
    return filter_by_key(docs, found.select("id"), keep=False)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret scan job: counts of the strong kinds, a digest of their spans, and all spans, for every document."""

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), *(count(kind) for kind, *_ in STRONG),
        F.sha2(joined(F.col("strong")), 256).alias("base_sha256"),
        joined(F.sort_array(F.concat("strong", "linked"))).alias("spans"),
    )
