"""Rule tables: upload waits and torrent rules that users edit as data, without a change of code.

A rule has ``rule_id``, ``kind`` and ``priority``, and as its kind needs them, a ``keyword``, an upper bound
``up_to_bytes`` and an ``amount``. Keywords are case-sensitive substrings. They may be many, so texts are not tested
against each of them: every keyword is known by one short piece of itself, texts are cut into all pieces of that
length, and only where the pieces meet is the whole keyword looked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("group_wait", "size_wait", "min_seeding", "dead_message")
#: Characters of the piece that a keyword is known by; shorter keywords are their own piece.
PIECE = 4
#: Leading bits that numbers in one bucket of the band search share. There are at most 64 x 64 buckets.
LEADING = 7


def void_reason(rules: DataFrame) -> Column:
    """Why a rule can't be applied, or null."""
    keyword, amount = rules["keyword"], rules["amount"]
    return (F.when(~rules["kind"].isin(*KINDS) | rules["kind"].isNull(), "unknown kind")
            .when((rules["kind"] != "size_wait") & (F.coalesce(keyword, F.lit("")) == ""), "no keyword")
            .when((rules["kind"] != "dead_message") & (F.coalesce(amount, F.lit(-1)) < 0), "no amount"))


def void_rules(rules: DataFrame) -> DataFrame:
    """The rules that are left out wherever rules are applied, with the ``reason``."""
    return rules.select("*", void_reason(rules).alias("reason")).filter("reason IS NOT NULL")


def rules_of(rules: DataFrame, kind: str) -> DataFrame:
    return rules.filter((rules["kind"] == kind) & void_reason(rules).isNull())


def _pieces(text: Column, length: int) -> Column:
    """All substrings of one length, each once."""
    places = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.when(F.length(text) >= length, F.array_distinct(F.transform(places, lambda i: F.substring(text, i, length))))


def keyword_hits(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """The pairs of ``texts(text)`` and ``keywords(keyword, …)``, both distinct, where the text contains the keyword."""
    length = F.least(F.length("keyword"), F.lit(PIECE))
    own = F.explode(F.transform(F.sequence(F.lit(1), F.length("keyword") - length + 1), lambda i: F.substring(F.col("keyword"), i, length)))
    pieces = keywords.select("keyword", own.alias("piece"))
    rare = pieces.join(pieces.groupBy("piece").count(), "piece").groupBy("keyword").agg(F.min(F.struct("count", "piece"))["piece"].alias("piece"))
    known = keywords.join(rare, "keyword").checkpoint()
    lengths = [r[0] for r in known.select(F.length("piece")).distinct().collect()]  # at most PIECE numbers
    if not lengths:
        return texts.crossJoin(known.drop("piece").limit(0))
    cut = F.explode(F.array_distinct(F.flatten(F.array_compact(F.array(*[_pieces(F.col("text"), n) for n in sorted(lengths)])))))
    return texts.select("text", cut.alias("piece")).join(known, "piece").filter(F.col("text").contains(F.col("keyword"))).drop("piece")


def group_waits(names: DataFrame, rules: DataFrame) -> DataFrame:
    """``text``, ``keyword`` and ``amount`` of the first rule, by priority and then id, whose keyword each name contains."""
    first = rules_of(rules, "group_wait").groupBy("keyword").agg(F.min(F.struct("priority", "rule_id", "amount")).alias("rule"))
    hits = keyword_hits(names.select(F.col("name").alias("text")).dropna().distinct(), first)
    best = hits.groupBy("text").agg(F.min(F.struct("rule.priority", "rule.rule_id", "keyword", "rule.amount")).alias("best"))
    return best.select("text", "best.keyword", "best.amount")


def check_bands(rules: DataFrame) -> None:
    """Raise ``ValueError`` unless the size bands cover every size exactly once: distinct bounds, the last one open."""
    bands = rules_of(rules, "size_wait").groupBy("up_to_bytes").count()
    doubled = bands.filter("count > 1").orderBy("up_to_bytes").limit(5).collect()
    if doubled:
        raise ValueError(f"size bands overlap: several end at {[r['up_to_bytes'] for r in doubled]}")
    if bands.filter("up_to_bytes IS NULL").isEmpty():
        raise ValueError("size bands leave a gap: none is open at the top")


def _bucket(value: Column) -> Column:
    """Numbers with the same length in bits and the same leading bits share a bucket; buckets keep the order of numbers."""
    bits = F.when(value <= 0, 0).otherwise(F.length(F.bin(value)))
    kept = F.greatest(bits - LEADING, F.lit(0))
    return bits * (1 << LEADING) + F.when(value <= 0, 0).otherwise(F.call_function("shiftright", value, kept))


def size_waits(sizes: DataFrame, rules: DataFrame) -> DataFrame:
    """``basis_bytes`` and ``amount``: for each distinct size the wait of the least upper bound that holds it.

    Of rules with one bound, the first by priority and id counts. Sizes beyond all bounds get no row. A size looks for
    its bound in its own bucket; if there is none, the least bound of the next filled bucket is right.
    """
    order = F.struct("priority", "rule_id", "amount")
    bands = rules_of(rules, "size_wait").groupBy(F.coalesce("up_to_bytes", F.lit(2**63 - 1)).alias("bound")).agg(
        F.min(order)["amount"].alias("amount")).withColumn("bucket", _bucket(F.col("bound"))).checkpoint()
    starts = bands.groupBy("bucket").agg(F.min("bound").alias("least"))  # at most one row per bucket
    ranges = starts.select(F.lag("bucket", 1, -1).over(Window.orderBy("bucket")).alias("after"), F.col("bucket").alias("upto"), "least")
    given = sizes.select("basis_bytes").dropna().distinct().withColumn("bucket", _bucket(F.col("basis_bytes")))
    own = given.join(bands.select("bucket", "bound"), "bucket").filter("bound >= basis_bytes").groupBy("basis_bytes").agg(F.min("bound").alias("own"))
    later = given.join(F.broadcast(ranges), (F.col("bucket") >= F.col("after")) & (F.col("bucket") < F.col("upto")), "left")
    bound = later.join(own, "basis_bytes", "left").select("basis_bytes", F.coalesce("own", "least").alias("bound"))
    return bound.join(bands.select("bound", "amount"), "bound").select("basis_bytes", "amount")


def seeding_days(torrents: DataFrame, rules: DataFrame) -> DataFrame:
    """``hash`` and ``days``: the longest minimum seeding time of the rules whose keyword the tracker or magnet link contains."""
    longest = rules_of(rules, "min_seeding").groupBy("keyword").agg(F.max("amount").alias("days"))
    links = torrents.select("hash", F.explode(F.array("tracker", "magnet_uri")).alias("text")).dropna()
    return links.join(keyword_hits(links.select("text").distinct(), longest), "text").groupBy("hash").agg(F.max("days").alias("days"))


def dead_messages(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``text`` of ``messages`` that contain a keyword of a dead torrent."""
    keywords = rules_of(rules, "dead_message").select("keyword").distinct()
    return keyword_hits(messages.select("text").dropna().distinct(), keywords).select("text").distinct()
