"""Filtering URLs by rules and by character language models of accepted and rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import saved
from eventide.sources.tables import read_table

# Decisions for hosts with all their subdomains, and for paths below them.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters that a model of order 0 takes as equally likely before it has seen any.
_ALPHABET = 64


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query and fragment; both empty for null or a URL without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its decision; null if none does. Of equal ones the first wins."""
    rule = decision = F.lit(None).cast("string")
    for verdict, text in sorted(reversed(rules), key=lambda r: len(r[1])):  # the last one tested first wins
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule, decision = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(decision)
    return rule, decision


def _grams(urls: DataFrame, order: int, *columns: str) -> DataFrame:
    """Every character of ``symbols`` with the ``order`` characters before it."""
    padded = F.concat(F.lit("^" * order), "symbols", F.lit("$"))
    starts = F.sequence(F.lit(1), F.length("symbols") + 1)
    grams = F.transform(starts, lambda i: F.substr(padded, i, F.lit(order + 1)))
    return urls.select(*columns, F.explode(grams).alias("gram"))


def gram_ratios(urls: DataFrame, order: int = 3) -> DataFrame:
    """For every run of ``order`` + 1 characters, how much likelier accepted URLs end it so than rejected ones.

    ``urls`` has ``symbols`` and ``accepted`` (null: of neither kind, but to be
    scored). Both models mix all context lengths up to ``order``: a context's
    own counts weigh by how often it was seen, and the next shorter context by
    how many different characters followed it (Witten-Bell smoothing). Returns
    ``gram`` and ``ratio``, the difference of natural logarithms.
    """
    yes, no = F.sum(F.when(F.col("accepted"), 1).otherwise(0)), F.sum(F.when(~F.col("accepted"), 1).otherwise(0))
    levels = [saved(_grams(urls, order, "accepted").groupBy("gram").agg(yes.alias("yes"), no.alias("no")))]
    for length in range(order, 0, -1):  # a shorter run is counted from the longer ones
        levels.append(levels[-1].groupBy(F.expr(f"right(gram, {length})").alias("gram")).agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no")))
    kinds, below = ("yes", "no"), None
    for length, level in enumerate(reversed(levels), 1):
        context = F.expr(f"left(gram, {length - 1})")
        seen = level.groupBy(context.alias("context")).agg(
            *(F.sum(k).alias(f"{k}_seen") for k in kinds), *(F.count(F.when(F.col(k) > 0, 1)).alias(f"{k}_kinds") for k in kinds))
        level = level.withColumn("context", context).join(seen, "context")
        if below is None:
            level = level.withColumns({f"{k}_shorter": F.lit(1 / _ALPHABET) for k in kinds})
        else:
            shorter = below.select(F.col("gram").alias("ending"), *(F.col(f"{k}_chance").alias(f"{k}_shorter") for k in kinds))
            level = level.join(shorter, F.expr(f"right(gram, {length - 1})") == F.col("ending"))
        below = level.select("gram", *(
            F.when(F.col(f"{k}_seen") == 0, F.col(f"{k}_shorter")).otherwise(
                (F.col(k) + F.col(f"{k}_kinds") * F.col(f"{k}_shorter")) / (F.col(f"{k}_seen") + F.col(f"{k}_kinds"))
            ).alias(f"{k}_chance") for k in kinds))
    return below.select("gram", (F.log("yes_chance") - F.log("no_chance")).alias("ratio"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[tuple[str, str], ...] = RULES, order: int = 3) -> DataFrame:
    """Allow or block each URL: by the longest rule that fits, else by the language models.

    The URLs that rules decide teach the models, but for a fifth that calibrates
    the threshold: it lies where both kinds of them go wrong equally often, if
    their ratios per character are normally distributed. If one kind is missing,
    URLs without a rule are allowed. Digits count as one character, and host
    and path are what is modelled. Returns ``id_col``, ``host``, ``path``,
    ``rule``, ``verdict`` and ``ratio``. Rows that repeat an id stay apart.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), F.xxhash64(id_col, url_col).alias("row"), host.alias("host"), path.alias("path"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), decision.alias("decision"),
                         F.regexp_replace(F.concat("host", "path"), "[0-9]", "0").alias("symbols"))
    calibrates = F.pmod("row", F.lit(5)) == 0
    taught = ruled.select("symbols", F.when(~calibrates, F.col("decision") == "allow").alias("accepted"))
    scores = saved(_grams(ruled, order, "row").join(gram_ratios(taught, order), "gram").groupBy("row").agg(
        F.avg("ratio").alias("ratio")))
    judged = ruled.join(scores, "row")

    held = {r.decision: r for r in judged.filter(calibrates & F.col("decision").isNotNull()).groupBy("decision").agg(
        F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("spread")).collect()}
    threshold = float("-inf")
    if len(held) == 2:
        good, bad = held["allow"], held["block"]
        spread = good.spread + bad.spread
        threshold = (good.mean * bad.spread + bad.mean * good.spread) / spread if spread else (good.mean + bad.mean) / 2
    by_model = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return judged.select(id_col, "host", "path", "rule", F.coalesce("decision", by_model).alias("verdict"), "ratio")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, tables, "pages"))
