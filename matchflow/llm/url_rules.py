"""URL filtering by association rules: listed rules decide first, mined ones the rest.

FP-growth finds combinations of URL tokens that nearly always go with one
verdict among labelled URLs.  Rules pruned by support and confidence are
matched through an inverted index: each rule is filed under its rarest token.
Only built-in column functions and Spark's own FP-growth are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Marks the verdict among a labelled URL's tokens; no token can hold a blank.
LABEL = "verdict "


def url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    url = F.coalesce(pages[url_col], F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def listed_rule(rules: Sequence[tuple[str, str]]):
    """The longest fitting rule's struct<rule, verdict>, else null.

    ``rules`` are (verdict, host/path).  A rule fits its host and all
    subdomains if the url's path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith(F.col("path"), F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens():
    """Distinct host labels, path words and file endings of a row's host and path; digits become 0.

    Host labels carry their place from the right, so that ``com`` as a domain
    and ``com`` in a path are different tokens.
    """
    labels = F.reverse(F.split("host", r"\."))
    hosts = F.transform(labels, lambda x, i: F.concat(F.lit("h"), i.cast("string"), F.lit("="), x))
    words = F.filter(F.split(F.regexp_replace("path", r"[0-9]+", "0"), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    return F.array_distinct(F.concat(hosts, F.transform(words, lambda x: F.concat(F.lit("p="), x))))


def mine_rules(labelled: DataFrame, least_support: float = 0.001, least_confidence: float = 0.9) -> DataFrame:
    """(tokens, verdict) rows to rules: antecedent, verdict, confidence, support, and the rarest token as ``filed``.

    Both thresholds bound the number of rules whatever the number of URLs.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(LABEL))).select(
        "antecedent", F.substr(F.col("consequent")[0], F.lit(len(LABEL) + 1)).alias("verdict"), "confidence", "support"
    )
    rarest = rules.select("*", F.explode("antecedent").alias("token")).join(single, "token")
    return rarest.groupBy("antecedent", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("filed"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = "allow", least_support: float = 0.001, least_confidence: float = 0.9) -> DataFrame:
    """Every row's host, path, listed rule (or null) and verdict.

    URLs that a listed rule decides are the labelled examples.  Any other URL
    gets the verdict of its mined rule with the highest confidence (then
    support, then the longer rule; a last tie goes to ``block``), or ``default`` when none
    matches: so do null URLs, and all of them when nothing is labelled.
    Repeated rows and null ids keep their rows; an empty table gives none.
    """
    rows = url_parts(pages.select(pages[id_col].alias(id_col), pages[url_col].alias("url"))).withColumn("listed", listed_rule(rules))
    labelled = rows.where("listed is not null").select(url_tokens().alias("tokens"), F.col("listed.verdict").alias("verdict"))
    judged = rows.select(id_col, "host", "path", "listed")
    if labelled.isEmpty():
        mined = judged.select("host", "path", F.lit(None).cast("string").alias("mined")).limit(0)
    else:
        index = mine_rules(labelled, least_support, least_confidence)
        open_urls = rows.where("listed is null and host <> ''").select("host", "path").distinct().withColumn("tokens", url_tokens())
        matches = (
            open_urls.withColumn("filed", F.explode("tokens"))
            .join(index, "filed")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        )
        best = F.max(F.struct("confidence", "support", F.size("antecedent").alias("n"), "verdict")).alias("best")
        mined = matches.groupBy("host", "path").agg(best).select("host", "path", F.col("best.verdict").alias("mined"))
    return judged.join(mined, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", "mined", F.lit(default)).alias("verdict")
    )
