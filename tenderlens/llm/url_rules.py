"""Verdicts on web addresses from host rules and from mined token rules.

Host rules come first: the longest rule that fits decides. For all other
addresses, frequent-pattern mining over labelled addresses finds combinations
of address tokens that mostly mean unwanted pages. Rules are kept by number of
examples and confidence, whatever the size of the table, dropped where a shorter rule is as sure, and matched through an
index from each rule's rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.store import written

BLOCK, ALLOW = "block", "allow"
_UNWANTED = "label=block"
#: A rule's confidence must lie so many standard errors above the share of unwanted pages.
_ERRORS = 2.0


def host_of(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to '?' or '#'; else empty."""
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule 'host/path' that fits the host or a parent domain and begins the path."""
    choice = F
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + rest)
        choice = choice.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")))
    return choice if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def tokens_of(url: Column) -> Column:
    """Distinct tokens of an address: its domains, subdomain, folders, file kind and query names; numbers are left out."""
    host, path = host_of(url), path_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, -n, n), ".")))
    folders = F.transform(F.filter(F.split(path, "/"), lambda x: x.rlike(r"^[^\d.]+$")), lambda x: F.concat(F.lit("path="), x))
    kind = F.regexp_extract(path, r"\.(\w+)$", 1)
    query = F.transform(F.regexp_extract_all(F.coalesce(url.cast("string"), F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                        lambda x: F.concat(F.lit("query="), x))
    start = F.when(F.size(labels) > 2, F.array(F.concat(F.lit("start="), F.get(labels, F.lit(0))))).otherwise(F.array())
    ending = F.when(kind != "", F.array(F.concat(F.lit("kind="), kind))).otherwise(F.array())
    return F.array_sort(F.array_distinct(F.concat(domains, start, folders, ending, query)))


def surely(share: Column, count: Column) -> Column:
    """Lower end of the Wilson interval of a share seen in ``count`` examples."""
    z = _ERRORS ** 2
    spread = _ERRORS * F.sqrt(share * (1 - share) / count + z / (4 * count * count))
    return (share + z / (2 * count) - spread) / (1 + z / count)


def mine_rules(labelled: DataFrame, min_examples: int, min_confidence: float) -> DataFrame:
    """Token combinations (tokens, confidence, support) that mean unwanted pages, from (url, unwanted).

    At least ``min_examples`` unwanted pages have all tokens of a rule, and its
    confidence is surely above the share of unwanted pages among all examples.
    """
    baskets = written(labelled.where("unwanted is not null").select(F.concat(
        tokens_of(F.col("url")), F.when(F.col("unwanted"), F.array(F.lit(_UNWANTED))).otherwise(F.array())).alias("items")), "url-examples")
    total, unwanted = baskets.agg(F.count("*"), F.count_if(F.array_contains("items", _UNWANTED))).first()
    # Half an example less, as the product with the total may be rounded up.
    support = min(1.0, max(0.0, min_examples - 0.5) / max(1, total))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _UNWANTED).where(F.lit(unwanted >= min_examples)) \
        .where(surely(F.col("confidence"), F.col("support") * total / F.col("confidence")) > unwanted / max(1, total)) \
        .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    # A rule adds nothing if one with fewer of its tokens is at least as sure.
    shorter = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("as_sure"), F.explode("tokens").alias("token"))
    beaten = rules.withColumn("token", F.explode("tokens")).join(shorter, "token").where(
        (F.size("part") < F.size("tokens")) & (F.col("as_sure") >= F.col("confidence"))
        & (F.size(F.array_except("part", "tokens")) == 0)).select("tokens").distinct()
    return rules.join(beaten, "tokens", "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The token sets (tokens) that hold all tokens of some rule, each once."""
    seen = token_sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    rarest = rules.select(F.col("tokens").alias("rule"), F.explode("tokens").alias("token")).join(seen, "token") \
        .groupBy("rule").agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    return token_sets.withColumn("token", F.explode("tokens")).join(rarest, "token") \
        .where(F.size(F.array_except("rule", "tokens")) == 0).select("tokens").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, host_rules: dict[str, str],
               min_examples: int = 20, min_confidence: float = 0.5) -> DataFrame:
    """Verdict on each page's address: page_id, host, path, rule, verdict.

    ``labelled`` holds example addresses (url, unwanted). ``rule`` is the host
    rule that decided, or null where the mined rules did: 'block' if one
    matches, else 'allow'. An address without '://' or a null one has an empty
    host and path, so no host rule fits it. Repeated rows are judged alike and
    a missing page_id stays null; without labelled examples nothing is mined.
    """
    url = F.col("url")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), url).select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), tokens_of(url).alias("tokens"))
    pages = pages.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), host_rules))
    rules = mine_rules(labelled, min_examples, min_confidence)
    blocked = match_rules(pages.where("fits is null").select("tokens").distinct(), rules).withColumn("mined", F.lit(BLOCK))
    return pages.join(blocked, "tokens", "left").select(
        "page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", "mined", F.lit(ALLOW)).alias("verdict"))
