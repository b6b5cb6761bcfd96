"""Block or allow urls: by a list of rules, and by rules mined from the listed urls.

A listed rule names a host and the start of a path.  It fits the host and all
its subdomains, and the longest that fits decides.  Urls that no listed rule
fits are judged by association rules: FP-growth finds token combinations that
are frequent among the labelled urls and nearly always carry the same verdict.
Each mined rule is kept in an inverted index under its rarest token, so a url
only meets rules with which it shares that token.
"""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.llm.common import lower_ascii, saved, whole_text
from syncweave.operators.joins import broadcast_if_small
from syncweave.sources.local import local_rows

ALLOW, BLOCK = "allow", "block"
# A token combination counts from this share of the labelled urls on, and from this number.
SUPPORT, LEAST_URLS = 0.001, 20
CONFIDENCE = 0.8

MINED = T.StructType(
    [
        T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("least", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("support", T.DoubleType()),
    ]
)


def host(url: str | Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z in lower case."""
    return lower_ascii(F.regexp_extract(whole_text(url), r"://([^/?#]*)", 1))


def path(url: str | Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(whole_text(url), r"://[^/?#]*([^?#]*)", 1)


def tokens(url: str | Column) -> Column:
    """The distinct labels of the host and words of the path, each tagged with where it stands."""
    labels = F.transform(F.split(host(url), r"\."), lambda label: F.concat(F.lit("host "), label))
    words = F.regexp_extract_all(F.lower(path(url)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.concat(F.filter(labels, lambda t: t != "host "), F.transform(words, lambda w: F.concat(F.lit("path "), w))))


def _domains(name: Column) -> Column:
    """A host and all domains above it."""
    labels = F.array(F.split(name, r"\."))
    above = F.transform(labels, lambda l: F.transform(l, lambda _, i: F.array_join(F.slice(l, i + 1, F.size(l)), ".")))
    return above[0]


def listed(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each url that a rule (host, path, verdict) fits.

    ``urls`` holds distinct urls.  The longest rule wins; of two verdicts for
    the same rule, block.
    """
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict").distinct()
    parts = urls.select("url", path("url").alias("path"), F.explode(_domains(host("url"))).alias("domain"))
    fitting = parts.join(broadcast_if_small(rules), "domain").where(F.startswith("path", "start"))
    rule = F.concat("domain", "start")
    longest = F.max(F.struct(F.char_length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("of")
    return fitting.groupBy("url").agg(longest).select("url", "of.rule", "of.verdict")


def _transactions(labelled: DataFrame, least: float) -> DataFrame:
    """(url, verdict, tokens): the frequent tokens of each url.

    Tokens that stand on exactly the same urls count as the first of them;
    else a long address that many urls share would make a rule of each of its
    parts' combinations.
    """
    held = labelled.select("url", "verdict", F.explode(tokens("url")).alias("token"))
    same = ["urls", "which"]
    on = held.groupBy("token").agg(F.count(F.lit(1)).alias("urls"), F.bit_xor(F.xxhash64("url")).alias("which"))
    first = on.where(F.col("urls") >= least).groupBy(*same).agg(F.min("token").alias("token"))
    item = F.struct("urls", "token")
    return held.join(broadcast_if_small(first.select("token", "urls")), "token").groupBy("url", "verdict").agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda i: i["token"]).alias("tokens")
    )


def mine_rules(
    labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, least_urls: int = LEAST_URLS
) -> DataFrame:
    """Association rules (tokens, least, verdict, confidence, support) from labelled urls (url, verdict).

    ``least`` is a rule's rarest token.  A rule is left out when one of its
    tokens can go without loss of confidence.  Urls count once each; too few of
    them give no rules.
    """
    labelled = saved(labelled.dropDuplicates(["url"]), "labelled-urls")
    count = labelled.count()
    least = max(least_urls, support * count)
    if count < least:
        return local_rows(labelled.sparkSession, [], MINED)
    transactions = saved(_transactions(labelled, least), "url-tokens")
    verdict = F.concat(F.lit("verdict "), "verdict")
    baskets = transactions.select(F.array_append("tokens", verdict).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=least / count, minConfidence=confidence).fit(baskets).associationRules
    label = F.get("consequent", F.lit(0))
    rules = found.where(F.startswith(label, F.lit("verdict "))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(label, 9, 100).alias("verdict"), "confidence", "support"
    )
    rules = saved(rules, "mined-rules")

    # Each rule with one token taken out, where a rule of that form is as sure.
    shorter = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("out"))
    shorter = shorter.withColumn("rest", F.array_remove("tokens", F.col("out")))
    surest = rules.select(F.col("tokens").alias("rest"), "verdict", F.col("confidence").alias("as_sure"))
    needless = shorter.join(surest, ["rest", "verdict"]).where("as_sure >= confidence").select("tokens", "verdict")
    kept = rules.join(needless.distinct(), ["tokens", "verdict"], "left_anti")

    urls_with = transactions.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarest = kept.select("tokens", "verdict", F.explode("tokens").alias("token")).join(broadcast_if_small(urls_with), "token")
    rarest = rarest.groupBy("tokens", "verdict").agg(F.min_by("token", F.struct("urls", "token")).alias("least"))
    return saved(kept.join(rarest, ["tokens", "verdict"]).select(*MINED.names), "url-rules")


def judged(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """(url, verdict) for each distinct url that a mined rule fits; the surest rule wins, then the best supported."""
    held = urls.select("url", tokens("url").alias("held")).select("url", "held", F.explode("held").alias("least"))
    fitting = held.join(broadcast_if_small(mined), "least").where(F.size(F.array_except("tokens", "held")) == 0)
    return fitting.groupBy("url").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("verdict"))


def with_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rule`` is the listed rule that decides, or null.  Then the rules mined
    from the listed urls decide, and where none fits, the url is allowed.  A
    null url, or one without ``://``, has an empty host and path.  Columns of
    the four names are replaced.
    """
    urls = saved(pages.select(whole_text(url).alias("url")).distinct(), "urls")
    by_list = saved(listed(urls, rules), "listed-urls")
    rest = urls.join(by_list, "url", "left_anti")
    by_mining = judged(rest, mine_rules(by_list.select("url", "verdict"))).select("url", F.lit(None).cast("string").alias("rule"), "verdict")
    verdicts = by_list.unionByName(by_mining).select(F.col("url").alias("_url"), F.struct("rule", "verdict").alias("_by"))
    joined = pages.join(verdicts, whole_text(url) == F.col("_url"), "left")
    return joined.withColumns(
        {
            "host": host(url),
            "path": path(url),
            "rule": F.col("_by.rule"),
            "verdict": F.coalesce("_by.verdict", F.lit(ALLOW)),
        }
    ).drop("_url", "_by")
