"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the beginning of a path.  It fits that host and all its subdomains; of
the rules that fit a URL the longest wins, and a default verdict stands where none fits.

Hosts are written with their labels reversed, followed by the path: every rule is then the
beginning of the keys it covers, that is an interval of the sorted keys, and any two intervals
are nested or apart.  A URL has a key for each host above it that has rules.  Rules and keys are
sorted together and swept in order.  Each rule brings along the stack of rules it lies in, so
the latest rule before a key knows every rule that can still be open there, and the innermost
open one is the longest that fits.  The sweep runs in ranges; what is open at the start of a
range comes from the last rule of the ranges before it.

Each distinct URL is swept once, so a URL that many pages share costs nothing extra.  A null URL
or one without ``://`` has an empty host and path, which no rule fits.  Of rules with the same host
and path, block wins.  Rules with a null part are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.llm.common import stored
from revline.operators.base import sized_broadcast

PARTS = r"^([^/?#]*)([^?#]*)"
# Stands between host and path in a key; neither can contain it.
END_OF_HOST = "#"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL."""
    start = F.position(F.lit("://"), url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, PARTS, 2), F.lit(""))


def _labels(host: Column | str) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``site, key, stack`` for every rule: the rules it lies in, outermost first, and itself."""
    rules = (rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("site", F.array_join(_labels("host"), ".")))
    lengths = rules.groupBy("site").agg(F.collect_set(F.length("path")).alias("lengths"))
    outer = rules.select("site", F.col("path").alias("start"), F.struct(
        F.concat("site", F.lit(END_OF_HOST), "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict").alias("entry"))
    starts = rules.join(lengths, "site").select("site", "path", F.explode("lengths").alias("n")).filter(
        F.col("n") <= F.length("path")).withColumn("start", F.substring("path", F.lit(1), F.col("n")))
    return (starts.join(outer, ["site", "start"]).groupBy("site", "path").agg(F.sort_array(F.collect_list("entry")).alias("stack"))
            .select("site", F.concat("site", F.lit(END_OF_HOST), "path").alias("key"), "stack"))


def match_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of the longest rule for each row of distinct ``host, path`` that has one."""
    stacks = stored(rule_stacks(rules), "url-rules")
    sites = F.transform(F.sequence(F.lit(1), F.size(_labels("host"))),
                        lambda i: F.array_join(F.slice(_labels("host"), F.lit(1), i), "."))
    probes = (urls.withColumn("site", F.explode(sites))
              .join(sized_broadcast(stacks.select("site").distinct()), "site", "left_semi")
              .select(F.concat("site", F.lit(END_OF_HOST), "path").alias("key"), F.lit(1).alias("turn"), "host", "path"))
    events = probes.unionByName(stacks.select("key", F.lit(0).alias("turn"), "stack"), allowMissingColumns=True)
    order = ["key", "turn", "host", "path"]
    ranges = stored(events.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "url-ranges")

    # One row per range: the stack that is open when it begins.
    ends = ranges.groupBy("range").agg(F.max_by("stack", F.when(F.col("turn") == 0, F.col("key"))).alias("end"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("range", F.last("end", ignorenulls=True).over(before).alias("carried"))

    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranges.withColumn("latest", F.last("stack", ignorenulls=True).over(so_far)).filter("turn = 1").join(
        sized_broadcast(carried), "range")
    still_open = F.filter(F.coalesce("latest", "carried"), lambda r: F.startswith(F.col("key"), r["key"]))
    innermost = swept.withColumn("hit", F.get(F.reverse(still_open), F.lit(0))).filter("hit is not null")
    best = F.max_by("hit", F.struct(F.length("hit.rule"), F.instr("hit.key", END_OF_HOST), "hit.verdict"))
    return innermost.groupBy("host", "path").agg(best.alias("hit")).select("host", "path", "hit.rule", "hit.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    matched = match_urls(parts.select("host", "path").distinct(), rules)
    return parts.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
