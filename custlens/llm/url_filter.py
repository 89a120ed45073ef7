"""URL filtering by host and path rules, found through each rule's rarest literal token.

A URL is cut at the dots and slashes of its host and path. Each rule waits
under the one of its own tokens that the fewest URLs hold, so most URLs fetch no rule at
all, and only the fetched ones run their regular expression. The index is one array that
every task holds; URLs are judged row by row without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.scalars import attach_row
from custlens.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CUTS = "[./]"  # what stands between the tokens of URLs and rules
MAX_RULES = 1_000_000  # bounds the index that each task holds


@dataclass(frozen=True)
class Rule:
    """Applies to `host` and its subdomains where the path starts with `path`."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"^(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """The pattern's literal tokens that stand whole in every fitting URL ('' stands in all)."""
        whole = re.split(_CUTS, self.path)[1:-1]  # the last token may be only a beginning
        return sorted({t for t in [*self.host.split("."), *whole] if t}) or [""]


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id,
         CASE WHEN instr(url, '://') > 0 THEN regexp_extract(substr(url, instr(url, '://') + 3), '^([^/?#]*)([^?#]*)', 1) ELSE '' END AS h,
         CASE WHEN instr(url, '://') > 0 THEN regexp_extract(substr(url, instr(url, '://') + 3), '^([^/?#]*)([^?#]*)', 2) ELSE '' END AS path
  FROM pages),
judged AS (
  SELECT page_id, translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts),
named AS (
  SELECT *, CASE
    WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/' END AS rule
  FROM judged)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM named
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no '://'."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule_index(urls: DataFrame, rules: list[Rule], slots: int) -> DataFrame:
    """One row, `__index`: the rules in `slots` lists by the hash of their rarest token. urls: column tokens."""
    spark = urls.sparkSession
    table = spark.createDataFrame(
        [(r.name, r.action, r.pattern, len(r.name), r.tokens) for r in rules],
        "name string, action string, pattern string, size int, tokens array<string>",
    )
    tokens = table.select("name", "action", "pattern", "size", F.explode("tokens").alias("token"))
    known = F.broadcast(tokens.select("token").distinct())
    seen = urls.select(F.explode("tokens").alias("token")).join(known, "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarest = tokens.join(seen, "token", "left").groupBy("name", "action", "pattern", "size").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), F.col("token"))).alias("rare")
    )
    entry = F.struct(F.col("rare.token").alias("token"), "pattern", "size", "action", "name")
    lists = rarest.groupBy(_slot(F.col("rare.token"), slots).alias("id")).agg(F.collect_list(entry).alias("rules"))
    all_slots = spark.range(slots).select(F.col("id").cast("int").alias("id")).join(lists, "id", "left").select(
        "id", F.coalesce("rules", F.array()).alias("rules")
    )
    return all_slots.agg(F.array_sort(F.collect_list(F.struct("id", "rules"))).alias("s")).select(F.col("s.rules").alias("__index"))


def _slot(token: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(slots)).cast("int")


def judge_urls(df: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict: the longest fitting rule decides, else `default`.

    Of two equal rules with different actions the later name of the action wins ("block"
    over "allow"). Null URLs and URLs without a scheme have an empty host and path and fit
    no rule. Columns of the input named like the added ones are replaced. The rules are a
    list that the caller holds, of at most MAX_RULES.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules, not {len(rules)}")
    host, path = host_and_path(F.col(url))
    df = df.withColumns({"host": host, "path": path})
    target = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.split(target, _CUTS), F.array(F.lit(""))))
    if not rules:
        return df.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    slots = 1 << len(rules).bit_length()
    # A projection with one more value in reach: the right side is a single row.
    indexed = attach_row(df, _rule_index(df.select(tokens.alias("tokens")), rules, slots))
    fetched = F.flatten(
        F.transform(tokens, lambda t: F.filter(F.get("__index", _slot(t, slots)), lambda r: r["token"] == t))
    )
    fitting = F.filter(F.array_compact(fetched), lambda r: F.rlike(target, r["pattern"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["size"].alias("size"), r["action"].alias("action"), r["name"].alias("name"))))
    return indexed.select(*df.columns, best.alias("__best")).withColumns(
        {"rule": F.col("__best.name"), "verdict": F.coalesce("__best.action", F.lit(default))}
    ).drop("__best")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under the standing rules."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), RULES).select("page_id", "host", "path", "rule", "verdict")
