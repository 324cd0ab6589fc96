"""Allow and block URLs by a rule list of hosts and path prefixes.

Every URL is expanded into the expressions that a rule could name: each suffix of its
host joined with each prefix of its path. Expressions meet rules in an equi-join on a
short hash prefix; the full digest then confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import UPPER, table

RULES = """
SELECT * FROM VALUES
    ('allow', 'org', '/'),
    ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'),
    ('block', 'com', '/de/')
AS rules(action, host, path)
"""
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def filter_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (a column ``url``, any others) with host, path, rule and verdict.

    ``rules`` has action, host and path (starting with ``/``). A rule fits its host and
    all subdomains where the URL's path starts with the rule's. The longest fitting rule
    decides, ``block`` before ``allow`` between equals; without one, ``default`` does and
    rule is null. A null URL, or one without ``://``, has an empty host and path. Only the
    rules' number of host labels and their distinct path lengths come to the driver.
    """
    known = (rules.select("action", F.col("host").alias("_rhost"), F.col("path").alias("_rpath"))
             .where("action is not null and _rhost is not null and _rpath is not null"))
    shape = known.agg(F.max(F.size(F.split("_rhost", r"\."))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("_rpath"))).alias("lengths")).first()
    parts = urls.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not shape["labels"]:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    suffixes = F.expr(f"""transform(sequence(1, least(size(split(host, '[.]')), {shape["labels"]})),
                                    n -> substring_index(host, '.', -n))""")
    lengths = F.filter(F.array(*[F.lit(n) for n in shape["lengths"]]), lambda n: n <= F.length("path"))
    expressions = (parts.where("host <> ''").select("host", "path").distinct()
                   .withColumn("_suffix", F.explode(suffixes)).withColumn("_length", F.explode(lengths))
                   .withColumn("_full", _digest(F.col("_suffix"), F.expr("left(path, _length)"))))
    known = known.withColumn("_rfull", _digest(F.col("_rhost"), F.col("_rpath")))
    short = lambda c: F.substring(c, 1, PREFIX_DIGITS)
    rule = F.concat("_rhost", "_rpath")
    best = (expressions.join(known, (short("_full") == short("_rfull")) & (F.col("_full") == F.col("_rfull")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("n"), F.col("action"), rule.alias("rule"))).alias("_best")))
    return (parts.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.action", F.lit(default))})
            .drop("_best"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, judged by their URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, spark.sql(RULES)).select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts for the rules above, stated row by row.
PAGE_VERDICTS_SQL = """
WITH rules(action, host, path) AS (VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
    SELECT page_id, url,
        coalesce(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
        coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT p.page_id, p.host, p.path, r.rule, coalesce(r.action, 'allow') AS verdict
FROM parts p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.action FROM rules r
    WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC, r.action DESC LIMIT 1) r ON true
"""
