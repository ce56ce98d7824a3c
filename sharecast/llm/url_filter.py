"""URL filtering: hand-written rules first, learned path templates for the rest.

Rules name a host and a path prefix (``example.org/es/``) and hold for the host and all its
subdomains; the longest rule that fits decides. URLs that no rule covers are judged by a
tree of path templates per host. Walking down the path, a segment keeps its own branch only
where it is frequent and its share of blocked pages differs from its siblings'; all other
segments (ids, dates, titles, branches that behave alike) merge into ``*``. A template is
blocked when the smoothed share of blocked pages among its labelled pages is high.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.sources.tables import checkpoint, read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null URLs and those without it."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """Host (with any port), A-Z in lower case; empty where there is none."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Path with its leading slash, without query and fragment; empty where there is none."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.

    The rules become one expression tried from the longest down, which suits lists kept by
    hand (up to some hundreds)."""
    first = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, prefix = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + prefix)
        first = F.when(fits, F.lit(rule)).otherwise(first)
    return first


def path_templates(urls: DataFrame, depth: int = 3, min_rows: int = 20,
                   z: float = 2.58) -> DataFrame:
    """Add ``template`` to rows of host, path and ``blocked`` (true, false or null: no label).

    Paths are followed for ``depth`` segments, and further down as long as a template still
    has pages of both labels that could be told apart. A segment keeps its own branch if
    at least ``min_rows`` labelled rows go through it and their blocked share differs from
    that of its siblings by more than ``z`` standard errors."""
    rows = urls.withColumns({"template": F.col("host"),
                             "_segments": F.split(F.substring("path", 2, 1 << 30), "/")})
    for level in count():
        segment = F.get("_segments", F.lit(level))
        if level >= depth and (rows.where(segment.isNotNull()).groupBy("template")
                               .agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("b"))
                               .where((F.col("n") > min_rows) & (F.col("b") > 0) & (F.col("b") < F.col("n"))).isEmpty()):
            break
        rows = checkpoint(rows.withColumn("_segment", segment))
        branches = rows.where("_segment is not null").groupBy("template", "_segment").agg(
            F.count("blocked").alias("n"), F.count_if("blocked").alias("b"))
        parents = branches.groupBy("template").agg(F.sum("n").alias("all_n"),
                                                   F.sum("b").alias("all_b"))
        rest_n = F.col("all_n") - F.col("n")
        share, rest = F.try_divide(F.col("b"), F.col("n")), F.try_divide(F.col("all_b") - F.col("b"), rest_n)
        pooled = F.try_divide(F.col("all_b"), F.col("all_n"))
        error = F.sqrt(pooled * (1 - pooled) * F.try_divide(F.col("all_n"), F.col("n") * rest_n))
        own = (branches.where(F.col("n") >= min_rows).join(parents, "template")
               .where(rest_n > 0).where(F.abs(share - rest) > z * error)
               .select("template", "_segment", F.lit(True).alias("_own")))
        step = F.when(F.col("_own"), F.col("_segment")).otherwise(F.lit("*"))
        rows = (rows.join(own, ["template", "_segment"], "left")
                .withColumn("template", F.when(F.col("_segment").isNull(), F.col("template"))
                            .otherwise(F.concat_ws("/", "template", step)))
                .drop("_own", "_segment"))
    return checkpoint(rows.drop("_segments"))


def template_purity(rows: DataFrame, weight: float = 5.0) -> DataFrame:
    """``template`` and ``blocked_share``, smoothed towards its host's and the overall share.

    Each level counts as ``weight`` labelled rows for the level below it, so a template
    without labels has its host's share, and a host without labels the overall one."""
    leaves = rows.groupBy("host", "template").agg(F.count("blocked").alias("n"),
                                                  F.count_if("blocked").alias("b"))
    total = rows.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    hosts = leaves.groupBy("host").agg(
        ((F.sum("b") + weight * total) / (F.sum("n") + weight)).alias("host_share"))
    return leaves.join(hosts, "host").select(
        "template", ((F.col("b") + weight * F.col("host_share")) / (F.col("n") + weight))
        .alias("blocked_share"))


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
                url: str = "url", max_blocked_share: float = 0.7) -> DataFrame:
    """Judge every URL: id, host, path, rule, template, blocked_share and verdict.

    One row per input row, repeated ids included; other columns are left out. URLs that a
    rule decides are the labels from which the templates of the others learn. Null URLs and
    those without ``://`` have empty host and path and share one template."""
    u = F.col(url)
    parts = pages.select(F.col(id_col), url_host(u).alias("host"), url_path(u).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    says = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        says = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(says)
    rows = path_templates(ruled.withColumn("blocked", says == "block"))
    learned = F.when(F.col("blocked_share") > max_blocked_share, "block").otherwise("allow")
    return (rows.join(template_purity(rows), "template", "left")
            .select(id_col, "host", "path", "rule", "template", "blocked_share",
                    F.coalesce(says, learned).alias("verdict")))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
