"""Urls judged by templates of their paths.

Per host, the segments of paths form a tree.  Segments that vary from page
to page become wildcards; sibling branches whose labelled urls behave alike
are merged; a template is rejected when most of its labelled urls are
blocked, after smoothing with the same template's share on all hosts.  So
labels also reach branches that have none on their own host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Levels of the tree that one plan works through.
_LEVELS_AT_ONCE = 6
_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the start of a path, such as ``example.org/news/``;
    it fits the host and all its subdomains.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fitting.append(F.when(own & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def path_shape(path: Column) -> Column:
    """The segments of a path; those with digits or over 40 characters are wildcards."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), F.lit("*")).otherwise(s))


def _with_wildcard(template: Column, level: int) -> Column:
    return F.transform(template, lambda s, i: F.when(i == level, F.lit("*")).otherwise(s))


def path_templates(
    urls: DataFrame, rare_share: float = 0.01, prior: float = 5.0
) -> DataFrame:
    """``host``, ``shape``, ``template`` and ``purity`` for every host and shape of ``urls``.

    ``urls`` has ``host``, ``shape`` and ``blocked`` (null where unlabelled).
    On every level, down to that of the longest path, a segment that holds
    less than ``rare_share`` of its parent's urls becomes a wildcard.  Labelled siblings
    merge if they lead to the same template and the share of blocked urls of
    each lies on the same side of the host's.  ``purity`` is the template's
    share of blocked urls, smoothed as if ``prior`` more urls had the share
    that the template has on all hosts; that one is smoothed likewise with the
    host's, and the host's with the table's.  A host's share counts each of
    its labelled templates once, so one large branch says little of others.
    """
    counts = urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("int")), F.lit(0)).alias("n_blocked"),
    )
    tree = counts.withColumn("template", F.col("shape")).checkpoint()
    for level in range(tree.agg(F.max(F.size("shape"))).first()[0] or 0):
        if level and level % _LEVELS_AT_ONCE == 0:
            tree = tree.checkpoint()
        parent = Window.partitionBy("host", F.slice("template", 1, level))
        branch = Window.partitionBy("host", F.slice("template", 1, level), F.get("template", F.lit(level)))
        rare = F.sum("n").over(branch) < rare_share * F.sum("n").over(parent)
        tree = tree.withColumn("__rare", rare).withColumn(
            "template",
            F.when(
                F.col("__rare") & (F.size("template") > level),
                _with_wildcard(F.col("template"), level),
            ).otherwise(F.col("template")),
        ).drop("__rare")
    # One row; the tree has one row per host and shape, far fewer than there are urls.
    overall = tree.agg(F.coalesce(F.try_divide(F.sum("n_blocked"), F.sum("labelled")), F.lit(0.0)).alias("__all"))
    # Aggregated and joined, since a common template may occur on every host.
    everywhere = tree.where("labelled > 0").groupBy("template").agg(F.sum("labelled").alias("__labelled"), F.sum("n_blocked").alias("__blocked"))
    tree = tree.join(F.broadcast(overall)).join(everywhere, "template", "left")
    host, own = Window.partitionBy("host"), Window.partitionBy("host", "template")

    def smoothed(blocked: Column, labelled: Column, towards: Column) -> Column:
        return (F.coalesce(blocked, F.lit(0)) + prior * towards) / (F.coalesce(labelled, F.lit(0)) + prior)

    def of_group(group: WindowSpec, towards: Column) -> Column:
        return smoothed(F.sum("n_blocked").over(group), F.sum("labelled").over(group), towards)

    tree = tree.withColumn("__own", F.sum("labelled").over(own))
    shares = [F.sum(F.try_divide(n, "__own")).over(host) for n in ("n_blocked", "labelled")]
    tree = tree.withColumn("__host", smoothed(*shares, F.col("__all")))
    unlabelled = F.col("__own") == 0
    tree = tree.withColumns({
        "__shared": smoothed(F.col("__blocked"), F.col("__labelled"), F.col("__host")),
        "__side": F.when(unlabelled, 0).otherwise(F.signum(of_group(own, F.col("__host")) - F.col("__host"))),
        "__rest": F.when(unlabelled, F.col("template")).otherwise(F.concat(F.array(F.lit("*")), F.slice("template", 2, 1000))),
    })
    alike = Window.partitionBy("host", "__rest", "__side")
    purity = of_group(alike, F.avg("__shared").over(alike))
    return tree.select("host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), purity.alias("purity"))


def judge_urls(
    pages: DataFrame, allow: list[str], block: list[str], reject_from: float = 0.8
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to ``pages``.

    The longest rule that fits decides.  Urls that rules decide are also the
    labelled ones: where no rule fits, a url is blocked if the purity of its
    template is ``reject_from`` or more, else allowed.  A null url, or one
    without ``://``, has an empty host and path.  Columns of ``pages`` with
    these names are replaced.
    """
    rule = F.col("rule")
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), allow + block))
    judged = judged.withColumn("__shape", path_shape(F.col("path")))
    urls = judged.select("host", F.col("__shape").alias("shape"), F.when(rule.isNotNull(), rule.isin(block)).alias("blocked"))
    templates = path_templates(urls).withColumnsRenamed({"host": "__host", "shape": "__of"})
    same = (F.col("host") == F.col("__host")) & (F.col("__shape") == F.col("__of"))
    joined = judged.drop("template", "purity", "verdict").join(templates, same, "left")
    blocked = F.when(rule.isNotNull(), rule.isin(block)).otherwise(F.col("purity") >= reject_from)
    return joined.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).drop("__shape", "__host", "__of")
