"""URL filters: host and path rules, and path templates learned for each host.

Everything here is made of built-in column functions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.storage import stored, unused_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything up to the first ://, then the host, then the path.
URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    A rule is a host with the beginning of a path, such as ``example.com/news/``. It fits the
    host itself and all its subdomains.
    """
    name = verdict = F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        own_host, slash, own_path = rule.partition("/")
        fits = (((host == own_host) | host.endswith("." + own_host))
                & path.startswith(slash + own_path))
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return name, verdict


def path_templates(paths: DataFrame, depth: int, share: float) -> DataFrame:
    """Add ``template`` to rows of host, path and count ``n``.

    From the host down, a segment stays as it is if at least ``share`` of the urls below its
    parent have it, and at least three, and is variable, written ``*``, otherwise. Segments beyond ``depth`` belong
    to the last one.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", depth)
    tree = paths.withColumn("segments", segments).withColumn("template", F.lit(""))
    for level in range(depth):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        branches = tree.groupBy("host", "template", "segment").agg(F.sum("n").alias("own"))
        parents = branches.groupBy("host", "template").agg(F.sum("own").alias("all"))
        fixed = (branches.join(parents, ["host", "template"])
                 .where((F.col("own") >= F.greatest(F.lit(3), F.col("all") * share)) & F.col("segment").isNotNull())
                 .select("host", "template", "segment", F.lit(True).alias("fixed")))
        tree = tree.join(fixed, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", F.when(F.col("segment").isNull(), "")
                                 .when(F.col("fixed"), F.concat(F.lit("/"), "segment"))
                                 .otherwise("/*"))).drop("fixed")
        tree = stored(tree, "url-tree")  # each level reads the one before several times
    return tree.drop("segment")


def _evidence(depth: int) -> list[Column]:
    """Sums of labels, and whether they all lie under one of the segments that a ``*`` stands for."""
    known = F.col("labelled") > 0
    narrow = F.lit(False)
    for level in range(depth):
        segment = F.when(known, F.get("segments", F.lit(level)))
        wild = F.max(F.get(F.split("template", "/"), F.lit(level + 1)) == "*")
        narrow = narrow | (F.coalesce(wild, F.lit(False)) & (F.min(segment) == F.max(segment)))
    return [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"),
            F.coalesce(narrow, F.lit(False)).alias("narrow"),
            F.coalesce(F.min("reason") < F.max("reason"), F.lit(False)).alias("agreed")]


def bad_templates(tree: DataFrame, purity: float, smoothing: float, evidence: int, depth: int) -> DataFrame:
    """Host and template of branches whose labelled urls are blocked nearly always.

    ``tree`` counts the ``blocked`` and all ``labelled`` urls of each path. A template whose share
    of blocked urls is within two standard errors of its whole host's is merged with the host's
    other such templates, and they are judged together. A template of fewer than ``evidence``
    labelled urls is judged alone. Shares are smoothed towards that of all labelled urls.

    Labels that all lie under one segment say nothing about the others that the same ``*`` stands
    for, so such a template is left out. A template without labels on its own host is judged by
    the same template on all other hosts, if it names a segment and its labels have at least two
    different reasons: one rule that blocks whole hosts says nothing about their paths.
    """
    branches = stored(tree.groupBy("host", "template").agg(*_evidence(depth)), "url-branches")
    prior = branches.agg((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).scalar()
    share = (F.col("blocked") + smoothing * prior) / (F.col("labelled") + smoothing)
    bad = (F.col("labelled") > 0) & (share >= purity)

    sums = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")]
    own = branches.where("labelled > 0 and not narrow")
    hosts = own.groupBy("host").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
    host_share = (F.col("b") + 1) / (F.col("l") + 2)
    away = F.abs(F.col("blocked") / F.col("labelled") - host_share)
    alike = (F.col("labelled") >= evidence) & (
        away <= 2 * F.sqrt(host_share * (1 - host_share) / F.col("labelled")))
    grouped = own.join(hosts, "host").withColumn(
        "branch", F.when(alike, F.lit("")).otherwise(F.col("template")))
    judged = grouped.groupBy("host", "branch").agg(*sums).where(bad).select("host", "branch")

    named = F.exists(F.split("template", "/"), lambda s: (s != "") & (s != "*"))
    shared = (tree.where(named).groupBy("template").agg(*_evidence(depth))
              .where(bad & F.col("agreed") & ~F.col("narrow")).select("template"))
    return (grouped.join(judged, ["host", "branch"], "left_semi").select("host", "template")
            .union(branches.where("labelled = 0").join(shared, "template", "left_semi").select("host", "template")))


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url",
               label: str | None = None, found: str = "judged", depth: int = 4,
               share: float = 0.05, purity: float = 0.8, smoothing: float = 5.0,
               evidence: int = 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` of every url, as a struct ``found``.

    ``rules`` are pairs of ``block`` or ``allow`` and a rule; the longest that fits decides. Where
    none fits, a url is blocked if its path has a template that is bad on its host, or on other
    hosts if its own has no labels for it. Templates learn from the rules' verdicts and, if given,
    from the column ``label`` (1 blocked, 0 not).
    Urls that are null or have no ``://`` have an empty host and path and are allowed, unless
    labels speak against such urls. An existing column named ``found`` is replaced.
    """
    value = F.col(f"`{url}`")
    host, path = host_of(value), path_of(value)
    rule, verdict = rule_for(host, path, rules)
    known = F.when(verdict.isNotNull(), (verdict == "block").cast("int"))
    known = F.coalesce(known, F.col(f"`{label}`").cast("int")) if label else known
    reason = F.when(known.isNotNull(), F.coalesce(rule, host))  # a rule, or the host whose urls have labels
    paths = (df.select(host.alias("host"), path.alias("path"), known.alias("known"), reason.alias("reason"))
             .groupBy("host", "path").agg(F.count("*").alias("n"), F.count("known").alias("labelled"),
                                          F.min("reason").alias("reason"),
                                          F.coalesce(F.sum("known"), F.lit(0)).alias("blocked")))
    tree = path_templates(stored(paths, "url-paths"), depth, share)
    bad_path = unused_name(df, "bad")
    bad = (tree.join(bad_templates(tree, purity, smoothing, evidence, depth), ["host", "template"], "left_semi")
           .select(F.struct("host", "path").alias(bad_path)))
    place = F.struct(host.alias("host"), path.alias("path"))
    judged = df.join(bad, place == F.col(bad_path), "left")
    learned = F.when(F.col(bad_path).isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn(found, F.struct(
        host.alias("host"), path.alias("path"), rule.alias("rule"),
        F.coalesce(verdict, learned).alias("verdict"))).drop(bad_path)
