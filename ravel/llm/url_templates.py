"""Judge URLs by rules and, where no rule fits, by what similar URLs of the host are like.

The paths of each host form a tree. Segments that vary from page to page
(numbers, names of articles) become the wildcard ``*``; segments that lead to several pages
of a host stay, however small their part of the site. Pages that rules allow or block label the tree. Sister branches whose
shares of blocked pages do not differ significantly are pooled, and a template is
blocked when its share, smoothed towards that of the same path on all hosts,
is above one half. Hosts without labels so inherit what their paths
mean elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AFTER_SCHEME = r"(?s)^.*?://"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, _AFTER_SCHEME + r"([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text from the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME + r"[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct (length, rule, verdict), else null.

    A rule ``example.org/en/`` fits that host and its subdomains when the path
    starts with ``/en/``. ``rules`` are (verdict, rule) pairs.
    """
    if not rules:
        return F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & path.startswith(slash + rest), found))
    return fits[0] if len(fits) == 1 else F.greatest(*fits)


def path_templates(paths: DataFrame, support: int, z: float) -> DataFrame:
    """Adds ``template`` to distinct (host, path, labelled, blocked) rows: the path with varying segments as ``*``.

    Level by level, until no path has segments left, a segment stays on a host where it leads to at least
    ``support`` paths and to the square root of the number of its sisters there, so that the ids of a large site vary
    however many pages each has. It also stays where most paths with it are on such hosts, and where its
    share of blocked pages, on the host or over all hosts, is ``z`` standard errors from that of its sisters.
    Templates of fewer paths keep no further segments. Each level is a checkpoint, as the next one reads it several times.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = paths.withColumn("_parts", segments).withColumn("template", F.lit(""))
    done = None
    counted = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    while True:
        rows = rows.withColumn("_part", F.get("_parts", F.lit(0)))
        branches = rows.groupBy("host", "template", "_part").agg(F.count("*").alias("n"), *counted)
        on_host = branches.join(_of_all(branches, "host", "template"), ["host", "template"]).withColumn(
            "_enough", (F.col("n") >= support) & (F.col("n") * F.col("n") >= F.col("_sisters"))
        )
        shared = on_host.groupBy("template", "_part").agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("_enough"), F.col("n")).otherwise(0)).alias("_well"), *counted
        )
        everywhere = shared.join(_of_all(shared, "template"), "template").select(
            "template", "_part", "_all", ((2 * F.col("_well") > F.col("n")) | _differs(z)).alias("_known")
        )
        told = on_host.withColumn("_stays", F.col("_enough") | _differs(z)).select("host", "template", "_part", "_stays")
        told = told.join(everywhere, ["template", "_part"])
        # What is left of a path in a template of too few pages has no segment that could stay.
        small = F.col("_all") < support
        left = F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(0)))
        label = F.when(~small & (F.col("_stays") | F.col("_known")), F.concat(F.lit("/"), "_part")).otherwise("/*")
        rest = F.when(small, F.expr("repeat('/*', size(_parts) - 1)")).otherwise("")
        rows = (
            rows.join(told, ["host", "template", "_part"])
            .withColumn("template", F.concat("template", label, rest))
            .withColumn("_parts", F.when(small, F.array().cast("array<string>")).otherwise(left))
            .drop("_part", "_stays", "_known", "_all")
            .checkpoint()
        )
        ended = rows.where(F.size("_parts") == 0).drop("_parts")
        done = ended if done is None else done.unionByName(ended)
        rows = rows.where(F.size("_parts") > 0)
        if rows.isEmpty():
            return done


def _of_all(branches: DataFrame, *keys: str) -> DataFrame:
    """Totals over all sister segments: their number, paths, and labelled and blocked pages."""
    return branches.groupBy(*keys).agg(
        F.count("*").alias("_sisters"),
        F.sum("n").alias("_all"),
        F.sum("labelled").alias("_labelled"),
        F.sum("blocked").alias("_blocked"),
    )


def _differs(z: float) -> Column:
    """Whether a segment's share of blocked pages, of two or more, differs from that of its sisters.

    Among many sisters some lie far off by chance, so the bound widens with their number.
    """
    others = F.col("_labelled") - F.col("labelled")
    own_share = (F.col("blocked") + 0.5) / (F.col("labelled") + 1)
    share = (F.col("_blocked") - F.col("blocked") + 0.5) / (others + 1)
    variance = own_share * (1 - own_share) / (F.col("labelled") + 1) + share * (1 - share) / (others + 1)
    bound = z * z + 2 * F.log(F.greatest(F.col("_sisters") - 1, F.lit(1)))
    return (F.col("labelled") >= 2) & (others >= 2) & (F.pow(own_share - share, 2) > bound * variance)


def pooled_purity(stats: DataFrame, prior_weight: float, z: float) -> DataFrame:
    """Adds ``purity`` to (host, template, blocked, labelled) rows.

    Sisters (same host and parent) whose shares of blocked pages agree to the percent are pooled, so
    that however large a host is, at most 101 pools are left to sort. Neighbours among those are pooled too unless
    a two-proportion test tells the two apart at ``z`` standard errors. The pool's share is smoothed by
    ``prior_weight`` pages of the template's share over all hosts, which is itself
    smoothed towards the share of its sisters there, and that one towards the share of all pages.
    """
    smoothed = (F.col("blocked") + 0.5) / (F.col("labelled") + 1)
    stats = stats.withColumn("_parent", F.regexp_replace("template", r"/[^/]*$", "")).withColumn("_percent", F.round(smoothed, 2))
    alike = stats.groupBy("host", "_parent", "_percent").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    sisters = Window.partitionBy("host", "_parent").orderBy("_percent")
    n1, n2 = F.lag("labelled").over(sisters), F.col("labelled")
    p1, p2 = F.lag("_percent").over(sisters), F.col("_percent")
    error = F.sqrt(p1 * (1 - p1) / (n1 + 1) + p2 * (1 - p2) / (n2 + 1))
    apart = F.coalesce(((p2 - p1) > z * error).cast("int"), F.lit(0))
    pool = Window.partitionBy("host", "_parent", "_pool")
    pools = (
        alike.withColumn("_apart", apart)
        .withColumn("_pool", F.sum("_apart").over(sisters))
        .select("host", "_parent", "_percent", F.sum("blocked").over(pool).alias("_blocked"), F.sum("labelled").over(pool).alias("_labelled"))
    )
    pooled = stats.join(pools, ["host", "_parent", "_percent"])
    everywhere = stats.groupBy("_parent", "template").agg(F.sum("blocked").alias("_tb"), F.sum("labelled").alias("_tl"))
    parents = everywhere.groupBy("_parent").agg(F.sum("_tb").alias("_pb"), F.sum("_tl").alias("_pl"))
    overall = stats.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("_rate"))
    rate = F.coalesce(overall.scalar(), F.lit(0.5))
    of_sisters = (F.col("_pb") + prior_weight * rate) / (F.col("_pl") + prior_weight)
    priors = everywhere.join(parents, "_parent").select(
        "template", ((F.col("_tb") + prior_weight * of_sisters) / (F.col("_tl") + prior_weight)).alias("_prior")
    )
    return pooled.join(priors, "template").select(
        "host",
        "template",
        ((F.col("_blocked") + prior_weight * F.col("_prior")) / (F.col("_labelled") + prior_weight)).alias("purity"),
    )


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    support: int = 5,
    prior_weight: float = 4.0,
    z: float = 2.0,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for each row with ``page_id`` and ``url``.

    ``verdict`` is the longest fitting rule's, else ``block`` where the smoothed
    share of blocked pages of the URL's template is above one half, else ``allow``.
    A null URL or one without ``://`` has an empty host and path and is judged
    like any other. Repeated rows each count and each give a row.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("_best", best_rule(rules, F.col("host"), F.col("path")))
    blocked = F.col("_best.verdict") == "block"
    paths = ruled.groupBy("host", "path").agg(
        F.count("_best").alias("labelled"),
        F.count(F.when(blocked, 1)).alias("blocked"),
    )
    templates = path_templates(paths, support, z)
    stats = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    purity = pooled_purity(stats, prior_weight, z)
    judged = templates.select("host", "path", "template").join(purity, ["host", "template"])
    by_method = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    return ruled.join(judged, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", by_method).alias("verdict"),
        "template",
        "purity",
    )
