"""URL filtering by rules, and by a path-template tree where no rule fits.

The pages that a rule decides are the labels. Per host, paths are read segment by
segment, as deep as a branch has pages to tell apart: rare segments become one
wildcard, and branches whose labelled pages are blocked about as often are merged.
A template is rejected if its labelled pages are blocked almost purely. Few or no
labels on a host are made up for by those of the same template on other hosts,
where each host counts once; without enough of either, the page is allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.stored import stored

#: Host and path beginning, with the verdict; the longest fitting rule decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Least pages of a branch that is split. A segment is named if it has as many, and one in a hundred of its branch's.
SUPPORT = 5
#: Branches are merged if their shares of blocked pages differ by less than this many standard errors.
ALIKE = 1.96
#: Labelled pages that other hosts count for in a template, and hosts without a blocked page that are added to them.
PRIOR = 4.0
#: A template is rejected from this smoothed share of blocked pages on.
REJECT = 0.8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null url or one without ://."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the url's path; null if none fits."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity for every row of pages (page_id, url).

    `purity` is the smoothed share of blocked pages among the template's labelled
    ones, and 0 where no host has any for it. A template ends in ** where its branch
    has too few pages, or only one path, to be split further. Rows with a null
    page_id or url are judged like others, on an empty host and path. Repeated rows
    count as often as they come.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")) \
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    rows = rows.withColumn("blocked", (verdicts[F.col("rule")] == "block").cast("int")).withColumn("template", F.lit(""))
    parts = F.array_remove(F.split("path", "/"), "")
    counts = [F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]
    branch, done, level = ["host", "template"], [], 0
    rows = stored(rows, "url-branches")
    while True:
        deeper = rows.groupBy(*branch).agg(F.count("*").alias("all"), F.max(F.size(parts)).alias("depth"), F.min("path").alias("low"), F.max("path").alias("high")) \
            .where((F.col("all") >= SUPPORT) & (F.col("depth") > level) & (F.col("low") < F.col("high"))).select(*branch, "all")
        segment = F.coalesce(F.get(parts, F.lit(level)), F.lit(""))
        rows = stored(rows.join(deeper, branch, "left").withColumn("segment", segment), "url-branches")
        done.append(rows.where("all is null").withColumn("template", F.when(F.size(parts) > level, F.concat("template", F.lit("/**")))
                                                         .otherwise(F.col("template"))).drop("all", "segment"))
        rows = rows.where("all is not null")
        if rows.isEmpty():
            break
        # Each named segment has a hundredth of its branch's pages, so a branch has at most a hundred.
        named = rows.groupBy(*branch, "segment", "all").agg(*counts).where((F.col("pages") >= SUPPORT) & (100 * F.col("pages") >= F.col("all")))
        share = (F.col("bad") + 0.5) / (F.col("labelled") + 1)
        named = named.withColumn("share", share).withColumn("error", share * (1 - share) / (F.col("labelled") + 1))
        known = F.col("labelled") >= SUPPORT
        order = Window.partitionBy(*branch, known).orderBy("share", "segment")
        apart = F.col("share") - F.lag("share").over(order) > ALIKE * F.sqrt(F.col("error") + F.lag("error").over(order))
        named = named.withColumn("apart", F.when(known, F.coalesce(apart, F.lit(True))).otherwise(True).cast("int"))
        named = named.withColumn("branch", F.sum("apart").over(order)).withColumn("known", known)
        together = Window.partitionBy(*branch, "known", "branch")
        name = F.array_join(F.array_sort(F.collect_list("segment").over(together)), "|")
        named = named.select(*branch, "segment", name.alias("name"))
        rows = stored(rows.join(named, [*branch, "segment"], "left")
                      .withColumn("template", F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))).drop("name", "segment", "all"), "url-branches")
        level += 1
    rows = stored(reduce(DataFrame.union, [d.select(done[0].columns) for d in done]), "url-templates")
    own = rows.groupBy(*branch).agg(*counts[1:])
    others = own.where("labelled > 0").groupBy("template").agg((F.sum(F.col("bad") / F.col("labelled")) / (F.count("*") + PRIOR)).alias("usual"))
    purity = (F.col("bad") + PRIOR * F.coalesce("usual", F.lit(0.0))) / (F.col("labelled") + PRIOR)
    judged = rows.join(own.join(others, "template", "left").select(*branch, purity.alias("purity")), branch)
    method = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], method).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to block or allow the url of every page."""
    return judged_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
