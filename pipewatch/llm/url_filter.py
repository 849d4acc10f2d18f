"""Allowing and blocking web pages by rules and by what their paths look like.

Pages that a rule fits are judged by it, and also teach the rest: the parts of
each host's paths form a tree of templates, and a template whose pages are mostly
known to be blocked is rejected as a whole. The tree grows wherever blocked pages
lie among others, however deep that is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewatch.session import storage_root

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A folder with fewer pages than this is a wildcard.
LEAST_PAGES = 5
#: So is one whose share of blocked pages differs from that of the folder above by fewer standard errors.
DIFFERENCE = 2.0
#: The others merge if their shares lie in the same of so many bands, in each of which a share varies about as much.
BANDS = 8
#: Pages that a template borrows from its parent, and the purity that rejects it.
BORROWED = 5.0
PURITY = 0.6


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def host_of(url: str | Column) -> Column:
    """What lies between the first `://` and the next `/`, `?` or `#`, with A to
    Z lower-cased; empty for null and for texts without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: str | Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """struct<rule, verdict> of the longest rule that fits, or null. A rule fits
    its host and all subdomains, for paths that start with its own."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first])


def grow(paths: DataFrame, depth: int) -> DataFrame:
    """Extends every row's `template` by the next of its `folders` and updates
    `purity`, the smoothed share of blocked pages below the template.

    Folders that say nothing of their own become one wildcard. Those that differ
    from the folder above merge with the ones like them, and share what lies below.
    No step orders or compares the folders of a branch among themselves."""
    branch = ["host", "template"]
    rows = paths.withColumn("folder", F.col("folders")[depth])
    folders = rows.groupBy(*branch, "folder").agg(F.sum("pages").alias("n"), F.sum("blocked").alias("bad"), F.first("purity").alias("above")).checkpoint()
    # Saved, so that a host with most of the folders can be split in the joins.
    totals = folders.groupBy(*branch).agg((F.sum("bad") / F.sum("n")).alias("usual")).checkpoint()
    share, usual = F.col("bad") / F.col("n"), F.col("usual")
    apart = (F.col("n") >= LEAST_PAGES) & (F.abs(share - usual) > DIFFERENCE * F.sqrt(usual * (1 - usual) / F.col("n")))
    band = F.when(apart, F.floor(F.asin(F.sqrt(share)) / (math.pi / 2) * BANDS)).otherwise(-1)
    banded = folders.join(totals, branch).withColumn("band", band)
    merged = banded.groupBy(*branch, "band").agg(F.count("*").alias("folders"), F.min("folder").alias("first"), F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("above").alias("above"))
    name = F.when(F.col("folders") == 1, F.col("first")).when(F.col("band") < 0, "*").otherwise(F.concat("first", F.lit("|*")))
    judged = merged.select(*branch, "band", name.alias("name"), ((F.col("bad") + BORROWED * F.col("above")) / (F.col("n") + BORROWED)).alias("purity")).checkpoint()
    children = banded.select(*branch, "band", "folder").join(judged, [*branch, "band"]).drop("band")
    grown = rows.drop("purity").join(children, [*branch, "folder"])
    return grown.withColumn("template", F.concat("template", F.lit("/"), "name")).select(*paths.columns)


def template_tree(paths: DataFrame) -> DataFrame:
    """(host, folders, template, purity) of (host, folders, pages, blocked)."""
    hosts = paths.groupBy("host").agg((F.sum("blocked") / (F.sum("pages") + BORROWED)).alias("purity")).checkpoint()
    growing = paths.join(hosts, "host").withColumn("template", F.lit("")).checkpoint()
    done, depth = [], 0
    while True:
        # A branch is worth splitting if some of its pages are blocked, but not all.
        deeper = F.size("folders") > depth
        mixed = growing.where(deeper).groupBy("host", "template").agg(F.sum("pages").alias("n"), F.sum("blocked").alias("bad"))
        mixed = mixed.where((F.col("n") >= 2 * LEAST_PAGES) & (F.col("bad") > 0) & (F.col("bad") < F.col("n"))).select("host", "template", F.lit(True).alias("mixed")).checkpoint()
        if mixed.isEmpty():
            done.append(growing)
            return reduce(DataFrame.unionByName, done).select("host", "folders", "template", "purity")
        marked = growing.join(mixed, ["host", "template"], "left").withColumn("mixed", F.col("mixed").isNotNull() & deeper)
        done.append(marked.where(~F.col("mixed")).drop("mixed"))
        growing = grow(marked.where("mixed").drop("mixed"), depth).checkpoint()
        depth += 1


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[Rule] = RULES) -> DataFrame:
    """(key, host, path, rule, verdict, template, purity) of every row.

    The longest fitting rule decides. Without one, the page's template does: it
    is blocked if the share of pages known to be blocked, smoothed towards that
    of the branch above, reaches PURITY. Null and malformed addresses have an empty
    host and path, and are allowed unless most of their kind are blocked.
    """
    storage_root(pages.sparkSession)
    parsed = pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parsed.withColumn("ruling", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce((F.col("ruling.verdict") == "block").cast("long"), F.lit(0))
    # The path starts with a slash, so its first part is empty.
    folders = F.slice(F.split("path", "/"), F.lit(2), F.length("path") + 1)
    paths = ruled.groupBy("host", folders.alias("folders")).agg(F.count("*").alias("pages"), F.sum(blocked).alias("blocked"))
    judged = ruled.withColumn("folders", folders).join(template_tree(paths), ["host", "folders"])
    verdict = F.coalesce("ruling.verdict", F.when(F.col("purity") >= PURITY, "block").otherwise("allow"))
    return judged.select(key, "host", "path", F.col("ruling.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")
