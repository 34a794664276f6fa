"""Boilerplate lines by their frequency within a site.

For each site, the pages that contain a line are divided by all its pages.
Lines above a ratio are boilerplate (menus, notices, footers) and are cut from
every page of that site. Pages with equal texts count once, so copies of a page
don't make its lines boilerplate.

Counts are grouped by site and line, never by site alone, so a site with a third
of all pages is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chataudit.llm.text import materialize, unused_names

#: Boilerplate lines (8 bytes each) up to which their table is sent to every executor.
BROADCAST_LINES = 1_000_000


def line_key(line: Column) -> Column:
    """The hash by which lines are compared: surrounding white space doesn't count."""
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def boilerplate_lines(df: DataFrame, site: str, text: str, ratio: float, least: int) -> DataFrame:
    """One row for each ``site`` with boilerplate: the hashes of those lines.

    A site has at most (lines of its average page / ratio) of them.
    """
    pages = df.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S")), line_key))).alias("line")).distinct()
    totals = pages.groupBy("site").agg(F.countDistinct("page").alias("pages"))
    common = lines.groupBy("site", "line").count().where(F.col("count") >= least)
    return (common.join(totals, common["site"].eqNullSafe(totals["site"])).where(F.col("count") > ratio * F.col("pages"))
            .groupBy(common["site"]).agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(df: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02, least: int = 5) -> DataFrame:
    """``df`` without the lines that over ``ratio`` of their site's pages have, and at least ``least`` pages.

    Rows and other columns stay as they are. Blank lines stay. A page made of
    boilerplate alone stays whole: it is a copied page, not one with a frame.
    Null texts stay null; rows without a site form a site of their own.
    """
    found = materialize(boilerplate_lines(df, site, text, ratio, least), "boilerplate")
    count = found.agg(F.sum(F.size("lines"))).first()[0] or 0
    its_site, its_lines = unused_names(df, "site", "lines")
    found = found.toDF(its_site, its_lines)
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: ~x.rlike(r"\S") | ~F.array_contains(its_lines, line_key(x)))
    cut = F.when(F.col(its_lines).isNotNull() & F.exists(kept, lambda x: x.rlike(r"\S")), F.array_join(kept, "\n"))
    joined = df.join(F.broadcast(found) if count <= BROADCAST_LINES else found, df[site].eqNullSafe(found[its_site]), "left")
    return joined.withColumn(text, F.coalesce(cut, F.col(text))).select(*df.columns)
