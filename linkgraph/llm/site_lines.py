"""Drop boilerplate lines: those on a large part of one site's pages.

For every site the pages holding a line are counted and divided by the site's
pages. Pages of one site with equal texts count as one page, or the lines of an
often copied text would all look like boilerplate and no copy would keep them.
Only 64-bit hashes of lines and texts are exchanged for the counts. The boilerplate
lines of a site are few (their shares sum to at most the mean number of lines
on a page), so they travel as one array per site to its pages, and each text is
filtered in place, in its own order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.tables import free_name, saved

# A line is boilerplate when it stands on more than this share of its site's pages ...
MAX_SHARE = 0.05
# ... and on at least this many of them, so that small sites keep their lines.
MIN_PAGES = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """Hash of a line without surrounding spaces; null for a blank one."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(
    pages: DataFrame, site_column: str, text_column: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Boilerplate per site: ``site, line_keys`` (hashes), for sites that have any."""
    rows = pages.select(F.col(f"`{site_column}`").alias("site"), F.col(f"`{text_column}`").alias("text"))
    keys = F.array_compact(F.array_distinct(F.transform(_lines(F.col("text")), _line_key)))
    text_key = F.xxhash64("text").alias("text_key")
    texts = rows.select("site", text_key, keys.alias("keys")).distinct()
    counts = texts.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("holding"))
    totals = rows.select("site", text_key).distinct().groupBy("site").agg(F.count("*").alias("pages"))
    frequent = (
        counts.where(F.col("holding") >= min_pages)
        .withColumnRenamed("site", "line_site")
        .join(totals, F.col("line_site").eqNullSafe(F.col("site")))
        .where(F.col("holding") > max_share * F.col("pages"))
    )
    return frequent.groupBy("site").agg(F.collect_list("key").alias("line_keys"))


def drop_boilerplate_lines(
    pages: DataFrame,
    site_column: str = "source",
    text_column: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    dropped_column: str = "n_dropped",
) -> DataFrame:
    """Remove each site's boilerplate lines from the texts of its pages.

    All rows and columns stay; ``dropped_column`` (replaced if it exists) counts
    the lines taken out of each text. Lines compare without surrounding spaces,
    and a line repeated on one page counts once for that page. Equal texts of a
    site count as one page. Blank lines are never boilerplate. Pages without a
    site form one site of their own; null texts stay null and count as one page.
    An empty table stays empty.
    """
    site, keys, kept_lines = (free_name(pages, name) for name in ("_site", "_keys", "_kept"))
    boilerplate = saved(boilerplate_lines(pages, site_column, text_column, max_share, min_pages), "site-lines").select(
        F.col("site").alias(site), F.col("line_keys").alias(keys)
    )
    text = F.col(f"`{text_column}`")
    joined = pages.join(boilerplate, F.col(f"`{site_column}`").eqNullSafe(F.col(site)), "left")
    kept = F.filter(_lines(text), lambda line: ~F.coalesce(F.array_contains(F.col(keys), _line_key(line)), F.lit(False)))
    touched = F.col(keys).isNotNull() & text.isNotNull()
    return (
        joined.withColumn(kept_lines, F.when(touched, kept))
        .withColumn(dropped_column, F.when(touched, F.size(_lines(text)) - F.size(kept_lines)).otherwise(0))
        .withColumn(text_column, F.when(F.col(dropped_column) > 0, F.array_join(kept_lines, "\n")).otherwise(text))
        .drop(site, keys, kept_lines)
    )
