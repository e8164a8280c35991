"""Operators over the structured crawl: ``page_titles`` and ``page_links`` rows.

A declared page is a distinct non-null, non-empty title exactly as stored. A
link occurrence is one ``link_id``; repeated deliveries of a ``link_id`` are
identical rows and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.settings import partitions_for

LINK_COLUMNS = ("link_id", "src", "dst", "pos", "seen_at")


def utc_hour(ts: str = "seen_at") -> Column:
    """The start of the UTC hour holding a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def valid_titles(page_titles: DataFrame) -> DataFrame:
    """Declaration rows whose title is neither null nor empty."""
    return page_titles.where(F.col("title").isNotNull() & (F.col("title") != F.lit("")))


def declared_titles(page_titles: DataFrame) -> DataFrame:
    """``page``: distinct declared titles (a title on several rows is one page)."""
    return valid_titles(page_titles).select(F.col("title").alias("page")).distinct()


def title_declarations(page_titles: DataFrame) -> DataFrame:
    """``page, lines``: each declared title with the number of rows declaring it."""
    return valid_titles(page_titles).groupBy(F.col("title").alias("page")).agg(
        F.count(F.lit(1)).cast("long").alias("lines")
    )


def crawl_page_count(page_titles: DataFrame) -> DataFrame:
    """N of the crawl: declaration rows with a usable title (a repeated title counts again)."""
    return valid_titles(page_titles).agg(F.count(F.lit(1)).cast("long").alias("num_nodes"))


def _by_source(page_links: DataFrame) -> DataFrame:
    if "src" not in page_links.columns:
        return page_links
    return page_links.repartition(partitions_for(page_links), "src")


def link_occurrences(page_links: DataFrame) -> DataFrame:
    """One row per ``link_id``: repeated deliveries dropped, all columns unchanged.

    Repeated deliveries are identical rows, so a distinct over the selected
    columns (a hash aggregate) equals a de-duplication by ``link_id``. Rows are
    dealt by ``src``, if selected: copies still meet, and joins and counts by
    source that follow find their rows in place.
    """
    return _by_source(page_links).distinct()


def counted_occurrences(page_links: DataFrame) -> DataFrame:
    """``link_occurrences`` with ``copies``, how often each was delivered."""
    return _by_source(page_links).groupBy(*page_links.columns).agg(F.count(F.lit(1)).alias("copies"))


def classify_links(occurrences: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``status``: the first of null_target, undeclared_source, red_target that applies, else kept."""
    src_ok = pages.select(F.col("page").alias("src"), F.lit(True).alias("_src_ok"))
    dst_ok = pages.select(F.col("page").alias("dst"), F.lit(True).alias("_dst_ok"))
    joined = occurrences.join(src_ok, on="src", how="left").join(dst_ok, on="dst", how="left")
    status = (
        F.when(F.col("dst").isNull(), F.lit("null_target"))
        .when(F.col("_src_ok").isNull(), F.lit("undeclared_source"))
        .when(F.col("_dst_ok").isNull(), F.lit("red_target"))
        .otherwise(F.lit("kept"))
    )
    return joined.withColumn("status", status).drop("_src_ok", "_dst_ok")


def from_declared(occurrences: DataFrame, pages: DataFrame) -> DataFrame:
    """Occurrences with a non-null target whose source is declared, whatever the target."""
    return occurrences.where(F.col("dst").isNotNull()).join(
        pages.select(F.col("page").alias("src")), on="src", how="left_semi"
    )


def late_pages(page_links: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``page, max_lateness_us`` for sources with an occurrence that came too late.

    An occurrence is late when one that arrived before it was seen after it; its
    lateness is the distance to the latest such sighting. Sightings are first
    folded to one row per arrival second and running maxima are taken hour by
    hour, so no task orders the whole crawl.
    """
    seen = page_links.select("link_id", "src", "seen_at").distinct().join(arrivals, on="link_id")
    seconds = seen.groupBy("arrived_at").agg(F.max("seen_at").alias("newest"))
    seconds = seconds.withColumn("hour", F.date_trunc("hour", "arrived_at"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per hour of the crawl.
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest"))
    hours = hours.select("hour", F.max("newest").over(earlier.orderBy("hour")).alias("past_hours"))
    before = seconds.join(hours, on="hour").select(
        "arrived_at",
        F.greatest("past_hours", F.max("newest").over(earlier.partitionBy("hour").orderBy("arrived_at"))).alias("before"),
    )
    late = seen.join(before, on="arrived_at").where(F.col("before") > F.col("seen_at"))
    lateness = F.unix_micros("before") - F.unix_micros("seen_at")
    return late.groupBy(F.col("src").alias("page")).agg(F.max(lateness).alias("max_lateness_us"))


def kept_links(occurrences: DataFrame, pages: DataFrame) -> DataFrame:
    """Occurrences with a non-null target whose source and target are both declared."""
    src_ok = pages.select(F.col("page").alias("src"))
    dst_ok = pages.select(F.col("page").alias("dst"))
    return (
        occurrences.where(F.col("dst").isNotNull())
        .join(src_ok, on="src", how="left_semi")
        .join(dst_ok, on="dst", how="left_semi")
    )


def red_links(occurrences: DataFrame, pages: DataFrame) -> DataFrame:
    """Occurrences from a declared source to a non-null title that no page declares."""
    src_ok = pages.select(F.col("page").alias("src"))
    dst_ok = pages.select(F.col("page").alias("dst"))
    return (
        occurrences.where(F.col("dst").isNotNull())
        .join(src_ok, on="src", how="left_semi")
        .join(dst_ok, on="dst", how="left_anti")
    )
