"""Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ADJ_LINES = "adj_lines"
RANK_LINES = "rank_lines"
PAGE_TITLES = "page_titles"
PAGE_LINKS = "page_links"
LINK_ARRIVALS = "link_arrivals"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def adj_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, ADJ_LINES)


def rank_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, RANK_LINES)


def page_titles(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, PAGE_TITLES)


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, PAGE_LINKS)


def link_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, LINK_ARRIVALS)
