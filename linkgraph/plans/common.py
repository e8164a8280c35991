"""Shared pieces of the jobs: the two graphs and output-path checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import tokens
from linkgraph.operators.crawl import crawl_page_count, kept_links, link_occurrences, title_declarations
from linkgraph.operators.graph import (
    declarations,
    distinct_lines,
    drop_red_links,
    explode_links,
    parse_adjacency,
)
from linkgraph.operators.rank import RankGraph, prepare_rank_graph
from linkgraph.settings import partitions_for, written_table


@dataclass
class LinkGraph:
    """A graph with its declared pages, raw and kept occurrences and its N.

    The page table and the kept occurrences are written when a job first asks
    for them, and read from there by everything that follows.
    """

    edges: DataFrame  # src, dst (+ line_id, pos for the dump)
    count: DataFrame  # num_nodes
    declarations: DataFrame  # page (+ lines: declaring lines per page)
    keep: Callable[[DataFrame, DataFrame], DataFrame]  # the edges between two of the pages
    adjacency: DataFrame | None = None  # line_id, page, links (dump only)

    @cached_property
    def declared(self) -> DataFrame:
        """The declarations, one row per page."""
        return written_table(self.declarations, "declared-pages")

    @property
    def pages(self) -> DataFrame:
        """``page``"""
        return self.declared.select("page")

    @property
    def between_pages(self) -> DataFrame:
        """The occurrences whose ends are both pages, as a plan."""
        return self.keep(self.edges, self.pages)

    @cached_property
    def kept(self) -> DataFrame:
        """The same as a written table.

        The join with the pages then ends in files. If counts per target followed
        it directly they would take over its partitions, and Spark could not
        split the one that holds a hub.
        """
        return written_table(self.between_pages, "kept-links")

    def rank_graph(self) -> RankGraph:
        """The prepared graph; its vertices carry ``lines`` when the declarations have them."""
        return prepare_rank_graph(self.edges.select("src", "dst"), self.declared)


def dump_graph(lines: DataFrame) -> LinkGraph:
    """The adjacency dump as a graph: one line per ``line_id``, blank lines skipped.

    N counts the non-blank lines (a page declared on two lines counts twice).
    """
    if "line_id" in lines.columns:
        # Dealt by page, so that copies meet and a page's links are found in place.
        lines = lines.select("line_id", "value").withColumn("_page", F.get(tokens("value"), 0))
        lines = distinct_lines(lines.repartition(partitions_for(lines), "_page"))
    adjacency = parse_adjacency(lines)
    count = adjacency.agg(F.count(F.lit(1)).cast("long").alias("num_nodes"))
    return LinkGraph(explode_links(adjacency), count, declarations(adjacency), drop_red_links, adjacency)


def crawl_graph(page_titles: DataFrame, page_links: DataFrame) -> LinkGraph:
    """The structured crawl as a graph: declared titles and one occurrence per link_id."""
    occurrences = link_occurrences(page_links.select("link_id", "src", "dst"))
    return LinkGraph(occurrences, crawl_page_count(page_titles), title_declarations(page_titles), kept_links)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, checked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail before any work or write when an output path already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
