"""The link graph with numbers for titles, for jobs that follow links many times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.report import number_rows
from linkgraph.settings import shuffle_partitions, written_table


@dataclass
class NumberedGraph:
    """Declared pages and the distinct links between them, both as written tables."""

    pages: DataFrame  # id, page: ids ascend with the titles in binary order
    links: DataFrame  # src, dst: ids; times: how often the link occurs

    def titled(self, rows: DataFrame, column: str = "id", title: str = "page") -> DataFrame:
        """Replace an id column by the page's title."""
        names = self.pages.select(F.col("id").alias(column), F.col("page").alias(title))
        return rows.join(names, on=column).drop(column)


def numbered_links(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """``src, dst, times``: links between titles as links between their ``ids`` (``id, page``), one row a pair.

    Links with a null or undeclared end find no number and go. Edges that are
    dealt by ``src`` stay there until their target's number is looked up.
    """
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    for end in ("src", "dst"):
        links = links.join(ids.select(F.col("page").alias(end), F.col("id").alias(f"{end}_id")), on=end).drop(end)
    return links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "times")


def numbered_graph(edges: DataFrame, pages: DataFrame) -> NumberedGraph:
    """Number the declared ``pages`` and fold the links ``src, dst`` between two of them to one row a pair."""
    ids = written_table(number_rows(pages.select("page").orderBy("page"), "id").select("id", "page"), "page-numbers")
    return NumberedGraph(ids, written_table(numbered_links(edges, ids), "numbered-links"))


def kept_by(links: DataFrame, column: str) -> DataFrame:
    """The links dealt by one end and cached, so that rounds that join on it don't move them."""
    dealt = links.repartition(shuffle_partitions(links.sparkSession), column)
    kept = dealt.sortWithinPartitions(column).persist(StorageLevel.MEMORY_AND_DISK)
    # Spark relies on where cached rows lie only once they are there.
    kept.count()
    return kept


def neighbour_pairs(graph: NumberedGraph) -> DataFrame:
    """``a, b`` with a < b: two different pages with a link from either to the other."""
    ends = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    return graph.links.where("src <> dst").select(*ends).distinct()


def both_ways(pairs: DataFrame) -> DataFrame:
    """``a, b`` in both orders."""
    return pairs.select("a", "b").union(pairs.select("b", "a"))
