"""Graph-building operators over adjacency rows.

Relations (all plain DataFrames):

* lines:      ``line_id BIGINT, value STRING`` (one row per delivered line)
* adjacency:  ``page STRING, links ARRAY<STRING>`` (one row per line, or per page once clean)
* pages:      ``page STRING`` (distinct declared titles)
* edges:      ``src STRING, dst STRING`` plus optional ``line_id``/``pos`` (one row per link occurrence)

Titles are opaque strings compared byte for byte: no trimming, case folding or
Unicode normalisation happens anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import empty_strings, tokens
from linkgraph.operators.report import number_rows
from linkgraph.settings import written_table


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per delivered line.

    Repeated deliveries of a line are identical rows, so a distinct over the
    selected columns equals a de-duplication by line id, and it runs as a hash
    aggregate (strings are grouping keys) instead of a sort-based one.
    """
    return lines.distinct()


def parse_adjacency(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Turn lines into ``page`` (first token) and ``links`` (the other tokens, in order).

    Lines without a token give no row. Columns named in ``keep`` that exist in
    ``lines`` are carried along.
    """
    carried = [c for c in keep if c in lines.columns]
    toks = tokens(F.col(value))
    return (
        lines.select(*carried, toks.alias("_tokens"))
        .where(F.size("_tokens") > 0)
        .select(
            *carried,
            F.get("_tokens", 0).alias("page"),
            F.slice("_tokens", 2, F.size("_tokens")).alias("links"),
        )
    )


def explode_links(adjacency: DataFrame) -> DataFrame:
    """One row per link occurrence: ``src``, ``pos`` (0-based place on its line), ``dst``.

    Repeated links and self-links each give their own row.
    """
    carried = [c for c in ("line_id",) if c in adjacency.columns]
    return adjacency.select(
        *carried, F.col("page").alias("src"), F.posexplode("links").alias("pos", "dst")
    )


def declared_pages(adjacency: DataFrame) -> DataFrame:
    """Distinct titles that start a line."""
    return adjacency.select("page").distinct()


def declarations(adjacency: DataFrame) -> DataFrame:
    """``page, lines``: each declared title with the number of lines it starts.

    The sum of ``lines`` is N, so a job that keeps this table never needs a
    separate pass over the input to count lines.
    """
    return adjacency.groupBy("page").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def drop_red_links(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep link occurrences whose target is declared (a semi-join; no page is removed).

    Targets are skewed towards hub pages. Give ``pages`` as a table read from
    files: the join then exchanges both sides and Spark can split a hub's part,
    which it doesn't do for a page table that is already partitioned by title.
    """
    return edges.join(pages.select(F.col("page").alias("dst")), on="dst", how="left_semi")


def mark_red_links(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``red``: true when the occurrence's target is not a declared page."""
    marked = pages.select(F.col("page").alias("dst"), F.lit(False).alias("red"))
    return edges.join(marked, on="dst", how="left").withColumn("red", F.coalesce("red", F.lit(True)))


def out_degree(adjacency: DataFrame) -> DataFrame:
    """``page, out_degree``: the number of links a page holds (0 when dangling)."""
    return adjacency.select("page", F.size("links").cast("long").alias("out_degree"))


def build_adjacency(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Regroup occurrences by source into one row per page with sorted links.

    Pages with no occurrence get an empty list, and every page declared on
    several lines becomes one row holding all of its links.
    """
    grouped = edges.groupBy(F.col("src").alias("page")).agg(
        F.sort_array(F.collect_list("dst")).alias("links")
    )
    return pages.join(grouped, on="page", how="left").select(
        "page", F.coalesce("links", empty_strings()).alias("links")
    )


def backlinks(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Reverse index: for each page, the source of every occurrence that targets it.

    Occurrences are first counted per (target, source) pair with map-side
    partial aggregation, so a hub's repeated sources travel once per pair;
    the final list repeats each source by its count and is sorted.
    """
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    grouped = pairs.groupBy(F.col("dst").alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("src", "n"))).alias("_pairs")
    )
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["src"], p["n"].cast("int"))))
    return pages.join(grouped, on="page", how="left").select(
        "page", F.coalesce(expanded, empty_strings()).alias("sources")
    )


def backlink_pieces(edges: DataFrame, pages: DataFrame, size: int = 1000) -> DataFrame:
    """The reverse index in rows of bounded size: ``page, piece, sources``.

    A page's sources, one per occurrence in ascending order, are cut every
    ``size`` entries; pieces count from 0, and a page without any has one empty
    piece. Occurrences are numbered over the whole sorted table and a page's
    first number is taken off, so a hub's sources spread over many tasks.
    """
    numbered = number_rows(edges.select("dst", "src").orderBy("dst", "src"), "place")
    first = numbered.groupBy("dst").agg(F.min("place").alias("first"))
    pieces = (
        numbered.join(first, on="dst")
        .groupBy(F.col("dst").alias("page"), F.floor((F.col("place") - F.col("first")) / size).cast("long").alias("piece"))
        .agg(F.sort_array(F.collect_list("src")).alias("sources"))
    )
    return pages.select("page").join(pieces, on="page", how="left").select(
        "page", F.coalesce("piece", F.lit(0)).cast("long").alias("piece"), F.coalesce("sources", empty_strings()).alias("sources")
    )


def clean_graph(adjacency: DataFrame) -> DataFrame:
    """A closed graph: one row per declared page, every remaining link targets a declared page."""
    pages = written_table(declared_pages(adjacency), "declared-pages")
    kept = drop_red_links(explode_links(adjacency), pages)
    return build_adjacency(kept, pages)


def page_line_stats(adjacency: DataFrame) -> DataFrame:
    """``page, lines, raw_links``: lines a page starts and the occurrences on them."""
    return adjacency.groupBy("page").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("links")).cast("long").alias("raw_links")
    )


def kept_out_degree(kept_edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``page, out_degree``: kept occurrences per declared page, 0 when none."""
    deg = kept_edges.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("out_degree"))
    return pages.join(deg, on="page", how="left").select(
        "page", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")
    )


def in_degree(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``page, in_degree, linking_pages`` for every declared page.

    ``edges`` may still hold red links: their targets find no page in the last
    join. Without a join on the target before it, occurrences are summed per
    (target, source) pair and then per target before each exchange, so a hub's
    in-links never travel one by one to a single task.
    """
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_dst = pairs.groupBy(F.col("dst").alias("page")).agg(
        F.sum("n").alias("in_degree"), F.count(F.lit(1)).alias("linking_pages")
    )
    return pages.join(per_dst, on="page", how="left").select(
        "page",
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("linking_pages", F.lit(0)).cast("long").alias("linking_pages"),
    )
