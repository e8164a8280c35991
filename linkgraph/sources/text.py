"""Line-text formats of the ranking job.

* adjacency: ``page<TAB>link<TAB>link`` (any run of space, tab, CR, LF or form
  feed separates tokens)
* rank state: ``page<TAB>rank<TAB>link<TAB>...<TAB>``, a tab after every field
* report: ``page<TAB>score``, best first
* page count: ``N``

Text is written with ``write.text`` (no quoting or escaping, LF line ends).
Sinks fail when their target exists, so nothing is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import java_double_text, tokens
from linkgraph.operators.graph import parse_adjacency
from linkgraph.operators.report import number_rows, ranking_order, sort_ranking
from linkgraph.settings import reliable_checkpoint, shuffle_partitions


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or of a folder of part files, one ``value`` row per line.

    Files whose names start with ``_`` or ``.`` (job markers, checksums) are
    skipped, as Spark's file sources do. Only LF ends a line; CR separates tokens.
    """
    return spark.read.text(path, lineSep="\n")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """An adjacency text file or folder as ``page, links``, one row per non-blank line."""
    return parse_adjacency(read_lines(spark, path), keep=())


def parse_rank_state(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rank-state lines as ``page, rank, links``; malformed lines fail the job.

    A line with a token but no rank, or whose rank is not a finite number,
    raises an error when the rows are computed, so no partial result escapes.
    """
    carried = [c for c in keep if c in lines.columns]
    toks = tokens(F.col(value))
    raw_rank = F.get("_t", 1)
    rank = F.when(
        F.size("_t") < 2, F.raise_error(F.concat(F.lit("rank state line without a rank: "), F.get("_t", 0)))
    ).otherwise(raw_rank.try_cast("double"))
    checked = F.when(
        F.col("_rank").isNull() | F.isnan("_rank") | (F.abs("_rank") == F.lit(float("inf"))),
        F.raise_error(F.concat(F.lit("rank state line with a bad rank: "), F.get("_t", 0))),
    ).otherwise(F.col("_rank"))
    return (
        lines.select(*carried, toks.alias("_t"))
        .where(F.size("_t") > 0)
        .select(*carried, "_t", rank.alias("_rank"))
        .select(
            *carried,
            F.get("_t", 0).alias("page"),
            checked.alias("rank"),
            F.slice("_t", 3, F.size("_t")).alias("links"),
        )
    )


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Saved rank-state text files as ``page, rank, links``."""
    return parse_rank_state(read_lines(spark, path))


def rank_state_lines(state: DataFrame) -> DataFrame:
    """``value``: ``page<TAB>rank<TAB>link<TAB>...<TAB>`` with links sorted ascending."""
    fields = F.concat_ws("\t", F.col("page"), java_double_text(F.col("rank")), F.sort_array("links"))
    return state.select(F.concat(fields, F.lit("\t")).alias("value"))


def write_rank_state(state: DataFrame, path: str) -> None:
    """Save a state as text part files that ``read_rank_state`` reads back exactly."""
    rank_state_lines(state).write.mode("errorifexists").text(path)


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``value``: ``page<TAB>score`` with the score in Java double notation."""
    return ranking.select(F.concat_ws("\t", F.col("page"), java_double_text(F.col("score"))).alias("value"))


def _ordered(ranking: DataFrame, single_file: bool, parts: int | None) -> DataFrame:
    """The ranking in total order; for part files, range-partitioned into ``parts`` sorted partitions."""
    ranking = ranking.select("page", "score")
    if single_file:
        return sort_ranking(ranking)
    n = parts or shuffle_partitions(ranking.sparkSession)
    return ranking.repartitionByRange(n, *ranking_order()).sortWithinPartitions(*ranking_order())


def write_ranking(ranking: DataFrame, path: str, single_file: bool = True, parts: int | None = None) -> None:
    """Write a ranking as ordered ``page<TAB>score`` text.

    The ranking is range-partitioned and sorted. With ``single_file`` the
    sorted, formatted partitions are checkpointed and then concatenated in
    order by one writer task; otherwise
    the ranking is range-partitioned into ``parts`` (default: the shuffle
    width) sorted partitions, each written as one part file; the files, taken
    in name order, hold the total order.
    """
    lines = ranking_lines(_ordered(ranking, single_file, parts))
    if single_file:
        # Sort and format in parallel and keep the result, so the one writer
        # task only concatenates the ordered partitions.
        lines = reliable_checkpoint(lines).coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_numbered_ranking(
    ranking: DataFrame, path: str, single_file: bool = True, parts: int | None = None
) -> DataFrame:
    """Like ``write_ranking``, and return what was written as ``line_no, value``.

    Line numbers come from a distributed row numbering of the sorted ranking.
    The formatted lines are written once in parallel, so the returned rows are
    exactly those of the file and its one writer task formats and sorts nothing.
    """
    numbered = number_rows(_ordered(ranking, single_file, parts), "line_no")
    lines = numbered.select(
        "line_no", F.concat_ws("\t", F.col("page"), java_double_text(F.col("score"))).alias("value")
    )
    lines = out = reliable_checkpoint(lines.sortWithinPartitions("line_no"))
    if single_file:
        out = out.coalesce(1)
    out.select("value").write.mode("errorifexists").text(path)
    return lines


def write_page_count(count: DataFrame, path: str) -> None:
    """Write N as one text line."""
    count.select(F.col("num_nodes").cast("string").alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def backlink_lines(backlinks: DataFrame) -> DataFrame:
    """``value``: ``page<TAB>source<TAB>...<TAB>``, a tab after every field."""
    return backlinks.select(
        F.concat(F.concat_ws("\t", F.col("page"), F.col("sources")), F.lit("\t")).alias("value")
    )


def write_backlinks(backlinks: DataFrame, path: str) -> None:
    backlink_lines(backlinks).write.mode("errorifexists").text(path)


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``value``: the page, then a tab and each link (a page without links ends in one tab)."""
    return adjacency.select(
        F.when(F.size("links") == 0, F.concat(F.col("page"), F.lit("\t")))
        .otherwise(F.concat_ws("\t", F.col("page"), F.col("links")))
        .alias("value")
    )
