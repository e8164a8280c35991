"""Jobs over a saved rank state (the ``rank_lines`` table of a data folder).

A state line is ``page<TAB>rank<TAB>link<TAB>...``. The state need not be
clean: links may name titles without a line of their own, which become pages
when a round is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.text import tokens
from linkgraph.operators.rank import pagerank_state, state_ranks
from linkgraph.operators.report import filter_min_rank, normalize_ranks
from linkgraph.settings import DAMPING, reliable_checkpoint, scratch_path
from linkgraph.sources.tables import rank_lines
from linkgraph.sources.text import parse_rank_state, write_numbered_ranking, write_rank_state, write_ranking


def saved_state(spark: SparkSession, tables: str) -> DataFrame:
    """``page, rank, links`` per state line; a malformed line fails the job."""
    return parse_rank_state(rank_lines(spark, tables))


def checked_state(spark: SparkSession, tables: str) -> DataFrame:
    """The saved state computed whole, once, so that any malformed line fails the job here.

    Later steps read some columns only; without this, the check of a rank that
    no step reads would never run.
    """
    return reliable_checkpoint(saved_state(spark, tables))


def state_count(lines: DataFrame) -> DataFrame:
    """N of a state: lines holding a token."""
    return lines.where(F.size(tokens("value")) > 0).agg(F.count(F.lit(1)).cast("long").alias("num_nodes"))


def state_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row of counts and rank totals that flags problems before a resume."""
    lines = rank_lines(spark, tables).select(tokens("value").alias("t")).where(F.size("t") > 0)
    r = F.get("t", 1).try_cast("double")
    parsed = lines.select(
        F.get("t", 0).alias("page"),
        r.alias("rank"),
        F.slice("t", 3, F.size("t")).alias("links"),
        ((F.size("t") >= 2) & r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))).alias("ok"),
    )
    good = parsed.where("ok")
    counts = parsed.agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(F.when(F.col("ok"), 0).otherwise(1)).cast("long").alias("malformed"),
    )
    totals = good.agg(
        F.sum(F.size("links")).cast("long").alias("links"),
        F.sum(F.when(F.size("links") == 0, 1).otherwise(0)).cast("long").alias("dangling_pages"),
        F.sum("rank").alias("total_rank"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
    pages = good.select("page").distinct().agg(F.count(F.lit(1)).cast("long").alias("pages"))
    starts = parsed.select(F.col("page").alias("target"))
    targets = good.select(F.explode("links").alias("target")).distinct()
    undeclared = targets.join(starts, on="target", how="left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("undeclared_targets")
    )
    zero = F.lit(0).cast("long")
    return counts.crossJoin(pages).crossJoin(totals).crossJoin(undeclared).select(
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("malformed", zero).alias("malformed"),
        "pages",
        F.coalesce("links", zero).alias("links"),
        F.coalesce("dangling_pages", zero).alias("dangling_pages"),
        "undeclared_targets",
        "total_rank", "min_rank", "max_rank",
    )


def step_state(spark: SparkSession, tables: str, damping: float = DAMPING) -> DataFrame:
    """One damped round on the saved state: ``page, rank`` for every row page and linked title."""
    return state_ranks(checked_state(spark, tables), damping)


def resume_state(spark: SparkSession, tables: str, rounds: int = 5, output_path: str | None = None,
                 damping: float = DAMPING) -> DataFrame:
    """Apply ``rounds`` rounds to the saved state and write the result: ``page, rank, links``."""
    result = reliable_checkpoint(pagerank_state(checked_state(spark, tables), rounds, damping))
    write_rank_state(result, output_path or scratch_path(spark, "resumed-state"))
    return result


def state_report(spark: SparkSession, tables: str, min_rank: float = 5.0) -> DataFrame:
    """``page, score`` of saved lines with rank at or above ``min_rank``, N = lines with a token."""
    lines = rank_lines(spark, tables)
    state = parse_rank_state(lines)
    return normalize_ranks(filter_min_rank(state, min_rank), state_count(lines))


def report_state(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """The saved state's report written as one ordered text file; returns ``page, score``."""
    report = state_report(spark, tables)
    write_ranking(report, output_path or scratch_path(spark, "state-report"))
    return report


def write_state(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Save the parsed state as rank-state text part files; returns the written lines (``value``)."""
    out = output_path or scratch_path(spark, "state-text")
    write_rank_state(saved_state(spark, tables), out)
    return spark.read.text(out)


def write_state_report(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """The report as one ordered text file; returns ``line_no, value`` as written."""
    return write_numbered_ranking(state_report(spark, tables), output_path or scratch_path(spark, "report-file"))
