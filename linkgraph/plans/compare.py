"""Agreement between the two extractions of the same encyclopedia."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.plans import crawl, dump
from linkgraph.settings import written_table


def compare_extractions(spark: SparkSession, tables: str) -> DataFrame:
    """Per title declared in both: kept occurrences in each and agreement of distinct targets."""
    d = dump.graph_of(spark, tables)
    c = crawl.graph_of(spark, tables)
    dpairs = d.kept.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("nd"))
    cpairs = c.kept.select("src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("nc"))
    pairs = dpairs.join(cpairs, on=["src", "dst"], how="full")
    has_d, has_c = F.col("nd").isNotNull(), F.col("nc").isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    per_page = pairs.groupBy(F.col("src").alias("page")).agg(
        F.coalesce(F.sum("nd"), F.lit(0)).cast("long").alias("dump_links"),
        F.coalesce(F.sum("nc"), F.lit(0)).cast("long").alias("crawl_links"),
        count_if(has_d & has_c).alias("common_targets"),
        count_if(has_d & ~has_c).alias("only_dump"),
        count_if(~has_d & has_c).alias("only_crawl"),
    )
    both = d.pages.join(c.pages, on="page")
    zero = F.lit(0).cast("long")
    return both.join(per_page, on="page", how="left").select(
        "page",
        *[
            F.coalesce(n, zero).alias(n)
            for n in ("dump_links", "crawl_links", "common_targets", "only_dump", "only_crawl")
        ],
    )


def rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """``page, dump_score, crawl_score, ratio`` of every title declared in either extraction.

    Scores are those after the last round of each graph by itself, null where the
    title isn't declared; the ratio is crawl to dump.
    """
    scores = [
        written_table(job(spark, tables).select("page", F.col("score").alias(name)), name)
        for job, name in ((dump.scores, "dump_score"), (crawl.scores, "crawl_score"))
    ]
    return scores[0].join(scores[1], on="page", how="full").withColumn("ratio", F.col("crawl_score") / F.col("dump_score"))
