"""Clean, de-duplicate, decontaminate and pack a corpus of documents.

``run(spark, folder)`` takes the tables ``documents``, ``labels`` and
``benchmark`` of the folder through the stages below. Each stage works on all
documents that the one before it kept. Its result is written to the session's
shared checkpoint folder and read again, so a lost executor repeats part of one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.benchmark_scan import scan_for_benchmark
from linkgraph.llm.curve_packing import pack_documents
from linkgraph.llm.jaccard_join import near_duplicates
from linkgraph.llm.quality_model import judge_quality
from linkgraph.llm.queries import is_contaminated, trusted_documents
from linkgraph.llm.site_lines import drop_boilerplate_lines
from linkgraph.llm.tables import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    judged = judge_quality(docs, trusted_documents(spark, sf_dir))
    return judged.where("accepted").select(docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that fill a source out of its documents, and count their characters anew."""
    cleaned = drop_boilerplate_lines(docs, dropped_column="_dropped")
    if "n_chars" in docs.columns:
        length = F.when(F.col("_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    repeats = near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages by a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return scan_for_benchmark(docs, benchmark).where(~is_contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents left, laid out in sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("boilerplate lines", drop_site_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
