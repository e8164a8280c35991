"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding)
as Parquet. The jobs apply the
package's operators to the whole tables and reduce bulky results, such as texts
and token ids, to digests.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import (
    benchmark_scan,
    chat_roles,
    curve_packing,
    jaccard_join,
    maxent_model,
    next_text,
    secret_scan,
    shard_hash,
    simhash,
    site_lines,
    top_matches,
)
from linkgraph.llm.tables import saved

SHARDS = 16
# A document is contaminated when benchmark passages make up a twentieth of its words.
CONTAMINATED_PART = 20


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that fill their source, and how many lines went."""
    return site_lines.drop_boilerplate_lines(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    return jaccard_join.near_duplicates(_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the pattern secrets of every document, their digest, and all spans as text."""
    found = secret_scan.find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def counted(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("secret_spans")
    patterns = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(counted(kind) for kind in ("assign", "access", "hex")),
        F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        counted("random"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard if there were 17."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = shard_hash.assign_shards(rows, "doc_id", SHARDS)
    rows = shard_hash.assign_shards(rows, "doc_id", SHARDS + 1, "grown_shard")
    return shard_hash.number_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that makes it contaminated."""
    found = benchmark_scan.scan_for_benchmark(
        _table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"), keep_text=False
    )
    names = F.array_sort(F.transform("overlap.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    """The contamination rule on the column ``overlap``."""
    return F.expr(f"overlap.n_hit > 0 and {CONTAMINATED_PART} * overlap.n_hit >= overlap.n_words")


def _edited(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Fingerprints of all texts but the last, as they are and with the last quarter replaced by the start of the next."""
    texts = [text or "" for text in rows.column("text").to_pylist()]
    edited = []
    for text, after in zip(texts, texts[1:]):
        tail = len(text) // 4
        edited.append(text[: len(text) - tail] + after[:tail])
    all_prints = simhash.fingerprints(rows.column("text"))
    own, after = all_prints[:-1], all_prints[1:]
    new = simhash.fingerprints(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": rows.column("id").slice(0, len(edited)),
            "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": simhash.as_text(own),
            "edited_fingerprint": simhash.as_text(new),
            "near_edited": simhash.likeness(own, new),
            "near_next": simhash.likeness(own, after),
        }
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and the neighbours found with them.

    The edit replaces the last quarter of a text by the start of the next
    document's. ``n_near`` counts the other documents within the search radius
    for documents whose id is a multiple of 20, and is null for the rest.
    """
    found = saved(
        next_text.map_with_next(
            _table(spark, sf_dir, "documents"),
            _edited,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        ),
        "fingerprints",
    )
    held = found.groupBy("fingerprint").agg(F.count("*").alias("held"))
    asked = found.where("doc_id % 20 = 0").select("fingerprint").distinct()
    near = (
        simhash.within_radius(asked, held)
        .join(held.withColumnRenamed("fingerprint", "found"), "found")
        .select(F.col("query").alias("fingerprint"), "held")
        .union(held.join(asked, "fingerprint", "left_semi"))
        .groupBy("fingerprint")
        .agg((F.sum("held") - 1).alias("n_near"))
    )
    # Read from files, so that the rows of a fingerprint with many copies can be split between tasks.
    return found.join(saved(near, "near-counts"), "fingerprint", "left").select(
        *found.columns, F.when(F.col("doc_id") % 20 == 0, F.col("n_near")).alias("n_near")
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's token ids lie in sequences of 4096, with a checksum of each piece."""
    return curve_packing.pack_documents(_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return _table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return maxent_model.score_texts(_table(spark, sf_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every turn with its repaired role and its part of the rendered conversation."""
    return chat_roles.repair_conversations(_table(spark, sf_dir, "conversations"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ten best matches of every hundredth vector among all others."""
    return top_matches.top_matches(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
