"""The corpus operators over a folder of tables, one function per published result.

Every function takes ``(spark, source_folder)`` and reads whole tables of that folder:
``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearage.llm import (decontaminate, jaccard, lexical, licenses, packing, pages, pieces, search, secrets, sharding,
                           toxicity, warc)
from arrearage.llm.stored import new_folder
from arrearage.sources.tables import source_path

SHARDS = 16


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(root, name))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shuffled shards of equal row counts."""
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return sharding.shuffled_shards(_table(spark, root, "documents"), SHARDS).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: how many of the main kinds, and where all of them are."""
    base = ("assign", "access", "hex")
    found = secrets.scan_secrets(_table(spark, root, "documents"), new_folder(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: Column) -> Column:
        return F.concat_ws(",", F.transform(findings, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))

    return found.select("record.doc_id", *map(count, base), F.sha2(listed(F.filter(
        "findings", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and how much of each item."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents, with their family."""
    return licenses.find_notices(_table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree by 90 % or more."""
    return jaccard.similar_documents(_table(spark, root, "documents"), shingle_words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a model that one in five labels is kept from."""
    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string")) % 5 == 0

    documents = _table(spark, root, "documents")
    model = toxicity.train(documents, _table(spark, root, "labels"), usable=~held_out("labelled"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return pages.main_texts(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its WARC archive gives it back."""
    folder = new_folder(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), folder)

    def number(text: str, pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1).try_cast("long")

    return warc.read_captures(spark, folder).select(
        number("metadata", r"(?m)^page-id: (\d+)").alias("page_id"),
        number("metadata", r"(?m)^payload-length: (\d+)").alias("payload_bytes"),
        F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"), F.col("type").alias("record_type"),
        number("refers_to", r"page:(\d+):").alias("refers_to"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return search.top_matches(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return lexical.search_terms(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Hashes of every document's piece ids and of the text that they decode to."""
    found = pieces.encode_texts(_table(spark, root, "documents"), decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
