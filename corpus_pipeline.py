"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it kept.
``run`` stores every stage's result as Parquet in the cluster's shared folder and reads it
again for the next, so a lost executor costs one stage's work at most.

A document with a null or blank text is clean, resembles no other and holds no secret, so it
passes every stage; repeated rows are copies, of which one stays.  Extra columns are kept up
to the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearage.llm import decontaminate, jaccard, packing, secrets, toxicity
from arrearage.llm.stored import new_folder, stored
from arrearage.sources.tables import source_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, trained on all labels, finds clean."""
    labels = spark.read.parquet(source_path(sf_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    numbered = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = jaccard.similar_documents(numbered, shingle_words=5, percent=80, id_column="document.doc_id",
                                       text_column="document.text", row_column="row")
    # Stored, so that Spark knows how few rows go and need not shuffle all that stay.
    copies = stored(groups.where("row <> first_row").select("row"), "copies")
    return numbered.join(copies, "row", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold less than half of any benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(source_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in the place of each secret."""
    found = secrets.scan_secrets(docs, new_folder(spark, "secret-ledger"))
    masked = found.select("record", F.size("findings").alias("secrets"), secrets.redacted(
        F.col("record.text"), F.col("findings")).alias("masked"))

    def column(name: str, kind: str) -> Column:
        own = F.col("record")[name]
        if name == "text":
            return F.col("masked").alias(name)
        if name == "n_chars":
            own = F.when(F.col("secrets") > 0, F.length("masked")).otherwise(own).cast(kind)
        return own.alias(name)

    return masked.select(*[column(name, kind) for name, kind in docs.dtypes])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
