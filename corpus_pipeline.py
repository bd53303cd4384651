"""From a folder of raw documents to sampled token sequences, in five stages.

Each stage takes the documents that the one before left, and its decisions take effect:
toxic documents go, one document of each group of near duplicates stays, documents that hold
benchmark items go, secrets are replaced by a mark, and what is left is encoded.

All stages take rows with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, keep any
further columns, and pass on rows with null texts. They decide about each row by itself: rows with
null ids are treated like all others, and rows that share an id do not share their fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.decontamination import benchmark_matches
from hourglass.llm.frames import cut, small_side, with_given_ids, with_row_ids, without
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.secret_scan import redact_secrets, scan_secrets
from hourglass.llm.segmentation import sample_segmentations
from hourglass.llm.toxicity import score_toxicity, train_toxicity
from hourglass.session import new_run_dir, remove_own_folders
from hourglass.sources.warehouse import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject.

    All documents stay if the labels are too few, or too much alike, to train a model.
    """
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    if model.trees is None:
        return docs
    rows, given = with_row_ids(docs)
    return with_given_ids(without(rows, score_toxicity(rows, model).where("predicted = 1")), given)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles."""
    rows, given = with_row_ids(docs)
    groups = near_duplicates(rows, width=5, percent=80).select("doc_id", "component_id")
    groups = cut(groups.join(rows.select("doc_id", F.col(given).alias("given")), "doc_id"))
    # Rows without an id stay only if no row of their group has one.
    order = F.struct(F.col("given").isNull(), "given", "doc_id")
    first = groups.groupBy("component_id").agg(F.min(order)["doc_id"].alias("first"), F.count("*").alias("n"))
    first = small_side(cut(first.where("n > 1").drop("n")))
    return with_given_ids(without(rows, groups.join(first, "component_id").where("doc_id != first")), given)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    rows, given = with_row_ids(docs)
    return with_given_ids(without(rows, benchmark_matches(rows, read_table(spark, folder, "benchmark"))), given)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    rows, given = with_row_ids(docs)
    clean = with_given_ids(redact_secrets(rows, scan_secrets(rows)), given)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, as token ids."""
    return sample_segmentations(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("segmentation", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next begins."""
    docs, before = read_table(spark, folder, "documents"), []
    for _, stage in STAGES:
        stored = new_run_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(stored)
        remove_own_folders(spark, before)
        docs, before = spark.read.parquet(stored), [stored]
    return docs
