"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage before
it kept.  All but the last return the columns of ``documents``.  ``run`` writes every
stage's result to the cluster's shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import bpe, decontamination, factor_dedup, quality_rules, simhash
from retailflow.llm.common import read_columns, stored
from retailflow.llm.pieces import read_tokenizer


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def free_name(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def by_row(stage: Stage) -> Stage:
    """The stage, working on every row, also where ids are missing or repeated.

    Such rows get numbers in the order of their ids, those without one last, while the stage
    runs.  The numbers are written first, as they would differ if computed again.
    """
    @wraps(stage)
    def numbered(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
            return stage(spark, docs, base_dir)
        number, given, row = F.monotonically_increasing_id(), free_name(docs, "given_id"), free_name(docs, "row")
        rows = docs.withColumnRenamed("doc_id", given).withColumn(row, number)  # splits equal ids over tasks
        rows = rows.orderBy(F.col(given).asc_nulls_last(), row).drop(row).withColumn("doc_id", number)
        kept = stage(spark, stored(rows, "numbered-rows"), base_dir)
        return kept.drop("doc_id").withColumnRenamed(given, "doc_id").select(*docs.columns)

    return numbered


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and very short texts do not."""
    model = quality_rules.train_quality(docs, read_columns(spark, base_dir, "labels", "doc_id", "quality"))
    return docs.where(quality_rules.is_kept(quality_rules.quality_measures(F.col("text"), model)))


@by_row
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = simhash.simhash_groups(docs)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@by_row
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; ``n_chars`` follows the new text."""
    result = free_name(docs, "without_repeats")
    cut = factor_dedup.remove_repeats(docs, result)
    text = F.col(f"{result}.text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


@by_row
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = read_columns(spark, base_dir, "benchmark", "item_id", "text")
    leaks = decontamination.find_benchmark_items(docs.select("doc_id", "text"), benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over the stored documents."""
    docs = read_columns(spark, base_dir, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
