"""Turns raw documents into token ids for language-model training.

Each stage takes all that its predecessor kept and returns documents with the
same columns; the last one returns token ids.  Results are written between
stages, so a run that stops can go on from the last finished one.  A finished
run leaves the token ids only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetseg.llm.bpe import default_vocabulary, encode_texts
from fleetseg.llm.decontamination import drop_contaminated
from fleetseg.llm.jaccard_join import keep_one_of_each_group
from fleetseg.llm.line_dedup import drop_boilerplate
from fleetseg.llm.quality_rules import keep_good_documents
from fleetseg.llm.stored import temporary_tables
from fleetseg.session import move, new_work_folder, path_exists, remove_own_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_boilerplate(docs, "source").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and token ids of every document."""
    return encode_texts(docs.select("doc_id", "text"), default_vocabulary()).select("doc_id", "token_ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """All stages over the documents in ``folder``.

    ``work`` names the folder of this run (default: a new one below the checkpoint
    folder).  A run started again with the same one skips the stages that were
    finished.  Each start removes the tables it made itself once they are no longer needed.
    """
    work = (work or new_work_folder(spark, "corpus")).rstrip("/")
    paths = [f"{work}/{k}-{name.replace(' ', '-')}" for k, (name, _) in enumerate(STAGES, 1)]
    done = max((k for k, path in enumerate(paths, 1) if path_exists(spark, path)), default=0)
    docs = spark.read.parquet(paths[done - 1] if done else f"{folder.rstrip('/')}/documents.parquet")
    for k in range(done, len(STAGES)):
        writing = new_work_folder(spark, "corpus-stage")
        with temporary_tables(spark):
            STAGES[k][1](spark, docs, folder).write.parquet(writing)
        move(spark, writing, paths[k])
        if k > done:
            remove_own_folder(spark, paths[k - 1])
        docs = spark.read.parquet(paths[k])
    return docs
