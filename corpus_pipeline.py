"""From raw documents to token ids for training.

Documents pass the quality rules, lose near copies and benchmark passages, are
mixed to target weights, and end up as searchable token files. Each stage
reads what the one before it stored, so a lost executor or a failed stage never
sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from refinery.llm.decontamination import without_contaminated
from refinery.llm.mixing import mixed_documents
from refinery.llm.quality_rules import good_documents
from refinery.llm.simhash import without_near_duplicates
from refinery.llm.storage import read_table, stored
from refinery.llm.token_index import TOKENIZER_FILE, indexed_documents


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents within the usual range of their language and source."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the table ``benchmark``."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents, listed with position, length and checksum."""
    return indexed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
