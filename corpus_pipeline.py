"""From raw documents to packed training sequences.

Each stage reads the table that the one before it wrote, decides on every row
of it, and writes what it keeps; only the last returns something other than
documents.  A run can therefore be resumed from any stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.common import id_remainder, read_table, stored
from fleetlake.llm.language import fit_languages, keep_identified
from fleetlake.llm.lines import remove_boilerplate
from fleetlake.llm.mixing import mix
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.similar import keep_one_of_each


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; profiles are learned from
    the labelled documents of the original table."""
    labelled = read_table(spark, sf_dir, "documents").where(id_remainder("doc_id", 3) != 1)
    return keep_identified(docs, fit_languages(labelled))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten or more sources share out of the texts."""
    return remove_boilerplate(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", with_known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    table = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        table = stored(stage(spark, table, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, table, sf_dir)
