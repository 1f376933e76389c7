"""Corpus pipeline for `shoplake.llm`: cleans raw documents and packs them into training sequences.

Run with `spark-submit corpus_pipeline.py TABLES OUTPUT`, where TABLES is the directory containing `documents.parquet`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import stages
from shoplake.llm.tables import read_corpus_table, stored
from shoplake.session import build_session

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("language_id", stages.drop_unidentified_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("personal_data", stages.redact_personal_data),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the places of all pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
