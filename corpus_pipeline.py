"""Batch pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

TABLES contains the `documents`, `labels` and `benchmark` Parquet tables. The first four stages
filter documents without modifying them; the last packs the remaining ones. Each stage's output is
checkpointed and read back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.corpus import ascii_lower
from tillstar.llm.decontamination import Decontaminator
from tillstar.llm.exact import ExactDeduplicator
from tillstar.llm.jaccard import JaccardJoin
from tillstar.llm.packing import split_into_pieces, pack
from tillstar.llm.queries import (
    SEQUENCE_TOKENS,
    production_encoder,
    production_toxicity_model,
    read_table,
)
from tillstar.scratch import Workspace, job_scratch
from tillstar.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return production_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest ID."""
    return ExactDeduplicator(normalize=ascii_lower).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate component (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document piece with its token `ids`, `sequence_id` and `offset`."""
    pieces_df = split_into_pieces(docs, production_encoder(), SEQUENCE_TOKENS)
    return pack(pieces_df, SEQUENCE_TOKENS).pieces


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with job_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
