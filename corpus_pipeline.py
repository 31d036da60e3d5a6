"""Convert raw documents to token files: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables, and
processes the full output of the previous stage. All but the last preserve the schema of `documents`.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seriesmill.llm.decontamination import drop_contaminated
from seriesmill.llm.frames import checkpoint, checkpoint_steps
from seriesmill.llm.mixing import mix_sources
from seriesmill.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from seriesmill.llm.queries import (
    TRAINING_MIXTURE,
    audit_token_files,
    read_table,
    train_toxicity_model,
)
from seriesmill.llm.token_files import validate_token_output, write_token_files
from seriesmill.scratch import scratch_scope
from seriesmill.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null or empty texts and duplicate rows are kept."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def rebalanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampled rows keep their id; null counts as a source."""
    return mix_sources(docs, TRAINING_MIXTURE)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row to token files and return its location, length and checksum. Null text yields only the end id."""
    return audit_token_files(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("mixing", rebalanced),
    ("token_files", tokenized),
]


def build_training_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage except the last to `documents`.

    Each stage's checkpoint is deleted once the next is complete, so at most two exist at a time.
    """

    def bind_stage(stage: Stage) -> Callable[[DataFrame], DataFrame]:
        return lambda docs: stage(spark, docs, sf_dir)

    return checkpoint_steps(
        read_table(spark, sf_dir, "documents"),
        [bind_stage(stage) for _, stage in PIPELINE_STAGES[:-1]],
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and reread.

    No stage cuts a long text, an empty table passes through all of them, and further columns are carried
    along until the last.
    """
    _, last_stage = PIPELINE_STAGES[-1]
    return checkpoint(
        last_stage(spark, build_training_documents(spark, sf_dir), sf_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Turn raw documents into token files in a new folder, and leave nothing else behind."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="such as local[*] (default: what spark-submit was given)"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    parser.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    parser.add_argument(
        "--end-id", required=True, type=int, help="the id that ends each document"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    validate_token_output(spark, args.output, args.tokenizer, args.end_id)
    with scratch_scope():
        write_token_files(
            build_training_documents(spark, args.data),
            args.output,
            args.tokenizer,
            args.end_id,
        )


if __name__ == "__main__":
    main()
