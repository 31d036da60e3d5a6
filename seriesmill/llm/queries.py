"""Corpus operators exposed as `(spark, data_dir)` queries over the Parquet tables in `SCHEMAS`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from seriesmill.llm.decontamination import find_contamination
from seriesmill.llm.fingerprints import fingerprint_documents
from seriesmill.llm.language_id import fit_language_identifier
from seriesmill.llm.license_scan import scan_licenses
from seriesmill.llm.line_dedup import deduplicate_lines
from seriesmill.llm.mixing import MixtureConfig, sample_mixture
from seriesmill.llm.near_dedup import SimilarityConfig, find_near_duplicates
from seriesmill.llm.secret_scan import GENERIC_RULES, scan_secrets
from seriesmill.llm.token_files import read_token_files, write_token_files
from seriesmill.llm.toxicity import ToxicityModel, fit_toxicity
from seriesmill.scratch import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "files": "doc_id bigint, path string, text string",
}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Near-uniform source weights at full corpus size, so documents are dropped only where the weights require it.
TRAINING_MIXTURE = MixtureConfig(target_entropy=0.98, max_epochs=2.0, budget=1.0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of ids held out from training for evaluation. The flag is null if the id is null."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def audit_token_files(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to a new scratch folder, read them back and summarize each document."""
    folder = create_scratch_folder(docs.sparkSession, "tokens").path
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, folder, tokenizer_file, END_ID)
    stored = read_token_files(docs.sparkSession, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's offset, token count and checksum in the corpus's binary token files."""
    return audit_token_files(read_table(spark, data_dir, "documents"), tokenizer_dir)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that match an earlier line in the corpus, exactly or within two edits."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any benchmark items in each document, including variants with different numbers, names or units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each row in `files` from its own notice or the nearest license file up the directory tree."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest for the generic kinds, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "bits", "rejected"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources and return the sampled documents with their training order."""
    return sample_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the corpus."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return (
        train_toxicity_model(docs, data_dir)
        .score(docs)
        .select("doc_id", is_held_out(), "score", predicted, "passages")
    )
