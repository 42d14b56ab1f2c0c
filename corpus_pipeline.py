"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last returns exactly the columns of `documents`. See each stage's
operator for how it handles null and empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.documents import DOCUMENT_COLUMNS, read_corpus_table
from holdfast.llm.line_dedup import remove_repeated_lines
from holdfast.llm.queries import fit_quality_classifier, with_token_digests
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.runtime.scratch import ScratchTable, discard


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the document labels and drop the documents it rejects."""
    return (
        fit_quality_classifier(spark, docs, sf_dir)
        .accepted(docs)
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and recompute `n_chars`. No document is dropped."""
    return (
        remove_repeated_lines(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Documents with no remaining lines form one cluster."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return with_token_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        discard(*previous_outputs)
        docs = stage_output.rows
        previous_outputs = [stage_output]
    return docs
