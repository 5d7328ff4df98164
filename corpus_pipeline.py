"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the previous stage's output and the input directory for any auxiliary tables. All stages but
the last preserve the input columns, regardless of their names. Every stage processes texts without truncation
and returns an empty result for empty input. Usage: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.llm.corpus import WORD_PATTERN, pack_row, stage, unpack_row
from coursegauge.llm.decontamination import drop_contaminated
from coursegauge.llm.jobs import RECIPE, read_table
from coursegauge.llm.line_dedup import drop_repeated_lines
from coursegauge.llm.minhash import SimilarityConfig
from coursegauge.llm.mixing import mix_sources
from coursegauge.llm.near_dedup import drop_near_duplicates
from coursegauge.llm.quality import MIN_WORDS, drop_low_quality
from coursegauge.sources.storage import run_staged_steps


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules.

    Null and empty texts are dropped, long texts are evaluated in full, and duplicate rows get the same result.
    A text exactly at a threshold passes. Empty input returns an empty result.
    """
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` and drop documents that fall below 20 words as a result.

    Unmodified texts are kept, including null and empty ones, and long texts are processed in full. Identical rows
    count as one document, and ties on id are broken by text hash. Empty input returns an empty result.
    """
    deduped_df = drop_repeated_lines(
        pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    has_min_words = F.col("text").rlike(rf"\A(?:\s*+(?>{WORD_PATTERN})){{{MIN_WORDS}}}")
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpack_row(
        deduped_df.filter((F.col("n_dropped_lines") == 0) | has_min_words), updated_cols
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (5-word shingle similarity of at least 0.8).

    Documents with lines removed are also compared on their original text, to catch what is left of a near-duplicate.
    Null and empty texts never match and are kept, and long texts are compared in full. Duplicate rows are
    reduced to one, and ties on id are broken by text hash. Empty input returns an empty result.
    """
    return drop_near_duplicates(
        docs,
        SimilarityConfig(width=5, threshold=0.8),
        read_table(spark, sf_dir, "documents"),
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the input directory's benchmark table.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same result.
    The edit distance threshold is inclusive. Empty input returns an empty result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` indexes the copies of a document.

    Null is treated as a regular source. Documents are weighted by full word count (zero for null and empty
    texts), but all are sampled at their source's rate. Duplicate rows are sampled independently.
    Empty input returns an empty result.
    """
    return mix_sources(docs, RECIPE)


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is materialized to shared storage. Its intermediate tables and the previous stage's
    output are then deleted, so at most two stages' documents are stored at a time.
    """
    steps = [partial(step, spark, sf_dir=sf_dir) for _, step in STAGES]
    return run_staged_steps(read_table(spark, sf_dir, "documents"), steps, store=stage)


def main() -> None:
    """Write the training mix of an input folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
