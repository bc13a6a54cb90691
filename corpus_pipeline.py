"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage consumes the full output of the previous one. ``run`` materializes each result as Parquet
and reads it back, so no stage is recomputed and an executor failure only loses its running tasks.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from upliftspark.errors import InputError
from upliftspark.llm import bpe, decontamination, jaccard, language_id
from upliftspark.llm.pii import detector
from upliftspark.llm.queries import HELD_OUT
from upliftspark.runtime import build_session, new_scratch_path
from upliftspark.sources.tables import read_table, write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an undetermined or tied language, null text, or no letters.

    Uses the dictionaries saved in the data directory, or else fits them on the ``lang`` column,
    raising ``InputError`` if there are texts but none is labeled. Long texts are not truncated,
    duplicate rows get the same result, and empty input produces empty output. Other columns pass
    through unchanged, regardless of name.
    """
    dictionaries = (
        language_id.load_dictionaries(spark, sf_dir)
        or language_id.fit_dictionaries(docs.filter(f"NOT {HELD_OUT}"))
        or language_id.fit_dictionaries(docs)
    )
    if not (
        dictionaries
        or docs.filter(docs.text.rlike(language_id.LETTER.pattern)).isEmpty()
    ):
        raise InputError(
            f"No text has a lang, and {sf_dir} has no saved language dictionaries"
        )
    return language_id.drop_unidentified(docs, dictionaries)


def keep_one_of_each_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per cluster.

    Rows with a null ID or text are retained, and empty texts count as duplicates. Long texts are
    not truncated, empty input produces empty output, and all other columns pass through unchanged.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are retained, long texts are not truncated, and duplicate rows get the same
    result. Empty input produces empty output, and all other columns pass through unchanged.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``.

    All rows are retained, including null, empty and duplicate ones. Long texts are not truncated,
    empty input produces empty output, and other columns pass through unchanged, regardless of name.
    """
    redacted_df = detector.redact(docs, detector.default_detector(spark))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and whether they decode to the original text.

    Null and empty texts produce no tokens, and long texts are not truncated. Duplicate rows are
    retained and empty input produces empty output. Only ``doc_id``, ``lang`` and ``source`` pass
    through.
    """
    vocabulary = bpe.Vocabulary.load()
    docs = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    keep_cols = ("doc_id", "lang", "source")
    encoded_df = bpe.encode_documents(
        docs, vocabulary, keep=(*keep_cols, "text_sha256"), round_trip=True
    )
    return encoded_df.select(
        *keep_cols,
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("decodes_to_text"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage is written to ``output_dir/NAME.parquet``. Defaults to a new shared scratch path.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), *sys.argv[1:])
