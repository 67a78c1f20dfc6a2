"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. See each stage's operator for how it handles
nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import jobs
from fieldlake.llm.decontamination import drop_contaminated
from fieldlake.llm.frames import carried, materialize_and_release
from fieldlake.llm.language import filter_by_language_score, train_language_model
from fieldlake.llm.packing import assign_chunks_to_sequences
from fieldlake.llm.pii import pseudonymize
from fieldlake.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop gibberish and documents in which none of the labelled languages is dominant.

    Missing labels are filled in. If there are no labels or no ``lang`` column, only documents that
    contain no letters are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs), fill_labels=True)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified documents."""
    text_df = docs.select(
        carried(docs).withField("text", F.lit("")).alias("row"), "text"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = F.col("n_replaced") > 0
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return (
        pseudonymize(text_df, jobs.get_surrogate_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a 4,096-token sequence.

    ``packing.build_sequences`` concatenates and pads the chunks for a data loader.
    """
    return assign_chunks_to_sequences(jobs.build_checksummed_chunks(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs
