"""A five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output and the data folder. All but the last
return their input columns, including any extra ones. Every stage accepts an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import bpe, mixing, pii, quality
from candlemill.llm.jaccard_join import drop_near_duplicates
from candlemill.llm.queries import (
    RANK_FILE,
    read_corpus_table,
    get_tokenizer_path,
    plan_word_mix,
)
from candlemill.llm.shingles import Similarity
from candlemill.workspace import stage_with_cleanup


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, which avoids collisions with those an operator adds."""
    return docs.select(*columns, F.struct("*").alias("row"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents failing the base rules or the cutoffs calibrated on ``labels``, including null and empty texts."""
    texts = _with_row_struct(docs, "doc_id", "lang", "text")
    labels = read_corpus_table(spark, sf_dir, "labels")
    cutoffs = quality.calibrate(
        quality.measure_texts(quality.prefilter_labelled(texts, labels)), labels
    )
    return (
        quality.apply_cutoffs(quality.measure_texts(texts), cutoffs)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``. Documents without PII are unchanged."""
    texts = _with_row_struct(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    masked = pii.mask_pii(pii.find_pii(texts))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.size("pii") > 0, length).otherwise(F.col("row.n_chars"))
        )
    return masked.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents according to the mix plan, emitting each zero, one or two times."""
    _, plan = plan_word_mix(docs)
    return mixing.explode_repeats(
        mixing.with_repeats(_with_row_struct(docs, "doc_id", "source"), plan)
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids``, ``n_tokens`` and the decoded text's SHA-256. Null texts have no tokens."""
    encoded = bpe.encode_texts(
        docs, get_tokenizer_path(RANK_FILE), ("token_ids", "decoded")
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
