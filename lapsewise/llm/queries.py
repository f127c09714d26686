"""Predefined corpus queries, each a function of ``(spark, data_dir)`` that reads full tables.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from lapsewise.llm import corpus
from lapsewise.llm.exact_duplicates import CopyIndex
from lapsewise.llm.language import fit_language_model
from lapsewise.llm.mixing import assign_cyclic_weights, plan_mix
from lapsewise.llm.near_duplicates import JaccardJoin
from lapsewise.llm.packing import pack_documents
from lapsewise.llm.pii import pseudonymise
from lapsewise.llm.quality import QualitySettings, fit_quality_model
from lapsewise.llm.sharding import assign_hilbert_shards
from lapsewise.llm.substrings import remove_repeated_passages
from lapsewise.llm.vector_search import MTree, quantise
from lapsewise.runtime.scratch import create_scratch_dir

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
GOOD_QUALITY = 0.7

# The session config entry for the pseudonymisation key, and a public fallback key for demo use.
PSEUDONYM_KEY_SETTING = "spark.lapsewise.pseudonym.secret"
TRIAL_KEY = "trial key, not a secret"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in packed training sequences of 512 to 8,192 words."""
    return pack_documents(_read_table(spark, data_dir, "documents")).drop("text_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = _read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(
        docs, labels, settings=QualitySettings(metadata=["n_chars"])
    )
    predicted = (col("score") >= GOOD_QUALITY).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin().groups(_read_table(spark, data_dir, "documents"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by source, language and size."""
    text_bytes = corpus.text().cast("binary")
    doc_metadata = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        doc_metadata, ["source", "lang", "size"], shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copy_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's latest exact duplicate (ignoring case) and duplicate group size."""
    index = CopyIndex(spark, f"{data_dir}/documents.parquet", create_scratch_dir(spark))
    return index.update().verdicts().drop("locator")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, replacement count and kinds of PII replaced."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning(
            "anyone can undo these pseudonyms until %s is set", PSEUDONYM_KEY_SETTING
        )
    kinds = array_join(array_sort(array_distinct("pseudonyms.kind")), ",")
    return pseudonymise(_read_table(spark, data_dir, "documents"), key).select(
        "doc_id", "text", size("pseudonyms").alias("n_replaced"), kinds.alias("kinds")
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself.

    Embeddings are quantised in steps of 1/1024.
    """
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 1024).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return MTree.build(vectors).search(queries, k=10, skip_own=True)


def mix_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix with cyclic source weights 5, 2, 1."""
    docs = _read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).allocation()


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in earlier documents.

    Return each document's total and removed word counts, and a hash of its remaining text.
    """
    cleaned = remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), window=13
    )
    normalised_text = trim(regexp_replace(corpus.text(), corpus.WHITESPACE, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
