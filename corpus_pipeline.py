"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage,
without truncating texts. All stages but the last preserve their input columns, whatever their
names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm.exact_duplicates import drop_exact_duplicates
from lapsewise.llm.language import fit_language_model
from lapsewise.llm.mixing import assign_cyclic_weights, plan_mix
from lapsewise.llm.near_duplicates import JaccardJoin
from lapsewise.llm.packing import pack_documents
from lapsewise.llm.queries import SOURCE_WEIGHTS
from lapsewise.runtime.scratch import create_scratch_dir, working_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts that match no known language.

    Null texts and texts without letters are dropped. If no row has a ``lang``, nothing else is.
    Duplicate rows are kept or dropped together.
    """
    return fit_language_model(docs).accept(docs, min_score=0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null text is treated as empty and a null id as the smallest. Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Null ids sort last, identical rows collapse to one, and texts without words never match.
    """
    return JaccardJoin(threshold=0.8, width=5).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, or upsample to at most three epochs, to match source weights cycling 5, 2, 1.

    A null source sorts last, null text has zero words, and duplicate rows are sampled together.
    """
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of every row, including duplicates, into sequences; one row per chunk.

    A very long text yields several chunks, and a null or empty text yields a zero-length chunk.
    """
    return pack_documents(docs).drop("text_key")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with working_folder(spark) as staging_dir:
        output_dirs = [staging_dir] * (len(STAGES) - 1) + [create_scratch_dir(spark)]
        for (name, stage), output_dir in zip(STAGES, output_dirs):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
