"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but
the last return documents with the input schema. See each stage's operator for how it handles null
or empty text, null or duplicate ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from docklens.llm.exact_dedup import drop_exact_duplicates
from docklens.llm.jaccard_join import drop_near_duplicates
from docklens.llm.mixing import sample_mixed_documents
from docklens.llm.quality_classifier import drop_low_quality
from docklens.llm.queries import packing_layout, read_table
from docklens.llm.rows import stepwise
from docklens.llm.shingles import Similarity
from docklens.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice gets two rows."""
    return sample_mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with stepwise(spark, "corpus") as work_dir:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), work_dir)
        return materialize(final_stage(spark, docs, sf_dir))
