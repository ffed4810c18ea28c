"""From raw documents to a training mixture, one stage after the other.

Each stage takes the documents that its predecessor kept and returns those that
go on; its result is written as Parquet and read back, so a stage starts from
files and not from the work of the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import contamination, mixture, quality_model, similar_texts, surrogates
from adpulse.llm.common import store
from adpulse.plans.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labels, rejects."""
    model = quality_model.train(docs, load(spark, data_dir, "labels"))
    return quality_model.keep_good(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_contaminated(docs, load(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return surrogates.with_surrogates(docs, surrogates.session_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents by the target weights; one row per document and epoch."""
    return mixture.mix(docs, mixture.corpus_levels(), weights=mixture.CORPUS_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture made from the documents in ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
