"""From raw documents to packed token sequences: the stages of a training corpus.

Each stage takes (spark, docs, folder) and works on what the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.language import identify_languages
from dockwatch.llm.mixing import mix_sources, sized
from dockwatch.llm.packing import pack_documents
from dockwatch.llm.quality import judge_documents
from dockwatch.llm.simhash import fingerprints, first_of_each_group
from dockwatch.llm.storage import stored


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns an operator reads, beside the whole row, which no added column can change."""
    return docs.select(F.struct("*").alias("row"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages, which are learned from its labelled documents."""
    return identify_languages(with_row(docs, "text"), docs.select("text", "lang")).where(~F.col("rejected")).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(with_row(docs, "text", "source"), keep_text=False).where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates; one row of it if it is repeated."""
    prints = with_row(docs, "doc_id", "text").withColumn("print", fingerprints(F.col("text"), shingle=4)).drop("text")
    return first_of_each_group(prints, distance=4).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, whole: a partial last pass counts from half on."""
    mixed = mix_sources(sized(with_row(docs, "doc_id", "text", "source")).drop("text"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.where("size > 0").withColumn("times", times).where("times > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2048 tokens."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("near_dedup", one_of_each),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each result is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
