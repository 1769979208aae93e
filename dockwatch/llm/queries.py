"""The corpus operators over the tables of one folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.alignment import align_tokenizers, with_link_counts
from dockwatch.llm.embeddings import near_vectors
from dockwatch.llm.language import identify_languages
from dockwatch.llm.licenses import find_licenses
from dockwatch.llm.mixing import mix_sources, sized
from dockwatch.llm.packing import pack_documents
from dockwatch.llm.pages import main_texts
from dockwatch.llm.phrases import mine_collocations
from dockwatch.llm.quality import judge_documents
from dockwatch.llm.repeats import remove_repeats
from dockwatch.llm.simhash import fingerprints, near_duplicate_groups
from dockwatch.llm.storage import stored
from dockwatch.llm.toxicity import fit_toxicity, score_toxicity
from dockwatch.llm.urls import apply_url_rules

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's part of ``parts`` by its id, for held-out accuracy; NULL without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return apply_url_rules(table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge_documents(table(spark, folder, "documents").select("doc_id", "source", "text"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source_rate")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    docs = stored(sized(table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, fingerprints up to 4 bits apart."""
    docs = stored(table(spark, folder, "documents").select("doc_id", fingerprints(F.col("text"), shingle=4).alias("print")))
    return near_duplicate_groups(docs, distance=4).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors with a cosine of 0.9 or more."""
    return near_vectors(table(spark, folder, "embeddings"), cosine=0.9)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of 2048."""
    return pack_documents(table(spark, folder, "documents"), length=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(fold(5) != 0).select("text", "lang"))
    return found.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(fold(3) != 1).select("doc_id", "toxic"))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two or three words that stand together most, by language."""
    return mine_collocations(table(spark, folder, "documents"), longest=3, least=10)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of 20 words found earlier, and a checksum of the rest."""
    size = lambda removed: F.aggregate(removed, F.lit(0).cast("long"), lambda total, gap: total + gap["behind"] - gap["first"])
    return remove_repeats(table(spark, folder, "documents"), window=20).select(
        "doc_id", "n_words", size("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers fit together in every document."""
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(align_tokenizers(table(spark, folder, "documents")).withColumn("groups_sha256", groups).drop("groups"))
    return with_link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
