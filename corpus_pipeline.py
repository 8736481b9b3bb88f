"""From raw documents to token ids in training order: filter, deduplicate, redact, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.llm.bpe import encode_texts
from observa.llm.jaccard import jaccard_components
from observa.llm.mixing import mix_sources
from observa.llm.personal_data import redact
from observa.llm.quality import apply_quality_rules, toxic_documents, trusted_documents
from observa.session import new_run_folder
from observa.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted, toxic = trusted_documents(spark, sf_dir), toxic_documents(spark, sf_dir)
    return apply_quality_rules(docs, trusted, toxic=toxic).where("quality.kept").select(COLUMNS)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates (five words, 0.8).

    Rows equal in id and text count as one document; different texts that share an id are different
    documents. Rows without an id stay.
    """
    keyed = docs.where("doc_id is not null").select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))
    groups = jaccard_components(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    kept = keyed.join(first.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(COLUMNS)
    return kept.unionByName(docs.where("doc_id is null").select(COLUMNS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources asks, in training order within each file.

    Every document is kept at least once; the mixture decides on repeats.
    """
    mixed = mix_sources(docs.select(COLUMNS), keep_all=True)
    return mixed.repartitionByRange("mix_order").sortWithinPartitions("mix_order", "doc_id").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "source", "text")).select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", redact_personal_data),
    ("source mixture", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's rows are stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
