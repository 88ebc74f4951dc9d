"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame; all but the last return the columns
of ``documents``. ``run`` writes every stage's result as Parquet and reads it
again, so a failed stage does not repeat the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierstream.llm.language import fit_languages, identify
from tierstream.llm.quality import fit_resampling
from tierstream.llm.queries import held_out, pack_documents
from tierstream.llm.secrets import without_secrets
from tierstream.llm.simhash import one_of_each_group
from tierstream.session import table_path, work_dir

#: A text is in no known language if its best one has less than this share of its n-grams.
LEAST_KNOWN = 0.2


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents drawn by importance resampling towards those labelled as good."""
    good = spark.read.parquet(table_path(sf_dir, "labels")).where("quality = 1")
    return docs.where(fit_resampling(docs, good, "doc_id", "text").kept())


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or in none of the languages that the documents are labelled with.

    Without any label, nothing is known of languages and every document stays.
    """
    filters = fit_languages(docs.where(~held_out()), "text", "lang", "doc_id")
    return docs.where(identify("text", filters)["score"] >= LEAST_KNOWN) if filters.languages else docs


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each_group(docs, "doc_id", "text", length=3, distance=3)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts and counts their characters anew."""
    masked = docs.withColumn("text", without_secrets("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plans which stretch of which document goes into which training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near-duplicates", distinct_documents),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packing plan."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
