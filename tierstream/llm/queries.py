"""The operators of this package over a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns one result row per input row unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierstream.llm.bpe import encode_decode
from tierstream.llm.infilling import fill_in_middle, restored
from tierstream.llm.language import fit_languages, identify
from tierstream.llm.neighbours import nearest_vectors
from tierstream.llm.packing import pack, tokens_and_marks
from tierstream.llm.pieces import read_vocabulary
from tierstream.llm.quality import resample
from tierstream.llm.secrets import KINDS, PATTERNS, listed, secret_spans
from tierstream.llm.simhash import near_duplicates
from tierstream.llm.token_counts import token_counts
from tierstream.llm.url_filter import judge_urls
from tierstream.session import table_path

CONTEXT_TOKENS = 1024
#: Verdicts on hosts with their subdomains, by the beginning of the path.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", *columns)


def _vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 1,024 tokens."""
    counted = token_counts("text", _vocabulary("byte_bpe_50k.json"))
    return (
        _documents(spark, data_dir, "text")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counted.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_decode("text", _vocabulary("word_bpe_49k.json"))
    return (
        _documents(spark, data_dir, "text")
        .select("doc_id", coded.alias("coded"))
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, its digest, and that of the text restored from it."""
    made = _documents(spark, data_dir, "text").select("doc_id", fill_in_middle("text", "doc_id").alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resamples the documents towards those that people labelled as good."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return resample(_documents(spark, data_dir, "text"), labels.where("quality = 1"), "doc_id", "text")


def held_out() -> Column:
    """The fifth of the documents that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts every document's language from filters learned on the documents that are not held out."""
    docs = _documents(spark, data_dir, "text", "lang")
    filters = fit_languages(docs.where(~held_out()), "text", "lang", "doc_id")
    return docs.select("doc_id", held_out().alias("held_out"), identify("text", filters).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups the documents whose 3-word SimHash fingerprints are linked by 3 or fewer differing bits."""
    return near_duplicates(_documents(spark, data_dir, "text"), "doc_id", "text", length=3, distance=3)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by the rules for its host and path; pages without a rule are allowed."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "verdict string, rule string")
    judged = pages.select("page_id", judge_urls(pages, "url", rules).alias("judged"))
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and spans of the credentials in every document."""
    found = _documents(spark, data_dir, "text").select("doc_id", secret_spans("text").alias("spans"))
    kinds = F.transform("spans", lambda s: s["kind"])
    fixed = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id",
        *((F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    found = nearest_vectors(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, count=20)
    return found.withColumnRenamed("id", "vec_id")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Packs documents into sequences of 1,024 tokens that hold no two texts of one source and no two copies or near copies of one text.

    Texts are copies if they differ in white space and case alone, and near
    copies if they have most word triples in common. ``start`` and ``length`` of
    the plan count tokens of the whole text.
    """
    copies = F.xxhash64(F.lower(F.translate("text", " \t\r\n", "")))
    measured = docs.select("doc_id", "source", copies.alias("copies"), tokens_and_marks("text", _vocabulary("byte_bpe_50k.json")).alias("made"))
    return pack(measured, "doc_id", F.col("made.n_tokens"), F.col("source"), F.col("copies"), CONTEXT_TOKENS, F.col("made.marks"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing plan of all documents: which stretch of which text goes into which sequence."""
    return pack_documents(_documents(spark, data_dir, "text", "source"))
