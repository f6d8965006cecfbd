"""Cleans a document corpus for language-model training and turns it into piece ids.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before kept and the folder of the stored tables, and returns the
documents that go on with their columns unchanged; the last returns their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontaminate, language_id, secrets, sentencepiece_bpe, simhash
from paddock.llm.common import read_table
from paddock.session import work_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: NULL texts and those without letters.

    Prototypes are learned from the documents' own ``lang``; if none has one,
    nothing can be told and all go on.
    """
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes:
        return docs
    return language_id.identify(docs.withColumn("_all", F.struct(*docs.columns)), prototypes).where(
        F.col("lang_pred") != language_id.UNKNOWN).select("_all.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of SimHash neighbours: that with the smallest id.

    Of several rows with that id, one stays.  Documents without an id stay only
    in groups where none has one, again one of each.
    """
    row = F.xxhash64(*docs.columns)
    groups = simhash.simhash_groups(docs.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", row.alias("row")).alias("doc_id"), "text"))
    first = groups.select("component_id").distinct().select("component_id.doc_id", F.col("component_id.row").alias("_row"))
    marked = docs.withColumn("_row", row)
    same = marked.doc_id.eqNullSafe(first.doc_id) & (marked._row == first._row)
    return marked.join(first, same, "left_semi").dropDuplicates(["doc_id", "_row"]).drop("_row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item, or a whole shorter one."""
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return decontaminate.contaminated(whole, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select("doc_id.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in the texts with ``[secret]``; all documents go on, ``n_chars`` as it was."""
    ratios = secrets.learn_models(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs.select(F.struct(*docs.columns).alias("_all"), "text"), ratios)
    text = secrets.masked(F.col("text"), F.array_sort(F.concat("known", "random")))
    return found.select(*(text.alias(c) if c == "text" else F.col("_all")[c].alias(c) for c in docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the piece ids of every document, an end id last."""
    return sentencepiece_bpe.encode(docs.select("doc_id", "text"), sentencepiece_bpe.read_model()).select("doc_id", "ids")


STAGES = [
    ("identify language", identify_language),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_benchmark_passages),
    ("mask secrets", mask_secrets),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result stored in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
