"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last returns the
pieces of packed sequences. Stages are separated by stored tables, so a lost executor never costs
more than the work of its own tasks in one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import drop_leaking
from churnwise.llm.packing import pack_documents
from churnwise.llm.pseudonyms import pseudonymize
from churnwise.llm.quality import with_quality
from churnwise.llm.queries import GOOD, SEQUENCE_END, SEQUENCE_IDS, pseudonym_key, quality_rules
from churnwise.llm.simhash import keep_one_of_each_group
from churnwise.llm.workspace import Workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    scored = with_quality(docs, quality_rules(spark, data_dir, docs), "_quality")
    return scored.where(F.col("_quality") >= GOOD).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document: that with the smallest doc_id, if any has one."""
    return keep_one_of_each_group(docs, Workspace(spark, "simhash"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for the personal data in them."""
    return pseudonymize(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the training sequences, with their ids."""
    return pack_documents(docs, SEQUENCE_IDS, SEQUENCE_END)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's table is stored and read by the next."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, data_dir), f"stage-{k}")
        if k:
            work.discard(f"stage-{k - 1}")
    return docs
