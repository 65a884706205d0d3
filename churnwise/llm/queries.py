"""The text operators applied to the ``documents`` table with production parameters.

Each job takes (spark, data_dir), reads whole tables and returns one row per document, or per
piece of one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import find_leaks
from churnwise.llm.fingerprints import compare_with_edits
from churnwise.llm.packing import pack_documents
from churnwise.llm.phrases import mine_phrases
from churnwise.llm.pseudonyms import pseudonymize
from churnwise.llm.quality import QualityRules, fit_quality_rules, with_quality
from churnwise.llm.simhash import near_duplicate_groups
from churnwise.llm.substring_dedup import remove_repeated_passages
from churnwise.llm.suffix_dedup import remove_repeated_strings
from churnwise.llm.token_counts import count_tokens
from churnwise.llm.token_files import read_token_files, write_token_files
from churnwise.llm.toxicity import fit_toxicity, with_toxicity
from churnwise.llm.vector_codes import code_text, compress_vectors
from churnwise.llm.workspace import Workspace

DOCUMENT_END = 2
SEQUENCE_END = 0
SEQUENCE_IDS = 1024
#: Score from which on a text counts as good.
GOOD = 0.3
#: Score from which on a text counts as toxic.
TOXIC = 0.3
#: Setting of the session with the key of the pseudonyms; set a secret one wherever texts are real.
KEY_SETTING = "spark.churnwise.pseudonymKey"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and score of each document under a unigram vocabulary, for budgeting a corpus."""
    return count_tokens(_documents(spark, data_dir))


def _held_out() -> Column:
    """A fifth of all documents, by the CRC of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_rules(spark: SparkSession, data_dir: str, docs: DataFrame) -> QualityRules:
    """Rules learned from the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out())
    return fit_quality_rules(docs, labels, Workspace(spark, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document and whether it counts as good."""
    docs = _documents(spark, data_dir)
    scored = with_quality(docs.select("doc_id", "text"), quality_rules(spark, data_dir, docs), "score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a passage of 50 words of an earlier one, and what stays."""
    cleaned = remove_repeated_passages(_documents(spark, data_dir), Workspace(spark, "passages"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited version of it and with the next document."""
    return compare_with_edits(_documents(spark, data_dir), Workspace(spark, "fingerprints"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold a benchmark item, word for word or slightly edited."""
    return find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates that it belongs to."""
    return near_duplicate_groups(_documents(spark, data_dir), Workspace(spark, "simhash"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms."""
    return pseudonymize(_documents(spark, data_dir), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, "no key set")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a string of 100 bytes seen before, and what stays."""
    cleaned = remove_repeated_strings(_documents(spark, data_dir), Workspace(spark, "strings"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, read them back and describe each document there."""
    folder = Workspace(spark, "token-files").folder
    write_token_files(_documents(spark, data_dir), folder, DOCUMENT_END)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(_documents(spark, data_dir), SEQUENCE_IDS, SEQUENCE_END).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable embedding as a code of four bytes, and what the codes lose per vector and label."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.struct("vec_id", "label").alias("key"), F.col("embedding").alias("vector"))
    coded, codebooks = compress_vectors(rows, Workspace(spark, "vectors"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = coded.select("key.*", code_text("codes").alias("code"), "error")
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return mine_phrases(_documents(spark, data_dir), Workspace(spark, "phrases"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document and whether it counts as toxic; a quarter is held out from learning."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = with_toxicity(docs, fit_toxicity(docs, labels, Workspace(spark, "toxicity")), "score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
