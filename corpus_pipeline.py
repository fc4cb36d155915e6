"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept, and its output is written
as Parquet in the session's shared folder and read again before the next one starts, so
a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import decontamination, jobs, line_dedup, packing, simhash
from tripkit.sources.storage import new_run_dir


def _with_text(df: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` with ``text`` put in place, and ``n_chars`` if there is one."""
    new = F.col(text)
    put = {"text": new, "n_chars": F.length(new).cast("bigint")}
    return df.select(*[put[c].alias(c) if c in put else F.col(f"`{c}`") for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and failing lines of the others."""
    found = jobs.judged(docs.select(F.struct("*").alias("doc"), "text"))
    # An array with one entry for a kept document, none for a rejected one: Spark would move
    # a plain filter below the rules and evaluate them twice.
    clean = F.explode(F.when(F.col("kept"), F.array("quality.clean_text")))
    kept = found.select("doc", clean.alias("__clean")).select("doc.*", "__clean")
    return _with_text(kept, "__clean", docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the lines that too many of a source's documents share."""
    found = line_dedup.drop_site_boilerplate(docs, into="__lines")
    return _with_text(found, "__lines.clean_text", docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_text(docs, benchmark, into="__overlap")
    return found.where(~jobs.is_contaminated(F.col("__overlap"))).drop("__overlap")


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
