"""Jobs of ``(spark, data_dir)`` that apply the operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import (
    decontamination,
    hard_negatives,
    line_dedup,
    nearest,
    packing,
    periodic_runs,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from tripkit.sources.storage import new_run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder``, by default the environment's ``TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the documents lies in the packed training sequences.

    One row per piece, with a CRC-32 of its token ids. ``tokenizer_dir`` holds
    ``byte_bpe_50k.json`` and defaults to the environment's ``TOKENIZER_DIR``.
    """
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it.

    A document fails outright with fewer than 20 words, or when over 30 % of its words lie
    in repeated 8-word windows; the others are judged by line-first cleaning.
    """
    return judged(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "counts.*",
        "base_failed",
        "kept",
        "quality.n_lines",
        F.col("quality.n_dropped").alias("n_dropped_lines"),
        F.col("quality.lost").alias("lost_share"),
    )


def judged(docs: DataFrame, counts: str = "counts", quality: str = "quality") -> DataFrame:
    """``docs`` with both structs of ``quality_rules``, ``base_failed`` and ``kept``."""
    found = quality_rules.apply_rules(quality_rules.text_counts(docs, into=counts), into=quality)
    n = F.col(counts)
    failed = (n["n_words"] < 20) | (100 * n["n_repeat_words"] > 30 * n["n_words"])
    return found.withColumns({"base_failed": failed, "kept": ~failed & F.col(quality)["kept"]})


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, from which items, and whether that
    contaminates it: when at least a twentieth of its words lie in benchmark windows."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("overlap.matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        "overlap.n_words",
        hit_words(F.col("overlap")).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("overlap.matches", lambda m: m["length"])), F.lit(0)).alias("longest_match"),
    )


def hit_words(overlap):
    """Words of a text inside benchmark windows."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(overlap):
    return (hit_words(overlap) > 0) & (20 * hit_words(overlap) >= overlap["n_words"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash of 3-word shingles and the group of near-duplicates, at 3
    differing bits or fewer, that it belongs to, named by its smallest ``doc_id``."""
    prints = simhash.add_fingerprint(read(spark, data_dir, "documents").select("doc_id", "text"))
    prints = prints.select("doc_id", "fingerprint").checkpoint()
    return prints.join(simhash.near_groups(prints), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that too many of its source's pages share."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_site_boilerplate(docs).select("doc_id", "source", "line_dedup.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in
    the corpus: bytes and spans removed, and a SHA-256 of the remaining bytes."""
    found = suffix_dedup.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard of every document, its slot there, and its shard if one more were added."""
    whole = F.coalesce(F.col("text"), F.lit(""))
    even = lambda n: {s: 1.0 for s in range(n)}
    placed = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(whole) + 1).cast("bigint").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), even(shards)).alias("shard"),
        sharding.shard_of(F.col("doc_id"), even(shards + 1)).alias("grown_shard"),
    )
    return sharding.number_slots(placed)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, as labelled documents teach it.

    A quarter of the documents, chosen by a hash of their id, is held out of training.
    Documents with contradicting labels teach nothing.
    """
    docs = quality_classifier.add_statistics(read(spark, data_dir, "documents").select("doc_id", "text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "statistics").checkpoint()
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    taught = docs.where("NOT held_out").join(labels.where("label = other"), "doc_id")
    scored = quality_classifier.add_score(docs, quality_classifier.fit(taught, "label"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and index the captures.

    Pages carry no capture time; their ids, which grow as pages arrive, stand in for it.
    """
    pages = read(spark, data_dir, "pages")
    folder = new_run_dir(spark, "archives")
    captured = F.timestamp_seconds(F.lit(1_704_067_200) + F.col("page_id"))
    warc.write_archives(pages, folder, "page_id", "url", "html", captured)
    records = warc.read_archives(spark, folder)
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    slim = records.withColumn("payload_digest", digest).drop("payload")
    kind = pages.schema["page_id"].dataType
    return warc.capture_index(slim, pages.count()).select(
        F.col("key").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "url_key",
        "captured_at",
        "place",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind of what the rules find, and all
    spans, those that learned contexts add included."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def periodic_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of
    all runs and of the text without a run's repeats."""
    found = periodic_runs.add_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    listed = F.transform("runs", lambda r: F.concat_ws(",", *[r[f].cast("string") for f in ("start", "length", "period")]))
    first = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    )
    return found.withColumn("longest", first).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def training_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector, as triples of anchor, positive, negative."""
    return hard_negatives.mine_negatives(embeddings, F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return nearest.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
