"""The corpus operators applied to the tables of one folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import decontaminate, filter_audit, html_text, packing, pii, quality, secret_scan, simhash, suffix_dedup, token_planes, warc
from carelake.llm.stages import pseudonym_key, tokenizer_file
from carelake.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, size=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids in compressed planes and describe each document as read back."""
    path = run_folder(spark, "token-planes")
    token_planes.write_token_planes(_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    found = token_planes.read_token_planes(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of each document and whether it is kept."""
    return quality.repetition(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is linked to, directly or through others."""
    found = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=3, distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, verbatim or reworded."""
    return decontaminate.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data, and where those are."""
    return pii.pseudonymize(_table(spark, data_dir, "documents"), pseudonym_key(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    found = html_text.main_text(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe each page's record as read back."""
    path = run_folder(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False).where("gap is null")
    page, first = (F.substring_index(c, ":", -1).cast("long") for c in ("record_id", "refers_to"))
    return records.select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", first.alias("refers_to")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, as ``kind:start:end``."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.samples(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when every repeated string of 400 bytes goes, and the text that is left."""
    found = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"), length=400)
    # A cut may part the bytes of a character; ``text`` shows the replacement character there.
    return found.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes at each step of each order, per language."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
