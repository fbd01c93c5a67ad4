"""The corpus operators applied to the tables of a folder.

Each function takes (spark, source_dir) and returns one row per input row (or
per piece, or per hit) with digests by which a result can be compared.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.llm import alignment, bpe, filter_audit, fingerprints, packing, pii, similar, sketches, substrings, token_files, topk, toxicity, warc
from salesforge.llm.tokens import tokenizer_json


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back."""
    archives = warc.write_archives(_table(spark, source_dir, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document into training sequences of 4096 tokens."""
    tokenizer = tokenizer_json("word_bpe_49k.json")
    return packing.pack(_table(spark, source_dir, "documents"), tokenizer, end_id=2, keep_ids=False).drop("ids")


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to files and read the files back."""
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    files = token_files.write_token_files(_table(spark, source_dir, "documents"), tokenizer, end_id=0)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def coded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    documents = _table(spark, source_dir, "documents")
    return bpe.encode_documents(documents, tokenizer_json("byte_bpe_50k.json"), decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the personal data in every document."""
    found = pii.find_personal_data(_table(spark, source_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("personal_data", lambda s: s["kind"].isin(*pii.BASE))
    return found.select(
        "doc_id",
        *[count(kind) for kind in pii.BASE],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.top_k(_table(spark, source_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of training."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.fit_on_tables(documents, _table(spark, source_dir, "labels").where(~held_out))
    scored = toxicity.score_documents(documents, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, whose last quarter is
    replaced by the beginning of the next document, and compare them."""
    documents = _table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = fingerprints.add_fingerprint(documents, "text", "fingerprint")
    size = F.length("text").cast("long")
    replaced = F.floor(size / 4).cast("int")
    edited = fingerprints.with_next(known, ["text", "fingerprint"]).withColumn(
        "edited",
        F.concat(
            F.substr("text", F.lit(1), size.cast("int") - replaced), F.substr("next_text", F.lit(1), replaced)
        ),
    )
    edited = fingerprints.add_fingerprint(edited.drop("next_text"), "edited", "edited_fingerprint")
    return edited.select(
        "doc_id",
        size.alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def unrepeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that an
    earlier document has."""
    found = substrings.with_passages(_table(spark, source_dir, "documents").select("doc_id", "text"))

    def digest(batches):
        for batch in batches:
            rows = []
            for doc_id, text, passages in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()
                kept = words
                if passages:
                    covered = substrings.covered_words(len(words), passages, substrings.WINDOW).tolist()
                    kept = [word for word, gone in zip(words, covered) if not gone]
                rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return found.select("doc_id", "text", "passages").mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the documents that share at least 85 % of their runs of four words."""
    return similar.similar_groups(_table(spark, source_dir, "documents"), words=4, percent=85)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the documents that share at least 80 % of their runs of four words,
    and say which one of each group stays."""
    groups = sketches.near_duplicates(_table(spark, source_dir, "documents"), words=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer over every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment.align_documents(_table(spark, source_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), model)


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit five text filters in every order, for each source."""
    return filter_audit.audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
