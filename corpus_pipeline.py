"""Cleans the corpus and packs it into training sequences, stage by stage.

Each stage works on all that the one before kept.  ``run`` writes a stage's
result to the shared folder and reads it back, so a lost executor repeats part
of one stage only.  Columns beyond ``doc_id`` and ``text`` are carried along
under any name; ``n_chars`` follows the text where a stage changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.llm import packing, pii, similar, substrings, toxicity
from salesforge.llm.columns import with_texts
from salesforge.llm.files import stored
from salesforge.llm.tokens import tokenizer_json

TOXIC = 0.3  # score from which a document is rejected
PASSAGE_WORDS = 50  # repeated passages from this length on are cut


def _measured(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is under the threshold."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit_on_tables(docs.select("doc_id", "text"), labels)
    return with_texts(docs, lambda d: toxicity.score_documents(d, model).where(F.col("toxicity") < TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five
    words: that with the smallest id, a NULL id coming last.  Rows are told
    apart by id and text, so rows that share an id, or have none, are
    documents of their own; of equal rows one stays."""

    def one_of_each_group(d: DataFrame) -> DataFrame:
        # Rows are named by a hash, so no text is moved or written to decide.
        rows = d.withColumn("row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
        groups = similar.similar_groups(rows.select(F.col("row").alias("doc_id"), "text"), words=5, percent=80)
        groups = stored(groups.select("doc_id", "component_id").distinct(), "groups")
        named = rows.groupBy("row").agg(F.first("doc_id").alias("id"), F.count(F.lit(1)).alias("rows"))
        named = stored(groups.join(named, F.col("doc_id") == F.col("row")).select("row", "id", "rows", "component_id"), "named-rows")
        first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("late"), "id", "row")).alias("first"))
        first = stored(first.select(F.col("first.row").alias("row")), "first-rows")
        copies = named.join(first, "row", "left_anti").select("row")
        repeated = stored(named.where("rows > 1").join(first, "row", "left_semi").select("row"), "repeated-rows")
        single = rows.join(stored(copies.union(repeated), "copies"), "row", "left_anti")
        return single.union(rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]))

    return with_texts(docs, one_of_each_group)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return _measured(substrings.remove_repeats(docs, PASSAGE_WORDS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(pii.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
