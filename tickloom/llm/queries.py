"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as
``<name>.parquet``. Where an operator returns texts or token ids, its query reports their sizes and
digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tickloom.llm import (
    decontamination,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from tickloom.llm.documents import broadcast_if_small
from tickloom.llm.extraction import extract_main_text
from tickloom.llm.language_model import LanguageModel
from tickloom.llm.tokenizing import tokenizer_path
from tickloom.operators.rows import repartition_if_underparallelized

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 512


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        col("longest_match.length").alias("match_words"),
        col("longest_match.item_id").alias("match_item_id"),
        col("longest_match.item_word").alias("match_item_word"),
        col("longest_match.doc_word").alias("match_doc_word"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule metrics, similarity to those labelled good, and filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    trusted_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    trusted = docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    return quality.assess_quality(docs, quality.LikelihoodRatio.fit(trusted, docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, and its checksum."""
    return packing.pack_documents(
        _read_documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(repartition_if_underparallelized(pages))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity flag and the classifier chain's category probabilities."""
    docs = _read_documents(spark, data_dir)
    predictions = toxicity.predict_category_probabilities(
        docs, fit_classifier_chain(docs, data_dir)
    )
    is_toxic = col("p_toxic") > toxicity.MAX_PROBABILITY
    return predictions.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_spam")


def fit_classifier_chain(docs: DataFrame, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the two labelled categories: spam (low quality), then toxic."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    return toxicity.ClassifierChain.fit(docs, labels, ["spam", "toxic"])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained with a 20% holdout."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the lowest id among its transitive near-duplicates."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of bytes in long repeats per document, and a digest of the remaining bytes.

    The last two columns count the repeated passages of over 50 words, and their bytes, whether or
    not they meet the 400-byte removal threshold.
    """
    docs = _read_documents(spark, data_dir)
    return repeats.find_repeated_spans(
        docs, min_words=repeats.MIN_REPEAT_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "bigint(size(passages)) AS n_repeated_passages",
        "aggregate(passages, 0L, (total, span) -> total + span.stop - span.start) AS passage_bytes",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's slot, shard and text size in bytes."""
    table = sharding.LookupTable.fill(sharding.make_shard_names(NUM_SHARDS))
    assigned = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), table
    )
    return assigned.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underparallelized(
        read_corpus_table(spark, data_dir, "documents")
    )
