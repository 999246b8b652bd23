"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the ``documents`` schema. Intermediate results are materialized in the
shared scratch directory, so losing an executor recomputes at most part of one stage.

When run as a script, the pipeline writes to a user-specified directory and is resumable.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm import decontamination, packing, repeats, simhash, toxicity
from tickloom.llm.queries import TOKENIZER_FILE, read_corpus_table, fit_classifier_chain
from tickloom.llm.tokenizing import tokenizer_path
from tickloom.llm.units import WORDS
from tickloom.operators.rows import repartition_if_underparallelized
from tickloom.session import build_session
from tickloom.sources import files
from tickloom.sources.scratch import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labels table and drop the documents it classifies as toxic.

    Each row is scored on its full text, including duplicate rows and rows with a null id. A row
    with a probability of exactly 0.5 is kept. Null and empty texts score the same as a text with no
    informative words. All other columns pass through unchanged, and empty input gives empty output.
    """
    return toxicity.drop_toxic(
        docs, fit_classifier_chain(docs, sf_dir), rejected=["toxic"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each group of near-duplicates.

    Null and blank texts are near-duplicates of each other, identical rows are exact duplicates, and
    long texts are not truncated. Null ids sort last, and ties on id are broken by the text hash.
    All other columns pass through unchanged, and empty input gives empty output.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages longer than 50 words and recompute ``n_chars`` if present.

    All occurrences are removed, so no tie-breaking is needed, and documents left empty are dropped.
    Identical rows count as duplicates of each other, and null ids get no special treatment. Null
    and empty input texts are kept, and long texts are not truncated. All other columns pass through
    unchanged, and empty input gives empty output.
    """
    deduplicated_df = repeats.remove_repeats(docs, repeats.MIN_REPEAT_WORDS, WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark matches cover at least 5% of the words.

    Each row is checked on its full text, including duplicate rows and rows with a null id. Null and
    empty texts never match and are kept. All other columns pass through unchanged, and empty input
    gives empty output.
    """
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into pieces that fill fixed-length sequences.

    Rows are packed in read order, including duplicate rows and rows with a null id. A null or empty
    text produces only the EOS token, and a long text spans multiple sequences. Other columns are
    dropped, and empty input gives empty output.
    """
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces with token ids.

    Null and blank texts are deduplicated to a single row, as is each set of identical rows. Long
    texts are not truncated, null ids get no special treatment, and other columns pass through to
    the last stage. An empty table gives empty output.
    """
    docs = repartition_if_underparallelized(
        read_corpus_table(spark, sf_dir, "documents")
    )
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own tokens, so the intermediate results are safe to delete.
        return final_stage(spark, docs, sf_dir)


def build(spark: SparkSession, data_dir: str, output: str) -> dict[str, dict]:
    """Run the pipeline, writing each stage's result under ``output`` and skipping completed stages.

    A stage is complete once its manifest ``<stage>.json`` exists. The manifest records the Parquet
    ``folder`` relative to ``output`` and the number of ``rows``. Returns the manifests by stage
    name. An output directory is tied to one data directory, whose tables must not change; reusing
    it with a different data directory raises ``ValueError``.
    """
    docs = repartition_if_underparallelized(
        read_corpus_table(spark, data_dir, "documents")
    )
    manifests = {}
    for name, stage in STAGES:
        manifest_path = f"{output}/{name}.json"
        if not files.exists(spark, manifest_path):
            stage_dir = files.UniqueDirectory(spark, output, name)
            stage(spark, docs, data_dir).write.parquet(stage_dir.path)
            row_count = spark.read.parquet(stage_dir.path).count()
            manifest = {"data": data_dir, "folder": stage_dir.name, "rows": row_count}
            files.create(spark, manifest_path, json.dumps(manifest))
        manifests[name] = manifest = json.loads(files.read_text(spark, manifest_path))
        if manifest["data"] != data_dir:
            raise ValueError(f"{output} holds the results of {manifest['data']}")
        docs = spark.read.parquet(f"{output}/{manifest['folder']}")
    return manifests


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    for name, manifest in build(spark, args.data, args.output).items():
        print(f"{name:28}{manifest['rows']:>16,}  {args.output}/{manifest['folder']}")


if __name__ == "__main__":
    main()
