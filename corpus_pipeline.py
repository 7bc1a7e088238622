"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the session, the output of the previous stage, and the directory of input
tables. All but the last preserve their input columns, including extra ones of any name; only
`doc_id` and `text` are required. No stage truncates long texts, and an empty input produces an
empty output.
"""

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from wattline.llm import (
    decontamination,
    line_dedup,
    pieces,
    quality_classifier,
    simhash,
)
from wattline.llm.piece_model import load_model
from wattline.llm.queries import MIN_QUALITY_SCORE, train_quality_model, read_table
from wattline.sources.dataset import list_table_files
from wattline.sources.folders import UniqueFolder, Location, get_checkpoint_folder

_INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `labels.quality` and drop the documents it scores as low quality.

    Null texts are scored as empty strings, and duplicate rows are kept or dropped together. If
    there are no usable labels, all documents are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.drop_low_quality(docs, model, MIN_QUALITY_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents that become empty.

    Null and empty texts are kept. Rows with the same id and text are not deduplicated against
    each other.
    """
    return line_dedup.deduplicate_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows belong to the same cluster, as do all texts that contain no words.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share a word n-gram with `benchmark`.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its ids decode to its text. Null texts get null ids."""
    return pieces.encode(docs, load_model()).select(
        "doc_id", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`.

    Each stage's output is written as Parquet to the shared checkpoint folder, and deleted once
    the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = UniqueFolder(get_checkpoint_folder(spark), name)
        stage(spark, docs, sf_dir).write.parquet(folder.path)
        folder.remove_at_exit()
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, workspace: str
) -> dict[str, str]:
    """Run the pipeline, checkpoint each stage in `workspace`, and return the paths by stage.

    Intended for long jobs: an interrupted run resumes after its last completed stage. Checkpoints
    are keyed by lineage, so a change to an input file or an upstream checkpoint invalidates them.
    Use a new workspace after changing the code or tokenizer. Nothing is overwritten or deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    lineage_key = _fingerprint_inputs(spark, sf_dir)
    paths = {}
    for name, stage in STAGES:
        attempts_dir = Location(spark, workspace) / name / f"from-{lineage_key}"
        folder = next(
            (attempt for attempt in attempts_dir.children() if attempt.is_committed()),
            None,
        )
        if folder is None:
            folder = UniqueFolder(attempts_dir, "table")
            stage(spark, docs, sf_dir).write.parquet(folder.path)
        docs, lineage_key, paths[name] = (
            spark.read.parquet(folder.path),
            folder.name,
            folder.path,
        )
    return paths


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Hash the names, sizes and modification times of the input files."""
    files_df = reduce(
        DataFrame.union,
        (list_table_files(spark, sf_dir, name) for name in _INPUT_TABLES),
    )
    [fingerprint] = files_df.agg(F.hex(bit_xor(xxhash64(*files_df.columns)))).first()
    return f"inputs-{fingerprint or 0}"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's number of documents and its table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--workspace", required=True, help="folder for the stages' tables"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    for name, path in run_with_checkpoints(spark, args.data, args.workspace).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
