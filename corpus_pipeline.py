"""Corpus pipeline: remove toxic, unknown-language, near-duplicate and contaminated documents, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
Stages process full texts of any length, return empty output for empty input, and treat nulls in other columns as
ordinary values. The first four only filter rows and preserve all input columns, regardless of name.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import byte_bpe, decontamination, language_id, simhash, toxicity
from kerbline.llm.corpus import read_corpus_table, read_texts, text_or_empty
from kerbline.session import build_session
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.scratch import create_scratch_dir, spooled


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.7 or higher.

    Null and empty texts are scored as having no in-vocabulary terms. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(docs, toxicity.read_training_labels(spark, sf_dir)),
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the corpus and drop documents that match none of its languages.

    Null texts and texts without letters are dropped. Rows without ``lang`` are not trained on but are still scored.
    """
    return language_id.drop_unidentified_language(
        docs, language_id.fit_language_model(docs.filter(~language_id.held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 2), keeping the smallest id per cluster.

    Null and blank texts form one cluster, exact duplicate rows are kept once, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Nothing is dropped if the benchmark is empty.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` flag for lossless decoding.

    All rows are kept, and null text is treated as empty. Existing columns with those names are overwritten,
    and any ``decoded`` column is dropped.
    """
    round_trips = F.col("decoded") == text_or_empty("text").cast("binary")
    encoded = byte_bpe.with_round_trip(docs, byte_bpe.load_default_codec())
    encoded = encoded.withColumns(
        {"n_tokens": F.size("token_ids").cast("bigint"), "round_trips": round_trips}
    )
    return encoded.drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def write_encoded_corpus(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, int]:
    """Run all stages on the documents in ``sf_dir``, write to ``output``, and return the row count after each stage.

    Intermediate results are materialized as Parquet in the shared checkpoint directory and deleted as soon as
    the next stage has been written. Raises ``FileExistsError`` before any processing if ``output`` exists.
    """
    if FileSystem(spark, output).exists(output):
        raise FileExistsError(f"{output} already exists")
    docs, row_counts = read_texts(spark, sf_dir), {}
    *filters, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filters:
            with stack.pop_all():
                docs = stack.enter_context(spooled(stage(spark, docs, sf_dir)))
            row_counts[name] = docs.count()
        last_stage(spark, docs, sf_dir).write.parquet(output)
    return row_counts | {last_name: spark.read.parquet(output).count()}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`write_encoded_corpus` into an application-scoped scratch directory and return the output."""
    output = f"{create_scratch_dir(spark, 'corpus')}/encoded"
    write_encoded_corpus(spark, sf_dir, output)
    return spark.read.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write its token ids as Parquet."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, count in write_encoded_corpus(spark, args.corpus, args.output).items():
        print(f"{name}: {count} documents kept")


if __name__ == "__main__":
    main()
