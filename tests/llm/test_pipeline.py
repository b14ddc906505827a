import re
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.odd_texts import EDGE_CASE_TEXTS, documents
from tests.support import read_pandas


def write_corpus_folder(output_dir, corpus: str, docs: pd.DataFrame) -> str:
    schema = pq.read_schema(f"{corpus}/documents.parquet")
    pq.write_table(
        pa.Table.from_pandas(docs, schema, preserve_index=False),
        output_dir / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        (output_dir / f"{name}.parquet").symlink_to(f"{corpus}/{name}.parquet")
    return str(output_dir)


def test_pipeline_filters_injected_documents_and_retains_clean_ones(
    spark, corpus, tmp_path
):
    docs, labels, benchmark = (
        read_pandas(corpus, name) for name in ("documents", "labels", "benchmark")
    )
    clean_docs = docs.merge(labels).query(
        "toxic == 0 and quality == 1 and lang == 'en' and n_chars > 1500"
    )
    unique_texts = [" ".join(reversed(text.split())) for text in clean_docs.text[:3]]
    # These documents, including the toxic one, are synthetic test data.
    injected_texts = {
        10_001: unique_texts[0],
        10_002: unique_texts[0].upper(),
        10_003: f"{unique_texts[1]} {benchmark.text[0]}",
        10_004: unique_texts[2][:600] + " you stupid idiot, you worthless moron",
        10_005: "совсем другой язык " * 50,
        10_006: None,
    }
    injected_docs = pd.DataFrame(
        {
            "doc_id": injected_texts.keys(),
            "text": injected_texts.values(),
            "source": "planted",
            "n_chars": 0,
        }
    )
    all_docs = pd.concat([docs, injected_docs])
    result = corpus_pipeline.run(
        spark, write_corpus_folder(tmp_path, corpus, all_docs)
    ).toPandas()

    retained_docs = result.merge(all_docs[["doc_id", "text"]])
    assert set(retained_docs.doc_id) & injected_texts.keys() == {10_001}
    assert retained_docs.text.is_unique and retained_docs.round_trips.all()
    assert list(map(list, retained_docs.token_ids)) == list(
        map(brute_force.rank_encoding().encode_ordinary, retained_docs.text)
    )

    hits = brute_force.compute_contamination(
        zip(docs.doc_id, docs.text), zip(benchmark.item_id, benchmark.text), 10
    )
    contaminated_ids = {doc_id for doc_id, _, n_hit, _ in hits if n_hit}
    assert not contaminated_ids & set(retained_docs.doc_id)
    eligible_docs = clean_docs[
        ~clean_docs.doc_id.isin(contaminated_ids)
        & clean_docs.doc_id.isin(docs.groupby("text").doc_id.min())
    ]
    assert eligible_docs.doc_id.isin(retained_docs.doc_id).mean() >= 0.95


def test_cli_reports_stage_counts_and_rejects_existing_output(
    spark, data_root, tmp_path, capsys
):
    arguments = [str(data_root / "sf0.001"), str(tmp_path / "encoded")]
    corpus_pipeline.main(arguments)
    report = re.findall(r"(\w+): (\d+) documents kept", capsys.readouterr().out)
    counts = [int(count) for _, count in report]
    assert [name for name, _ in report] == [name for name, _ in corpus_pipeline.STAGES]
    assert counts == sorted(counts, reverse=True)
    assert 0 < len(pd.read_parquet(tmp_path / "encoded")) == counts[-1] < counts[0]
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(arguments)


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    corpus_dir = write_corpus_folder(
        tmp_path, corpus, read_pandas(corpus, "documents").head(0)
    )
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("toxicity", []),
        ("language_id", [0, 1, 2, 3]),
        ("simhash_near_dedup", [1, 2, 3, 4, 6, None]),
        ("decontamination", []),
        ("byte_bpe", []),
    ],
)
def test_stage_handles_nulls_duplicates_long_texts_and_column_name_collisions(
    spark, corpus, name, dropped
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, EDGE_CASE_TEXTS[4]),
    ]
    docs = documents(spark, rows).withColumn("doc_id", F.col("doc_id") + 10**6)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    retained_id_counts = Counter(
        row.doc_id and row.doc_id - 10**6 for row in result.collect()
    )
    assert retained_id_counts == Counter(doc_id for doc_id, _ in rows) - Counter(
        dropped
    )
    assert result.columns == docs.columns or name == "byte_bpe"
