"""Compare jobs that can be expressed in plain SQL against their reference queries in DuckDB."""

import duckdb
import pytest

from kerbline.llm import decontamination, top_k, warc
from kerbline.sql_statements import load_statement
from tests.support import assert_same_rows, collect_sorted_rows

JOBS_WITH_REFERENCE_SQL = {
    decontamination.run_contamination: "llm/contamination",
    warc.run_warc_revisits: "llm/archived_records",
    top_k.run_top_inner_products: "llm/top_inner_products",
}


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(JOBS_WITH_REFERENCE_SQL[job]))
        result = job(spark, corpus)
        assert result.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result), expected.fetchall())
