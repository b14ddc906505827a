"""End-to-end job tests on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.models import agency_routing, borough_imputation
from kerbline.plans import curation
from tests.jobs import JOBS_WITHOUT_REFERENCE_SQL, JOBS_WITH_REFERENCE_SQL
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    write_data_folder,
)

JOBS_REQUIRING_TRAINING_DATA = (
    agency_routing.run_predict_agency,
    borough_imputation.run_impute_borough,
)
COPIED_COLUMNS = {curation.run_curated_request_table: ("latitude", "longitude")}
EMPTY_INPUT_ROW_COUNTS = {
    "run_summary_kpis": 1,
    "run_dashboard_refresh": 4,
    "run_api_to_dashboard": 4,
    "run_cleaning_loss_report": 5,
    "run_profile_staged_columns": 12,
    "run_profile_sample_estimates": 12,
}


@pytest.fixture(scope="module")
def folders(city, odd_city, tmp_path_factory) -> dict[str, str]:
    return {
        "city": city,
        "odd_city": odd_city,
        "empty_city": write_data_folder(tmp_path_factory.mktemp("empty_city")),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Yield a (columns, rows) future per selected case. Jobs run concurrently, as each leaves most cores idle."""

    def run_job(job, data: str) -> tuple[list[str], list[tuple]]:
        result_df = job(spark, folders[data])
        return result_df.columns, collect_sorted_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["city", "odd_city"])
def test_job_matches_reference_sql(runs, folders, data, job):
    expected_columns, expected_rows = run_reference_sql(
        JOBS_WITH_REFERENCE_SQL[job], folders[data]
    )
    columns, rows = runs[job, data].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize(
    "job", JOBS_WITHOUT_REFERENCE_SQL, ids=lambda job: job.__name__
)
@pytest.mark.parametrize("data", ["odd_city"])
def test_job_returns_finite_values_on_edge_cases(runs, data, job):
    columns, rows = runs[job, data].result()
    values = [
        value
        for row in rows
        for name, value in zip(columns, row)
        if name not in COPIED_COLUMNS.get(job, ())
    ]
    assert rows
    assert all(
        abs(value) < float("inf") for value in values if isinstance(value, float)
    )


@pytest.mark.parametrize(
    "job",
    [*JOBS_WITH_REFERENCE_SQL, *JOBS_WITHOUT_REFERENCE_SQL],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("data", ["empty_city"])
def test_job_accepts_empty_input_unless_training_data_is_required(runs, data, job):
    if job in JOBS_REQUIRING_TRAINING_DATA:
        assert isinstance(runs[job, data].exception(), ValueError)
    else:
        assert len(runs[job, data].result()[1]) == EMPTY_INPUT_ROW_COUNTS.get(
            job.__name__, 0
        )
