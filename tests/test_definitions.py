"""End-to-end tests comparing job output with the reference SQL definitions."""

import pytest

from dwellgrid.definitions import build_definition_sql, definition_files
from dwellgrid.jobs import LAYER_INPUT_JOBS, MOBILITY_JOBS
from dwellgrid.plans.coverage.job import blank_spot_categories, signal_coverage
from dwellgrid.plans.mobility.job import mobility_run_counts
from dwellgrid.streaming.mobility import stream_attractiveness_index
from tests.comparing import assert_same_rows, run_sql

SQL_DEFINED_JOBS = {
    job: job.__name__ for job in LAYER_INPUT_JOBS if job.__name__ in definition_files()
}
SQL_DEFINED_JOBS[stream_attractiveness_index] = "attractiveness_index"
MAIN_JOBS = (*MOBILITY_JOBS, signal_coverage, blank_spot_categories)
RUNS = [
    *((job, "odd") for job in SQL_DEFINED_JOBS),
    *((job, "supplied") for job in MAIN_JOBS),
    *((job, "empty") for job in LAYER_INPUT_JOBS),
]


@pytest.mark.parametrize("job", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition_on_edge_cases(runs, folders, job):
    assert runs.result(job, "odd").num_rows > 0
    assert_same_rows(
        runs.result(job, "odd"),
        run_sql(build_definition_sql(SQL_DEFINED_JOBS[job]), folders["odd"]),
    )


@pytest.mark.parametrize("job", MAIN_JOBS)
def test_main_job_matches_sql_definition_on_supplied_layers(runs, folders, job):
    expected = run_sql(build_definition_sql(SQL_DEFINED_JOBS[job]), folders["supplied"])
    assert_same_rows(runs.result(job, "supplied"), expected)


@pytest.mark.parametrize("job", LAYER_INPUT_JOBS)
def test_empty_layers_produce_empty_result(runs, job):
    result = runs.result(job, "empty")
    if job is mobility_run_counts:
        assert result["n_rows"].to_pylist() == [0] * 6
    else:
        assert result.num_rows == 0
