"""Physical-plan checks: work stays in the JVM, filters reach the scan,
aggregates combine before shuffling."""

import pytest
from quern.plans import evaluation, logs, parsing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    parsing.parse_rating_lines,
    parsing.rating_line_rejects,
    parsing.parse_labelled_lines,
    parsing.parse_target_lines,
    parsing.parse_vector_lines,
    parsing.parse_score_rows,
    parsing.dataset_profile,
    logs.count_matching_lines,
    logs.line_profile_job,
    evaluation.model_evaluation_report,
    evaluation.model_roc_curve,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plans(spark, sf01, query):
    plan = _plan(query(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_prefix_filter_reaches_scan(spark, sf01):
    plan = _plan(parsing.parse_score_rows(spark, sf01))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,datasets/faults/score/)]" in plan


def test_count_needles_is_one_scan(spark, sf01):
    plan = _plan(logs.count_matching_lines(spark, sf01))
    assert plan.count("FileScan") == 1
