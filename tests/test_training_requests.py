import random
from dataclasses import replace

import pytest
from quern.plans.requests import JOBS, TrainingRequest, run_requests
from quern.sources import labelled, libsvm
from quern.sources.tables import read_text_lines


def write(folder, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"part{len(list(folder.iterdir()))}.txt").write_text("".join(f"{line}\n" for line in lines))


def optimized_plan(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    ("job", "line", "require"),
    [
        ("tree_classifier_job", "0.5,1.5,1", labelled.require_labelled_lines),
        ("svm_job", "1 1:0.5 3:1.5", libsvm.require_libsvm_lines),
    ],
)
def test_training_does_not_parse_the_checked_lines_again(spark, tmp_path, monkeypatch, job, line, require):
    write(tmp_path / "files/good", [line] * 3)
    plans = []

    def train(session, rows, *rest, **options):
        plans.append(optimized_plan(require(rows)))
        return session.createDataFrame([("rows", float(require(rows).count()))], "metric string, value double")

    monkeypatch.setitem(JOBS, job, replace(JOBS[job], train=train))
    got = run_requests(spark, [TrainingRequest(1, job, "good")], str(tmp_path / "files"), str(tmp_path / "models")).first()
    assert (got.status, got.value) == ("done", 3.0)
    assert len(plans) == 1 and "RLIKE" not in plans[0]


def test_libsvm_lines_are_parsed_once_for_sizes_and_examples(spark, tmp_path):
    write(tmp_path / "good", ["1 1:0.5 3:1.5", "# a comment", "0 2:1"])
    rows = libsvm.require_libsvm_lines(read_text_lines(spark, str(tmp_path / "good")))
    assert "RLIKE" not in optimized_plan(rows)
    assert sorted((r.line_no, r.label, r.size, r.indices) for r in rows.collect()) == [(1, 1.0, 3, [0, 2]), (3, 0.0, 3, [1])]


def test_unknown_jobs_are_refused_at_once(spark, tmp_path):
    with pytest.raises(ValueError, match="bake"):
        run_requests(spark, [TrainingRequest(1, "bake", "good")], str(tmp_path), str(tmp_path))
