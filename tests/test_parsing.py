import pytest

from quern.plans import parsing
from tests.oracle import assert_same, duck

CASES = [
    ("parse_rating_lines", parsing.PARSE_RATING_LINES_SQL),
    ("rating_line_rejects", parsing.RATING_LINE_REJECTS_SQL),
    ("parse_labelled_lines", parsing.PARSE_LABELLED_LINES_SQL),
    ("labelled_line_rejects", parsing.LABELLED_LINE_REJECTS_SQL),
    ("parse_score_rows", parsing.PARSE_SCORE_ROWS_SQL),
    ("parse_target_lines", parsing.PARSE_TARGET_LINES_SQL),
    ("target_line_rejects", parsing.TARGET_LINE_REJECTS_SQL),
    ("parse_libsvm_lines", parsing.PARSE_LIBSVM_LINES_SQL),
    ("libsvm_line_rejects", parsing.LIBSVM_LINE_REJECTS_SQL),
    ("parse_vector_lines", parsing.PARSE_VECTOR_LINES_SQL),
    ("vector_line_rejects", parsing.VECTOR_LINE_REJECTS_SQL),
    ("dataset_profile", parsing.DATASET_PROFILE_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_parsers_match_sql(spark, data_root, which, name, sql):
    data_dir = f"{data_root}/{which}"
    df = getattr(parsing, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)
