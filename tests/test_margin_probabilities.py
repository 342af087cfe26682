import math
import random

import pytest

from quern.operators.calibration import margin_probabilities
from quern.plans import evaluation


def by_hand(rows):
    """Merge neighbours until the shares of positives rise."""
    blocks = []
    for margin in sorted({m for m, _ in rows}):
        labels = [y for m, y in rows if m == margin]
        blocks.append([[margin], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            margins, pos, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + margins, blocks[-1][1] + pos, blocks[-1][2] + n]
    return {m: pos / n for margins, pos, n in blocks for m in margins}


def test_other_labels_fail_and_no_rows_give_none(spark, scratch_dir, odd):
    schema = "model string, margin double, label double"
    with pytest.raises(Exception, match="labels 0 and 1"):
        margin_probabilities(spark.createDataFrame([("m", 1.0, 2.0)], schema), scratch_dir)
    assert margin_probabilities(spark.createDataFrame([], schema), scratch_dir).collect() == []
    assert evaluation.margin_probability_job(spark, odd).count() > 0
