"""Joins of a large table with a small, derived one.

A per-group aggregate (one row per dataset, per model, per partition …) is
usually tiny, and shipping it to every task avoids shuffling the large side
by a key that may hold most of its rows. The aggregate is written to the
shared folder first: Spark then knows its true size when it plans the join,
and broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quern.sinks.fs import written_once


def attach_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``small`` onto ``big``.

    ``small`` is computed once, so approximate values in it (quantiles, say)
    are the same wherever the result is used.
    """
    if not on:
        raise ValueError("attach_small needs join keys")
    return big.join(written_once(small, "small"), list(on), how)
