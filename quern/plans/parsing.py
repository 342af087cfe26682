"""Table-level parsing queries: typed rows and quarantines for each line format,
and a per-dataset validation profile.

Every function takes ``(spark, data_dir)`` and reads the line tables under
``data_dir``. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.text import dataset_of
from quern.sinks.fs import fresh_dir
from quern.sources import labelled, libsvm, ratings, target, vector_literals
from quern.sources.tables import read_lines_under, read_table


def _quarantined(rejects: DataFrame, table: str) -> DataFrame:
    """Write rejected lines to a new quarantine folder in the shared work folder, and read them back."""
    spark = rejects.sparkSession
    path = fresh_dir(spark, f"quarantine-{table}")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantined(ratings.rating_line_rejects(read_table(spark, data_dir, "rating_lines")), "rating_lines")


def parse_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.parse_labelled_lines(read_table(spark, data_dir, "labelled_lines"))


def labelled_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantined(labelled.labelled_line_rejects(read_table(spark, data_dir, "labelled_lines")), "labelled_lines")


def parse_target_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return target.parse_target_lines(read_table(spark, data_dir, "target_lines"))


def target_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantined(target.target_line_rejects(read_table(spark, data_dir, "target_lines")), "target_lines")


def parse_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return libsvm.parse_libsvm_lines(read_table(spark, data_dir, "libsvm_lines"))


def libsvm_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantined(libsvm.libsvm_line_rejects(read_table(spark, data_dir, "libsvm_lines")), "libsvm_lines")


def parse_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_literals.parse_vector_lines(read_table(spark, data_dir, "vector_lines"))


def vector_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantined(vector_literals.vector_line_rejects(read_table(spark, data_dir, "vector_lines")), "vector_lines")


def parse_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault rows to score, last field dropped, raw line kept."""
    lines = read_lines_under(spark, data_dir, "labelled_lines", "datasets/faults/score/")
    return labelled.parse_score_rows(lines)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid, skipped and rejected counts, label range and width per dataset."""

    def profile(df: DataFrame, source: str, status, label, width) -> DataFrame:
        return (
            df.withColumn("dataset", dataset_of("path"))
            .groupBy("dataset")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(status == "valid").alias("valid"),
                F.count_if(status == "skipped").alias("skipped"),
                F.count_if(status == "rejected").alias("rejected"),
                F.min(F.when(status == "valid", label)).alias("min_label"),
                F.max(F.when(status == "valid", label)).alias("max_label"),
                F.max(F.when(status == "valid", width)).cast("int").alias("max_width"),
            )
            .select(F.lit(source).alias("source"), "*")
        )

    def status_of(valid_col):
        return F.when(valid_col, F.lit("valid")).otherwise(F.lit("rejected"))

    lab = labelled.classify_labelled_lines(read_table(spark, data_dir, "labelled_lines"))
    tgt = target.classify_target_lines(read_table(spark, data_dir, "target_lines"))
    svm = libsvm.classify_libsvm_lines(read_table(spark, data_dir, "libsvm_lines"))
    vec = vector_literals.classify_vector_lines(read_table(spark, data_dir, "vector_lines"))
    parts = [
        profile(lab, "labelled_lines", status_of(F.col("valid")), F.col("label"), F.size("features")),
        profile(tgt, "target_lines", status_of(F.col("valid")), F.col("label"), F.size("features")),
        profile(svm, "libsvm_lines", F.col("status"), F.col("label"), F.col("_max_index")),
        profile(vec, "vector_lines", status_of(F.col("valid")), F.lit(None).cast("double"), F.col("size")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source", "dataset", "lines", "valid", "skipped", "rejected", "min_label", "max_label", "max_width"
    )


# The same results in DuckDB SQL. Shared pieces: java_trim is a regexp_replace of
# U+0000..U+0020 at both ends; a decimal is [+-]?(digits[.digits]|.digits)[e[+-]digits].

RATING_LINES_CLASSIFIED_SQL = r"""
WITH t AS (
  SELECT path, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS txt,
         CASE lower(regexp_extract(path, '\.([^./]*)$', 1))
              WHEN 'csv' THEN ',' WHEN 'dat' THEN '::' WHEN 'tsv' THEN chr(9) END AS delim
  FROM rating_lines),
s AS (SELECT *, regexp_replace(txt, '(?:' || delim || ')+$', '') AS stripped FROM t),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split_regex(stripped, delim) END AS fields FROM s),
c AS (
  SELECT *,
    regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r3
  FROM f),
v AS (
  SELECT *,
    CASE WHEN delim IS NULL OR len(fields) <> 3 THEN 'fields'
         WHEN NOT (regexp_full_match(fields[1], '[+-]?0*[0-9]{1,10}')
                   AND TRY_CAST(fields[1] AS BIGINT) BETWEEN -2147483648 AND 2147483647
                   AND regexp_full_match(fields[2], '[+-]?0*[0-9]{1,10}')
                   AND TRY_CAST(fields[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647
                   AND (regexp_full_match(r3, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                        OR regexp_full_match(r3, '[+-]?NaN|[+]?Infinity|-Infinity')))
         THEN 'number' END AS reason
  FROM c)
SELECT * FROM v
"""

PARSE_RATING_LINES_SQL = f"""
SELECT path, line_no, CAST(fields[1] AS INTEGER) AS user_id, CAST(fields[2] AS INTEGER) AS item_id,
       CASE WHEN regexp_full_match(r3, '[+-]?NaN') THEN 'NaN'::DOUBLE
            WHEN r3 = '-Infinity' THEN '-Infinity'::DOUBLE
            WHEN regexp_full_match(r3, '[+]?Infinity') THEN 'Infinity'::DOUBLE
            ELSE CAST(r3 AS DOUBLE) END AS rating
FROM ({RATING_LINES_CLASSIFIED_SQL}) x WHERE reason IS NULL
"""

RATING_LINE_REJECTS_SQL = f"""
SELECT path, line_no, value, reason FROM ({RATING_LINES_CLASSIFIED_SQL}) x WHERE reason IS NOT NULL
"""

LABELLED_LINES_CLASSIFIED_SQL = r"""
WITH t AS (
  SELECT path, line_no, value,
         regexp_replace(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                        '(?:,)+$', '') AS stripped
  FROM labelled_lines),
f AS (
  SELECT *, list_transform(CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END,
                           lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
  FROM t)
SELECT *,
  len(fields) >= 2 AND list_bool_and(list_transform(fields,
      lambda x: regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))) AS valid
FROM f
"""

PARSE_LABELLED_LINES_SQL = f"""
SELECT path, line_no, CAST(fields[-1] AS DOUBLE) - 1 AS label,
       list_transform(fields[1:len(fields) - 1], lambda x: CAST(x AS DOUBLE)) AS features
FROM ({LABELLED_LINES_CLASSIFIED_SQL}) x WHERE valid
"""

LABELLED_LINE_REJECTS_SQL = f"""
SELECT path, line_no, value FROM ({LABELLED_LINES_CLASSIFIED_SQL}) x WHERE NOT valid
"""

PARSE_SCORE_ROWS_SQL = f"""
SELECT path, line_no, value, list_transform(fields[1:len(fields) - 1], lambda x: CAST(x AS DOUBLE)) AS features
FROM ({LABELLED_LINES_CLASSIFIED_SQL}) x WHERE starts_with(path, 'datasets/faults/score/')
"""

TARGET_LINES_CLASSIFIED_SQL = r"""
WITH t AS (
  SELECT path, line_no, value,
         regexp_replace(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                        '(?:,)+$', '') AS stripped
  FROM target_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS fields FROM t),
p AS (
  SELECT *, regexp_replace(fields[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label_text,
         list_transform(CASE WHEN regexp_replace(coalesce(fields[2], ''), '(?: )+$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(fields[2], '(?: )+$', ''), ' ') END,
                        lambda x: CASE WHEN x = '' THEN NULL ELSE regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS pieces
  FROM f)
SELECT *,
  len(fields) >= 2
  AND regexp_full_match(label_text, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
  AND len(pieces) >= 1
  AND list_bool_and(list_transform(pieces,
        lambda x: coalesce(regexp_full_match(x, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'), false))) AS valid
FROM p
"""

PARSE_TARGET_LINES_SQL = f"""
SELECT path, line_no, CAST(label_text AS DOUBLE) AS label, list_transform(pieces, lambda x: CAST(x AS DOUBLE)) AS features
FROM ({TARGET_LINES_CLASSIFIED_SQL}) x WHERE valid
"""

TARGET_LINE_REJECTS_SQL = f"""
SELECT path, line_no, value FROM ({TARGET_LINES_CLASSIFIED_SQL}) x WHERE NOT valid
"""

LIBSVM_LINES_CLASSIFIED_SQL = r"""
WITH t AS (
  SELECT path, line_no, value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
  FROM libsvm_lines),
k AS (
  SELECT *, string_split(trimmed, ' ') AS tokens FROM t),
p AS (
  SELECT *, list_filter(tokens[2:], lambda x: x <> '') AS pairs FROM k),
q AS (
  SELECT *,
    list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x,
        '0*[0-9]{1,10}:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))) AS tokens_ok
  FROM p),
r AS (
  SELECT *,
    CASE WHEN tokens_ok IS NOT FALSE THEN list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS BIGINT)) END AS idx
  FROM q)
SELECT *,
  CASE WHEN trimmed = '' OR starts_with(trimmed, '#') THEN 'skipped'
       WHEN regexp_full_match(regexp_replace(tokens[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                              '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
            AND tokens_ok IS NOT FALSE
            AND list_bool_and(list_transform(idx, lambda x: x BETWEEN 1 AND 2147483647)) IS NOT FALSE
            AND list_sort(list_distinct(idx)) = idx
       THEN 'valid' ELSE 'rejected' END AS status
FROM r
"""

PARSE_LIBSVM_LINES_SQL = f"""
WITH c AS ({LIBSVM_LINES_CLASSIFIED_SQL}),
v AS (
  SELECT regexp_extract(path, '^(.*/)', 1) AS dataset, path, line_no, CAST(tokens[1] AS DOUBLE) AS label,
         list_transform(idx, lambda x: CAST(x - 1 AS INTEGER)) AS indices,
         list_transform(pairs, lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS "values",
         coalesce(list_max(idx), 0) AS max_index
  FROM c WHERE status = 'valid')
SELECT path, line_no, label, CAST(max(max_index) OVER (PARTITION BY dataset) AS INTEGER) AS size, indices, "values"
FROM v
"""

LIBSVM_LINE_REJECTS_SQL = f"""
SELECT path, line_no, value FROM ({LIBSVM_LINES_CLASSIFIED_SQL}) x WHERE status = 'rejected'
"""

VECTOR_LINES_CLASSIFIED_SQL = r"""
WITH t AS (
  SELECT path, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS txt
  FROM vector_lines),
m AS (
  SELECT *,
    regexp_full_match(txt, '\[[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?(?:,[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)*\]') AS is_dense,
    regexp_full_match(txt, '\(0*[0-9]{1,10},\[(?:0*[0-9]{1,10}(?:,0*[0-9]{1,10})*)?\],\[(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?(?:,[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)*)?\]\)') AS is_sparse
  FROM t),
d AS (
  SELECT *,
    CASE WHEN is_dense THEN list_transform(string_split(txt[2:length(txt) - 1], ','), lambda x: CAST(x AS DOUBLE)) END AS dvals,
    CASE WHEN is_sparse THEN TRY_CAST(regexp_extract(txt, '^\(([0-9]+),', 1) AS INTEGER) END AS ssize,
    CASE WHEN is_sparse THEN regexp_extract(txt, '^\([0-9]+,\[([^\]]*)\]', 1) END AS sidx,
    CASE WHEN is_sparse THEN regexp_extract(txt, '\],\[([^\]]*)\]\)$', 1) END AS svals
  FROM m),
v AS (
  SELECT *,
    CASE WHEN is_dense THEN len(dvals) WHEN is_sparse THEN ssize END AS size,
    CASE WHEN is_dense THEN list_transform(range(len(dvals)), lambda x: CAST(x AS INTEGER))
         WHEN is_sparse THEN CASE WHEN sidx = '' THEN []::INTEGER[] ELSE list_transform(string_split(sidx, ','), lambda x: TRY_CAST(x AS INTEGER)) END END AS indices,
    CASE WHEN is_dense THEN dvals
         WHEN is_sparse THEN CASE WHEN svals = '' THEN []::DOUBLE[] ELSE list_transform(string_split(svals, ','), lambda x: CAST(x AS DOUBLE)) END END AS "values"
  FROM d)
SELECT *,
  coalesce(size IS NOT NULL AND len(indices) = len("values")
           AND list_bool_and(list_transform(indices, lambda x: x IS NOT NULL AND x >= 0 AND x < size)) IS NOT FALSE
           AND list_sort(list_distinct(indices)) = indices, false) AS valid
FROM v
"""

PARSE_VECTOR_LINES_SQL = f"""
SELECT path, line_no, value, size, indices, "values" FROM ({VECTOR_LINES_CLASSIFIED_SQL}) x WHERE valid
"""

VECTOR_LINE_REJECTS_SQL = f"""
SELECT path, line_no, value FROM ({VECTOR_LINES_CLASSIFIED_SQL}) x WHERE NOT valid
"""

DATASET_PROFILE_SQL = f"""
WITH lab AS (SELECT 'labelled_lines' AS source, path, CASE WHEN valid THEN 'valid' ELSE 'rejected' END AS status,
                    CASE WHEN valid THEN CAST(fields[-1] AS DOUBLE) - 1 END AS label,
                    CASE WHEN valid THEN len(fields) - 1 END AS width
             FROM ({LABELLED_LINES_CLASSIFIED_SQL}) a),
tgt AS (SELECT 'target_lines', path, CASE WHEN valid THEN 'valid' ELSE 'rejected' END,
               CASE WHEN valid THEN CAST(label_text AS DOUBLE) END, CASE WHEN valid THEN len(pieces) END
        FROM ({TARGET_LINES_CLASSIFIED_SQL}) b),
svm AS (SELECT 'libsvm_lines', path, status,
               CASE WHEN status = 'valid' THEN CAST(tokens[1] AS DOUBLE) END,
               CASE WHEN status = 'valid' THEN coalesce(list_max(idx), 0) END
        FROM ({LIBSVM_LINES_CLASSIFIED_SQL}) c),
vec AS (SELECT 'vector_lines', path, CASE WHEN valid THEN 'valid' ELSE 'rejected' END, NULL::DOUBLE,
               CASE WHEN valid THEN size END
        FROM ({VECTOR_LINES_CLASSIFIED_SQL}) d),
u AS (SELECT * FROM lab UNION ALL SELECT * FROM tgt UNION ALL SELECT * FROM svm UNION ALL SELECT * FROM vec)
SELECT source, regexp_extract(path, '^(.*/)', 1) AS dataset,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE status = 'valid') AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
       min(label) AS min_label, max(label) AS max_label, CAST(max(width) AS INTEGER) AS max_width
FROM u GROUP BY ALL
"""
