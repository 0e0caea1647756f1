"""Typed access to the stored tables.

Every table is read with an explicit schema, so a reader never scans a file to infer types and a
column that changes type upstream fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: How times are written in CSV files.
CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _features(n: int) -> list[T.StructField]:
    return [T.StructField(f"f{i:02d}", T.DoubleType()) for i in range(n)]


SCHEMAS: dict[str, T.StructType] = {
    "survey_responses": T.StructType([
        T.StructField("respondent_id", T.LongType()),
        T.StructField("GenderSelect", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("CurrentJobTitleSelect", T.StringType()),
        T.StructField("CompensationAmount", T.StringType()),
        T.StructField("CompensationCurrency", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "survey_background": T.StructType([
        T.StructField("respondent_id", T.LongType()),
        T.StructField("FormalEducation", T.StringType()),
        T.StructField("JobSatisfaction", T.StringType()),
    ]),
    "currency_rates": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("originCountry", T.StringType()),
        T.StructField("exchangeRate", T.DoubleType()),
    ]),
    "game_sales": T.StructType([
        T.StructField("Rank", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Platform", T.StringType()),
        T.StructField("Year", T.DoubleType()),
        T.StructField("Genre", T.StringType()),
        T.StructField("Publisher", T.StringType()),
        T.StructField("NA_Sales", T.DoubleType()),
        T.StructField("EU_Sales", T.DoubleType()),
        T.StructField("JP_Sales", T.DoubleType()),
        T.StructField("Other_Sales", T.DoubleType()),
        T.StructField("Global_Sales", T.DoubleType()),
    ]),
    "contest_train": T.StructType(
        [T.StructField("row_id", T.LongType())] + _features(32) + [T.StructField("Label", T.IntegerType())]
    ),
    "contest_test": T.StructType([T.StructField("row_id", T.LongType())] + _features(32)),
    "contest_template": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("Label", T.IntegerType()),
    ]),
    "abstracts": T.StructType([
        T.StructField("abstract_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "word_vectors": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "lemma_forms": T.StructType([
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV files, value for value: every file's first line is its header, checked against ``schema``.

    Quoted fields may hold commas, doubled quotes and line breaks.  An unquoted empty field is NULL, a quoted
    one is empty text; outer spaces stay.  Times are UTC (``2017-08-07 09:30:00.000000``), whatever the
    session's zone.  A value that does not fit its type fails the job instead of becoming NULL.  A file is read
    by one task, since only its start tells which line breaks are quoted: deliver large tables as many files.
    """
    # The parser hands out one mark for unquoted empty fields; a fresh one cannot also be someone's answer.
    null_mark = f"null-{uuid.uuid4()}"
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("lineSep", "\n").option("quote", '"').option("escape", '"').option("nullValue", null_mark)
            .option("emptyValue", "").option("timeZone", "UTC").option("timestampFormat", CSV_TIME)
            .option("mode", "FAILFAST").csv(path))
