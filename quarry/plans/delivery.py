"""Load tables that are delivered as files into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.sinks import save_table
from quarry.sources.tables import SCHEMAS, read_csv
from quarry.sources.text_files import read_lines


def load_survey_csv(spark: SparkSession, survey_path: str, rates_path: str, survey_table: str = "survey_responses_loaded",
                    rates_table: str = "currency_rates_loaded") -> DataFrame:
    """Store delivered survey answers and currency rates as typed tables; returns the answers.

    Both paths name a header CSV file or a folder of them, read value for value (:func:`read_csv`).  A
    rerun replaces the tables.
    """
    save_table(read_csv(spark, rates_path, SCHEMAS["currency_rates"]), rates_table)
    return save_table(read_csv(spark, survey_path, SCHEMAS["survey_responses"]), survey_table)


def load_corpus_text(spark: SparkSession, path: str, table: str = "corpus_text") -> DataFrame:
    """Store plain text files, one document a line, as ``(doc_id, file, line, text)``; a rerun replaces the table."""
    return save_table(read_lines(spark, path), table)
