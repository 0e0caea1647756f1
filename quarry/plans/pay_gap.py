"""How much of the pay gap between women and men remains as their circumstances are taken into account."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.regression import indicator_sums
from quarry.plans.survey import UNMENTIONED, clean_survey
from quarry.sources.tables import read_table

#: What each step adds to the comparison, and the column that holds it.
STEPS = (("none", None), ("country", "Country"), ("age", "decade"), ("job", "Job"), ("education", "education"))


def explained_gap(cleaned: DataFrame, background: DataFrame) -> DataFrame:
    """Five regressions of the logarithm of pay on being a woman, each with one more factor held equal.

    Uses the cleaned answers of women and men with pay, age and job; all steps use the same rows.
    ``background`` gives each respondent's education, ``Unmentioned`` where it is missing.  Returns per
    ``step`` what it ``added``, the ``rows`` used, ``female_to_male`` (women's pay for each unit of men's in equal
    circumstances; NULL if the rows cannot tell) and the share of pay variance ``explained`` (NULL if all pay is equal).
    """
    education = background.select("respondent_id", F.col("FormalEducation").alias("education"))
    rows = (cleaned.where("Gender in ('Male', 'Female') and Salary > 0 and Age is not null and Job is not null")
            .join(education, "respondent_id", "left")
            .select(F.log("Salary").alias("log_pay"), (F.col("Gender") == "Female").cast("int").alias("female"), "Country",
                    (10 * F.floor(F.col("Age") / 10)).alias("decade"), "Job",
                    F.coalesce("education", F.lit(UNMENTIONED)).alias("education")))
    sums = indicator_sums(rows, "log_pay", "female", [column for _, column in STEPS if column])
    report, least = [], 0.0
    for step, (added, _) in enumerate(STEPS):
        coefficient, explained = sums.fit(step) if sums else (None, None)
        if explained is not None:
            # A larger model never explains less; rounding could say so.
            least = explained = max(least, explained)
        report.append((step + 1, added, sums.rows if sums else 0,
                       None if coefficient is None else math.exp(coefficient), explained))
    return cleaned.sparkSession.createDataFrame(
        report, "step int, added string, rows bigint, female_to_male double, explained double")


def gender_gap_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap among all stored answers, with country, age, job and education taken into account in turn."""
    cleaned = clean_survey(read_table(spark, data_dir, "survey_responses"), read_table(spark, data_dir, "currency_rates"))
    return explained_gap(cleaned, read_table(spark, data_dir, "survey_background"))
