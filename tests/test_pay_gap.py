"""The explained pay gap equals a dense least-squares fit, and says so when the data cannot tell."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.plans.pay_gap import explained_gap, gender_gap_explained
from quarry.plans.survey import survey_ingest
from tests.conftest import data_dir

CLEAN = "respondent_id long, Gender string, Country string, Age int, Job string, Salary double"
BACKGROUND = "respondent_id long, FormalEducation string, JobSatisfaction string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_dense_fit(spark, folder):
    d = data_dir(folder)
    rows = survey_ingest(spark, d, "pay_gap_test").toPandas()
    schooling = spark.read.parquet(f"{d}/survey_background.parquet").toPandas().set_index("respondent_id")["FormalEducation"]
    rows = rows[rows.Gender.isin(["Male", "Female"]) & (rows.Salary > 0) & rows.Age.notna() & rows.Job.notna()]
    rows["education"] = rows.respondent_id.map(schooling).fillna("Unmentioned")
    rows["decade"] = rows.Age // 10 * 10
    target = np.log(rows.Salary.to_numpy())
    columns = [np.ones(len(rows)), (rows.Gender == "Female").to_numpy(float)]
    got = gender_gap_explained(spark, d).orderBy("step").collect()
    assert [r["added"] for r in got] == ["none", "country", "age", "job", "education"]
    for row, factor in zip(got, [None, "Country", "decade", "Job", "education"]):
        if factor:
            columns += [(rows[factor] == value).to_numpy(float) for value in rows[factor].unique()]
        fitted = np.linalg.lstsq(np.stack(columns, 1), target, rcond=None)[0]
        left = ((target - np.stack(columns, 1) @ fitted) ** 2).sum()
        assert row["rows"] == len(rows)
        assert math.isclose(row["female_to_male"], math.exp(fitted[1]), rel_tol=1e-7)
        assert math.isclose(row["explained"], 1 - left / ((target - target.mean()) ** 2).sum(), rel_tol=1e-7)


def test_undetermined_gap_and_equal_pay(spark):
    # Answers made up for this test: every woman in one country, every man in another.
    people = [(i, "Female" if i % 2 else "Male", "Peru" if i % 2 else "Chile", 30 + i, "Analyst", 100.0 * (1 + i % 3))
              for i in range(12)]
    background = spark.createDataFrame([], BACKGROUND)
    got = explained_gap(spark.createDataFrame(people, CLEAN), background).orderBy("step").collect()
    assert got[0]["female_to_male"] is not None and all(r["female_to_male"] is None for r in got[1:])
    assert all(b["explained"] >= a["explained"] for a, b in zip(got, got[1:]))
    equal = explained_gap(spark.createDataFrame([p[:5] + (70.0,) for p in people], CLEAN), background).collect()
    assert all(r["explained"] is None for r in equal) and equal[0]["female_to_male"] == 1.0
    nobody = explained_gap(spark.createDataFrame([], CLEAN), background).collect()
    assert [(r["rows"], r["female_to_male"], r["explained"]) for r in nobody] == [(0, None, None)] * 5
    men = explained_gap(spark.createDataFrame([p for p in people if p[1] == "Male"], CLEAN), background).collect()
    assert all(r["female_to_male"] is None for r in men)
