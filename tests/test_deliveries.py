"""Delivered CSV files load value for value, from files written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans.delivery import load_survey_csv

HEADER = ("respondent_id,GenderSelect,Country,Age,CurrentJobTitleSelect,CompensationAmount,CompensationCurrency,"
          "submitted_at,loaded_at\n")
TIMES = "2017-08-07 09:30:00.000001,2017-08-08 00:00:00.000000"


def write(folder, name: str, text: str) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_values_stay_as_they_are(spark, tmp_path):
    # Answers made up for this test.
    write(tmp_path / "survey", "a.csv", HEADER + f'1,Male,"",30,,"85,000",USD,{TIMES}\n1,Male,"",30,,"85,000",USD,{TIMES}\n')
    write(tmp_path / "survey", "b.csv", HEADER + f'2, Female,"Say ""hi""\nthere\r\n, ok",,"","  85,000 ",null,{TIMES}\n')
    write(tmp_path / "survey", "c.csv", HEADER)
    write(tmp_path / "rates", "r.csv", 'id,originCountry,exchangeRate\n1,USD,1.0\n2,EUR,1.195826\n')
    for _ in range(2):
        got = load_survey_csv(spark, str(tmp_path / "survey"), str(tmp_path / "rates"), "loaded_test", "loaded_rates_test")
    times = [dt.datetime(2017, 8, 7, 9, 30, 0, 1), dt.datetime(2017, 8, 8)]
    first = [1, "Male", "", 30, None, "85,000", "USD"]
    rows = sorted(tuple(r) for r in got.selectExpr(*got.columns[:7]).collect())
    assert rows == [tuple(first)] * 2 + [(2, " Female", 'Say "hi"\nthere\r\n, ok', None, "", "  85,000 ", "null")]
    assert {tuple(r) for r in got.selectExpr("cast(submitted_at as string)", "cast(loaded_at as string)").collect()} == {
        (times[0].strftime("%Y-%m-%d %H:%M:%S.%f"), times[1].strftime("%Y-%m-%d %H:%M:%S"))}
    assert spark.table("loaded_rates_test").where("originCountry = 'EUR'").first()["exchangeRate"] == 1.195826
    assert spark.table("loaded_test").count() == 3


@pytest.mark.parametrize("row", [f"x,Male,,30,,,USD,{TIMES}", f"1,Male,,thirty,,,USD,{TIMES}"])
def test_a_value_of_the_wrong_type_stops_the_load(spark, tmp_path, row):
    write(tmp_path / "survey", "a.csv", HEADER + row + "\n")
    write(tmp_path / "rates", "r.csv", "id,originCountry,exchangeRate\n1,USD,1.0\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|parse"):
        load_survey_csv(spark, str(tmp_path / "survey"), str(tmp_path / "rates"), "loaded_bad", "loaded_bad_rates")
