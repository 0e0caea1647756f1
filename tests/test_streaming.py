"""The incremental store converges to the batch cleaning result, in any batch order, and
survives a stopped and restarted stream."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.plans.survey import clean_survey
from quarry.sources.tables import SCHEMAS
from quarry.streaming.survey import merge_batch, start_survey_stream, visible

RATES = [(1, "USD", 1.0), (2, "EUR", 1.25)]


def made_up_responses(spark):
    # Invented answers: re-deliveries, a late row, a later row without a rate, junk amounts and a
    # row without a respondent id.
    def t(day, hour=0):
        return dt.datetime(2017, 8, day, hour, tzinfo=dt.timezone.utc)

    rows = [
        (1, "Male", "France", 30, "Engineer", "1,000", "EUR", t(7), t(7, 1)),
        (1, "Male", "France", 30, "Engineer", "1,000", "EUR", t(7), t(7, 1)),
        (2, "Female", None, None, None, "50000", "USD", t(8), t(8, 2)),
        (2, "Female", None, None, None, "60000", "USD", t(8), t(20)),
        (3, None, "India", 41, "Analyst", "approx 5", "USD", t(9), t(9, 1)),
        (4, "Male", "Peru", 22, None, "100", "USD", t(9), t(9, 3)),
        (4, "Male", "Peru", 22, None, "100", "XDR", t(9), t(11)),
        (5, "male", "Chile", 28, None, "-99", None, t(10), t(10, 5)),
        (None, "Female", "Kenya", 35, None, "700", "USD", t(9), t(9, 4)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["survey_responses"])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_merges_in_any_order_equal_batch_cleaning(spark):
    raw = made_up_responses(spark)
    rates = spark.createDataFrame(RATES, SCHEMAS["currency_rates"])
    want = rows(clean_survey(raw, rates))
    days = [r[0] for r in raw.select(F.to_date("loaded_at")).distinct().collect()]
    for name, order in (("order_test_store", sorted(days)), ("reverse_test_store", sorted(days, reverse=True))):
        for day in order:
            for _ in range(2):
                store = merge_batch(spark, raw.where(F.to_date("loaded_at") == F.lit(day)), rates, name)
        assert rows(visible(store)) == want
    assert {r[0] for r in want} == {1, 2, 3, None}


def test_stream_restart_gives_batch_result(spark, scratch_dir):
    raw = made_up_responses(spark)
    rates = spark.createDataFrame(RATES, SCHEMAS["currency_rates"])
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/stream-checkpoint"
    early = raw.where(F.col("loaded_at") < F.lit("2017-08-10").cast("timestamp"))
    late = raw.where(F.col("loaded_at") >= F.lit("2017-08-10").cast("timestamp"))
    early.coalesce(1).write.parquet(landing)
    start_survey_stream(spark, landing, rates, "stream_test_store", checkpoint, "stream_test_pay").awaitTermination()
    late.coalesce(1).write.mode("append").parquet(landing)
    start_survey_stream(spark, landing, rates, "stream_test_store", checkpoint, "stream_test_pay").awaitTermination()
    assert rows(visible(spark.table("stream_test_store"))) == rows(clean_survey(raw, rates))
    start_survey_stream(spark, landing, rates, "stream_test_store", checkpoint, "stream_test_pay").awaitTermination()
    assert rows(visible(spark.table("stream_test_store"))) == rows(clean_survey(raw, rates))
    assert {r["Gender"] for r in spark.table("stream_test_pay").collect()} == {"Male", "Female"}


def test_merges_write_in_proportion_to_their_batch(spark):
    rates = spark.createDataFrame(RATES, SCHEMAS["currency_rates"])
    first = made_up_responses(spark).where("respondent_id = 1").limit(1)
    many = spark.range(10, 50).crossJoin(first.drop("respondent_id")).withColumnRenamed("id", "respondent_id")
    name, sizes, folders = "growing_store_test", [], set()
    for batch in [many] + [many.where(F.col("respondent_id") % 5 == k % 5) for k in range(7)]:
        files = merge_batch(spark, batch.select(*SCHEMAS["survey_responses"].fieldNames()), rates, name).inputFiles()
        sizes.append(spark.table(name).count())
        folders.add(os.path.dirname(files[0]))
    # Eight rows are appended at a time; the log is compacted when it would more than double.
    assert sizes == [40, 48, 56, 64, 72, 80, 40, 48]
    assert visible(spark.table(name)).count() == 40 and len(folders) == 2
    plan = visible(spark.table(name))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan  # read bucket by bucket


def test_daily_merges_read_their_own_day_only(spark, monkeypatch):
    from quarry.streaming import survey as store

    raw = made_up_responses(spark)
    rates = spark.createDataFrame(RATES, SCHEMAS["currency_rates"])
    plans, append = [], store.append_deliveries

    def watched(batch, *rest):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        append(batch, *rest)

    monkeypatch.setattr(store, "append_deliveries", watched)
    assert rows(store.upsert_by_landing_day(spark, raw, rates, "daily_test_store")) == rows(clean_survey(raw, rates))
    assert len(plans) == 6 and all("PartitionFilters: [isnotnull(_day" in plan for plan in plans)
