"""Keep a cleaned survey table current as answers land, in batches or as a stream.

The stored table is a log of cleaned deliveries: each row holds the cleaned columns, the delivery itself
(``delivery``: ``loaded_at`` first, then the raw answer) and whether its currency has a rate.  A merge
appends its own rows and reads nothing.  Readers take the largest ``delivery`` per respondent: the same rule
batch cleaning applies, so merges can come in any order, can be repeated, and always end at the batch cleaning
result.  Once as many rows were appended as the log had after its last compaction, it is compacted to one row
per respondent, so a row is rewritten a bounded number of times on average.  Respondents whose latest delivery
has no rate are kept in the store (so an older convertible delivery cannot resurface) but not shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.plans.survey import CLEAN_COLUMNS, convert_to_dollars, gender_pay_report
from quarry.session import scratch_path
from quarry.sources.sinks import save_bucketed_table, save_table
from quarry.sources.tables import SCHEMAS

RAW_COLUMNS = [f.name for f in SCHEMAS["survey_responses"].fields]
# Tie-break order of a delivery: load time, then the other answer fields as stored.
DELIVERY_FIELDS = ["loaded_at"] + [c for c in RAW_COLUMNS if c not in ("respondent_id", "loaded_at")]
STORE_SCHEMA = ("respondent_id bigint, Gender string, Country string, Age int, Job string, Salary double, "
                "has_rate boolean, delivery struct<" + ", ".join(
                    f"{f.name}: {f.dataType.simpleString()}" for f in SCHEMAS["survey_responses"].fields
                    if f.name in DELIVERY_FIELDS and f.name != "respondent_id") + ">")


def _delivery_struct(df: DataFrame):
    return F.struct(*[F.col(c) for c in DELIVERY_FIELDS])


def clean_deliveries(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Store rows for raw deliveries: latest per respondent within ``raw``, cleaned, with provenance."""
    keyed = raw.select("respondent_id", _delivery_struct(raw).alias("delivery"))
    latest = keyed.groupBy("respondent_id").agg(F.max("delivery").alias("delivery"))
    flat = latest.select("respondent_id", "delivery", *[F.col(f"delivery.{c}").alias(c) for c in DELIVERY_FIELDS])
    cleaned = convert_to_dollars(flat, rates, keep_unmatched=True, carry=("delivery",))
    return cleaned.select(*CLEAN_COLUMNS, "has_rate", "delivery")


def latest_deliveries(store: DataFrame) -> DataFrame:
    """One row per respondent of a store: that of the largest delivery.

    The store is bucketed by respondent, so this reads it bucket by bucket without a shuffle.
    """
    payload = [c for c in CLEAN_COLUMNS if c != "respondent_id"] + ["has_rate"]
    best = store.groupBy("respondent_id").agg(F.max(F.struct("delivery", *payload)).alias("_best"))
    return best.select("respondent_id", *[F.col(f"_best.{c}").alias(c) for c in [*payload, "delivery"]])


def visible(store: DataFrame) -> DataFrame:
    """The cleaned table as readers see it: respondents whose latest delivery converts."""
    return latest_deliveries(store).where("has_rate").select(*CLEAN_COLUMNS)


def _row_counts(spark: SparkSession, table: str) -> tuple[int, int]:
    """Rows that the store had after its last compaction, and rows appended since."""
    stated = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{table}`").collect()}
    return int(stated.get("quarry.compacted", 0)), int(stated.get("quarry.appended", 0))


def _note_counts(spark: SparkSession, table: str, compacted: int, appended: int) -> None:
    spark.sql(f"ALTER TABLE `{table}` SET TBLPROPERTIES ('quarry.compacted'='{compacted}', 'quarry.appended'='{appended}')")


def append_deliveries(incoming: DataFrame, table: str, buckets: int | None = None) -> None:
    """Append cleaned deliveries to store ``table``, and compact it when it is due.

    ``buckets`` (default: the shuffle partition count) is set when the table is first made.
    """
    spark = incoming.sparkSession
    if not spark.catalog.tableExists(table):
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        save_bucketed_table(incoming, table, "respondent_id", count)
        _note_counts(spark, table, spark.table(table).count(), 0)
        return
    spark.catalog.refreshTable(table)  # another session of this application may have appended
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED `{table}`").collect()}
    count, seen = int(info["Num Buckets"]), Observation()
    # One file a bucket, however many tasks cleaned the batch.
    (incoming.observe(seen, F.count(F.lit(1)).alias("rows")).repartition(count, "respondent_id")
     .write.mode("append").format("parquet").bucketBy(count, "respondent_id").saveAsTable(table))
    compacted, appended = _row_counts(spark, table)
    appended += seen.get["rows"]
    if appended > compacted:
        save_bucketed_table(latest_deliveries(spark.table(table)), table, "respondent_id", count)
        compacted, appended = spark.table(table).count(), 0
    _note_counts(spark, table, compacted, appended)


def merge_batch(spark: SparkSession, raw_batch: DataFrame, rates: DataFrame, table: str,
                buckets: int | None = None) -> DataFrame:
    """Merge one batch of raw deliveries into store ``table``; writes in proportion to the batch."""
    append_deliveries(clean_deliveries(raw_batch, rates), table, buckets)
    spark.catalog.refreshTable(table)  # a streamed batch belongs to a session of its own
    return spark.table(table)


def upsert_by_landing_day(spark: SparkSession, raw: DataFrame, rates: DataFrame, table: str,
                          buckets: int | None = None) -> DataFrame:
    """Apply the raw rows day by day (UTC date of ``loaded_at``) to an empty store; return the view.

    Every day's deliveries are cleaned in one pass (latest per respondent and day, converted) and
    kept by day in the shared folder; each daily merge then reads and writes only its own day's rows.  The
    list of landing days is the only thing collected.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    day = F.to_date("loaded_at").alias("_day")
    keyed = raw.select("respondent_id", day, _delivery_struct(raw).alias("delivery"))
    latest = keyed.groupBy("_day", "respondent_id").agg(F.max("delivery").alias("delivery"))
    flat = latest.select("_day", "respondent_id", "delivery",
                         *[F.col(f"delivery.{c}").alias(c) for c in DELIVERY_FIELDS])
    daily = convert_to_dollars(flat, rates, keep_unmatched=True, carry=("delivery", "_day")).select(
        "_day", *CLEAN_COLUMNS, "has_rate", "delivery")
    by_day = scratch_path(spark, "survey-days")
    daily.repartitionByRange("_day", "respondent_id").write.partitionBy("_day").parquet(by_day)
    daily = spark.read.schema(daily.schema).parquet(by_day)
    days = [r[0] for r in daily.select("_day").distinct().orderBy("_day").collect()]
    for d in days:
        batch = daily.where(F.col("_day") == F.lit(d)).drop("_day")
        append_deliveries(batch, table, buckets)
    if not days:
        return spark.createDataFrame([], "respondent_id bigint, Gender string, Country string, Age int, "
                                         "Job string, Salary double")
    return visible(spark.table(table))


def start_survey_stream(spark: SparkSession, source_dir: str, rates: DataFrame, table: str, checkpoint: str,
                        report_table: str | None = None, max_files_per_trigger: int = 16,
                        available_now: bool = True):
    """Stream raw survey files from ``source_dir`` into the cleaned store ``table``.

    Each micro-batch is merged into the store (new respondents added, re-delivered ones
    replaced by the latest delivery; late rows are never dropped, since no watermark applies).
    Progress is kept in ``checkpoint``; a micro-batch replayed after a failure merges to the same
    rows, so a stop and restart loses or repeats nothing.  With ``report_table`` the gender pay
    report is rebuilt from the store after every micro-batch.
    """
    stream = (spark.readStream.schema(SCHEMAS["survey_responses"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    rates = rates.cache()

    def apply(batch: DataFrame, _epoch: int) -> None:
        merged = merge_batch(spark, batch, rates, table)
        if report_table:
            save_table(gender_pay_report(visible(merged)), report_table)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
