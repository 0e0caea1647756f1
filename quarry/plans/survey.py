"""Salary survey jobs: cleaning, dollar conversion and pay reports by gender, job, country and age.

Input tables: ``survey_responses`` (raw answers, possibly re-delivered) and ``currency_rates``
(dollars per unit of each currency).  Every report starts from :func:`clean_survey`, which keeps
the latest delivery of each response, parses the typed pay amount, converts it to dollars and
drops responses whose currency has no rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.amounts import amount_outcome, clamp_min, parse_amount
from quarry.functions.formatting import format_money, round_half_up, share_percent
from quarry.operators.cleaning import duplicate_count, latest_per_key
from quarry.operators.relational import lookup_join
from quarry.operators.stats import box_stats, describe_columns, group_quantiles, missing_counts, pearson
from quarry.sources.sinks import save_table
from quarry.sources.tables import read_table

# The four gender answers of the survey form, in report order.
GENDERS = ["Male", "Female", "Non-binary, genderqueer, or gender non-conforming", "A different identity"]
UNMENTIONED = "Unmentioned"
CLEAN_COLUMNS = ["respondent_id", "Gender", "Country", "Age", "Job", "Salary"]


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per respondent: the delivery with the latest ``loaded_at``."""
    return latest_per_key(responses, "respondent_id", "loaded_at")


def convert_to_dollars(responses: DataFrame, rates: DataFrame, keep_unmatched: bool = False,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse, clamp and convert pay of already de-duplicated responses.

    Adds ``Salary`` (dollars) and the cleaned text columns; a currency matches a rate only when
    the codes are equal exactly.  With ``keep_unmatched`` the rows without a rate stay, with a
    NULL ``Salary`` and ``has_rate`` false (used by incremental merges that must remember them).
    Columns named in ``carry`` are passed through unchanged.
    """
    amount = clamp_min(parse_amount(F.coalesce(F.col("CompensationAmount"), F.lit("0"))), 0)
    cleaned = responses.select(
        "respondent_id",
        F.coalesce("GenderSelect", F.lit(UNMENTIONED)).alias("Gender"),
        F.coalesce("Country", F.lit(UNMENTIONED)).alias("Country"),
        F.col("Age"),
        F.col("CurrentJobTitleSelect").alias("Job"),
        F.coalesce(amount, F.lit(0)).alias("_amount"),
        F.coalesce("CompensationCurrency", F.lit(UNMENTIONED)).alias("_currency"),
        *[c for c in ("loaded_at",) if c in responses.columns],
        *carry,
    )
    lookup = rates.select(F.col("originCountry").alias("_currency"), F.col("exchangeRate").alias("_rate"))
    joined = lookup_join(cleaned, lookup, "_currency", "left" if keep_unmatched else "inner")
    out = joined.withColumn("Salary", F.col("_amount") * F.col("_rate"))
    if keep_unmatched:
        out = out.withColumn("has_rate", F.col("_rate").isNotNull())
    return out.drop("_amount", "_currency", "_rate")


def clean_survey(responses: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned, dollar-converted responses: one row per respondent with a convertible currency."""
    return convert_to_dollars(latest_responses(responses), rates).select(*CLEAN_COLUMNS)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_survey(read_table(spark, data_dir, "survey_responses"), read_table(spark, data_dir, "currency_rates"))


def survey_ingest(spark: SparkSession, data_dir: str, table: str = "survey_clean") -> DataFrame:
    """Clean the survey and store it as catalog table ``table``; a rerun replaces the table."""
    return save_table(_cleaned(spark, data_dir), table)


def survey_upsert(spark: SparkSession, data_dir: str, table: str = "survey_clean_store") -> DataFrame:
    """Merge the survey rows into a cleaned store one landing day at a time, oldest first.

    The store ends equal to :func:`survey_ingest`'s result however the days are grouped, and
    applying a day twice changes nothing.
    """
    from quarry.streaming.survey import upsert_by_landing_day

    return upsert_by_landing_day(spark, read_table(spark, data_dir, "survey_responses"),
                                 read_table(spark, data_dir, "currency_rates"), table)


def gender_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per exact gender value (the group sizes behind each median)."""
    return _cleaned(spark, data_dir).groupBy("Gender").agg(F.count("*").cast("long").alias("rows"))


def gender_pay(cleaned: DataFrame) -> DataFrame:
    """Mean and exact median pay of the four genders, unrounded, with the group sizes."""
    rows = cleaned.where(F.col("Gender").isin(GENDERS))
    means = rows.groupBy("Gender").agg(F.avg("Salary").alias("mean"))
    medians = group_quantiles(rows, ["Gender"], "Salary", {"median": 0.5})
    return means.join(medians, "Gender")


def satisfaction_score(answer: Column) -> Column:
    """The number from 1 to 10 that an answer is or begins with ('10 - Highest'); NULL for any other."""
    return F.nullif(F.regexp_extract(F.trim(answer), r"^(10|[1-9])( [\s\S]*)?$", 1), F.lit("")).cast("int")


def survey_job_satisfaction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay and job satisfaction per gender, against those of men, and how far the two go together."""
    answers = read_table(spark, data_dir, "survey_background").select(
        "respondent_id", satisfaction_score(F.col("JobSatisfaction")).alias("score")).where("score is not null")
    rows = _cleaned(spark, data_dir).where(F.col("Gender").isin(GENDERS)).join(answers, "respondent_id")
    constant = (F.min("score") == F.max("score")) | (F.min("Salary") == F.max("Salary"))
    means = rows.groupBy("Gender").agg(
        F.avg("score").alias("mean_satisfaction"), F.avg("Salary").alias("mean_salary"),
        F.when(~constant, F.corr("score", "Salary")).alias("correlation"))
    pay = means.join(group_quantiles(rows, ["Gender"], "Salary", {"median_salary": 0.5}), "Gender")

    def of_men(name: str) -> Column:  # four rows at most
        return F.max(F.when(F.col("Gender") == "Male", F.col(name))).over(Window.partitionBy())

    return pay.select("Gender", "rows", "mean_satisfaction",
                      (F.col("mean_satisfaction") - of_men("mean_satisfaction")).alias("satisfaction_gap"),
                      "mean_salary", "median_salary",
                      (F.col("median_salary") / F.nullif(of_men("median_salary"), F.lit(0.0))).alias("pay_ratio"),
                      "correlation")


def gender_pay_report(cleaned: DataFrame) -> DataFrame:
    """Gender pay as money, highest unrounded mean first."""
    pay = gender_pay(cleaned)
    return pay.orderBy(F.col("mean").desc(), "Gender").select(
        "Gender", format_money(F.col("mean")).alias("Average_Salary"),
        format_money(F.col("median")).alias("Median_Salary"))


def gender_pay_table(spark: SparkSession, data_dir: str, table: str = "Median") -> DataFrame:
    """Store the rounded gender medians as table ``Median(gender, Median_Salary int)`` and report pay.

    The stored table is replaced on every run.
    """
    pay = gender_pay(_cleaned(spark, data_dir)).cache()
    stored = pay.select(F.col("Gender").alias("gender"), round_half_up(F.col("median")).cast("int").alias("Median_Salary"))
    save_table(stored, table)
    return pay.orderBy(F.col("mean").desc(), "Gender").select(
        "Gender", format_money(F.col("mean")).alias("Average_Salary"),
        format_money(F.col("median")).alias("Median_Salary"))


def survey_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per raw survey column over every delivered row."""
    return missing_counts(read_table(spark, data_dir, "survey_responses"))


def survey_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats and respondent ids carried by differing rows, in two chained aggregates."""
    raw = read_table(spark, data_dir, "survey_responses")
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("_c"))
    per_id = distinct_rows.groupBy("respondent_id").agg(F.count("*").alias("_variants"), F.sum("_c").alias("_rows"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_variants")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count("*").cast("long").alias("distinct_ids"),
        F.count_if(F.col("_variants") > 1).cast("long").alias("conflicting_ids"),
    )


def unconverted_currency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses left out of the pay analysis because their currency has no rate, per code."""
    latest = latest_responses(read_table(spark, data_dir, "survey_responses"))
    rates = read_table(spark, data_dir, "currency_rates").select(F.col("originCountry").alias("currency"))
    coded = latest.select(
        F.coalesce("CompensationCurrency", F.lit(UNMENTIONED)).alias("currency"),
        parse_amount(F.coalesce(F.col("CompensationAmount"), F.lit("0"))).alias("_amount"))
    unmatched = lookup_join(coded, rates, "currency", "left_anti")
    return unmatched.groupBy("currency").agg(
        F.count("*").cast("long").alias("rows"), F.count_if(F.col("_amount") > 0).cast("long").alias("with_pay"))


def country_gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact male and female median pay per country and their ratio."""
    rows = _cleaned(spark, data_dir).where(F.col("Gender").isin("Male", "Female"))
    med = group_quantiles(rows, ["Country", "Gender"], "Salary", {"median": 0.5})
    wide = med.groupBy("Country").agg(
        F.max(F.when(F.col("Gender") == "Male", F.col("rows"))).alias("male_rows"),
        F.max(F.when(F.col("Gender") == "Female", F.col("rows"))).alias("female_rows"),
        F.max(F.when(F.col("Gender") == "Male", F.col("median"))).alias("male_median"),
        F.max(F.when(F.col("Gender") == "Female", F.col("median"))).alias("female_median"),
    ).where(F.col("male_rows").isNotNull() & F.col("female_rows").isNotNull())
    return wide.withColumn("female_to_male", F.when(F.col("male_median") != 0,
                                                    F.col("female_median") / F.col("male_median")))


def job_gender_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median pay of every (job title, gender) pair."""
    rows = _cleaned(spark, data_dir).where(F.col("Job").isNotNull())
    means = rows.groupBy("Job", "Gender").agg(F.avg("Salary").alias("mean_salary"))
    med = group_quantiles(rows, ["Job", "Gender"], "Salary", {"median_salary": 0.5})
    return med.join(means, ["Job", "Gender"]).select("Job", "Gender", "rows", "mean_salary", "median_salary")


def gender_salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of dollar pay per exact gender value."""
    return box_stats(_cleaned(spark, data_dir), ["Gender"], "Salary")


def country_median_salary_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median pay per country in one mergeable-sketch pass (rank error n / accuracy)."""
    return _cleaned(spark, data_dir).groupBy("Country").agg(
        F.count("*").cast("long").alias("rows"),
        F.percentile_approx("Salary", 0.5, accuracy).alias("approx_median"),
    ).orderBy(F.col("approx_median").desc(), "Country")


def compensation_parse_report(spark: SparkSession, data_dir: str, examples: int = 3) -> DataFrame:
    """How the raw pay amounts parse, with a few distinct raw examples per outcome.

    Examples come from hash buckets (the smallest raw value of each), so collecting them holds at
    most one value per bucket and outcome, however many rows an outcome has.
    """
    latest = latest_responses(read_table(spark, data_dir, "survey_responses"))
    tagged = latest.select(amount_outcome(F.col("CompensationAmount")).alias("outcome"),
                           F.col("CompensationAmount").alias("raw"))
    counts = tagged.groupBy("outcome").agg(F.count("*").cast("long").alias("rows"))
    buckets = (tagged.where(F.col("raw").isNotNull())
               .groupBy("outcome", F.pmod(F.xxhash64("raw"), F.lit(64)).alias("_bucket"))
               .agg(F.min("raw").alias("raw")))
    picked = buckets.groupBy("outcome").agg(
        F.slice(F.array_sort(F.collect_list("raw")), 1, examples).alias("examples"))
    return counts.join(picked, "outcome", "left").select(
        "outcome", "rows", F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))


def gender_split_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent gender shares per country, for countries with male and female respondents.

    One pivoted aggregate replaces one count and join per gender.
    """
    latest = latest_responses(read_table(spark, data_dir, "survey_responses"))
    rows = latest.select(F.coalesce("Country", F.lit(UNMENTIONED)).alias("country"), F.col("GenderSelect"))
    names = ["Male", "Female", "Nonbinary", "Different"]
    counts = rows.groupBy("country").agg(*[
        F.count_if(F.col("GenderSelect") == g).alias(n) for g, n in zip(GENDERS, names)])
    counts = counts.where((F.col("Male") > 0) & (F.col("Female") > 0))
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return counts.select("country", *[share_percent(F.col(n), total).alias(n) for n in names])


def age_salary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of age and rounded dollar pay over responses with an age."""
    rows = _cleaned(spark, data_dir).where(F.col("Age").isNotNull())
    n, corr = pearson(F.col("Age"), round_half_up(F.col("Salary")))
    return rows.agg(n.alias("n"), corr.alias("corr"))


def us_salary_by_decade(spark: SparkSession, data_dir: str, country: str = "United States") -> DataFrame:
    """Mean pay per age decade ('20s') in one country, as money, youngest decade first."""
    rows = _cleaned(spark, data_dir).where((F.col("Country") == country) & (F.col("Age") >= 10))
    by_decade = rows.groupBy((F.floor(F.col("Age") / 10) * 10).cast("long").alias("_decade")).agg(
        F.avg("Salary").alias("_mean"))
    return by_decade.orderBy("_decade").select(
        F.concat(F.col("_decade").cast("string"), F.lit("s")).alias("Decade"),
        format_money(F.col("_mean")).alias("Salary"))


def _median_ranking(cleaned: DataFrame, by: str) -> DataFrame:
    med = group_quantiles(cleaned, [by], "Salary", {"_median": 0.5})
    return med.withColumn("_rounded", round_half_up(F.col("_median"))).orderBy(
        F.col("_rounded").desc(), F.col(by)).select(by, format_money(F.col("_rounded")).alias("Median_Salary"))


def job_median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median pay per job title, highest first, as money."""
    return _median_ranking(_cleaned(spark, data_dir).where(F.col("Job").isNotNull()), "Job")


def country_median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median pay per country, highest first, as money; exact even for a very large country."""
    return _median_ranking(_cleaned(spark, data_dir), "Country")


def survey_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of pay, currency and gender before and after the fills."""
    latest = latest_responses(read_table(spark, data_dir, "survey_responses"))
    parsed = parse_amount(F.coalesce(F.col("CompensationAmount"), F.lit("0")))
    before = latest.select(parsed.alias("Compensation"), "CompensationCurrency", "GenderSelect")
    after = before.select(
        F.coalesce(clamp_min(F.col("Compensation"), 0), F.lit(0)).alias("Compensation"),
        F.coalesce("CompensationCurrency", F.lit(UNMENTIONED)).alias("CompensationCurrency"),
        F.coalesce("GenderSelect", F.lit(UNMENTIONED)).alias("GenderSelect"))
    cols = ["Compensation", "CompensationCurrency", "GenderSelect"]
    return (describe_columns(before, cols).withColumn("stage", F.lit("before"))
            .unionByName(describe_columns(after, cols).withColumn("stage", F.lit("after")))
            .select("stage", "column", "count", "mean", "stddev", "min", "max"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views named like the
# tables.  Tests compare each job with its statement.

# Latest delivery per respondent; equal load times are broken by the other columns, largest first.
_LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY respondent_id
      ORDER BY loaded_at DESC, GenderSelect DESC NULLS LAST, Country DESC NULLS LAST, Age DESC NULLS LAST,
               CurrentJobTitleSelect DESC NULLS LAST, CompensationAmount DESC NULLS LAST,
               CompensationCurrency DESC NULLS LAST, submitted_at DESC NULLS LAST) AS rn
    FROM survey_responses) WHERE rn = 1)
"""

CLEAN_SURVEY_SQL = """
WITH {latest}, parsed AS (
  SELECT *, replace(trim(coalesce(CompensationAmount, '0')), ',', '') AS amount_text FROM latest
), amounts AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(regexp_extract(amount_text, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS amount
  FROM parsed
)
SELECT respondent_id, coalesce(GenderSelect, 'Unmentioned') AS Gender,
       coalesce(Country, 'Unmentioned') AS Country, Age, CurrentJobTitleSelect AS Job,
       CAST(CASE WHEN amount IS NULL OR amount < 0 THEN 0 ELSE amount END AS DOUBLE) * r.exchangeRate AS Salary
FROM amounts a JOIN currency_rates r ON coalesce(a.CompensationCurrency, 'Unmentioned') = r.originCountry
""".replace("{latest}", _LATEST_SQL.strip())

SURVEY_INGEST_SQL = CLEAN_SURVEY_SQL

GENDER_ROW_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT Gender, count(*) AS rows FROM clean GROUP BY Gender
"""



def _money_sql(expr: str) -> str:
    return f"'$' || format('{{:,}}', CAST(round({expr}) AS BIGINT))"


GENDER_PAY_TABLE_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT Gender, {_money_sql('avg(Salary)')} AS Average_Salary, {_money_sql('median(Salary)')} AS Median_Salary
FROM clean
WHERE Gender IN ('Male', 'Female', 'Non-binary, genderqueer, or gender non-conforming', 'A different identity')
GROUP BY Gender
"""

SURVEY_MISSING_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('respondent_id', (SELECT count(*) FILTER (WHERE respondent_id IS NULL) FROM survey_responses)),
  ('GenderSelect', (SELECT count(*) FILTER (WHERE GenderSelect IS NULL) FROM survey_responses)),
  ('Country', (SELECT count(*) FILTER (WHERE Country IS NULL) FROM survey_responses)),
  ('Age', (SELECT count(*) FILTER (WHERE Age IS NULL) FROM survey_responses)),
  ('CurrentJobTitleSelect', (SELECT count(*) FILTER (WHERE CurrentJobTitleSelect IS NULL) FROM survey_responses)),
  ('CompensationAmount', (SELECT count(*) FILTER (WHERE CompensationAmount IS NULL) FROM survey_responses)),
  ('CompensationCurrency', (SELECT count(*) FILTER (WHERE CompensationCurrency IS NULL) FROM survey_responses)),
  ('submitted_at', (SELECT count(*) FILTER (WHERE submitted_at IS NULL) FROM survey_responses)),
  ('loaded_at', (SELECT count(*) FILTER (WHERE loaded_at IS NULL) FROM survey_responses))
) AS t("column", missing)
"""

SURVEY_DUPLICATE_COUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM survey_responses),
     ids AS (SELECT respondent_id, count(*) AS variants FROM d GROUP BY respondent_id)
SELECT (SELECT count(*) FROM survey_responses) AS rows,
       (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM d) AS repeated_rows,
       (SELECT count(*) FROM ids) AS distinct_ids,
       (SELECT count(*) FROM ids WHERE variants > 1) AS conflicting_ids
"""


UNCONVERTED_CURRENCY_REPORT_SQL = f"""
WITH {_LATEST_SQL}, p AS (
  SELECT coalesce(CompensationCurrency, 'Unmentioned') AS currency,
         replace(trim(coalesce(CompensationAmount, '0')), ',', '') AS t FROM latest
), a AS (
  SELECT currency, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?')
                        THEN TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS amount FROM p
)
SELECT currency, count(*) AS rows, count(*) FILTER (WHERE amount > 0) AS with_pay
FROM a WHERE currency NOT IN (SELECT originCountry FROM currency_rates)
GROUP BY currency
"""

COUNTRY_GENDER_PAY_GAP_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL}),
g AS (
  SELECT Country,
         count(*) FILTER (WHERE Gender = 'Male') AS male_rows,
         count(*) FILTER (WHERE Gender = 'Female') AS female_rows,
         median(Salary) FILTER (WHERE Gender = 'Male') AS male_median,
         median(Salary) FILTER (WHERE Gender = 'Female') AS female_median
  FROM clean GROUP BY Country)
SELECT Country, male_rows, female_rows, male_median, female_median,
       CASE WHEN male_median <> 0 THEN female_median / male_median END AS female_to_male
FROM g WHERE male_rows > 0 AND female_rows > 0
"""

JOB_GENDER_PAY_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT Job, Gender, count(*) AS rows, avg(Salary) AS mean_salary, median(Salary) AS median_salary
FROM clean WHERE Job IS NOT NULL GROUP BY Job, Gender
"""

GENDER_SALARY_BOX_STATS_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL}),
q AS (
  SELECT Gender, count(*) AS rows,
         quantile_cont(Salary, 0.25) AS q1, quantile_cont(Salary, 0.5) AS median, quantile_cont(Salary, 0.75) AS q3
  FROM clean GROUP BY Gender)
SELECT q.Gender, q.rows, q1, median, q3,
       min(Salary) FILTER (WHERE Salary >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(Salary) FILTER (WHERE Salary <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       count(*) FILTER (WHERE Salary < q1 - 1.5 * (q3 - q1) OR Salary > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN clean c ON c.Gender = q.Gender
GROUP BY q.Gender, q.rows, q1, median, q3
"""

GENDER_SPLIT_BY_COUNTRY_SQL = f"""
WITH {_LATEST_SQL},
c AS (
  SELECT coalesce(Country, 'Unmentioned') AS country,
         count(*) FILTER (WHERE GenderSelect = 'Male') AS m,
         count(*) FILTER (WHERE GenderSelect = 'Female') AS f,
         count(*) FILTER (WHERE GenderSelect = 'Non-binary, genderqueer, or gender non-conforming') AS nb,
         count(*) FILTER (WHERE GenderSelect = 'A different identity') AS d
  FROM latest GROUP BY 1)
SELECT country,
       CAST(round(100.0 * m / (m + f + nb + d)) AS BIGINT) || '%' AS Male,
       CAST(round(100.0 * f / (m + f + nb + d)) AS BIGINT) || '%' AS Female,
       CAST(round(100.0 * nb / (m + f + nb + d)) AS BIGINT) || '%' AS Nonbinary,
       CAST(round(100.0 * d / (m + f + nb + d)) AS BIGINT) || '%' AS Different
FROM c WHERE m > 0 AND f > 0
"""

AGE_SALARY_CORRELATION_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL}),
p AS (SELECT CAST(Age AS DOUBLE) AS x, round(Salary) AS y FROM clean WHERE Age IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr
FROM p
"""

US_SALARY_BY_DECADE_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT CAST(10 * floor(Age / 10) AS BIGINT) || 's' AS Decade, {_money_sql('avg(Salary)')} AS Salary
FROM clean WHERE Country = 'United States' AND Age >= 10
GROUP BY CAST(10 * floor(Age / 10) AS BIGINT)
"""

JOB_MEDIAN_SALARY_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT Job, {_money_sql('median(Salary)')} AS Median_Salary FROM clean WHERE Job IS NOT NULL GROUP BY Job
"""

COUNTRY_MEDIAN_SALARY_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT Country, {_money_sql('median(Salary)')} AS Median_Salary FROM clean GROUP BY Country
"""

SURVEY_JOB_SATISFACTION_GAP_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL}),
scored AS (
  SELECT respondent_id, TRY_CAST(regexp_extract(trim(JobSatisfaction, ' '), '^(10|[1-9])( .*)?$', 1) AS INTEGER) AS score
  FROM survey_background),
g AS (
  SELECT Gender, count(*) AS rows, avg(score) AS sat, avg(Salary) AS pay, median(Salary) AS mid,
         CASE WHEN min(score) < max(score) AND min(Salary) < max(Salary) THEN corr(score, Salary) END AS correlation
  FROM clean JOIN scored USING (respondent_id)
  WHERE score IS NOT NULL AND Gender IN ({", ".join("'" + g + "'" for g in GENDERS)})
  GROUP BY 1)
SELECT Gender, rows, sat, sat - (SELECT sat FROM g WHERE Gender = 'Male'), pay, mid,
       mid / nullif((SELECT mid FROM g WHERE Gender = 'Male'), 0), correlation
FROM g
"""
