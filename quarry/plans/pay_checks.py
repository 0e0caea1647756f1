"""How far pay figures can be trusted: implausible answers, and gaps that may be chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import total_before
from quarry.operators.stats import group_quantiles, join_groups
from quarry.plans.survey import CLEAN_SURVEY_SQL, GENDERS, clean_survey
from quarry.session import checkpoint_root
from quarry.sources.sinks import save_table
from quarry.sources.tables import read_table

#: A difference is significant beyond this many standard errors (5 % level, two-sided).
CRITICAL_Z = 1.96
#: Logarithms this close to a bound count as on it.
ON_BOUND = 1e-9


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_survey(read_table(spark, data_dir, "survey_responses"), read_table(spark, data_dir, "currency_rates"))


def pay_rank_test(cleaned: DataFrame) -> DataFrame:
    """Rank-sum test of men's pay against every other gender's, per country and (``Country`` NULL) over all.

    ``higher`` is the share of all pairs in which the man earns less, equal pay counting half; ``z`` is its distance
    from one half in standard errors, corrected for ties, and NULL if all pay is equal.  Responses are counted per
    distinct salary first.  The men below each salary are then a running total, so no pair is ever formed.
    """
    men, others = GENDERS[0], GENDERS[1:]
    names = [f"g{i}" for i in range(len(others))]
    counts = cleaned.where(F.col("Gender").isin(GENDERS)).groupBy("Country", "Salary").agg(
        *[F.count_if(F.col("Gender") == g).alias(n) for g, n in zip([men, *others], ["men", *names])])
    overall = counts.groupBy("Salary").agg(*[F.sum(n).alias(n) for n in ["men", *names]])
    scopes = counts.withColumn("overall", F.lit(False)).unionByName(
        overall.withColumns({"overall": F.lit(True), "Country": F.lit("")}))
    ranked = total_before(scopes, ["overall", "Country"], "Salary", "men", "below")

    def sums(name: str):
        tied = (F.col("men") + F.col(name)).cast("double")
        return F.struct(F.sum(name).alias("rows"), F.sum("men").alias("male_rows"),
                        F.sum(F.col(name) * (F.col("below") + F.col("men") / 2)).alias("wins"),
                        F.sum(tied * tied * tied - tied).alias("ties"), F.count_if(tied > 0).alias("salaries"))

    tests = ranked.groupBy("overall", "Country").agg(*[sums(n).alias(n) for n in names]).select(
        F.when(~F.col("overall"), F.col("Country")).alias("Country"),
        F.inline(F.array(*[F.col(n).withField("Gender", F.lit(g)) for g, n in zip(others, names)])))
    n, m = F.col("rows").cast("double"), F.col("male_rows").cast("double")
    error = F.sqrt(n * m / 12 * (n + m + 1 - F.col("ties") / ((n + m) * (n + m - 1))))
    return (tests.where("rows > 0 and male_rows > 0").withColumn("higher", F.col("wins") / (n * m))
            .withColumn("z", F.when(F.col("salaries") > 1, (F.col("higher") - 0.5) * n * m / error))
            .select("Country", "Gender", "rows", "male_rows", "higher", "z",
                    (F.abs("z") > CRITICAL_Z).alias("significant")))


def gender_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether pay differences between men and each other gender are more than chance."""
    return pay_rank_test(_cleaned(spark, data_dir))


def survey_pay_quarantine(spark: SparkSession, data_dir: str, table: str = "survey_pay_quarantine",
                          plausible_table: str = "survey_pay_plausible", whisker: float = 1.5) -> DataFrame:
    """Set aside pay far outside its country's usual range, so that typing errors do not decide the averages.

    The range reaches ``whisker`` interquartile distances beyond the quartiles of the logarithm of pay.  Implausible
    responses go to ``table``, with their country's bounds in dollars, and all others, those without pay included, to
    ``plausible_table``; a rerun replaces both.  Returns the implausible ones.
    """
    checkpoint_root(spark)
    cleaned = _cleaned(spark, data_dir).withColumn("_log", F.when(F.col("Salary") > 0, F.log("Salary"))).checkpoint()
    reach = whisker * (F.col("q3") - F.col("q1"))
    bounds = group_quantiles(cleaned, ["Country"], "_log", {"q1": 0.25, "q3": 0.75}).select(
        "Country", (F.col("q1") - reach).alias("_low"), (F.col("q3") + reach).alias("_high"))
    beyond = (F.col("_log") < F.col("_low") - ON_BOUND) | (F.col("_log") > F.col("_high") + ON_BOUND)
    judged = join_groups(cleaned, bounds, ["Country"], "left").withColumn("_beyond", F.coalesce(beyond, F.lit(False)))
    save_table(judged.where("not _beyond").select([c for c in cleaned.columns if c != "_log"]), plausible_table)
    return save_table(judged.where("_beyond").select("respondent_id", "Gender", "Country", "Salary",
                                                     F.exp("_low").alias("low"), F.exp("_high").alias("high")), table)


# Reference SQL (DuckDB dialect): the same results by comparing every pair and ranking every country whole.

GENDER_GAP_SIGNIFICANCE_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL}),
pay AS (SELECT Country, Gender, Salary FROM clean UNION ALL SELECT NULL, Gender, Salary FROM clean),
men AS (SELECT * FROM pay WHERE Gender = 'Male'),
others AS (SELECT * FROM pay WHERE Gender IN ('Female', 'Non-binary, genderqueer, or gender non-conforming',
                                              'A different identity')),
pairs AS (
  SELECT o.Country, o.Gender, avg(CASE WHEN m.Salary < o.Salary THEN 1.0 WHEN m.Salary = o.Salary THEN 0.5 ELSE 0 END) AS higher
  FROM others o JOIN men m ON o.Country IS NOT DISTINCT FROM m.Country GROUP BY ALL),
sides AS (
  SELECT Country, Gender, Salary, 1 AS other FROM others
  UNION ALL SELECT m.Country, p.Gender, m.Salary, 0 FROM men m JOIN pairs p ON m.Country IS NOT DISTINCT FROM p.Country),
tied AS (SELECT Country, Gender, Salary, count(*)::DOUBLE AS t, sum(other) AS others FROM sides GROUP BY ALL),
sizes AS (
  SELECT Country, Gender, sum(others)::BIGINT AS n, (sum(t) - sum(others))::BIGINT AS m, sum(t * t * t - t) AS ties,
         count(*) AS salaries
  FROM tied GROUP BY ALL),
scored AS (
  SELECT p.Country, p.Gender, n, m, higher,
         CASE WHEN salaries > 1 THEN (higher - 0.5) * n * m
              / sqrt(n * m / 12.0 * (n + m + 1 - ties / ((n + m)::DOUBLE * (n + m - 1)))) END AS z
  FROM pairs p JOIN sizes s ON p.Gender = s.Gender AND p.Country IS NOT DISTINCT FROM s.Country)
SELECT Country, Gender, n AS rows, m AS male_rows, higher, z, abs(z) > 1.96 AS significant FROM scored
"""

SURVEY_PAY_QUARANTINE_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL}),
q AS (SELECT Country, quantile_cont(ln(Salary), 0.25) AS q1, quantile_cont(ln(Salary), 0.75) AS q3
      FROM clean WHERE Salary > 0 GROUP BY Country),
bounds AS (SELECT Country, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT respondent_id, Gender, Country, Salary, exp(low) AS low, exp(high) AS high
FROM clean JOIN bounds USING (Country)
WHERE Salary > 0 AND (ln(Salary) < low - 1e-9 OR ln(Salary) > high + 1e-9)
"""
