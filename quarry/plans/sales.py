"""Game sales study: profiling, repeats, predictability of attributes, clustering and basket rules.

Input table: ``game_sales`` (one row per title and platform, keyed by ``Rank``).  Most jobs start
from :func:`impute_sales`, which fills missing years with the mean year and missing publishers
with an empty string, as the study does before encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.cleaning import drop_duplicate_rows, duplicate_count, impute_mean, is_missing
from quarry.operators.features import indicator_dictionary, one_hot_features
from quarry.operators.models import accuracy, assign_clusters, fit_tree, kmeans_centres, squared_distance
from quarry.operators.patterns import association_rules, frequent_itemsets, to_baskets
from quarry.operators.sampling import sample_exact, train_test_split, undersample
from quarry.operators.stats import (box_stats, correlation_matrix, covariance_matrix, histogram,
                                    missing_counts, numeric_summary, pair_density, value_counts)
from quarry.sources.tables import read_table

REGIONS = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales"]
SALES = REGIONS + ["Global_Sales"]
NOMINAL = ["Genre", "Platform", "Publisher"]
SEED = 42
# Centres (NA, EU, JP, Other) used to label titles when no fitted model is given: a low, a
# mid and a high seller profile, in millions of units.
DEFAULT_CENTRES = [(0, (0.05, 0.03, 0.01, 0.01)), (1, (0.6, 0.4, 0.15, 0.1)), (2, (2.5, 1.8, 0.8, 0.5))]


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales")


def impute_sales(raw: DataFrame) -> DataFrame:
    """Drop ``Name``; missing years become the unrounded mean year, missing publishers ''."""
    filled = impute_mean(raw.drop("Name"), ["Year"])
    return filled.withColumn("Publisher", F.coalesce("Publisher", F.lit("")))


def _imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_sales(_sales(spark, data_dir))


def sales_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the table as delivered."""
    raw = _sales(spark, data_dir)
    return raw.agg(F.count("*").cast("long").alias("rows")).withColumn("columns", F.lit(len(raw.columns)))


def sales_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column, as delivered and after the fills."""
    raw = _sales(spark, data_dir)
    cols = [c for c in raw.columns if c not in ("Rank", "Name")]
    before = missing_counts(raw, cols, nan_is_missing=True).withColumn("stage", F.lit("raw"))
    after = missing_counts(impute_sales(raw), cols, nan_is_missing=True).withColumn("stage", F.lit("filled"))
    return before.unionByName(after).select("stage", "column", "missing")


def sales_impute_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with year and publisher filled."""
    return _imputed(spark, data_dir)


def sales_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row once rank and title are ignored."""
    imputed = _imputed(spark, data_dir)
    return duplicate_count(imputed, [c for c in imputed.columns if c != "Rank"])


def sales_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats removed, keeping the best-ranked (smallest Rank) row of each set of equal rows."""
    imputed = _imputed(spark, data_dir)
    return drop_duplicate_rows(imputed, [c for c in imputed.columns if c != "Rank"], "Rank")


def sales_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min and max of the year and sales columns."""
    return numeric_summary(_imputed(spark, data_dir), ["Year"] + SALES)


def sales_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every platform, genre and publisher, numbered from the most frequent."""
    return value_counts(_imputed(spark, data_dir), ["Platform", "Genre", "Publisher"])


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent values of a column with their counts and positions (a top-k report)."""
    counts = df.groupBy(col).agg(F.count("*").cast("long").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(col).asc()).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(col).asc())))


def publisher_top_values(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k most frequent publishers ('' and 'Unknown' are ordinary values)."""
    return top_values(_imputed(spark, data_dir).where(F.col("Publisher").isNotNull()), "Publisher", k)


def regional_sales_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance matrix of the four regional sales columns."""
    return covariance_matrix(_sales(spark, data_dir), REGIONS)


def regional_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the four regional sales columns."""
    return correlation_matrix(_sales(spark, data_dir), REGIONS)


def sales_year_histogram(spark: SparkSession, data_dir: str, bins: int = 4) -> DataFrame:
    """Titles per equal-width release-year bin (imputed years included)."""
    return histogram(_imputed(spark, data_dir), "Year", bins)


def regional_sales_by_year_bin(spark: SparkSession, data_dir: str, bins: int = 4) -> DataFrame:
    """Units sold per region and worldwide in each release-year bin."""
    h = histogram(_imputed(spark, data_dir), "Year", bins, weights=SALES)
    return h.select("bin", "titles", *SALES)


def regional_sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of each regional sales column, computed for all four columns at once."""
    raw = _sales(spark, data_dir)
    long = raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                          for c in REGIONS])))
    return box_stats(long, ["column"], "value")


def regional_sales_pair_density(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Row counts on a grid for each of the six pairs of regional sales columns."""
    return pair_density(_sales(spark, data_dir), REGIONS, bins)


def sales_indicator_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns of a one-hot encoding of genre, platform and publisher."""
    return indicator_dictionary(_imputed(spark, data_dir), NOMINAL)


def _labelled(imputed: DataFrame, column: str, value: str) -> DataFrame:
    return imputed.select("Rank", (F.col(column) == F.lit(value)).cast("int").alias("label"))


def _salt(column: str, value: str, purpose: str) -> str:
    return f"{purpose}:{column}={value}"


def balanced_sample(imputed: DataFrame, column: str, value: str, seed: int) -> DataFrame:
    return undersample(_labelled(imputed, column, value), "Rank", "label", seed, _salt(column, value, "undersample"))


def balanced_split(imputed: DataFrame, column: str, value: str, seed: int, test_share: float = 0.3) -> DataFrame:
    sample = balanced_sample(imputed, column, value, seed)
    return train_test_split(sample, "Rank", test_share, seed, _salt(column, value, "split"))


def sales_undersample(spark: SparkSession, data_dir: str, column: str = "Genre", value: str = "Action",
                      seed: int = SEED) -> DataFrame:
    """Balanced sample for one target value: the smaller class whole, an equal draw of the other."""
    return balanced_sample(_imputed(spark, data_dir), column, value, seed)


def sales_train_test_split(spark: SparkSession, data_dir: str, column: str = "Genre", value: str = "Action",
                           seed: int = SEED, test_share: float = 0.3) -> DataFrame:
    """Random split of the balanced sample with exactly ceil(0.3 n) test rows."""
    return balanced_split(_imputed(spark, data_dir), column, value, seed, test_share)


def sales_sample_exact(spark: SparkSession, data_dir: str, n: int = 20, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) sales rows drawn without replacement, repeatable for a seed."""
    return sample_exact(_sales(spark, data_dir), "Rank", n, seed)


def encode_nominals(imputed: DataFrame) -> tuple[DataFrame, list[str]]:
    """One-hot indicators of all nominal columns, fitted once: ``(Rank, features)`` and the names."""
    features, names = one_hot_features(imputed, NOMINAL)
    return features.select("Rank", "features"), names


def score_target(imputed: DataFrame, column: str, value: str, seed: int = SEED, max_depth: int = 5,
                 keep_siblings: bool = True, encoded: tuple[DataFrame, list[str]] | None = None) -> DataFrame:
    """Fit and score a depth-limited entropy tree predicting ``column == value`` on a balanced split.

    Features are the one-hot indicators of all nominal columns except the target's own indicator
    (or, without ``keep_siblings``, except every indicator of the target's column).  A shared
    ``encoded`` frame from :func:`encode_nominals` avoids refitting the encoders per target.
    """
    from pyspark.ml.feature import VectorSlicer

    split = balanced_split(imputed, column, value, seed).cache()
    features, names = encoded or encode_nominals(imputed)
    dropped = {f"{column}_{value}"} if keep_siblings else {n for n in names if n.startswith(f"{column}_")}
    keep = [i for i, n in enumerate(names) if n not in dropped]
    sliced = VectorSlicer(inputCol="features", outputCol="_f", indices=keep).transform(features)
    data = split.join(sliced.select("Rank", F.col("_f").alias("features")), "Rank")
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    n_train = train.count()
    spark = imputed.sparkSession
    if n_train == 0 or test.limit(1).count() == 0:
        acc = spark.createDataFrame([(0, None)], "rows bigint, accuracy double")
    else:
        model = fit_tree(train, max_depth=max_depth, seed=seed)
        acc = accuracy(model.transform(test.withColumn("label", F.col("label").cast("double"))))
    result = acc.select(
        F.lit(column).alias("target_column"), F.lit(value).alias("target_value"),
        F.lit(n_train).cast("long").alias("train_rows"), F.col("rows").alias("test_rows"), "accuracy")
    out = spark.createDataFrame(result.collect(), result.schema)
    split.unpersist()
    return out


def sales_decision_tree(spark: SparkSession, data_dir: str, column: str = "Genre", value: str = "Action",
                        seed: int = SEED) -> DataFrame:
    """Hold-out accuracy of a depth-5 entropy tree predicting one attribute value."""
    return score_target(_imputed(spark, data_dir), column, value, seed)


def default_targets(imputed: DataFrame) -> list[tuple[str, str]]:
    top = top_values(imputed, "Publisher", 1).first()
    targets = [("Genre", "Action"), ("Platform", "DS")]
    if top is not None:
        targets.append(("Publisher", top["Publisher"]))
    return targets


def attribute_predictability(spark: SparkSession, data_dir: str,
                             targets: Sequence[tuple[str, str]] | None = None, seed: int = SEED) -> DataFrame:
    """Score a tree for each target value and rank the targets by accuracy."""
    imputed = _imputed(spark, data_dir).cache()
    targets = list(targets or default_targets(imputed))
    encoded = encode_nominals(imputed)
    encoded = (encoded[0].cache(), encoded[1])
    scored = None
    for column, value in targets:
        one = score_target(imputed, column, value, seed, encoded=encoded)
        scored = one if scored is None else scored.unionByName(one)
    positives = imputed.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("target_column"), F.lit(v).alias("target_value"),
                 (F.col(c) == F.lit(v)).cast("int").alias("hit")) for c, v in targets])))
    positives = positives.groupBy("target_column", "target_value").agg(F.sum("hit").cast("long").alias("positives"))
    w = Window.orderBy(F.col("accuracy").desc_nulls_last(), "target_column", "target_value")
    ranked = scored.join(positives, ["target_column", "target_value"]).withColumn("position", F.row_number().over(w))
    return ranked.select("target_column", "target_value", "positives", "train_rows", "test_rows", "accuracy", "position")


def sales_region_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each genre in each region, as shares of the region's and of the genre's units."""
    sums = _sales(spark, data_dir).groupBy("Genre").agg(*(F.sum(c).alias(c) for c in REGIONS))
    cells = sums.select("Genre", F.inline(F.array(*(
        F.struct(F.lit(c).alias("region"), F.col(c).alias("units")) for c in REGIONS))))
    in_region, in_genre = (F.sum("units").over(Window.partitionBy(c)) for c in ("region", "Genre"))
    return cells.select("Genre", "region", "units",
                        F.when(in_region != 0, F.col("units") / in_region).alias("share_of_region"),
                        F.when(in_genre != 0, F.col("units") / in_genre).alias("share_of_genre"))


def sales_top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold by every combination of one, two or three of platform, genre and publisher, ranked.

    NULL stands for an attribute that is not part of the combination.
    """
    names = ["Platform", "Genre", "Publisher"]
    cube = _imputed(spark, data_dir).cube(*names).agg(
        F.grouping_id(*names).alias("left_out"), F.count("*").alias("titles"), F.sum("Global_Sales").alias("units"))
    whole = cube.where("left_out = 7").select(F.col("units").alias("total"))
    sums = cube.where("left_out < 7").join(F.broadcast(whole), how="cross").withColumn(
        "Global_Sales", F.round("units", 2))
    order = Window.partitionBy("left_out").orderBy(F.col("Global_Sales").desc())
    return sums.select(*names, "titles", "Global_Sales",
                       F.when(F.col("total") != 0, F.col("units") / F.col("total")).alias("share"),
                       F.rank().over(order).cast("long").alias("position"))


def sales_kmeans(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 50, seed: int = 1) -> DataFrame:
    """k-means of titles on the four unscaled regional sales; centres, sizes and costs."""
    raw = _sales(spark, data_dir).select(*REGIONS)
    centres = kmeans_centres(raw, REGIONS, k, max_iter, seed)
    numbered = list(enumerate(centres.tolist()))
    labelled = assign_clusters(raw.na.drop(), REGIONS, numbered)
    dist = F.lit(0.0)
    for i, c in numbered:
        dist = F.when(F.col("cluster") == i, squared_distance(REGIONS, c)).otherwise(dist)
    stats = labelled.groupBy("cluster").agg(F.count("*").cast("long").alias("rows"), F.sum(dist).alias("cost"))
    centre_rows = spark.createDataFrame([(i, *map(float, c)) for i, c in numbered],
                                        "cluster int, NA_Sales double, EU_Sales double, JP_Sales double, Other_Sales double")
    return centre_rows.join(stats, "cluster").select("cluster", *REGIONS, "rows", "cost")


def cluster_assignments(imputed: DataFrame, centres=DEFAULT_CENTRES) -> DataFrame:
    labelled = assign_clusters(imputed, REGIONS, centres)
    return labelled.select("Rank", "cluster", *REGIONS, "Genre", "Publisher", "Platform")


def sales_cluster_assign(spark: SparkSession, data_dir: str, centres=DEFAULT_CENTRES) -> DataFrame:
    """Each title labelled with its nearest given centre, genre, publisher and platform attached."""
    return cluster_assignments(_imputed(spark, data_dir), centres)


def cluster_profile(spark: SparkSession, data_dir: str, centres=DEFAULT_CENTRES) -> DataFrame:
    """Size, range and mean of each regional measure per cluster, all measures in one scan."""
    a = cluster_assignments(_imputed(spark, data_dir), centres)
    sizes = a.groupBy("cluster").agg(F.count("*").cast("long").alias("rows"))
    long = a.select("cluster", F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("v"))
                                                  for c in REGIONS])))
    prof = long.groupBy("cluster", "measure").agg(F.min("v").alias("min"), F.max("v").alias("max"),
                                                  F.avg("v").alias("mean"))
    return prof.join(sizes, "cluster").select("cluster", "measure", "rows", "min", "max", "mean")


def cluster_categories(spark: SparkSession, data_dir: str, centres=DEFAULT_CENTRES) -> DataFrame:
    """How often each genre, platform and publisher falls in each cluster, and its share."""
    a = cluster_assignments(_imputed(spark, data_dir), centres)
    sizes = a.groupBy("cluster").agg(F.count("*").alias("_n"))
    long = a.select("cluster", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                                  for c in NOMINAL])))
    counts = long.groupBy("cluster", "column", "value").agg(F.count("*").cast("long").alias("rows"))
    return counts.join(sizes, "cluster").select("cluster", "column", "value", "rows",
                                                (F.col("rows") / F.col("_n")).alias("share"))


def sales_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per title: its distinct platform, genre and publisher values, sorted."""
    return to_baskets(_imputed(spark, data_dir), ["Platform", "Genre", "Publisher"]).select("Rank", "items")


def sales_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.0006) -> DataFrame:
    """Item sets contained in at least ``min_support`` of the title baskets."""
    return frequent_itemsets(sales_baskets(spark, data_dir), "items", min_support)


def sales_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.0006,
                            min_confidence: float = 0.6, min_lift: float = 0.2) -> DataFrame:
    """Association rules with support, confidence and lift, multi-item consequents included."""
    sets = sales_frequent_itemsets(spark, data_dir, min_support)
    return association_rules(sets, min_confidence, min_lift)


def sales_mining_report(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The whole study in one run, as ``(section, item, value)`` rows.

    Shape, missing values, repeats, predictability of the default targets, fitted clusters and
    the number and best confidence of association rules.
    """
    raw = _sales(spark, data_dir).cache()
    imputed = impute_sales(raw).cache()
    parts = []
    parts.append(raw.agg(F.count("*").cast("double").alias("value")).select(
        F.lit("shape").alias("section"), F.lit("rows").alias("item"), "value"))
    parts.append(missing_counts(raw, [c for c in raw.columns if c not in ("Rank", "Name")], True).select(
        F.lit("missing").alias("section"), F.col("column").alias("item"), F.col("missing").cast("double").alias("value")))
    dup = duplicate_count(imputed, [c for c in imputed.columns if c != "Rank"])
    parts.append(dup.select(F.lit("repeats").alias("section"), F.lit("duplicates").alias("item"),
                            F.col("duplicates").cast("double").alias("value")))
    encoded = encode_nominals(imputed)
    encoded = (encoded[0].cache(), encoded[1])
    scored = None
    for column, value in default_targets(imputed):
        one = score_target(imputed, column, value, seed, encoded=encoded)
        scored = one if scored is None else scored.unionByName(one)
    parts.append(scored.select(F.lit("predictability").alias("section"),
                               F.concat("target_column", F.lit("="), "target_value").alias("item"),
                               F.col("accuracy").alias("value")))
    centres = kmeans_centres(raw.select(*REGIONS), REGIONS)
    sizes = assign_clusters(raw.na.drop(subset=REGIONS), REGIONS, list(enumerate(centres.tolist()))).groupBy(
        "cluster").count()
    parts.append(sizes.select(F.lit("clusters").alias("section"),
                              F.concat(F.lit("cluster "), F.col("cluster").cast("string")).alias("item"),
                              F.col("count").cast("double").alias("value")))
    rules = association_rules(frequent_itemsets(to_baskets(imputed, ["Platform", "Genre", "Publisher"]), "items"))
    parts.append(rules.agg(F.count("*").cast("double").alias("value")).select(
        F.lit("rules").alias("section"), F.lit("count").alias("item"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named like the tables.

IMPUTED_SALES_SQL = """
SELECT Rank, Platform,
       CASE WHEN Year IS NULL OR isnan(Year)
            THEN (SELECT avg(Year) FROM game_sales WHERE Year IS NOT NULL AND NOT isnan(Year))
            ELSE Year END AS Year,
       Genre, coalesce(Publisher, '') AS Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
FROM game_sales
"""

SALES_SHAPE_SQL = "SELECT count(*) AS rows, 11 AS columns FROM game_sales"

SALES_IMPUTE_YEAR_SQL = IMPUTED_SALES_SQL


def _missing_sql(source: str, stage: str) -> str:
    cols = ["Platform", "Year", "Genre", "Publisher"] + SALES
    parts = []
    for c in cols:
        test = f"{c} IS NULL" + (f" OR isnan({c})" if c in ["Year"] + SALES else "")
        parts.append(f"SELECT '{stage}' AS stage, '{c}' AS \"column\", count(*) FILTER (WHERE {test}) AS missing "
                     f"FROM {source}")
    return " UNION ALL ".join(parts)


SALES_MISSING_COUNTS_SQL = (_missing_sql("game_sales", "raw") + " UNION ALL "
                            + _missing_sql(f"({IMPUTED_SALES_SQL}) AS imputed", "filled"))

_NINE = "Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales"

SALES_DUPLICATE_COUNT_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL}), d AS (SELECT DISTINCT {_NINE} FROM i)
SELECT (SELECT count(*) FROM i) AS rows_before,
       (SELECT count(*) FROM i) - (SELECT count(*) FROM d) AS duplicates,
       (SELECT count(*) FROM d) AS rows_after
"""

SALES_DEDUPE_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL})
SELECT min(Rank) AS Rank, Platform, Year, Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
FROM i GROUP BY ALL
"""

SALES_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM ({IMPUTED_SALES_SQL}) AS i"
    for c in ["Year"] + SALES)

SALES_VALUE_COUNTS_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL}),
c AS (
  SELECT 'Platform' AS "column", Platform AS value, count(*) AS rows FROM i GROUP BY 2
  UNION ALL SELECT 'Genre', Genre, count(*) FROM i GROUP BY 2
  UNION ALL SELECT 'Publisher', Publisher, count(*) FROM i GROUP BY 2)
SELECT "column", value, rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value COLLATE "C" ASC) AS INTEGER) AS position
FROM c
"""

PUBLISHER_TOP_VALUES_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL}), c AS (SELECT Publisher, count(*) AS rows FROM i GROUP BY 1)
SELECT * FROM (
  SELECT Publisher, rows,
         CAST(row_number() OVER (ORDER BY rows DESC, Publisher COLLATE "C" ASC) AS INTEGER) AS position FROM c)
WHERE position <= 30
"""


def _pair_sql(kind: str) -> str:
    parts = []
    for a in REGIONS:
        for b in REGIONS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"
            if kind == "cov":
                expr = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 THEN "
                        f"covar_samp({a}, {b}) FILTER (WHERE {both}) END")
            else:
                sa = f"stddev_samp({a}) FILTER (WHERE {both})"
                sb = f"stddev_samp({b}) FILTER (WHERE {both})"
                r = "1.0" if a == b else f"covar_samp({a}, {b}) FILTER (WHERE {both}) / ({sa} * {sb})"
                expr = f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND {sa} > 0 AND {sb} > 0 THEN {r} END"
            name = "covariance" if kind == "cov" else "correlation"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS {name} FROM game_sales")
    return " UNION ALL ".join(parts)


REGIONAL_SALES_COVARIANCE_SQL = _pair_sql("cov")
REGIONAL_SALES_CORRELATION_SQL = _pair_sql("corr")


def _bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    edges = " + ".join(f"CASE WHEN {v} >= {lo} + {i}.0 * ({hi} - {lo}) / {bins}.0 THEN 1 ELSE 0 END"
                       for i in range(1, bins))
    return f"CASE WHEN {hi} = {lo} THEN 1 ELSE 1 + {edges} END"


SALES_YEAR_HISTOGRAM_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL}), b AS (SELECT min(Year) AS lo, max(Year) AS hi FROM i),
grid AS (SELECT CAST(g AS INTEGER) AS bin FROM range(1, 5) t(g)),
binned AS (SELECT {_bin_sql('Year', 'lo', 'hi', 4)} AS bin FROM i, b)
SELECT grid.bin, lo + (grid.bin - 1) * (hi - lo) / 4.0 AS lower,
       CASE WHEN grid.bin = 4 THEN hi ELSE lo + grid.bin * (hi - lo) / 4.0 END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = grid.bin) AS titles
FROM grid, b
"""

REGIONAL_SALES_BY_YEAR_BIN_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL}), b AS (SELECT min(Year) AS lo, max(Year) AS hi FROM i),
grid AS (SELECT CAST(g AS INTEGER) AS bin FROM range(1, 5) t(g)),
binned AS (SELECT {_bin_sql('Year', 'lo', 'hi', 4)} AS bin, i.* FROM i, b)
SELECT grid.bin, count(binned.bin) AS titles,
       coalesce(sum(NA_Sales), 0) AS NA_Sales, coalesce(sum(EU_Sales), 0) AS EU_Sales,
       coalesce(sum(JP_Sales), 0) AS JP_Sales, coalesce(sum(Other_Sales), 0) AS Other_Sales,
       coalesce(sum(Global_Sales), 0) AS Global_Sales
FROM grid LEFT JOIN binned ON binned.bin = grid.bin GROUP BY grid.bin
"""

REGIONAL_SALES_BOX_STATS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH v AS (SELECT {c} AS x FROM game_sales WHERE {c} IS NOT NULL AND NOT isnan({c})),
  q AS (SELECT count(*) AS rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3 FROM v)
  SELECT '{c}' AS "column", rows, q1, median, q3,
         (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
         (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
         (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
  FROM q)""" for c in REGIONS)


def _pair_density_sql(bins: int = 10) -> str:
    bounds = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in REGIONS)
    binned = ", ".join(f"{_bin_sql(c, f'lo_{c}', f'hi_{c}', bins)} AS b_{c}" for c in REGIONS)
    parts = []
    for i, a in enumerate(REGIONS):
        for b in REGIONS[i + 1:]:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(b_{a} AS INTEGER) AS bin_a, "
                         f"CAST(b_{b} AS INTEGER) AS bin_b, count(*) AS rows FROM binned GROUP BY 3, 4")
    return (f"WITH bounds AS (SELECT {bounds} FROM game_sales), "
            f"binned AS (SELECT {binned} FROM game_sales, bounds) " + " UNION ALL ".join(parts))


REGIONAL_SALES_PAIR_DENSITY_SQL = _pair_density_sql()

SALES_INDICATOR_DICTIONARY_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL}),
c AS (
  SELECT 'Genre' AS "column", Genre AS value, count(*) AS rows FROM i GROUP BY 2
  UNION ALL SELECT 'Platform', Platform, count(*) FROM i GROUP BY 2
  UNION ALL SELECT 'Publisher', Publisher, count(*) FROM i GROUP BY 2)
SELECT "column", value, "column" || '_' || value AS indicator,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") AS INTEGER) AS position, rows
FROM c
"""


def _centres_sql(centres=DEFAULT_CENTRES) -> str:
    dist = []
    for i, c in centres:
        d = " + ".join(f"({col} - {float(v)!r}) * ({col} - {float(v)!r})" for col, v in zip(REGIONS, c))
        dist.append((i, d))
    # nearest centre, ties to the smaller number
    cases = []
    for i, d in dist:
        others = [f"({d}) <= ({d2})" if i2 > i else f"({d}) < ({d2})" for i2, d2 in dist if i2 != i]
        cases.append(f"WHEN {' AND '.join(others) or 'TRUE'} THEN {i}")
    return f"CAST(CASE {' '.join(cases)} END AS INTEGER)"


SALES_CLUSTER_ASSIGN_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL})
SELECT Rank, {_centres_sql()} AS cluster, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Genre, Publisher, Platform FROM i
"""

CLUSTER_PROFILE_SQL = f"""
WITH a AS ({SALES_CLUSTER_ASSIGN_SQL}), s AS (SELECT cluster, count(*) AS rows FROM a GROUP BY 1)
""" + " UNION ALL ".join(
    f"SELECT a.cluster, '{c}' AS measure, s.rows, min({c}) AS min, max({c}) AS max, avg({c}) AS mean "
    f"FROM a JOIN s USING (cluster) GROUP BY a.cluster, s.rows" for c in REGIONS)

CLUSTER_CATEGORIES_SQL = f"""
WITH a AS ({SALES_CLUSTER_ASSIGN_SQL}), s AS (SELECT cluster, count(*) AS n FROM a GROUP BY 1),
c AS (
  SELECT cluster, 'Genre' AS "column", Genre AS value, count(*) AS rows FROM a GROUP BY 1, 3
  UNION ALL SELECT cluster, 'Platform', Platform, count(*) FROM a GROUP BY 1, 3
  UNION ALL SELECT cluster, 'Publisher', Publisher, count(*) FROM a GROUP BY 1, 3)
SELECT c.cluster, "column", value, rows, rows / n AS share FROM c JOIN s USING (cluster)
"""

SALES_BASKETS_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL})
SELECT Rank, list_sort(list_distinct([Platform, Genre, Publisher])) AS items FROM i
"""

SALES_FREQUENT_ITEMSETS_SQL = f"""
WITH b AS ({SALES_BASKETS_SQL}),
s AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
      FROM b, range(1, 1024) t(m) WHERE m < (1 << len(items))),
c AS (SELECT items, count(*) AS rows FROM s GROUP BY items)
SELECT items, CAST(len(items) AS INTEGER) AS size, rows, rows / (SELECT count(*) FROM b) AS support
FROM c WHERE rows / (SELECT count(*) FROM b) >= 0.0006
"""

SALES_ASSOCIATION_RULES_SQL = f"""
WITH f AS ({SALES_FREQUENT_ITEMSETS_SQL}),
r AS (SELECT f.items AS x, f.support, list_filter(f.items, lambda e, i: ((m >> (i - 1)) & 1) = 1) AS a
      FROM f, range(0, 1024) t(m) WHERE m < (1 << len(f.items)) - 1),
rc AS (SELECT *, list_filter(x, lambda e: NOT list_contains(a, e)) AS c FROM r),
scored AS (
  SELECT rc.a AS antecedent, rc.c AS consequent, rc.support,
         rc.support / coalesce(fa.support, 1.0) AS confidence,
         rc.support / coalesce(fa.support, 1.0) / fc.support AS lift
  FROM rc LEFT JOIN f fa ON fa.items = rc.a JOIN f fc ON fc.items = rc.c)
SELECT * FROM scored WHERE confidence >= 0.6 AND lift >= 0.2
"""

SALES_REGION_SHARE_BY_GENRE_SQL = """
WITH cells AS (
  SELECT Genre, region, sum(units) AS units
  FROM (UNPIVOT (SELECT Genre, NA_Sales, EU_Sales, JP_Sales, Other_Sales FROM game_sales)
        ON NA_Sales, EU_Sales, JP_Sales, Other_Sales INTO NAME region VALUE units)
  GROUP BY ALL)
SELECT Genre, region, units, units / nullif(sum(units) OVER (PARTITION BY region), 0) AS share_of_region,
       units / nullif(sum(units) OVER (PARTITION BY Genre), 0) AS share_of_genre
FROM cells
"""

SALES_TOP_COMBINATIONS_SQL = f"""
WITH i AS ({IMPUTED_SALES_SQL}), c AS (
  SELECT Platform, Genre, Publisher, grouping(Platform, Genre, Publisher) AS left_out, count(*) AS titles,
         round(sum(Global_Sales), 2) AS Global_Sales,
         sum(Global_Sales) / (SELECT nullif(sum(Global_Sales), 0) FROM i) AS share
  FROM i GROUP BY CUBE (Platform, Genre, Publisher))
SELECT Platform, Genre, Publisher, titles, Global_Sales, share,
       rank() OVER (PARTITION BY left_out ORDER BY Global_Sales DESC) AS position
FROM c WHERE left_out < 7
"""
