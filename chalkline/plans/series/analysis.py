"""Derived series and answer keys.

Windows partitioned by series have at most one row per date, so the date range bounds their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import quarter_number, quarter_start
from chalkline.functions.statistics import correlation
from chalkline.jobs import job
from chalkline.operators.joins import keep_matching
from chalkline.operators.ordering import rank_within_group
from chalkline.plans.series.archive import get_latest_values
from chalkline.plans.series.bundles import GENDERS
from chalkline.plans.series.panels import load_panels
from chalkline.plans.series.responses import OBSERVATION_KEY
from chalkline.runtime import materialize
from chalkline.sources.inputs import read_input

QUARTERS_PER_YEAR = 4


@job
def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth against the same calendar day, which removes seasonality."""
    current = get_latest_values(read_input(spark, data_dir, "series_observations"))
    same_day_window = Window.partitionBy(
        "series_id", F.month("date"), F.day("date")
    ).orderBy("date")
    has_prior_year = F.year("date") - F.year(F.lag("date").over(same_day_window)) == 1
    year_ago = F.col("year_ago")
    return current.select(
        *OBSERVATION_KEY,
        "value",
        F.when(has_prior_year, F.lag("value").over(same_day_window)).alias("year_ago"),
    ).withColumn(
        "growth_pct", F.try_divide(100 * (F.col("value") - year_ago), year_ago)
    )


@job
def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in quarterly series by linear interpolation between observed quarters."""
    series_window = Window.partitionBy("series_id").orderBy("quarter")
    quarter = F.col("quarter")
    value = F.col("value")
    step = F.col("step")
    segments = _load_quarterly_values(spark, data_dir).withColumns(
        {
            "length": F.coalesce(
                F.lead(quarter).over(series_window) - quarter, F.lit(1)
            ),
            "rise": F.lead(value).over(series_window) - value,
        }
    )
    interpolated = value + F.col("rise") * step / F.col("length")
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    ).select(
        "series_id",
        quarter_start(quarter + step).alias("date"),
        F.when(step > 0, interpolated).otherwise(value).alias("value"),
        (step > 0).alias("filled"),
    )


@job
def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next year of each quarterly series with a linear trend and seasonal intercepts.

    A series needs at least two observations in each season. The least-squares fit is computed in
    closed form from per-season moments, so no series has to be collected.
    """
    t = F.col("quarter")
    y = F.col("value")
    n = F.count("*")
    season_stats = (
        _load_quarterly_values(spark, data_dir)
        .groupBy("series_id", (t % QUARTERS_PER_YEAR).alias("season"))
        .agg(
            n.alias("n"),
            F.avg(t).alias("mean_t"),
            F.avg(y).alias("mean_y"),
            (F.var_pop(t) * n).alias("stt"),
            (F.covar_pop(t, y) * n).alias("sty"),
            F.max(t).alias("last"),
        )
        .filter(F.col("n") >= 2)
    )
    series_window = Window.partitionBy("series_id")
    next_quarter = F.max("last").over(series_window) + 1
    fits = season_stats.withColumns(
        {
            "n_seasons": n.over(series_window),
            "n_points": F.sum("n").over(series_window),
            "slope": F.sum("sty").over(series_window)
            / F.sum("stt").over(series_window),
            "quarter": next_quarter
            + F.pmod(F.col("season") - next_quarter, F.lit(QUARTERS_PER_YEAR)),
        }
    )
    forecast = F.col("mean_y") + F.col("slope") * (t - F.col("mean_t"))
    return fits.filter(F.col("n_seasons") == QUARTERS_PER_YEAR).select(
        "series_id",
        quarter_start(t).alias("date"),
        forecast.alias("forecast"),
        "slope",
        "n_points",
    )


@job
def employment_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries within each year by male minus female employment rate, in ascending order."""
    periods = (
        load_panels(spark, data_dir)
        .select("country", "date", *GENDERS)
        .dropna()
        .distinct()
    )
    yearly_stats = periods.groupBy("country", F.year("date").alias("year")).agg(
        F.count("*").cast("int").alias("n_periods"),
        *[F.avg(gender).alias(gender) for gender in GENDERS],
        F.round(F.avg(F.col("males") - F.col("females")), 6).alias("gap"),
    )
    ranked = rank_within_group(materialize(yearly_stats), ["year"], "gap", "gap_rank")
    return ranked.withColumn("gap_rank", F.col("gap_rank").cast("int"))


@job
def panel_answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each panel's GDP with female and male employment zero to four quarters later."""
    panels = materialize(
        load_panels(spark, data_dir).select("gdp_id", "date", "gdp", *GENDERS)
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(QUARTERS_PER_YEAR)))
    pairs = (
        panels.select("gdp_id", "date", "gdp", lags.alias("lag_quarters"))
        .withColumn("date", F.add_months("date", 3 * F.col("lag_quarters")))
        .join(panels.drop("gdp"), ["gdp_id", "date"], "left")
        .unpivot(["gdp_id", "lag_quarters", "gdp"], GENDERS, "gender", "rate")
    )
    gdp, rate = F.col("gdp"), F.col("rate")
    n_pairs = F.count_if(gdp.isNotNull() & rate.isNotNull())
    return pairs.groupBy("gdp_id", "gender", "lag_quarters").agg(
        n_pairs.alias("n_pairs"),
        F.when(n_pairs >= 3, correlation(gdp, rate)).alias("r"),
    )


def _load_quarterly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current non-null values of quarterly series dated the first day of a ``quarter``."""
    catalog = read_input(spark, data_dir, "series_catalog")
    quarterly_ids = (
        catalog.filter(F.col("frequency") == "Quarterly").select("id").toDF("series_id")
    )
    current = get_latest_values(read_input(spark, data_dir, "series_observations"))
    valid_df = current.dropna(subset="value").filter(
        F.col("date") == F.trunc("date", "quarter")
    )
    return keep_matching(valid_df, quarterly_ids, "series_id").select(
        "series_id", quarter_number(F.col("date")).alias("quarter"), "value"
    )
