"""Monthly demand forecasting per place."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import MONTHS_IN_YEAR, month_numbers, zero_pad
from hailstone.functions.values import fill_nulls_with_zero
from hailstone.operators.periods import densify_periods
from hailstone.plans.places.traffic import monthly_departures
from hailstone.sources.scratch import materialize
from hailstone.sources.tables import Source, load_tables

# Fraction of a month's deviation expected to recur a year later: default without history, and bounds.
DEFAULT_AUTOREGRESSION_COEF = 0.5
MIN_AUTOREGRESSION_COEF = 0.02
MAX_AUTOREGRESSION_COEF = 0.98


def place_demand_forecast(
    spark: SparkSession, source: Source, *, year: int = 2015
) -> DataFrame:
    """Return the forecast and actual monthly request counts for every place in ``year``.

    The forecast is the place's monthly mean for the previous year, plus that month's deviation
    from the mean times an autoregression coefficient fitted on earlier years. It interpolates
    between the seasonal naive forecast and the previous year's mean, so its squared error never
    exceeds that of the worse of the two.
    """
    tables = load_tables(spark, source)
    places = tables["place"].select("name")
    departures = monthly_departures(tables).join(places, "name")
    monthly_demand = materialize(_with_deviations(departures), "place-months")
    ar_coef = _fit_seasonal_autoregression(monthly_demand.where(F.col("year") < year))
    forecast = F.col("level") + ar_coef * F.col("deviation")
    forecasts = monthly_demand.groupBy("name", "month").agg(
        F.max(F.when(F.col("year") == year, F.col("requests"))).alias("actual"),
        F.max(F.when(F.col("year") == year - 1, forecast)).alias("forecast"),
    )
    densified = densify_periods(places, "name", month_numbers(), forecasts, "month")
    month = zero_pad("month", 2).alias("month")
    return densified.select("name", month, *fill_nulls_with_zero("actual", "forecast"))


def _with_deviations(departures: DataFrame) -> DataFrame:
    """Expand each place's active years to 12 months, with the mean ``level`` and ``deviation``."""
    monthly_counts = [
        F.sum(F.when(F.month("month") == month, F.col("requests")).otherwise(0))
        for month in range(1, MONTHS_IN_YEAR + 1)
    ]
    return (
        departures.groupBy("name", F.year("month").alias("year"))
        .agg(
            F.array(*monthly_counts).alias("counts"),
            (F.sum("requests") / MONTHS_IN_YEAR).alias("level"),
        )
        .select(
            "name", "year", "level", F.posexplode("counts").alias("month", "requests")
        )
        .withColumns(
            {
                "month": F.col("month") + 1,
                "deviation": F.col("requests") - F.col("level"),
            }
        )
    )


def _fit_seasonal_autoregression(history: DataFrame) -> float:
    """Regress each month's deviation on its 12-month lag, pooled over all places."""
    prior_year_window = (
        Window.partitionBy("name", "month").orderBy("year").rangeBetween(-1, -1)
    )
    lagged = history.withColumn("earlier", F.max("deviation").over(prior_year_window))
    slope = lagged.agg(F.regr_slope("deviation", "earlier")).first()[0]
    if slope is None:
        return DEFAULT_AUTOREGRESSION_COEF
    return min(max(slope, MIN_AUTOREGRESSION_COEF), MAX_AUTOREGRESSION_COEF)
