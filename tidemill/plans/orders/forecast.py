"""Forecast each country's daily orders from its level and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators import require_non_null, select_columns, sum_or_zero
from tidemill.plans.orders.demand import count_daily_orders
from tidemill.storage.scratch import cut_lineage

# Number of most recent weeks averaged for the baseline.
BASELINE_WEEKS = 8

# Half-life of the exponential smoothing weights used for the level.
_LEVEL_HALF_LIFE_WEEKS = 2

# Prior weights: the order count at which a country's own recent level or weekly seasonality gets
# the same weight as the global prior.
_LEVEL_PRIOR_ORDERS = 1_000
_SEASONALITY_PRIOR_ORDERS = 2_000


def forecast_volume(feed: DataFrame, start_date: date, n_days: int = 28) -> DataFrame:
    """Forecast daily orders for `n_days` from `start_date`, using only earlier orders.

    The forecast is an exponentially smoothed weekly level times the weekday's share of the week.
    Low-volume countries are too noisy to fit alone, so their level is shrunk towards their long-run
    share of the global level, and their seasonality towards the global seasonality. Each row also
    has the day's `actual` count and the `baseline`, the recent mean for that weekday.
    """
    daily_counts = cut_lineage(
        require_non_null(count_daily_orders(feed), ["country_code"])
    )
    offset = F.datediff("order_day", F.lit(start_date))
    history = select_columns(
        daily_counts.filter(offset < 0),
        "country_code",
        "n_orders",
        weekday=F.pmod(offset, F.lit(7)),
        weeks_ago=F.floor((-offset - 1) / 7),
    )
    horizon = F.explode(
        F.sequence(F.lit(start_date), F.lit(start_date + timedelta(n_days - 1)))
    )
    forecasts = (
        _fit(history)
        .select("*", horizon.alias("order_day"))
        .filter(F.pmod(offset, F.lit(7)) == F.col("weekday"))
    )
    return select_columns(
        forecasts.join(daily_counts, ["country_code", "order_day"], "left"),
        "country_code",
        forecast_day=F.col("order_day"),
        actual=F.coalesce("n_orders", F.lit(0)),
        baseline=F.col("baseline"),
        forecast=F.col("forecast"),
    )


def _fit(history: DataFrame) -> DataFrame:
    """Compute the `baseline` and `forecast` for each `country_code` and all seven `weekday`s."""
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_WEEKS)
    n_orders = F.col("n_orders")
    weeks_ago = F.col("weeks_ago")
    countries = history.select("country_code").distinct()
    weekday_spine = countries.withColumn("weekday", F.explode(F.lit(list(range(7)))))
    weekday_stats = (
        history.unionByName(weekday_spine, allowMissingColumns=True)
        .groupBy("country_code", "weekday")
        .agg(
            sum_or_zero(n_orders).alias("total"),
            sum_or_zero(n_orders * (1 - decay) * F.pow(decay, weeks_ago)).alias(
                "smoothed"
            ),
            sum_or_zero(F.when(weeks_ago < BASELINE_WEEKS, n_orders)).alias("latest"),
            F.max(weeks_ago + 1).alias("n_weeks"),
        )
        .transform(cut_lineage)
    )

    global_stats = weekday_stats.agg(
        F.array(
            *(
                F.sum(F.when(F.col("weekday") == day, F.col("total")))
                for day in range(7)
            )
        ),
        F.sum("total"),
        F.sum("smoothed"),
        F.max("n_weeks"),
    ).first()
    global_by_weekday, global_total, global_smoothed, n_weeks = map(F.lit, global_stats)

    country_window = Window.partitionBy("country_code")
    country_total = F.sum("total").over(country_window)
    country_smoothed = F.sum("smoothed").over(country_window)
    prior_smoothed = global_smoothed * country_total / global_total
    # The effective smoothing span is about (1 + decay) / (1 - decay) weeks of orders.
    sample_size = (
        F.greatest(country_smoothed, prior_smoothed) * (1 + decay) / (1 - decay)
    )
    smoothed = _shrink_to_prior(
        country_smoothed, sample_size, prior_smoothed, _LEVEL_PRIOR_ORDERS
    )
    # Bias correction: the weights of a short history sum to less than 1.
    level = smoothed / (1 - F.pow(decay, n_weeks))
    global_seasonality = global_by_weekday[F.col("weekday")] / global_total
    seasonality = _shrink_to_prior(
        F.col("total") / country_total,
        country_total,
        global_seasonality,
        _SEASONALITY_PRIOR_ORDERS,
    )
    baseline = F.col("latest") / BASELINE_WEEKS
    return select_columns(
        weekday_stats,
        "country_code",
        "weekday",
        baseline=baseline,
        forecast=level * seasonality,
    )


def _shrink_to_prior(
    estimate: Column, weight: Column, prior: Column, prior_weight: float
) -> Column:
    return (estimate * weight + prior * prior_weight) / (weight + prior_weight)
