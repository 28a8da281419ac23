"""Monthly renewable share joined to gas prices, and model-ready features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import SUMMER_MONTHS, WINTER_MONTHS, season_of
from gridlens.functions.numeric import safe_divide

# Heat rate that turns a gas price ($/MMBtu) into an implied power price ($/MWh).
HEAT_RATE = 17.5


def price_dataset(
    share: DataFrame, fuel_prices: DataFrame, markets: DataFrame, heat_rate: float = HEAT_RATE
) -> DataFrame:
    """Each market-month with its hub's monthly prices, season tags and the
    gas-implied power price.  Months without a price, and markets without a
    hub, give no row."""
    hubs = markets.select("market_id", "hub_code").where(F.col("hub_code").isNotNull())
    prices = fuel_prices.select(
        "hub_code",
        "year",
        "month",
        F.col("monthly_avg").alias("henry_hub_price"),
        F.col("monthly_max").alias("henry_hub_max"),
        F.col("monthly_min").alias("henry_hub_min"),
    )
    j = share.join(hubs, "market_id", "inner").join(prices, ["hub_code", "year", "month"], "inner")
    m = F.col("month")
    return j.select(
        *share.columns,
        season_of(m).alias("season"),
        m.isin(*SUMMER_MONTHS, *WINTER_MONTHS).cast("int").alias("peak_season_flag"),
        "henry_hub_price",
        "henry_hub_max",
        "henry_hub_min",
        (F.col("henry_hub_price") * F.lit(heat_rate)).alias("implied_wholesale_price_proxy"),
    )


def regression_features(prices: DataFrame, base_year: int = 2015) -> DataFrame:
    """Complete cases with season dummies and the month index."""
    need = ["renewable_pct", "henry_hub_price", "implied_wholesale_price_proxy"]
    d = prices.dropna(subset=need)
    return d.select(
        "market_id",
        "year",
        "month",
        *need,
        (F.col("season") == "summer").cast("int").alias("summer"),
        (F.col("season") == "winter").cast("int").alias("winter"),
        ((F.col("year") - base_year) * 12 + F.col("month")).cast("int").alias("time_trend"),
    )


def load_weighted_price(
    system_load: DataFrame, daily: DataFrame, markets: DataFrame, heat_rate: float = HEAT_RATE
) -> DataFrame:
    """What serving each market's hourly load would cost per month at its hub's gas price.

    ``daily`` has ``hub_code, day, price``.  A day takes the price of the latest priced day up to and
    including it, so weekends keep Friday's.  Load is summed by day before it meets the prices.
    Each price is spread over the days it holds for; only the last one of a hub, which has no end, is
    looked up by hub alone.  So neither side is gathered by hub.
    """
    by_hub = Window.partitionBy("hub_code").orderBy("day")
    held = daily.groupBy("hub_code", "day").agg(F.avg("price").alias("price")).withColumn("next", F.lead("day").over(by_hub))
    days = held.where("next is not null").select("hub_code", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "price")
    last = held.where("next is null").select("hub_code", F.col("day").alias("last_day"), F.col("price").alias("last_price"))
    hubs = markets.select("market_id", "hub_code").join(last, "hub_code")
    load = system_load.groupBy("market_id", F.to_date("datetime").alias("day")).agg(F.count("*").alias("n"), F.sum("load_mw").alias("mwh"))
    priced = load.join(hubs, "market_id").join(days, ["hub_code", "day"], "left")
    price = F.coalesce("price", F.when(F.col("day") >= F.col("last_day"), F.col("last_price"))) * heat_rate
    priced = priced.withColumn("price", price).where("price is not null")
    monthly = priced.groupBy("market_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("n").alias("n_hours"), F.sum("mwh").alias("energy_mwh"), F.sum(F.col("mwh") * F.col("price")).alias("cost_usd"),
        (F.sum(F.col("n") * F.col("price")) / F.sum("n")).alias("avg_price"),
    )
    return monthly.withColumn("load_weighted_price", safe_divide(F.col("cost_usd"), F.col("energy_mwh")))
