"""gridlens: power-market analytics on Spark DataFrames.

Raw landing-zone tables (hourly zonal load cells, wide monthly generation
reports, daily gas prices, outage reports) are cleaned into long, typed base
tables and analysed per market: fuel mix and renewable share, gas-implied price
proxies, a cold-event demand study, duck-curve net load, scarcity and
curtailment indicators, a revenue adequacy index, correlations, robust
regressions and Holt-Winters forecasts.

Every operator is a lazy ``DataFrame -> DataFrame`` function keyed by
``market_id``, so one job analyses any number of markets at once.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions handed to ``applyInPandas`` and ``mapInPandas`` are serialised
    with cloudpickle; registering the package makes them travel by value, so
    executors only need pandas, NumPy and PyArrow.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
