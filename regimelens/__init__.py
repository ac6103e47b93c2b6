"""regimelens: monetary-regime equity screening and backtesting on Spark DataFrames.

The library answers three questions over tables of market and macro data:

* which monetary regime (policy-rate level x central-bank balance-sheet trend)
  held on each date (:mod:`regimelens.plans.macro`);
* which valuation/leverage profile each security of a universe has, and which
  securities lead each profile (:mod:`regimelens.plans.screening`);
* how each profile's cohort performed over a holding period entered under each
  regime (:mod:`regimelens.plans.backtest`).

Around these sit keyed, resumable loads that keep the stored tables current
(:mod:`regimelens.plans.fundamentals`, :mod:`regimelens.plans.prices`,
:mod:`regimelens.plans.universe`) and Structured Streaming versions of those
loads (:mod:`regimelens.streaming`).

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function that stays lazy: nothing collects to the driver, reads the clock or
touches the network.
"""

__version__ = "0.1.0"
