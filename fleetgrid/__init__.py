"""fleetgrid: vehicle-density analytics and forecasting on Spark.

GPS pings of car fleets are cleaned, snapped to a fixed 0.005 degree grid and
counted as distinct cars per grid cell per service hour.  Those counts are
stored by day, profiled, joined with calendar and weather features, used to
fit and backtest mean-frame forecasts, and read out at target areas.

Every operation is a DataFrame transformation, so Spark plans, partitions and
shuffles the work; nothing is collected to the driver.
"""

from fleetgrid.functions.grid import GridSpec, DEFAULT_GRID

__all__ = ["GridSpec", "DEFAULT_GRID"]
