"""gridcast: gridded daily weather time series as Spark DataFrame operators.

The package ingests daily observations and provider forecasts for a
latitude/longitude grid, cleans and checks them, rolls days up into
calendar weeks in batch or as a stream, fits one vector autoregression per
location in parallel, and answers whole tables of lookup requests across
history and forecast.

Layout:

* ``gridcast.schema``      column names, aggregates and table schemas
* ``gridcast.functions``   column expressions: week labels, selector parsing
* ``gridcast.sources``     landed tables, provider responses, grids, table store
* ``gridcast.operators``   DataFrame -> DataFrame operators
* ``gridcast.plans``       end-to-end jobs and reports over a data folder
* ``gridcast.streaming``   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
