"""trailmetrics: behavioural analytics and recommendation jobs on Spark.

The package turns raw tracking beacons, call records, catalogue feeds, rating
files, search logs and traffic logs into daily KPIs, call reports and
recommendation lists.  Every job is a DataFrame -> DataFrame function that
Catalyst plans; nothing is collected to the driver except small, size-checked
configuration tables (referrer rules) used to build expressions.

Layout:
  sources/    readers and line parsers for each raw feed
  functions/  column-expression builders (user agent, regions, dates, URLs, text)
  operators/  the jobs themselves, grouped by domain
  plans/      end-to-end jobs over a folder of input tables (what a scheduler runs)
  streaming/  Structured Streaming versions of the ingest and recommender jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas-backed steps (grouped maps, stateful stream functions) are pickled
    with their code, so executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
