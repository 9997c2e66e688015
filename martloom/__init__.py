"""martloom: sales and podcast loads, summaries and checks as Spark jobs.

The library turns landed CSV deliveries, spreadsheet workbooks and paginated
JSON feeds into typed Parquet tables and keeps the summaries built on them up
to date. Everything is expressed with the DataFrame, Spark SQL and Structured
Streaming APIs so that Catalyst plans the work and it scales with the cluster.

Layout:

* ``functions``  column expressions (parsing, dates, JSON fields, text folding)
* ``sources``    readers for stored tables, CSV, workbooks, fetched files, API pages
* ``operators``  DataFrame -> DataFrame building blocks (summaries, windows,
                 replacement by source, page-chain walking, quality checks)
* ``plans``      jobs that read the input tables of a data folder, write the
                 stored tables and return a result DataFrame
* ``streaming``  incremental versions of the landing loads
"""

import sys

__version__ = "0.1.0"


def _pickle_functions_by_value() -> None:
    """Ship this package's functions to Python workers inside the tasks.

    Functions used by pandas UDFs and ``mapInPandas`` are then serialized
    with their code instead of by module name, so executors need no copy of
    the package on their import path.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_functions_by_value()
