"""pitwall: motor-racing timing analytics on Apache Spark.

Raw timing-feed tables (meetings, sessions, roster, laps, pit stops, weather and the
landed HTTP responses they are decoded from) are cleaned into silver tables and rolled
up into reporting tables.  Every transform is a DataFrame -> DataFrame function that
triggers no action; jobs that write tables live in :mod:`pitwall.plans.refresh`,
:mod:`pitwall.plans.ingest` and :mod:`pitwall.streaming`.
"""

__version__ = "0.1.0"
