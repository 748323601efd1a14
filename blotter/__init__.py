"""blotter: Spark jobs for public-safety administrative records.

The package turns raw police extracts (dispatch calls, arrest charges, traffic
tickets, uses of force, jail bookings, complaints) plus geocoder output and
survey estimates into clean event tables, record links and published rates.

Layout:

* ``sources``   declared schemas, table readers, stage tables and CSV sinks
* ``functions`` column expressions (text, time, geometry, numeric, similarity)
* ``operators`` DataFrame-in / DataFrame-out building blocks
* ``plans``     the jobs: preparation, linkage, denominators and analyses
* ``streaming`` Structured Streaming versions of the dispatch jobs
"""

__version__ = "0.1.0"
