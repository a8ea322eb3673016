"""ontrack: flight punctuality analytics on Apache Spark.

Every job is a DataFrame plan: monthly on-time archives become a typed,
year-partitioned flights table; airports are ranked by traffic and
carriers, weekdays, destinations and routes by mean delay; rankings are
published as keyed lookup tables; two-leg trips are answered in batch or
as a stream; and airport popularity is fitted with Zipf-Mandelbrot and
Weibull laws.  Subpackages:

* ``functions`` - column expressions (parsing, labels, messages)
* ``sources``   - tables, zipped archives, text layouts, lookup tables
* ``operators`` - reusable DataFrame operators (counts, means, top-n, fits)
* ``plans``     - the end-to-end jobs, one function per query
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
