"""cityflow: message-stream KPIs, retail reports, data cleaning and text
statistics expressed as Spark DataFrame, SQL and Structured Streaming jobs.

Subpackages:

* ``sources``   -- readers for Parquet tables, delimited files, text files,
  topic-layout records and file inventories.
* ``sinks``     -- writers for catalog tables, CSV/ORC/text exports, JDBC and
  topics.
* ``functions`` -- column expressions: strict number and date parsing, JSON
  message parsing, phone checks, tokenisation.
* ``operators`` -- reusable DataFrame operators: skew-safe group totals,
  row replication, conflict quarantine, bounding-box joins, sampling.
* ``plans``     -- the jobs themselves, one function per report, each taking
  a Spark session and the folder that holds the input tables.
* ``streaming`` -- Structured Streaming jobs over topic-layout records.
"""

__version__ = "0.1.0"
