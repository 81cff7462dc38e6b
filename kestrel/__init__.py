"""kestrel: Spark-native jobs for web logs, post dumps, link graphs, page-view streams and movie catalogues.

Every job is a plain function from DataFrames to a DataFrame, built from Spark's
built-in functions so that Catalyst can prune, push down and code-generate the
whole plan. Readers turn raw lines (text files or one-column line tables) into
typed rows; writers store partitioned and keyed tables; the ``plans`` modules
wire readers, operators and writers into end-to-end jobs that take a Spark
session and the folder holding the input tables.
"""

__version__ = "0.1.0"
