"""rivulet: batch and streaming analytics jobs written as Spark DataFrame plans.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
complete jobs over named tables (``plans``) and Structured Streaming forms of
those jobs (``streaming``).  Every operator is expressed with the DataFrame or
SQL API so that Catalyst can prune, push down and pick join strategies.
"""

__version__ = "0.1.0"
