"""ferrule: page search, link ranking and point clustering as Spark DataFrame jobs.

Subpackages:

* ``functions`` -- column expressions shared by the jobs (tokenizing, term
  normalization, squared distances).
* ``sources`` -- parsers that turn raw text lines or page files into typed tables.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (indexing, lookups,
  replay, graph and clustering steps).
* ``plans`` -- whole jobs bound to a folder of input tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
