"""zonal: short-term rental market analysis by city zone, on Spark.

The library cleans and merges property listings, places points in zone
polygons with a grid-indexed point-in-polygon join, reconciles free-text zone
names, derives housing costs and a crime-based safety index, fits conjugate
Bayesian regressions from distributed sufficient statistics, and produces the
tables behind maps, charts and reports.

Layout:

* ``zonal.functions`` - Column expressions (price text, name keys, geometry).
* ``zonal.sources``   - explicit schemas, readers and atomic writers.
* ``zonal.operators`` - DataFrame -> DataFrame building blocks.
* ``zonal.plans``     - composed analyses over a folder of input tables.
* ``zonal.streaming`` - Structured Streaming versions of the upsert feeds.
"""

__version__ = "0.1.0"
