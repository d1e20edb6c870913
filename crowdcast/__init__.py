"""crowdcast: crowd-figure analytics for ice-hockey games on Apache Spark.

The package turns saved schedule pages, nested game documents and flat game
rows into typed game tables, profiles crowd sizes (outliers, season panels,
rankings, volatility, rivalries), and trains and evaluates regression models
that forecast a team's next season or a single game's crowd.

Layout:

* ``sources``   -- table readers with explicit schemas, document/CSV/page I/O.
* ``functions`` -- column-level helpers (count parsing, the HTML extractor).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``ml``        -- feature pipelines, model fits, tuning and metrics (MLlib).
* ``streaming`` -- Structured Streaming jobs for arriving rows and pages.
* ``plans``     -- end-to-end jobs over a folder of tables, one per report.
"""

__version__ = "0.1.0"
