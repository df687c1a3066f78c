"""Reception-monitoring data lake on Spark.

Raw sheet records (invitations, guest check-ins) and nested weather-forecast
documents are moved through bronze, silver and gold layers as plain DataFrame
transformations, so the same code runs on a laptop session or on a cluster.

Sub-packages:

* ``functions``  -- Column-level cleaning, typing and key functions.
* ``operators``  -- reusable DataFrame building blocks (joins, aggregates, windows).
* ``sources``    -- readers, writers, landing and the SQL catalog of layer tables.
* ``plans``      -- the layer tables and reports built from the operators.
* ``streaming``  -- Structured Streaming and incremental versions of the plans.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
