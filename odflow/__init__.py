"""odflow: origin-destination flow analytics for household-survey migration data on Spark.

Person-level survey records become exact counts of distinct people moving between states and
districts, filtered by direction, demographic group and reason, with per-place inflows and
outflows, cascading filter options and map-ready tables of flow lines and boundaries. The data
preparation around those queries (CSV, GeoJSON and GeoParquet conversion, place-name matching,
boundary simplification, centroids, period extracts and profiles) runs as Spark jobs too.

Every operator is a function from DataFrame to DataFrame or from Column to Column; nothing is
collected to the driver.

Subpackages: ``sources`` (tables, CSV, GeoParquet, GeoJSON, stored sizes), ``functions``
(column expressions and per-geometry helpers), ``operators`` (the DataFrame operators),
``plans`` (the map query, preparation jobs and named stored-dataset queries) and ``streaming``
(the flow table kept current over a stream). ``python -m odflow --list`` lists the queries.
"""

__version__ = "0.1.0"
