"""Market-share analytics and forecasting on Spark.

Raw cargo shipment lines become a monthly panel of each product's weight share
of each origin-destination route, with trend labels, competition, route and
peer features, scaling, model comparison and a next-month leading product per
route. Every step is a DataFrame job that Spark partitions and shuffles.

Sub-packages:

* ``sources``   - declared schemas, table readers and writers, work folders
* ``functions`` - column-expression helpers (token nulling, safe ratios, labels)
* ``operators`` - DataFrame -> DataFrame building blocks (panel, features,
  scaling, evaluation, models, attribution, data quality)
* ``plans``     - whole jobs over a folder of tables, one per report or output
* ``streaming`` - stream and incremental maintenance of totals and the panel
"""

GRAIN = ("product", "origin_city", "destination_city", "date")
ROUTE = ("origin_city", "destination_city")
MARKET = ("origin_city", "destination_city", "date")
SERIES = ("origin_city", "destination_city", "product")

MEASURES = ("benchmark_actual_weight", "benchmark_chargeable_weight", "benchmark_revenue")
