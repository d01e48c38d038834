"""ordermill: retail order ETL and analytics on Spark.

The package reads an order database (orders, order items, an order change
feed), a wholesale sales report delivered as CSV text, tagged question posts
and a people list; it joins, cleans and enriches them, reports on them and
writes the results back to CSV folders, JDBC databases and warehouse tables.

Everything is expressed with the public DataFrame / SQL API so that Catalyst
plans it and the work is spread over the cluster.  Importing the package does
nothing; every function takes the caller's SparkSession or DataFrames.

Sub-packages:
  functions  column expressions (status recoding, currency, epoch time, tags,
             sales-report parsing, user functions)
  sources    readers: Parquet table folders, CSV, JDBC, warehouse tables
  sinks      writers: CSV exports and manifests, JDBC, warehouse tables,
             audited loads, merges and partitioned exports
  operators  table operators: joins, filters, aggregates, ranking, ordered
             scans, change feeds, sketches, graphs, mining and learning
  plans      the jobs: end-to-end pipelines and one function per report
  streaming  Structured Streaming versions of the ingest and report jobs
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
