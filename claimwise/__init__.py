"""Claims and reimbursement analytics on Spark.

The package turns raw medical claim extracts, price files and landed FHIR JSON
into cleaned, priced and aggregated tables. Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole chain; only writers,
strict validation and model fitting trigger Spark actions.

Layout:

* ``sources``   readers for claim extracts, price files and FHIR files, and writers
* ``functions`` column expressions (parsing, safe ratios) and distributed ranking
* ``operators`` domain operators: cleaning, pricing, KPIs, providers, anomalies,
  forecasts, what-if repricing, FHIR Bronze/Silver/Gold, quality and profiling
* ``plans``     jobs that read the input tables from a folder and run the operators
* ``streaming`` Structured Streaming versions of the claims trend and FHIR ingestion
"""

__version__ = "0.1.0"
