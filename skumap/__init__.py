"""skumap: tag product catalogs into client taxonomies and analyse them on Spark.

The library cleans raw marketplace listings, tags them by ordered keyword and
price rules (fixed presets or rules stored as a table), trains and applies
chained text classifiers for what the rules miss, and turns tagged catalogs
into the analysis tables behind a market report: hierarchy rollups, price
distributions, shares, opportunity matrices and white-space segments.

Subpackages:
    functions  -- Column expressions (price parsing, paths, text tests).
    operators  -- DataFrame -> DataFrame building blocks.
    sources    -- table, CSV and run-store input/output.
    plans      -- one job per catalog question, reading the raw tables.
    streaming  -- Structured Streaming versions of the tagging jobs.
"""

__version__ = "0.1.0"
