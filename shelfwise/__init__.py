"""Retail analytics on Spark DataFrames.

Three studies share this package:

* the toy store chain (profit, seasonality, stock-outs, stock value),
* the online shop's invoice lines (cleansing, product ranking, customers),
* business meals and the sales leads they may convert into.

Every analysis is a plain function from DataFrames to a lazy DataFrame, built
from Spark's own expressions so Catalyst plans it and it runs at cluster scale.
``shelfwise.jobs`` wraps each analysis as ``job(spark, tables_dir)``, reading
the raw Parquet tables from a folder.
"""

__version__ = "0.1.0"
