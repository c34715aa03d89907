"""textmill: main-text extraction from web-crawl archives on Apache Spark.

The library turns crawl archive records (or plain tables of web pages) into
clean main text.  Every stage is a DataFrame transformation:

* ``sources``   – archive listings, stop-word lists, a gzip WARC data source.
* ``functions`` – column expressions (byte lengths, white-space pieces, trims,
  HTTP header split, charset sniffing, HTML character references).
* ``operators`` – record validation, HTML token explode, paragraph
  segmentation by ordered windows, paragraph classification, context
  revision, page content aggregation, archive bookkeeping.
* ``plans``     – ready-made jobs over named tables, each ``(spark, data_dir)``.
* ``streaming`` – the same record work as Structured Streaming queries.
* ``sinks``     – length-framed text outputs, one per archive.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
