"""ravel: retail, forum and web-log analytics as composable Spark DataFrame jobs.

Layers:

- ``ravel.functions``: column expressions (splitting, trimming, tokenizing, parsing).
- ``ravel.sources``: readers of raw lines and tables, and the delimited-text sink.
- ``ravel.operators``: DataFrame-to-DataFrame operators (sales, web log, text, forum, graph).
- ``ravel.plans``: end-to-end jobs that read a folder of tables and return a result.
- ``ravel.streaming``: incremental versions of the running counts and windowed counts.
"""

__version__ = "0.1.0"
