"""Cloud network and security log analytics on Spark.

``sources`` parses raw logs into typed records, ``plans`` builds detail and rollup views from them,
``sinks`` and ``streaming`` materialize and refresh the views, and ``dashboards`` queries them.
``jobs`` runs these steps end to end over a log archive.
"""

__version__ = "0.1.0"
