"""rodovia: road-accident files to clean bronze and silver lake layers, on Spark.

``functions`` holds lenient column conversions, ``operators`` schema-agnostic
DataFrame operators, ``sources`` the delimited-file scan and lake layers,
``plans`` the accident pipeline and the jobs built on it, and ``streaming``
the file-arrival streams.
"""

__version__ = "0.1.0"
