"""Raw, Silver and Gold layers for marketplace data spanning three domains.

Every job in ``plans`` and ``streaming`` takes a Spark session and a source, and returns a
DataFrame. ``operators`` and ``functions`` contain table-agnostic transformations, and ``sources``
contains all readers and writers.
"""

__version__ = "0.1.0"
