"""fleetrecon: multi-feed network-asset reconciliation on Apache Spark.

The library reads the feeds of an asset-inventory service (hardware items,
network elements, support contracts, security advisories, end-of-life
notices and their bulletin catalogs), either as landed tables or as raw
paged JSON envelopes, reconciles them per customer and produces the
26-column asset report, plus data-quality and summary jobs over the same
feeds.  Every job is a lazy DataFrame plan; Spark does the work.
"""

__version__ = "0.1.0"
