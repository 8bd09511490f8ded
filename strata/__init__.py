"""strata: a layered sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts land in a bronze layer, are cleansed into silver
(latest-record deduplication, code decoding, key splitting, yyyymmdd dates,
measure repair, version end-dating) and modelled as a gold star schema of a
customer dimension, a product dimension and a sales fact. A data-quality
suite checks keys, domains, dates, measures and referential integrity.

Every transformation is a pure ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can push filters and prune columns and
all work runs distributed.
"""

__all__ = ["schemas"]
