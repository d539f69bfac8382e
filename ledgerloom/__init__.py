"""Sales-analytics warehouse on Apache Spark.

Raw order, customer, product and exchange-rate tables are loaded unchanged
into a bronze layer, conformed into a USD star schema (silver) and summarised
into six gold tables.  Business measures, report datasets and data-quality
checks read the star.  Every transformation is a lazy ``DataFrame -> DataFrame``
function; only :mod:`ledgerloom.sources` and :mod:`ledgerloom.plans.pipeline`
write.
"""

from ledgerloom.config import RunConfig

__all__ = ["RunConfig"]
