"""orderstar: retail order analytics on Spark.

Validates, profiles and cleans raw customer, product and order data; models it as a
star schema; and produces revenue, customer, product and channel reports, batch or
streaming. Every step is a DataFrame transformation, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
