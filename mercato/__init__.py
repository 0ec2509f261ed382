"""mercato: commerce analytics on Spark.

Reports, audits, search, batch business changes and change-feed derivations
over a shop's tables (categories, products, customers, sellers, orders, order
lines, inventory, payments and shipments), written as DataFrame plans that
Catalyst optimizes and that scale with the cluster.
"""

from mercato.shop import Shop

__all__ = ["Shop"]
