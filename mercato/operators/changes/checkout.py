"""Requests that move stock: checkouts, restocks and stock counts.

Stock is decided greedily in seq order: a refused checkout uses none, so with 5 units in stock, requests for
4, 3 and 1 accept the first and the third. The requests are settled by their records (see ``interleaved``),
which also tells what each accepted request did to every stock row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators.changes import Applied
from mercato.operators.changes.settled import apply_all
from mercato.schema import DEFAULT_AS_OF
from mercato.shop import Shop


def place_orders(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Apply checkout requests in seq order; accepted ones become an order (Shipped, after its payment),
    a line at catalog price, a Completed payment, a Pending shipment and a stock decrement on every
    stock row of the product."""
    applied = apply_all(shop, as_of, {"place_order"})
    return Applied(applied.outcome.select("seq", "accepted", "reason", "order_id", "total_price"), applied.tables, applied.changes)


def set_stock(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Set every stock row of a product to a new level; a later accepted request for the product wins."""
    applied = apply_all(shop, as_of, {"set_stock"})
    rows = F.when(F.col("accepted"), F.col("rows")).cast("int").alias("rows_set")
    return Applied(applied.outcome.select("seq", "accepted", "reason", "product_id", rows), applied.tables, applied.changes)


def restock_products(shop: Shop, as_of: dt.date = DEFAULT_AS_OF) -> Applied:
    """Add units to every stock row of a product; restocks of one product add up in seq order."""
    applied = apply_all(shop, as_of, {"restock"})
    return Applied(applied.outcome.select("seq", "accepted", "reason", "product_id", "stock_after"), applied.tables, applied.changes)
