"""Row images and UPDATE changes of stock rows, shared by the catalog and order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.changes import change_rows, image


def stock_image(prefix: str):
    """The row image of a stock row whose columns carry ``prefix``."""
    return image(inventory_id=F.col(f"{prefix}inventory_id"), product_id=F.col(f"{prefix}product_id"),
                 stock=F.col(f"{prefix}stock"), warehouse_id=F.col(f"{prefix}warehouse_id"),
                 last_stock_date=F.col(f"{prefix}last_stock_date"))


def stock_row_changes(old: DataFrame, new: DataFrame, touched: DataFrame, part: int = 0) -> DataFrame:
    """UPDATE changes for the stock rows of the touched products (request seq and time per product)."""
    before = old.join(touched, "product_id")
    after = new.select("inventory_id", F.struct(*[F.col(c) for c in new.columns]).alias("_new"))
    rows = before.join(after, "inventory_id")
    return change_rows(rows, "inventory", "UPDATE", stock_image(""), stock_image("_new."), part=part,
                       key=F.col("inventory_id"))
