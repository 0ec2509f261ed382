"""A plain model of the whole request queue: all kinds, one request at a time, over tables held as dictionaries.

Used only by the tests. It returns outcomes and the stock after each request, and leaves the final tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from sequential_model import AS_OF, _empty, _rows


class Shopkeeper:
    def __init__(self, shop, as_of: dt.date = AS_OF):
        self.as_of = as_of
        self.requests = sorted(_rows(shop.requests), key=lambda r: r["seq"])
        self.categories = {r["category_id"] for r in _rows(shop.categories)}
        self.customers = {r["customer_id"]: r for r in _rows(shop.customers)}
        self.sellers = {r["seller_id"]: r for r in _rows(shop.sellers)}
        self.products = {r["product_id"]: r for r in _rows(shop.products)}
        self.orders = {r["order_id"]: r for r in _rows(shop.orders)}
        self.lines = {r["order_item_id"]: r for r in _rows(shop.order_items)}
        self.inventory = {r["inventory_id"]: r for r in _rows(shop.inventory)}
        self.payments = {r["payment_id"]: r for r in _rows(shop.payments)}
        self.shippings = {r["shipping_id"]: r for r in _rows(shop.shippings)}
        self.outcomes: dict[int, tuple[bool, str | None]] = {}
        self.timeline: dict[int, tuple[str, int, int, int | None]] = {}
        self._touched: int | None = None
        # Which orders, lines and stock rows refer to what; kept beside the tables so that a long queue stays quick.
        self.order_parties = {(k, o[k]) for o in self.orders.values() for k in ("customer_id", "seller_id")}
        self.headers = {o["product_id"] for o in self.orders.values()}
        self.sold = {line["product_id"] for line in self.lines.values()}
        self.order_lines, self.stock, self.shipments = defaultdict(list), defaultdict(dict), defaultdict(list)
        for line in self.lines.values():
            self.order_lines[line["order_id"]].append(line)
        for row in self.inventory.values():
            self.stock[row["product_id"]][row["inventory_id"]] = row
        for row in self.shippings.values():
            self.shipments[row["order_id"]].append(row)

    @staticmethod
    def next_id(table: dict) -> int:
        return max(table, default=0) + 1

    def run(self) -> None:
        for r in self.requests:
            self._touched = None
            reason = getattr(self, r["kind"])(r)
            accepted = reason in (None, "already_cancelled")
            self.outcomes[r["seq"]] = (accepted, reason)
            if accepted and self._touched is not None:
                levels = [row["stock"] for row in self.stock[self._touched].values()]
                self.timeline[r["seq"]] = (r["kind"], self._touched, sum(levels), min(levels, default=None))

    def _insert_order(self, order: dict) -> None:
        self.orders[order["order_id"]] = order
        self.order_parties |= {(k, order[k]) for k in ("customer_id", "seller_id")}
        self.headers.add(order["product_id"])

    def _insert_line(self, line: dict) -> None:
        self.lines[line["order_item_id"]] = line
        self.order_lines[line["order_id"]].append(line)
        self.sold.add(line["product_id"])

    def _insert_shipping(self, shipment: dict) -> None:
        self.shippings[shipment["shipping_id"]] = shipment
        self.shipments[shipment["order_id"]].append(shipment)

    def _change_stock(self, product: int, change) -> None:
        for row in self.stock[product].values():
            row["stock"], row["last_stock_date"] = change(row["stock"]), self.as_of
            self._touched = product

    def place_order(self, r):
        quantity, product = r["quantity"], self.products.get(r["product_id"])
        if quantity is None or quantity <= 0:
            return "bad_quantity"
        if product is None:
            return "unknown_product"
        rows = self.stock[r["product_id"]].values()
        if not rows:
            return "no_inventory"
        if min(row["stock"] for row in rows) < quantity:
            return "insufficient_stock"
        if r["customer_id"] not in self.customers:
            return "unknown_customer"
        if r["seller_id"] not in self.sellers:
            return "unknown_seller"
        if product["price"] < 0:
            return "invalid_line"
        order_id = self.next_id(self.orders)
        self._insert_order({"order_id": order_id, "order_date": self.as_of, "order_status": "Shipped"} | {k: r[k] for k in ("customer_id", "seller_id", "product_id")})
        self._insert_line({"order_item_id": self.next_id(self.lines), "order_id": order_id, "product_id": r["product_id"], "quantity": quantity,
                           "price_per_unit": product["price"], "total_price": (quantity * product["price"]).quantize(Decimal("0.01"))})
        for row in rows:
            row["stock"] -= quantity
        self._touched = r["product_id"]
        payment_id = self.next_id(self.payments)
        self.payments[payment_id] = {"payment_id": payment_id, "payment_date": self.as_of, "payment_mode": r["payment_mode"] or "Credit Card",
                                     "payment_status": "Completed", "order_id": order_id}
        self._insert_shipping({"shipping_id": self.next_id(self.shippings), "order_id": order_id, "delivery_status": "Pending", "shipping_date": self.as_of,
                               "return_date": None})

    def cancel_order(self, r):
        order = self.orders.get(r["order_id"])
        if order is None:
            return "unknown_order"
        if order["order_status"] == "Delivered":
            return "delivered"
        if order["order_status"] == "Cancelled":
            return "already_cancelled"
        lines = self.order_lines[r["order_id"]]
        if not lines and self.stock[order["product_id"]]:
            return "no_lines"
        self._change_stock(order["product_id"], lambda level: level + min(lines, key=lambda line: line["order_item_id"])["quantity"])
        order["order_status"] = "Cancelled"

    def restock(self, r):
        if r["units"] is None or r["units"] <= 0:
            return "bad_units"
        if not self.stock[r["product_id"]]:
            return "no_inventory"
        self._change_stock(r["product_id"], lambda level: level + r["units"])

    def set_stock(self, r):
        if r["new_stock"] is None or r["new_stock"] < 0:
            return "bad_stock"
        if not self.stock[r["product_id"]]:
            return "no_inventory"
        self._change_stock(r["product_id"], lambda level: r["new_stock"])

    def add_inventory(self, r):
        if r["new_stock"] is None or r["new_stock"] < 0:
            return "bad_stock"
        if r["product_id"] not in self.products:
            return "unknown_product"
        row_id = self.next_id(self.inventory)
        row = {"inventory_id": row_id, "product_id": r["product_id"], "stock": r["new_stock"], "warehouse_id": 1 if r["warehouse_id"] is None else r["warehouse_id"],
               "last_stock_date": r["event_date"] or self.as_of}
        self.inventory[row_id] = self.stock[r["product_id"]][row_id] = row
        self._touched = r["product_id"]

    def remove_inventory(self, r):
        row = self.inventory.pop(r["inventory_id"], None)
        if row is None:
            return "unknown_inventory"
        del self.stock[row["product_id"]][r["inventory_id"]]
        self._touched = row["product_id"]

    def add_customer(self, r):
        if _empty(r["first_name"]) or _empty(r["last_name"]):
            return "empty_name"
        if r["state"] is None:
            return "missing_state"
        new = self.next_id(self.customers)
        self.customers[new] = {"customer_id": new, "address": r["address"] if r["address"] is not None else "Unknown"} | {k: r[k] for k in ("first_name", "last_name", "state")}

    def add_seller(self, r):
        if r["seller_name"] is None:
            return "missing_name"
        new = self.next_id(self.sellers)
        self.sellers[new] = {"seller_id": new, "seller_name": r["seller_name"]}

    def _remove_party(self, r, key, table, unknown):
        if (key, r[key]) in self.order_parties:
            return "has_orders"
        return None if table.pop(r[key], None) is not None else unknown

    def remove_customer(self, r):
        return self._remove_party(r, "customer_id", self.customers, "unknown_customer")

    def remove_seller(self, r):
        return self._remove_party(r, "seller_id", self.sellers, "unknown_seller")

    def _product_fault(self, r, own=None):
        if any(p["product_name"] == r["product_name"] and p["product_id"] != own for p in self.products.values()):
            return "name_taken"
        return None if r["category_id"] in self.categories else "unknown_category"

    def add_product(self, r):
        price, cogs = r["price"], r["cogs"]
        if any(v is not None and v < 0 for v in (price, cogs)):
            return "negative_money"
        if None not in (price, cogs) and price < cogs:
            return "below_cost"
        if None in (price, cogs, r["product_name"], r["category_id"]):
            return "missing_value"
        fault = self._product_fault(r)
        if fault is None:
            new = self.next_id(self.products)
            self.products[new] = {"product_id": new} | {k: r[k] for k in ("product_name", "price", "cogs", "category_id")}
        return fault

    def update_product(self, r):
        if r["product_id"] not in self.products:
            return "unknown_product"
        if None in (r["price"], r["cogs"], r["product_name"], r["category_id"]):
            return "missing_value"
        if r["price"] < 0 or r["cogs"] < 0:
            return "negative_money"
        fault = self._product_fault(r, r["product_id"])
        if fault is None:
            self.products[r["product_id"]] |= {k: r[k] for k in ("product_name", "price", "cogs", "category_id")}
        return fault

    def remove_product(self, r):
        if r["product_id"] in self.sold:
            return "has_lines"
        if r["product_id"] not in self.products:
            return "unknown_product"
        if r["product_id"] in self.headers or self.stock[r["product_id"]]:
            return "referenced"
        del self.products[r["product_id"]]

    def add_order(self, r):
        day = r["event_date"] or self.as_of
        if day > self.as_of:
            return "future_date"
        if r["order_id"] is None or r["order_id"] in self.orders:
            return "duplicate_id"
        for key, table in (("customer_id", self.customers), ("product_id", self.products), ("seller_id", self.sellers)):
            if r[key] not in table:
                return f"unknown_{key[:-3]}"
        self._insert_order({"order_date": day, "order_status": r["order_status"] or "Pending"} | {k: r[k] for k in ("order_id", "customer_id", "seller_id", "product_id")})

    def add_order_item(self, r):
        if r["quantity"] is None or r["quantity"] <= 0:
            return "bad_quantity"
        if r["price"] is None or r["price"] < 0:
            return "bad_price"
        if r["order_item_id"] is None or r["order_item_id"] in self.lines:
            return "duplicate_id"
        if any(line["product_id"] == r["product_id"] for line in self.order_lines[r["order_id"]]):
            return "duplicate_product"
        if r["order_id"] not in self.orders:
            return "unknown_order"
        if r["product_id"] not in self.products:
            return "unknown_product"
        self._insert_line({"price_per_unit": r["price"], "total_price": (r["quantity"] * r["price"]).quantize(Decimal("0.01"))}
                          | {k: r[k] for k in ("order_item_id", "order_id", "product_id", "quantity")})

    def mark_cancelled(self, r):
        if r["order_id"] not in self.orders:
            return "unknown_order"
        self.orders[r["order_id"]]["order_status"] = "Cancelled"

    def record_payment(self, r):
        if r["payment_id"] is None or r["payment_id"] in self.payments:
            return "duplicate_id"
        if r["order_id"] not in self.orders:
            return "unknown_order"
        status = r["payment_status"] or "Completed"
        self.payments[r["payment_id"]] = {"payment_id": r["payment_id"], "payment_date": r["event_date"] or self.as_of, "payment_mode": r["payment_mode"] or "Credit Card",
                                          "payment_status": status, "order_id": r["order_id"]}
        if status == "Completed" and self.orders[r["order_id"]]["order_status"] == "Pending":
            self.orders[r["order_id"]]["order_status"] = "Shipped"

    def add_shipping(self, r):
        if r["shipping_id"] is None or r["shipping_id"] in self.shippings:
            return "duplicate_id"
        if r["order_id"] not in self.orders:
            return "unknown_order"
        self._insert_shipping({"shipping_id": r["shipping_id"], "order_id": r["order_id"], "delivery_status": "Pending",
                               "shipping_date": r["event_date"] or self.as_of, "return_date": None})

    def record_return(self, r):
        day, rows = r["event_date"] or self.as_of, self.shipments[r["order_id"]]
        if not rows:
            return "no_shipping"
        if max(row["shipping_date"] for row in rows) > day:
            return "return_before_shipping"
        for row in rows:
            row["return_date"], row["delivery_status"] = day, "Delivered"
