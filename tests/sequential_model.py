"""A plain sequential model of the request kinds: each request is applied one at a time, in seq order.

Used only by the tests, on small tables collected to the test process.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

AS_OF = dt.date(2025, 7, 1)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _empty(v):
    return v is None or len(v) == 0


class Model:
    def __init__(self, shop, as_of: dt.date = AS_OF):
        self.as_of = as_of
        self.requests = sorted(_rows(shop.requests), key=lambda r: r["seq"])
        self.customers = _rows(shop.customers)
        self.sellers = _rows(shop.sellers)
        self.products = _rows(shop.products)
        self.orders = _rows(shop.orders)
        self.lines = _rows(shop.order_items)
        self.inventory = _rows(shop.inventory)
        self.payments = _rows(shop.payments)
        self.shippings = _rows(shop.shippings)
        self.categories = {r["category_id"] for r in _rows(shop.categories)}

    def of(self, kind):
        return [r for r in self.requests if r["kind"] == kind]

    @staticmethod
    def _max(rows, key):
        return max([r[key] for r in rows if r[key] is not None], default=0)

    def add_customers(self):
        out, next_id = {}, self._max(self.customers, "customer_id")
        for r in self.of("add_customer"):
            reason = "empty_name" if _empty(r["first_name"]) or _empty(r["last_name"]) else (
                "missing_state" if r["state"] is None else None)
            new_id = None
            if reason is None:
                next_id += 1
                new_id = next_id
            out[r["seq"]] = (reason is None, reason, new_id)
        return out

    def assign_ids(self):
        base = self._max(self.customers, "customer_id")
        return {r["seq"]: base + i + 1 for i, r in enumerate(self.of("add_customer"))}

    def _remove(self, kind, key, table):
        with_orders = {o[key] for o in self.orders}
        present = {r[key] for r in table}
        out = {}
        for r in self.of(kind):
            k = r[key]
            if k in with_orders:
                out[r["seq"]] = (False, "has_orders")
            elif k not in present:
                out[r["seq"]] = (False, "unknown_customer" if key == "customer_id" else "unknown_seller")
            else:
                present.discard(k)
                out[r["seq"]] = (True, None)
        return out

    def remove_customers(self):
        return self._remove("remove_customer", "customer_id", self.customers)

    def remove_sellers(self):
        return self._remove("remove_seller", "seller_id", self.sellers)

    def add_sellers(self):
        out, next_id = {}, self._max(self.sellers, "seller_id")
        for r in self.of("add_seller"):
            if r["seller_name"] is None:
                out[r["seq"]] = (False, "missing_name", None)
            else:
                next_id += 1
                out[r["seq"]] = (True, None, next_id)
        return out

    def add_products(self):
        names = {p["product_name"] for p in self.products}
        out, next_id = {}, self._max(self.products, "product_id")
        for r in self.of("add_product"):
            price, cogs, name = r["price"], r["cogs"], r["product_name"]
            if (price is not None and price < 0) or (cogs is not None and cogs < 0):
                reason = "negative_money"
            elif price is not None and cogs is not None and price < cogs:
                reason = "below_cost"
            elif name is None or price is None or cogs is None or r["category_id"] is None:
                reason = "missing_value"
            elif name in names:
                reason = "name_taken"
            elif r["category_id"] not in self.categories:
                reason = "unknown_category"
            else:
                reason = None
            new_id = None
            if reason is None:
                names.add(name)
                next_id += 1
                new_id = next_id
            out[r["seq"]] = (reason is None, reason, new_id)
        return out

    def update_products(self):
        current = {p["product_id"]: p["product_name"] for p in self.products}
        holders = defaultdict(int)
        for p in self.products:
            holders[p["product_name"]] += 1
        out = {}
        for r in self.of("update_product"):
            pid, name, price, cogs = r["product_id"], r["product_name"], r["price"], r["cogs"]
            if pid not in current:
                reason = "unknown_product"
            elif name is None or price is None or cogs is None or r["category_id"] is None:
                reason = "missing_value"
            elif price < 0 or cogs < 0:
                reason = "negative_money"
            elif holders[name] - (1 if current[pid] == name else 0) > 0:
                reason = "name_taken"
            elif r["category_id"] not in self.categories:
                reason = "unknown_category"
            else:
                reason = None
            if reason is None:
                holders[current[pid]] -= 1
                holders[name] += 1
                current[pid] = name
            out[r["seq"]] = (reason is None, reason)
        return out

    def remove_products(self):
        with_lines = {line["product_id"] for line in self.lines}
        referenced = {o["product_id"] for o in self.orders} | {i["product_id"] for i in self.inventory}
        present = {p["product_id"] for p in self.products}
        out = {}
        for r in self.of("remove_product"):
            pid = r["product_id"]
            if pid in with_lines:
                reason = "has_lines"
            elif pid not in present:
                reason = "unknown_product"
            elif pid in referenced:
                reason = "referenced"
            else:
                reason = None
                present.discard(pid)
            out[r["seq"]] = (reason is None, reason)
        return out

    def add_inventory(self):
        products = {p["product_id"] for p in self.products}
        out, next_id = {}, self._max(self.inventory, "inventory_id")
        for r in self.of("add_inventory"):
            if r["new_stock"] is None or r["new_stock"] < 0:
                out[r["seq"]] = (False, "bad_stock", None)
            elif r["product_id"] not in products:
                out[r["seq"]] = (False, "unknown_product", None)
            else:
                next_id += 1
                out[r["seq"]] = (True, None, next_id)
        return out

    def remove_inventory(self):
        present = {i["inventory_id"] for i in self.inventory}
        out = {}
        for r in self.of("remove_inventory"):
            if r["inventory_id"] in present:
                present.discard(r["inventory_id"])
                out[r["seq"]] = (True, None)
            else:
                out[r["seq"]] = (False, "unknown_inventory")
        return out

    def _stock_by_product(self):
        rows = defaultdict(list)
        for i in self.inventory:
            rows[i["product_id"]].append(i["stock"])
        return rows

    def set_stock(self):
        rows = self._stock_by_product()
        out = {}
        for r in self.of("set_stock"):
            if r["new_stock"] is None or r["new_stock"] < 0:
                out[r["seq"]] = (False, "bad_stock", r["product_id"], None)
            elif r["product_id"] not in rows:
                out[r["seq"]] = (False, "no_inventory", r["product_id"], None)
            else:
                out[r["seq"]] = (True, None, r["product_id"], len(rows[r["product_id"]]))
        return out

    def restock_products(self):
        rows = self._stock_by_product()
        totals = {p: sum(s) for p, s in rows.items()}
        out = {}
        for r in self.of("restock"):
            pid = r["product_id"]
            if r["units"] is None or r["units"] <= 0:
                out[r["seq"]] = (False, "bad_units", pid, None)
            elif pid not in rows:
                out[r["seq"]] = (False, "no_inventory", pid, None)
            else:
                totals[pid] += r["units"] * len(rows[pid])
                out[r["seq"]] = (True, None, pid, totals[pid])
        return out

    def _status(self):
        return {o["order_id"]: o["order_status"] for o in self.orders}

    def mark_cancelled(self):
        status = self._status()
        out = {}
        for r in self.of("mark_cancelled"):
            oid = r["order_id"]
            if oid not in status:
                out[r["seq"]] = (False, "unknown_order", None)
            else:
                out[r["seq"]] = (True, None, status[oid])
                status[oid] = "Cancelled"
        return out

    def cancel_orders(self):
        status = self._status()
        header = {o["order_id"]: o["product_id"] for o in self.orders}
        first_line = {}
        for line in sorted(self.lines, key=lambda x: x["order_item_id"]):
            first_line.setdefault(line["order_id"], line["quantity"])
        stocked = {i["product_id"] for i in self.inventory}
        out = {}
        for r in self.of("cancel_order"):
            oid = r["order_id"]
            if oid not in status:
                out[r["seq"]] = (False, "unknown_order", None, None)
            elif status[oid] == "Delivered":
                out[r["seq"]] = (False, "delivered", None, None)
            elif status[oid] == "Cancelled":
                out[r["seq"]] = (True, "already_cancelled", header[oid], None)
            elif oid not in first_line and header[oid] in stocked:
                out[r["seq"]] = (False, "no_lines", None, None)
            else:
                units = first_line.get(oid)
                restored = units if header[oid] in stocked else None
                status[oid] = "Cancelled"
                out[r["seq"]] = (True, None, header[oid], restored)
        return out

    def record_payments(self):
        status = self._status()
        ids = {p["payment_id"] for p in self.payments}
        out = {}
        for r in self.of("record_payment"):
            pid, oid = r["payment_id"], r["order_id"]
            if pid is None or pid in ids:
                out[r["seq"]] = (False, "duplicate_id", None)
            elif oid not in status:
                out[r["seq"]] = (False, "unknown_order", None)
            else:
                ids.add(pid)
                if (r["payment_status"] or "Completed") == "Completed" and status[oid] == "Pending":
                    status[oid] = "Shipped"
                out[r["seq"]] = (True, None, status[oid])
        return out

    def add_shippings(self):
        orders = set(self._status())
        ids = {s["shipping_id"] for s in self.shippings}
        out = {}
        for r in self.of("add_shipping"):
            sid = r["shipping_id"]
            if sid is None or sid in ids:
                out[r["seq"]] = (False, "duplicate_id", None)
            elif r["order_id"] not in orders:
                out[r["seq"]] = (False, "unknown_order", None)
            else:
                ids.add(sid)
                out[r["seq"]] = (True, None, r["event_date"] or self.as_of)
        return out

    def record_returns(self):
        shipped = defaultdict(list)
        for s in self.shippings:
            shipped[s["order_id"]].append(s["shipping_date"])
        out = {}
        for r in self.of("record_return"):
            when = r["event_date"] or self.as_of
            dates = shipped.get(r["order_id"])
            if not dates:
                out[r["seq"]] = (False, "no_shipping", None)
            elif max(dates) > when:
                out[r["seq"]] = (False, "return_before_shipping", None)
            else:
                out[r["seq"]] = (True, None, len(dates))
        return out

    def add_orders(self):
        ids = set(self._status())
        customers = {c["customer_id"] for c in self.customers}
        products = {p["product_id"] for p in self.products}
        sellers = {s["seller_id"] for s in self.sellers}
        out = {}
        for r in self.of("add_order"):
            day = r["event_date"] or self.as_of
            if day > self.as_of:
                reason = "future_date"
            elif r["order_id"] is None or r["order_id"] in ids:
                reason = "duplicate_id"
            elif r["customer_id"] not in customers:
                reason = "unknown_customer"
            elif r["product_id"] not in products:
                reason = "unknown_product"
            elif r["seller_id"] not in sellers:
                reason = "unknown_seller"
            else:
                reason = None
                ids.add(r["order_id"])
            out[r["seq"]] = (reason is None, reason, r["order_id"])
        return out

    def add_order_items(self):
        ids = {line["order_item_id"] for line in self.lines}
        pairs = {(line["order_id"], line["product_id"]) for line in self.lines}
        orders = set(self._status())
        products = {p["product_id"] for p in self.products}
        out = {}
        for r in self.of("add_order_item"):
            q, price = r["quantity"], r["price"]
            if q is None or q <= 0:
                reason = "bad_quantity"
            elif price is None or price < 0:
                reason = "bad_price"
            elif r["order_item_id"] is None or r["order_item_id"] in ids:
                reason = "duplicate_id"
            elif (r["order_id"], r["product_id"]) in pairs:
                reason = "duplicate_product"
            elif r["order_id"] not in orders:
                reason = "unknown_order"
            elif r["product_id"] not in products:
                reason = "unknown_product"
            else:
                reason = None
                ids.add(r["order_item_id"])
                pairs.add((r["order_id"], r["product_id"]))
            total = (Decimal(q) * price).quantize(Decimal("0.01")) if reason is None else None
            out[r["seq"]] = (reason is None, reason, total)
        return out

    def place_orders(self):
        price = {p["product_id"]: p["price"] for p in self.products}
        stock = {p: min(s) for p, s in self._stock_by_product().items()}
        customers = {c["customer_id"] for c in self.customers}
        sellers = {s["seller_id"] for s in self.sellers}
        next_id = self._max(self.orders, "order_id")
        out = {}
        for r in self.of("place_order"):
            q, pid = r["quantity"], r["product_id"]
            if q is None or q <= 0:
                reason = "bad_quantity"
            elif pid not in price:
                reason = "unknown_product"
            elif pid not in stock:
                reason = "no_inventory"
            elif stock[pid] < q:
                reason = "insufficient_stock"
            elif r["customer_id"] not in customers:
                reason = "unknown_customer"
            elif r["seller_id"] not in sellers:
                reason = "unknown_seller"
            elif price[pid] < 0:
                reason = "invalid_line"
            else:
                reason = None
            if reason is None:
                stock[pid] -= q
                next_id += 1
                out[r["seq"]] = (True, None, next_id, (Decimal(q) * price[pid]).quantize(Decimal("0.01")))
            else:
                out[r["seq"]] = (False, reason, None, None)
        return out
