"""A plain, one-order-at-a-time placement of requests, used to check the parallel one."""

from __future__ import annotations

import duckdb


class SerialShop:
    """The shop's tables in memory; orders placed change them."""

    def __init__(self, base_dir: str) -> None:
        self.con, self.base_dir = duckdb.connect(), base_dir
        self.customers = {r["customer_id"] for r in self.rows("shop_customers") if r["customer_id"] is not None}
        self.stock = {r["product_id"]: r["stock_qty"] for r in self.rows("shop_products")}
        self.orders = {r["order_id"] for r in self.rows("shop_orders")}
        self.items = {r["item_id"] for r in self.rows("shop_order_items")}

    def rows(self, name: str) -> list[dict]:
        found = self.con.execute(f"SELECT DISTINCT * FROM read_parquet('{self.base_dir}/{name}.parquet')")
        columns = [d[0] for d in found.description]
        return [dict(zip(columns, r)) for r in found.fetchall()]

    def place(self, requests: list[dict], lines: list[dict], order_key=lambda r: r["order_id"]) -> dict:
        """Places one batch; per order id whether it was accepted, the refusal reasons and the units taken by product."""
        by_id: dict = {}
        for r in requests:
            by_id.setdefault(r["order_id"], []).append(r)
        item_uses: dict = {}
        lines_of: dict = {}
        for ln in lines:
            if ln["order_id"] in by_id:
                item_uses[ln["item_id"]] = item_uses.get(ln["item_id"], 0) + 1
                lines_of.setdefault(ln["order_id"], []).append(ln)

        reasons: dict = {}
        for oid, rs in by_id.items():
            why = set()
            if oid in self.orders or len(rs) > 1:
                why.add("duplicate_order_id")
            if any(r["customer_id"] not in self.customers for r in rs):
                why.add("unknown_customer")
            if any(r["total_amount"] is not None and r["total_amount"] < 0 for r in rs):
                why.add("negative_total")
            ls = lines_of.get(oid, [])
            if not ls:
                why.add("no_items")
            for ln in ls:
                if ln["item_id"] in self.items or item_uses[ln["item_id"]] > 1:
                    why.add("duplicate_item_id")
                if ln["product_id"] not in self.stock:
                    why.add("unknown_product")
                if ln["quantity"] is not None and ln["quantity"] <= 0:
                    why.add("bad_quantity")
                if ln["unit_price"] is not None and ln["unit_price"] <= 0:
                    why.add("bad_price")
                d = ln["discount_pct"]
                if d is not None and not (0 <= d <= 100):
                    why.add("bad_discount")
            reasons[oid] = why

        out = {}
        for oid in sorted(by_id, key=lambda o: order_key(by_id[o][0])):
            if reasons[oid]:
                out[oid] = (False, sorted(reasons[oid]), {})
                continue
            need: dict = {}
            for ln in lines_of[oid]:
                need[ln["product_id"]] = need.get(ln["product_id"], 0) + ln["quantity"]
            if all(self.stock[p] is None or self.stock[p] - q >= 0 for p, q in need.items()):
                for p, q in need.items():
                    if self.stock[p] is not None:
                        self.stock[p] -= q
                self.orders.add(oid)
                self.items.update(ln["item_id"] for ln in lines_of[oid])
                out[oid] = (True, [], need)
            else:
                out[oid] = (False, ["out_of_stock"], {})
        return out


def serial_outcomes(base_dir: str, order_key=lambda r: r["order_id"]) -> dict[int, tuple[bool, list[str]]]:
    shop = SerialShop(base_dir)
    placed = shop.place(shop.rows("order_requests"), shop.rows("order_request_items"), order_key)
    return {order: (accepted, reasons) for order, (accepted, reasons, _) in placed.items()}


def serial_ledger(base_dir: str) -> set[tuple]:
    """(batch, product, stock before, units, stock after), placing one batch after the other."""
    shop = SerialShop(base_dir)
    requests, lines, ledger = shop.rows("order_requests"), shop.rows("order_request_items"), set()
    for batch in sorted({r["batch_id"] for r in requests}):
        before = dict(shop.stock)
        units: dict = {}
        for _, _, taken in shop.place([r for r in requests if r["batch_id"] == batch], lines).values():
            for product, quantity in taken.items():
                units[product] = units.get(product, 0) + quantity
        ledger |= {(batch, p, before[p], n, shop.stock[p]) for p, n in units.items()}
    return ledger
