"""Pure-Python reference implementation of request loading, used to verify the Spark loader."""

from collections import Counter

from ordermesh.model.orders import TABLES

_HEADER_NAMES = {
    "markets": "market_name",
    "countries": "country_name",
    "states": "state_name",
    "cities": "city_name",
    "segments": "segment_name",
    "ship_modes": "ship_mode_name",
}
_ITEM_NAMES = ("category_name", "sub_category_name", "product_name")
_ITEM_NUMBERS = ("quantity", "sales", "shipping_cost")


def _normalize_name(name: str) -> str:
    return name.rstrip(" ").lower()


class ReferenceStore:
    """In-memory order store that tracks the unique row keys of each table."""

    def __init__(self, datasets: dict[str, list[dict]]) -> None:
        self.rows = {table: set() for table in TABLES}
        names_by_id = {
            row["id"]: _normalize_name(row["name"]) for row in datasets["order_lookups"]
        }
        for row in datasets["order_lookups"]:
            name = names_by_id[row["id"]]
            has_composite_key = row["table_name"] == "sub_categories"
            self.rows[row["table_name"]].add(
                (names_by_id[row["parent_id"]], name) if has_composite_key else name
            )
        for table in ("cities", "products"):
            self.rows[table] = {_normalize_name(row["name"]) for row in datasets[table]}
        self.rows["customers"] = {row["id"] for row in datasets["customers"]}
        self.rows["orders"] = {row["id"] for row in datasets["order_headers"]}
        self.rows["order_products"] = {row["id"] for row in datasets["order_products"]}

    def sizes(self) -> Counter:
        return Counter({table: len(keys) for table, keys in self.rows.items()})

    def load(self, requests: list[dict], serial: bool = False) -> dict[int, str]:
        """Load one batch, and return each request's outcome by ``seq``."""
        existing_keys = (
            self.rows
            if serial
            else {table: set(keys) for table, keys in self.rows.items()}
        )
        outcomes = {}
        for request in sorted(requests, key=lambda request: request["seq"]):
            outcomes[request["seq"]] = outcome = self._judge(request, existing_keys)
            if outcome == "accepted":
                self._add(request)
        return outcomes

    def _judge(self, request: dict, existing_keys: dict[str, set]) -> str:
        items = request["items"]
        if not items:
            return "empty_items"
        if None in items:
            return "missing_value"
        names = [request[column] for column in _HEADER_NAMES.values()]
        names += [item[column] for item in items for column in _ITEM_NAMES]
        if request["customer_id"] not in existing_keys["customers"]:
            names.append(request["customer_name"])
        numeric_values = [item[column] for item in items for column in _ITEM_NUMBERS]
        if None in [request["order_date"], *names, *numeric_values]:
            return "missing_value"
        length_checks = [(name, 100) for name in names]
        length_checks += [(request["postal_code"], 20), (request["customer_name"], 200)]
        if any(len(text or "") > max_length for text, max_length in length_checks):
            return "too_long"
        if any(item["quantity"] < 0 for item in items):
            return "bad_quantity"
        if any((item["discount"] or 0) > 90 for item in items):
            return "bad_discount"
        product_hierarchies = {
            tuple(_normalize_name(item[column]) for column in _ITEM_NAMES)
            for item in items
        }
        hierarchy_counts = Counter(
            product
            for *_, product in product_hierarchies
            if product not in existing_keys["products"]
        )
        if any(count > 1 for count in hierarchy_counts.values()):
            return "product_conflict"
        return (
            "duplicate_order"
            if request["order_id"] in self.rows["orders"]
            else "accepted"
        )

    def _add(self, request: dict) -> None:
        for table, column in _HEADER_NAMES.items():
            self.rows[table].add(_normalize_name(request[column]))
        self.rows["customers"].add(request["customer_id"] or object())
        self.rows["orders"].add(request["order_id"] or object())
        for item in request["items"]:
            category, sub_category, product = (
                _normalize_name(item[column]) for column in _ITEM_NAMES
            )
            self.rows["categories"].add(category)
            self.rows["sub_categories"].add((category, sub_category))
            self.rows["products"].add(product)
            self.rows["order_products"].add(object())
