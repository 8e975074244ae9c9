"""Generate small, random test datasets with a high rate of edge cases.

Names and IDs are drawn from small pools to force collisions, and names vary in case and padding.
Nullable fields are frequently null, and invalid strings and numbers are included deliberately.
"""

import datetime as dt
import random

from ordermesh.model.graph import GRADES, LABELS, STORED_EDGE_TYPES
from ordermesh.model.orders import TABLES
from ordermesh.sources.inputs import OWN_DATASETS, UNIT_LABELS
from tests.support import made_up
from tests.support.made_up import lookup, uid

_DAYS = [
    dt.date.fromisoformat(day)
    for day in (
        "2005-03-01 2019-12-31 2020-01-01 2021-12-31 2022-01-01 2023-06-30 2023-07-01 2024-11-30 "
        "2024-12-01 2024-12-31 2025-01-01 2025-09-30 2025-10-01 2025-12-15 2031-01-01 2040-02-29"
    ).split()
]
_TIMESTAMPS = [
    dt.datetime.fromisoformat(f"{timestamp}+00:00")
    for timestamp in (
        "2025-10-01T00:00:00 2025-10-31T23:00:00 2025-10-31T23:59:59.999999 2025-11-01T00:00:00 "
        "2025-11-30T20:30:00 2025-12-01T00:10:00 2025-12-31T23:59:59"
    ).split()
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.15) -> object:
        """Return None with probability ``null_rate``, otherwise ``value``."""
        return None if self.random() < null_rate else value

    def spelling(self, *names: str, faults: float = 0.01) -> str | None:
        """Return one of ``names`` with random case and padding.

        With probability ``faults``, return None or a name padded beyond the column width.
        """
        name = self.choice(names)
        if self.random() < faults:
            return self.choice([None, name.ljust(101), name.ljust(201)])
        return self.choice(
            [name, name, name.upper(), f"{name.lower()}  ", name.ljust(100)]
        )

    def money(self) -> float:
        return self.randint(-500, 20_000) / 100


def generate_datasets(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    store = _store(rng)
    graph = _generate_graph(rng)
    return (
        store
        | graph
        | {
            "order_requests": _generate_requests(rng),
            "staged_rows": _generate_staged_rows(rng, store),
        }
    )


def _store(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    store = made_up.make_minimal_store()
    store["order_lookups"] += [
        lookup("markets", "Unused"),
        lookup("countries", "Éire Nua", "North"),
        lookup("states", "Żuławy", "Éire Nua"),
        lookup("segments", "Trade"),
        lookup("ship_modes", "Cart"),
        lookup("categories", "Home"),
        lookup("sub_categories", "Accessories", "Garden", label="garden accessories"),
        lookup("sub_categories", "ACCESSORIES ", "Home", label="home accessories"),
    ]
    store["cities"] += [{"id": uid("Łąka"), "name": "Łąka", "state_id": uid("Żuławy")}]
    store["customers"] += [
        {
            "id": uid(f"customer {n}"),
            "name": rng.choice(["Ada", "ada", "Bo"]),
            "segment_id": uid(rng.choice(["Consumer", "Trade"])),
        }
        for n in range(10)
    ]
    sub_categories = ["Tools", "garden accessories", "home accessories"]
    store["products"] += [
        {
            "id": uid(f"Thing {n}"),
            "name": f"Thing {n}",
            "sub_category_id": uid(sub_categories[n % 3]),
        }
        for n in range(8)
    ]
    store["order_headers"] += [
        made_up.order(
            f"order {n}",
            rng.choice(_DAYS),
            ship_date=rng.maybe(rng.choice(_DAYS)),
            ship_mode_id=uid(rng.choice(["Post", "Cart"])),
            customer_id=uid(f"customer {rng.choice([0, 0, 0, *range(9)])}"),
            city_id=uid(rng.choice(["Brook", "Łąka"])),
        )
        for n in range(60)
    ]
    store["order_products"] += [
        made_up.line(
            f"line {n}",
            f"order {0 if n % 3 == 0 else rng.randrange(50)}",
            product_id=uid(f"Thing {rng.randrange(7)}"),
            quantity=rng.randrange(3),
            sales=rng.maybe(rng.money(), 0.3),
            discount=rng.maybe(rng.choice([-5.0, 0.0, 90.0])),
            profit=rng.maybe(rng.money(), 0.5),
        )
        for n in range(180)
    ]
    return store


def _generate_requests(rng: _RandomDataGenerator) -> list[dict]:
    def generate_item() -> dict | None:
        values = {
            "category_name": rng.spelling("Garden", "Home", "Toys"),
            "sub_category_name": rng.spelling("Tools", "Accessories", " Tools", ""),
            "product_name": rng.spelling(f"Thing {rng.randrange(6, 14)}"),
            "quantity": rng.maybe(rng.choices([-1, 0, 2], [1, 20, 40])[0], 0.01),
            "discount": rng.maybe(rng.choices([90.01, 90.0, -5.0], [1, 30, 30])[0]),
            "sales": rng.maybe(rng.money(), 0.01),
            "profit": rng.maybe(rng.money(), 0.5),
            "shipping_cost": rng.maybe(1.5, 0.01),
        }
        return rng.maybe(values, 0.01)

    return [
        {
            "seq": seq,
            "received_at": rng.choice(_TIMESTAMPS),
            "order_id": rng.maybe(uid(f"order {rng.randrange(50, 200)}"), 0.3),
            "order_date": rng.maybe(rng.choice(_DAYS), 0.02),
            "ship_date": rng.maybe(rng.choice(_DAYS)),
            "ship_mode_name": rng.spelling("Post", "Drone", "Drone\t"),
            "customer_id": rng.maybe(uid(f"customer {rng.randrange(7, 40)}")),
            "customer_name": rng.spelling("Ada", "Cy", "Dee", faults=0.4),
            "segment_name": rng.spelling("Consumer", "Trade", "Schools"),
            "market_name": rng.spelling("North", "South"),
            "country_name": rng.spelling("Velmoria", "Éire Nua", "Eire Nua"),
            "state_name": rng.spelling("Upland", "Żuławy", "Lowland"),
            "city_name": rng.spelling(
                "Brook", "Łąka", "New Town", "New  Town", "\U0001f3e0" * 98
            ),
            "postal_code": rng.maybe(
                rng.choices(["7", "8" * 20, "9" * 21], [30, 30, 1])[0], 0.4
            ),
            "items": rng.maybe(
                [generate_item() for _ in range(rng.choice([0, *[1, 2, 3] * 9]))], 0.02
            ),
        }
        for seq in rng.sample(range(2**62, 2**62 + 1000), 300)
    ]


def _generate_staged_rows(
    rng: _RandomDataGenerator, store: dict[str, list[dict]]
) -> list[dict]:
    def sample_id(table: str, existing_rate: float) -> str | None:
        rows = store[OWN_DATASETS.get(table, "order_lookups")]
        if rng.random() < existing_rate:
            return rng.choice(
                [row["id"] for row in rows if row.get("table_name", table) == table]
            )
        return rng.maybe(uid(f"staged {rng.randrange(20)}"), 0.05)

    def generate_row(seq: int) -> dict:
        table = rng.choice(list(TABLES.values()))
        values = {
            "seq": seq,
            "table_name": table.name,
            "id": sample_id(table.name, existing_rate=0.1),
            "name": rng.spelling(f"Thing {rng.randrange(5, 15)}", faults=0.1),
            "parent_id": uid("meaningless"),
            "postal_code": rng.spelling("7", faults=0.2),
            "order_date": rng.maybe(rng.choice(_DAYS[:6])),
            "order_id": uid("meaningless"),
            "quantity": rng.maybe(rng.choice([-1, 0, 1, 2, 3]), 0.05),
            "discount": rng.maybe(rng.choice([90.5, 90.0, 0.0, -5.0])),
            "shipping_cost": rng.maybe(1.0, 0.05),
        }
        return values | {
            table.shared_name(column): sample_id(parent, existing_rate=0.5)
            for column, parent in table.references.items()
        }

    return [generate_row(seq) for seq in rng.sample(range(-500, 500), 400)]


def _generate_graph(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    node_counts = dict.fromkeys(LABELS, 6) | {
        "student": 60,
        "class_group": 30,
        "grade": 80,
        "book": 25,
    }
    id_pool = [*range(-150, 150), *range(2**62, 2**62 + 150)]
    sampled_ids = iter(rng.sample(id_pool, sum(node_counts.values())))
    ids_by_label = {
        label: [next(sampled_ids) for _ in range(count)]
        for label, count in node_counts.items()
    }

    def generate_node(label: str, node_id: int) -> dict:
        properties = {
            "first_name": rng.choice(["Ada", "Bo", "Żaneta", "ada"]),
            "last_name": rng.choice(["Oak", "Oak", "oak", "Oak ", "Elm"]),
            "name": rng.choice(["Informatics", "Informatics", "informatics", "Music"]),
            "title": rng.choice(["Alpha", "beta", "Ćwierć", "\U0001f4d6", "Ａ"]),
            "study_year": rng.randint(1, 3),
            "carried_avg": rng.choice([3.0, 4.125, 5.0]),
            "exam_date": dt.date(2025, 6, rng.randint(20, 27)),
            "grade_value": rng.choice(GRADES),
            "pub_year": rng.choice([2004, 2005, 2024]),
            "copies": rng.randint(-1, 3),
        }
        return {"node_id": node_id, "label": label} | {
            name: rng.maybe(value) for name, value in properties.items()
        }

    def generate_edge(rel_type: str) -> dict:
        src_ids, dst_ids = (
            ids_by_label[label] for label in STORED_EDGE_TYPES[rel_type]
        )
        skewed_dst_id = dst_ids[0] if rng.random() < 1 / 3 else rng.choice(dst_ids)
        return {"src": rng.choice(src_ids), "dst": skewed_dst_id, "rel_type": rel_type}

    def generate_feed_edge() -> dict:
        valid_edge = generate_edge(
            rng.choice(["attends", "earned"] * 4 + list(STORED_EDGE_TYPES))
        )
        invalid_overrides = [
            {"src": valid_edge["dst"], "dst": valid_edge["src"]},
            {"rel_type": rng.choice([None, "ATTENDS", "earned ", "classmate"])},
            {rng.choice(["src", "dst"]): rng.choice([None, 999])},
        ]
        return valid_edge | rng.choice(invalid_overrides + [{}] * 9)

    stored_edges = [
        generate_edge(rel_type)
        for rel_type, endpoints in STORED_EDGE_TYPES.items()
        for _ in range(node_counts[endpoints.src] + node_counts[endpoints.dst])
    ]
    feed_edges = [generate_feed_edge() for _ in range(150)]
    feed_edges += rng.choices(feed_edges, k=150)
    all_nodes = [
        generate_node(label, node_id)
        for label in LABELS
        for node_id in ids_by_label[label]
    ]
    return {
        "graph_nodes": [row for row in all_nodes if row["label"] not in UNIT_LABELS],
        "graph_units": [row for row in all_nodes if row["label"] in UNIT_LABELS],
        "graph_edges": stored_edges + rng.sample(stored_edges, 80),
        "graph_edge_feed": [
            row | {"seen_at": rng.choice(_TIMESTAMPS)} for row in feed_edges
        ],
    }
