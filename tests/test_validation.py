import pytest

from ordermesh.model.orders import REQUEST_SCHEMA
from ordermesh.operators.orders import serial
from ordermesh.operators.orders.serial import serial_refusals
from ordermesh.operators.orders.validation import REJECTION_REASONS, refusals
from ordermesh.plans.ingestion import ingest_serial_verdicts
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.sources.scratch import Scratch
from tests.support.compare import collect_sorted_rows
from tests.support.made_up import (
    make_dataframe,
    item,
    read_folder,
    request,
    make_minimal_store,
    uid,
)
from tests.support.one_by_one import ReferenceStore


def make_conflicting_category_items(product: str) -> list[dict]:
    return [
        item(product_name=product),
        item(product_name=f"{product} ", category_name="Home"),
    ]


# Each case is one request: (overrides to a valid request, expected rejection reason or None).
CASES = {
    "valid": ({}, None),
    "null list": ({"items": None}, "empty_items"),
    "empty list outranks a null date": (
        {"items": [], "order_date": None},
        "empty_items",
    ),
    "null city": ({"city_name": None}, "missing_value"),
    "blank city": ({"city_name": ""}, None),
    "null item": ({"items": [item(), None]}, "missing_value"),
    "null sales": ({"items": [item(sales=None)]}, "missing_value"),
    "null discount and profit": ({"items": [item(discount=None, profit=None)]}, None),
    "nameless known customer": ({"customer_name": None}, None),
    "nameless new customer": (
        {"customer_name": None, "customer_id": None},
        "missing_value",
    ),
    "long name of a known customer": ({"customer_name": "x" * 200}, None),
    "longer name of a known customer": ({"customer_name": "x" * 201}, "too_long"),
    "long name of a new customer": (
        {"customer_name": "x" * 101, "customer_id": None},
        "too_long",
    ),
    "padding counts": ({"items": [item(product_name="Rake".ljust(101))]}, "too_long"),
    "width counts code points": ({"city_name": "\U0001f3e0" * 100}, None),
    "long postal code": ({"postal_code": "1" * 21}, "too_long"),
    "quantity outranks discount": (
        {"items": [item(discount=91.0, quantity=-1)]},
        "bad_quantity",
    ),
    "discount just over": (
        {"items": [item(discount=None), item(discount=90.01)]},
        "bad_discount",
    ),
    "limits": ({"items": [item(quantity=0, discount=90.0), item(discount=-5.0)]}, None),
    "new product on two shelves": (
        {"items": make_conflicting_category_items("Hoe")},
        "product_conflict",
    ),
    "known product on two shelves": (
        {"items": make_conflicting_category_items("RAKE")},
        None,
    ),
    "new product twice on one shelf": ({"items": [item(product_name="Saw")] * 2}, None),
    "stored order id": ({"order_id": uid("stored order")}, "duplicate_order"),
    "faulty first try": ({"order_id": uid("retried"), "items": []}, "empty_items"),
    "mended second try": ({"order_id": uid("retried")}, None),
    "needless third try": ({"order_id": uid("retried")}, "duplicate_order"),
}


@pytest.fixture(scope="module")
def tables(spark, folder_of):
    return read_order_tables(spark, folder_of(**make_minimal_store()))


@pytest.fixture(scope="module")
def reasons(spark, tables) -> dict[str, str | None]:
    requests = [
        request(seq, **overrides) for seq, (overrides, _) in enumerate(CASES.values())
    ]
    with Scratch(spark) as scratch:
        reason_by_seq = dict(
            collect_sorted_rows(
                refusals(
                    make_dataframe(spark, requests, REQUEST_SCHEMA), tables, scratch
                )
            )
        )
    return {case: reason_by_seq.get(seq) for seq, case in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_rejection_reason(reasons, case):
    assert reasons[case] == CASES[case][1]


@pytest.mark.parametrize("steps_per_block", [100, 100_000])
def test_serial_validation_matches_reference(
    spark, scratch, messy_rows, messy_folder, steps_per_block
):
    expected = ReferenceStore(messy_rows).load(
        messy_rows["order_requests"], serial=True
    )
    assert set(expected.values()) == {"accepted", *REJECTION_REASONS}
    assert expected != ReferenceStore(messy_rows).load(messy_rows["order_requests"])

    requests_df = read_dataset(spark, messy_folder, "order_requests")
    stored_tables = read_order_tables(spark, messy_folder)
    rejected_df = serial_refusals(requests_df, stored_tables, scratch, steps_per_block)
    assert (
        dict.fromkeys(expected, "accepted") | dict(collect_sorted_rows(rejected_df))
        == expected
    )


@pytest.fixture
def walked(monkeypatch) -> list[int]:
    """Record the number of steps each pass evaluates sequentially in Python."""
    original = serial._walked_verdicts
    step_counts = []

    def record_step_count(undecided_df, blocks):
        step_counts.append(undecided_df.count())
        return original(undecided_df, blocks)

    monkeypatch.setattr(serial, "_walked_verdicts", record_step_count)
    return step_counts


def test_serial_validation_matches_reference_on_sample(spark, large_sample, walked):
    rows = read_folder(large_sample)
    expected = ReferenceStore(rows).load(rows["order_requests"], serial=True)
    assert (
        dict(collect_sorted_rows(ingest_serial_verdicts(spark, large_sample)))
        == expected
    )
    assert walked == []


@pytest.mark.parametrize("steps_per_block", [500, 100_000])
def test_rejection_cascades_down_dependency_chain(
    spark, scratch, tables, walked, steps_per_block
):
    def make_chained_request(seq: int) -> dict:
        dependent_items = (
            make_conflicting_category_items(f"Part {seq - 1}") if seq else []
        )
        return request(
            seq,
            items=[*dependent_items, item(product_name=f"Part {seq}")],
            order_id=uid(seq),
        )

    chain = [make_chained_request(seq) for seq in range(600)]
    chain[550]["order_id"] = uid(549)
    rejected_df = serial_refusals(
        make_dataframe(spark, chain, REQUEST_SCHEMA), tables, scratch, steps_per_block
    )
    conflicts = [(seq, "product_conflict") for seq in range(551, 600)]
    assert collect_sorted_rows(rejected_df) == [(550, "duplicate_order"), *conflicts]
    assert walked and walked == sorted(set(walked), reverse=True)
