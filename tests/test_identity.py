"""Compare customer identity clusters with a breadth-first search over shared identifiers."""

import re
from collections import defaultdict
from random import Random

import pytest

from tests.helpers import assert_same_rows, read_stored_rows, write_table
from tests.rows import delivery
from tillbook import queries


def identifiers(row):
    phones = (row["delivery_phone"], row["delivery_customer_phone"])
    normalized_phones = {re.sub("[^0-9]", "", phone or "")[-10:] for phone in phones}
    valid_phones = {
        number for number in normalized_phones if len(number) == 10 and int(number)
    }
    email = row["delivery_email"] or ""
    return valid_phones | (
        {email.strip(" ").encode().lower()} if "@" in email else set()
    )


def reference_clusters(deliveries):
    latest_by_order = {
        row["order_id"]: row
        for row in sorted(deliveries, key=lambda row: row["revision"])
    }
    orders_by_identifier = defaultdict(set)
    for order_id, row in latest_by_order.items():
        for identifier in identifiers(row):
            orders_by_identifier[identifier].add(order_id)

    unvisited = set(latest_by_order)
    while unvisited:
        cluster = [unvisited.pop()]
        for order_id in cluster:
            for identifier in identifiers(latest_by_order[order_id]):
                neighbors = orders_by_identifier.pop(identifier, set()) & unvisited
                unvisited -= neighbors
                cluster += neighbors
        yield from ((order_id, min(cluster), len(cluster)) for order_id in cluster)


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_clusters_match_reference_implementation(spark, folders, data):
    expected = reference_clusters(read_stored_rows(folders[data], "deliveries"))
    assert_same_rows(
        queries.customer_identity_clusters(spark, folders[data]).collect(), expected
    )


def test_long_identifier_chain_forms_single_cluster(spark, tmp_path):
    # The phone numbers are synthetic test data.
    phones = [f"{number:010d}" for number in Random(1).sample(range(1, 9999), 3001)]
    linked_deliveries = [
        delivery(
            order_id=order_id, delivery_phone=phone, delivery_customer_phone=next_phone
        )
        for order_id, (phone, next_phone) in enumerate(zip(phones, phones[1:]), 7)
    ]
    write_table(tmp_path, "deliveries", linked_deliveries)
    clusters = queries.customer_identity_clusters(spark, tmp_path).collect()
    assert sorted(clusters) == [(order_id, 7, 3000) for order_id in range(7, 3007)]
