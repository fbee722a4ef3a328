"""Persons with several accounts, with results worked out by hand. All names, addresses and
numbers are made up for the test."""

import random

from orderstar.operators.components import connected_components
from orderstar.operators.identity import duplicate_customers

CUSTOMERS = "customer_id string, name string, email string, phone string, name_of_pet string"


def persons(spark, rows):
    return {r.customer_id: (r.person_id, r.ids) for r in duplicate_customers(spark.createDataFrame(rows, CUSTOMERS)).collect()}


def test_names_and_contacts(spark):
    rows = [
        ("C05", "Ann  Lee", "ann@mail.com", "900 1", ""), ("C02", "Lee, Anne", "ANN@mail.com", None, ""),        # one edit, same email
        ("C09", "Anna-Lee", "other@mail.com", "9001", ""),                                                      # two edits from C05, same phone
        ("C10", "Bob Ray", "ann@mail.com", "9001", ""),                                                         # other name
        ("C11", "Cy Doe", "not-an-email", "none", ""), ("C12", "Cy Doe", "not-an-email", "none", ""),            # no contact
        ("C13", None, "dee@mail.com", "77", ""), ("C14", None, "dee@mail.com", "77", ""),                       # no name
        ("C15", "Eve Fox", None, "88", ""), ("C16", "Eve Fox", None, "88", ""), ("C16", "Eve Fox", None, "88", ""),
        ("C17", "a, b, c", None, "99", ""), ("C18", "a,b,c", None, "99", ""), ("C19", "b a, c", None, "99", ""),
        ("C20", "", None, "66", ""), ("C21", "xy", None, "66", ""), ("C22", "xyzuv", None, "66", "")]
    assert persons(spark, rows) == {
        "C02": ("C02", 3), "C05": ("C02", 3), "C09": ("C02", 3), "C15": ("C15", 2), "C16": ("C15", 2),
        "C17": ("C17", 2), "C18": ("C17", 2), "C20": ("C20", 2), "C21": ("C20", 2)}
    assert persons(spark, rows[:0]) == {}


def edits(a, b):
    """Edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        above, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(above[j + 1] + 1, row[j] + 1, above[j] + (x != y)))
    return row[-1]


def test_one_phone_for_all_matches_all_pairs(spark):
    """Names of few letters, so that many are two edits apart and some of them three."""
    rng = random.Random(2)
    names = ["".join(rng.choices("ab c", k=rng.randrange(1, 12))).strip() for _ in range(60)]
    names = [" ".join(n.split()) for n in names] + ["x" * 1500, "x" * 1498 + "yz", "w" * 1500]
    ids = [f"C{k:03}" for k in range(len(names))]
    person = {i: i for i in ids}
    for i, a in zip(ids, names):
        for j, b in zip(ids, names):
            if i < j and person[i] != person[j] and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
                low, high = sorted((person[i], person[j]))
                person = {k: low if p == high else p for k, p in person.items()}
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    assert persons(spark, [(i, n, None, "1", "") for i, n in zip(ids, names)]) == {i: (p, sizes[p]) for i, p in person.items() if sizes[p] > 1}


def test_components_of_a_chain_and_a_star(spark):
    links = [(f"{k:03}", f"{k + 1:03}") for k in range(50)] + [("200", str(k)) for k in range(201, 240)] + [("007", "007"), (None, "003"), ("300", "300")]
    random.Random(1).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x string, y string")).collect()))
    assert found == {f"{k:03}": "000" for k in range(51)} | {str(k): "200" for k in range(200, 240)} | {"300": "300"}
