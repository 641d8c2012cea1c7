"""Label repairs against comparing every two labels, and on hand-worked ones."""

from __future__ import annotations

import random

from crashlens.plans.labels import label_repairs
from tests.helpers import persons_df, units_df


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def alike(a, b):
    a, b = (label.strip(" ").upper().split(" ") for label in (a, b))
    apart = [(x, y) for x, y in zip(a, b, strict=False) if x != y]
    return a == b or (len(a) == len(b) and len(apart) == 1 and min(map(len, apart[0])) >= 5 and one_edit(*apart[0]))


def plain_repairs(counts):
    found = {}
    for label in sorted(counts, key=lambda label: -counts[label]):
        common = [other for other in counts if counts[other] >= 20 * counts[label] and other not in found
                  and alike(label, other)]
        if common:
            found[label] = min(common, key=lambda other: (label.strip(" ").upper() != other.strip(" ").upper(),
                                                          -counts[other], other))
    return {(label, repaired, counts[label]) for label, repaired in found.items()}


def test_repairs_match_comparing_all_labels(spark):
    rng = random.Random(6)
    counts = {"TOYOTA": 900, "TOYOTO": 40, "TOYATO": 1, "toyota": 3, " TOYOTA ": 2, "TYOTA": 45, "TYOTAS": 2, "FORD": 500,
              "FORT": 4, "FORD F": 20, "PICK UP TRUCK": 300, "PICK UP TRUK": 9, "PICK UPTRUCK": 3, "": 60, " ": 1, "Ünit": 2}
    for _ in range(60):
        word = list(rng.choice(["TOYOTA", "PICK UP TRUCK", "HONDA CIVIC"]))
        word[rng.randrange(len(word))] = rng.choice("AEOXYZ ")
        counts.setdefault("".join(word), rng.randint(1, 30))
    units = [{"crash_id": 1, "unit_nbr": 1, "veh_make_id": label} for label, rows in counts.items() for _ in range(rows)]
    found = label_repairs(persons_df(spark, []), units_df(spark, units)).collect()
    assert {(row["table_name"], row["column_name"]) for row in found} == {("units", "veh_make_id")}
    assert {(row["label"], row["repaired"], row["label_rows"]) for row in found} == plain_repairs(counts)


def test_columns_are_examined_on_their_own(spark):
    persons = [{"crash_id": 1, "prsn_nbr": 1, "prsn_gndr_id": "FEMALE", "prsn_ethnicity_id": "GROUP A"}] * 40
    persons += [{"crash_id": 2, "prsn_nbr": 1, "prsn_gndr_id": "Female", "prsn_ethnicity_id": "GROUP E"},
                {"crash_id": 2, "prsn_nbr": 1, "prsn_injry_sev_id": "FEMALE "}]
    found = label_repairs(persons_df(spark, persons), units_df(spark, [])).collect()
    assert [tuple(row) for row in found] == [("persons", "prsn_gndr_id", "Female", "FEMALE", 1)]
    assert label_repairs(persons_df(spark, []), units_df(spark, [])).count() == 0
