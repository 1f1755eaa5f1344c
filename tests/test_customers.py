"""Test entity resolution for customer records."""

import re
import unicodedata
from collections import Counter
from datetime import date, datetime
from itertools import combinations

from cardwright.jobs import customers as jobs
from cardwright.queries import customers
from tests.brute_force import edit_distance, lowest_connected
from tests.builders import account, collect_by_key, person, collect_rows, stored_rows


def test_duplicate_candidates_match_brute_force(data):
    def normalize_name(row):
        decomposed = unicodedata.normalize(
            "NFD", f"{row['first_name'].strip(' ')} {row['first_surname'].strip(' ')}"
        )
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    persons = sorted(stored_rows(data[1], "persons"), key=lambda row: row["person_id"])
    expected = [
        (a["person_id"], b["person_id"], a["birth_date"], distance)
        for a, b in combinations(persons, 2)
        if a["birth_date"] == b["birth_date"] != date(1900, 1, 1)
        and (distance := edit_distance(normalize_name(a), normalize_name(b))) <= 2
    ]
    assert expected
    assert (
        sorted(
            tuple(row.values())
            for row in collect_rows(customers.duplicate_person_candidates(*data))
        )
        == expected
    )


def _extract_identifiers(row):
    def normalize_number(text, strip_pattern):
        cleaned = re.sub(strip_pattern, "", text or "").upper()
        return cleaned if cleaned.strip("0") else None

    documents, phones, emails = (
        filter(None, row[name] or []) for name in ("documents", "phones", "emails")
    )
    identifiers = [
        *(
            (
                d["document_type"],
                d["issuing_country"],
                normalize_number(d["document_number"], "[^A-Za-z0-9]"),
            )
            for d in documents
        ),
        *(
            (p["country_code"], normalize_number(p["phone_number"], "[^0-9]"))
            for p in phones
        ),
        *(((e["email"] or "").strip(" ").lower(),) for e in emails),
    ]
    return set(filter(all, identifiers))


def test_linked_groups_match_brute_force(data):
    identifiers = {
        row["person_id"]: _extract_identifiers(row)
        for row in stored_rows(data[1], "persons")
    }
    edges = [
        (a, b)
        for a in identifiers
        for b in identifiers
        if a == b or identifiers[a] & identifiers[b]
    ]
    groups = lowest_connected(edges)
    sizes = Counter(groups.values())
    assert 1 < max(sizes.values()) < len(groups)
    actual = collect_by_key(
        customers.linked_customer_groups(*data), "person_id", "group_id", "group_size"
    )
    assert actual == {
        person_id: (group_id, sizes[group_id]) for person_id, group_id in groups.items()
    }


def _make_primary_records(**fields):
    return [{"id": 1, "is_primary": True, "status": "ACT", **fields}]


def _make_passport_records(number):
    return _make_primary_records(
        document_type="PAS", issuing_country="SLV", document_number=number
    )


def _make_phone_records(number):
    return _make_primary_records(country_code="+503", phone_number=number)


def test_golden_records_apply_match_threshold_and_survivorship_rules(warehouse_with):
    # All people, documents and contacts are synthetic test data.
    warehouse = warehouse_with(
        persons=[
            person(
                1,
                "Lucía",
                "Mora",
                documents=_make_passport_records("11-a"),
                status="INA",
                created_at=datetime(2020, 1, 1),
            ),
            person(
                2,
                "LUCIA ",
                "MORRA",
                documents=_make_passport_records("11A"),
                birth_date=date(1900, 1, 1),
            ),
            person(
                3,
                "lucia",
                "de Paz",
                documents=_make_passport_records("11 A"),
                phones=_make_phone_records("555-1"),
            ),
            person(
                4,
                "lucia",
                "de Pas",
                phones=_make_phone_records("5551"),
                emails=_make_primary_records(email="lucia@mail.example"),
            ),
            # Do not merge a twin sibling who shares a phone number, or a person who shares only name and birth date.
            person(5, "Marcos", "de Paz", phones=_make_phone_records("5551")),
            person(6, "Lucía", "Mora", documents=_make_passport_records("22")),
            # A shared placeholder document number must not cause a merge either.
            person(7, "Eva", "Sol", documents=_make_passport_records("000")),
            person(8, "Eva", "Sol", documents=_make_passport_records("000")),
        ],
        accounts=[account(1, person_id=2), account(2, person_id=1, status="CAN")],
    )
    jobs.publish_golden_records(warehouse)

    golden_ids = collect_by_key(
        warehouse.read(jobs.GOLDEN_IDS), "person_id", "golden_id"
    )
    assert golden_ids == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8}
    (merged,) = collect_rows(
        warehouse.read(jobs.GOLDEN_RECORDS).where("record_count > 1")
    )
    expected = {
        "record_count": 4,
        "best_person_id": 2,
        "full_name": "Lucía Mora",
        "birth_date": date(1980, 5, 17),
        "status": "ACT",
        "customer_since": datetime(2020, 1, 1),
        "account_count": 2,
        "active_accounts": 1,
        "document_number": "11A",
        "email": "lucia@mail.example",
    }
    assert {name: merged[name] for name in expected} == expected


def test_match_score_sums_weights_of_all_matching_fields(warehouse_with):
    # All people, documents and contacts are synthetic test data.
    def make_contacts(contact_id):
        return {
            "emails": _make_primary_records(email=f"{contact_id}@mail.example"),
            "phones": _make_phone_records(f"555{contact_id}"),
        }

    unknown_birth_date = date(1900, 1, 1)
    other_birth_date = date(1990, 2, 3)
    warehouse = warehouse_with(
        persons=[
            person(
                1,
                "Lucía",
                "Mora",
                documents=_make_passport_records("11"),
                **make_contacts(1),
            ),
            person(
                2,
                "Lucía",
                "de Paz",
                documents=_make_passport_records("11"),
                **make_contacts(1),
                birth_date=unknown_birth_date,
            ),
            person(3, "Marcos", "Vega", **make_contacts(3)),
            person(
                4, "Marcos", "Bega", **make_contacts(3), birth_date=other_birth_date
            ),
            # Below the match threshold: a relative with the same contacts, and a person with the same name and phone.
            person(
                5, "Irene", "Vega", **make_contacts(3), birth_date=unknown_birth_date
            ),
            person(
                6,
                "Marcos",
                "Vega",
                phones=_make_phone_records("5553"),
                birth_date=unknown_birth_date,
            ),
        ]
    )
    jobs.publish_golden_records(warehouse)
    assert collect_by_key(
        warehouse.read(jobs.GOLDEN_IDS), "person_id", "golden_id"
    ) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}


def test_each_person_maps_to_exactly_one_golden_record(data):
    counts = collect_by_key(
        customers.golden_customer_records(*data), "golden_id", "record_count"
    )
    assert len(counts) < sum(counts.values()) == len(stored_rows(data[1], "persons"))
