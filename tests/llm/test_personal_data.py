"""Tests for PII detection and redaction, using plain regexes as a reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from cardwright.llm import personal_data, queries
from tests.builders import collect_by_key, physical_plan, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    write_language_corpus,
)


def _extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def _is_valid_card_number(match):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(_extract_digits(match)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *[
        "a@b.c",
        "@",
        "x.y",
        "_",
        "+",
        "1.2.3.4",
        "255",
        "256",
        "0000000000007",
        ".",
        " ",
        "  ",
        "-",
        "\n",
        "é",
        "😀",
    ],
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "4222222222222",
        "+1 (555) 010-9999",
        "+12345678",
        "(",
        "9",
        "٣",
    ],
]


def reference_base_spans(text):
    candidates = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in candidates
        if REFERENCE_RULES[kind][1](match[0])
    ]


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1500)),
        *(row["text"] for row in stored_rows(sample_dir, "documents")),
        "version 1.2.3.4, order 4111 1111 1111 1111, invoice +1 (555) 010-9999",
    ]
    result_df = queries.personal_data_spans(
        spark, write_language_corpus(tmp_path, documents=documents(texts))
    )
    actual = collect_by_key(
        result_df,
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    )

    for doc_id, text in enumerate(texts):
        *counts, digest, spans = actual[doc_id]
        expected = ",".join(reference_base_spans(text))
        assert counts == [expected.count(kind) for kind in REFERENCE_RULES], text
        assert digest == hashlib.sha256(expected.encode()).hexdigest(), text
        assert spans.startswith(expected)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "to DE89 3704 0044 0532 0130 00 NOW": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN: GB82WEST12345698765433.": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "(555) 010-9999 is my Téléphone": [("local_phone", 0.6)],
        "call about order 555-010-9999": [],
        "call on 2024-06-15": [],
        "recall 555-010-9999": [],
        f"call {'me ' * 20}555-010-9999": [],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "card 4111 1111 1111 1111 12/30": [("embedded_card", 0.9)],
        "+1 (555) 010-9999 4111111111111111": [
            ("embedded_card", 0.6),
            ("embedded_phone", 0.5),
        ],
        "in 2001 2002 2003 2004 2005": [],
        "server 10.0.0.1": [("ip", 1.0)],
        "version 10.0.0.1": [("ip", 0.5)],
    }
    actual = collect_ordered_values(
        personal_data.find_personal_data(spark.createDataFrame(documents(list(cases)))),
        "spans",
    )
    assert [
        [(span["kind"], span["score"]) for span in spans] for spans in actual
    ] == list(cases.values())


def test_redacts_exactly_the_pii_spans_regardless_of_text_length(spark):
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "a@b.c": "[EMAIL]",
        "\ufeff😀 é a@b.c\ufeff, 10.0.0.1 ok": "\ufeff😀 é [EMAIL]\ufeff, [IP] ok",
        "x 10.0.0.1@mail.example 4222222222222 +4222222222222.": "x [IP] [CARD] [PHONE].",
        "é a@b.c " * 30_000: "é [EMAIL] " * 30_000,
        **{
            long_text: long_text
            for long_text in (
                "7" * 300_000 + ".",
                "1 " * 150_000,
                "x" * 300_000 + "@",
                "+1" + "(" * 300_000,
            )
        },
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    assert collect_ordered_values(
        personal_data.redact(spark.createDataFrame(documents(list(cases)))), "text"
    ) == list(cases.values())
