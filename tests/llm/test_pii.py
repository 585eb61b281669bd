"""PII detection and masking tests. All addresses, numbers and accounts are synthetic or published examples."""

import random
import re

from tallyworks.llm.pii import find_pii, mask_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_row_wise_operator,
    collect_column,
    documents,
    prose,
)
from tests.support import get_query_plan


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Return the spans of the four most common PII types, using unoptimised reference regexes."""
    return [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(spark, texts) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in collect_column(find_pii(documents(spark, texts)), "pii")
    ]


def test_spans_match_reference_regexes_on_fuzzed_text(spark):
    numbers = [
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
        "+49 30 1234",
        "0000000",
    ]
    fragments = [*"@@..-- +()_aé😀\n", "a@b.c", *numbers]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "1.2.3." + "0" * 30 + "4",
    ]
    spans = [
        [span[:3] for span in doc_spans if span[2] in REFERENCE_RULES]
        for doc_spans in found(spark, texts)
    ]
    assert spans == list(map(plain_spans, texts))
    assert {pii_type for doc_spans in spans for *_, pii_type in doc_spans} == set(
        REFERENCE_RULES
    )


def test_validates_card_and_iban_checksums(spark):
    valid = [
        "4111 1111 1111 1111",
        "GB82 WEST 1234 5698 7654 32",
        "(NL91ABNA0417164300)",
    ]
    invalid = [
        "4111 1111 1111 1112",
        "GB83 WEST 1234 5698 7654 32",
        "XNL91ABNA0417164300",
        "1.2.3.99999999999999999999",
    ]
    spans = [
        [span[:3] for span in doc_spans] for doc_spans in found(spark, valid + invalid)
    ]
    assert spans == [
        [(0, 19, "card")],
        [(0, 27, "iban")],
        [(1, 19, "iban")],
        [],
        [],
        [],
        [],
    ]


def test_context_adjusts_score_and_enables_low_confidence_types(spark):
    texts = [
        "at 10.0.0.1",
        "10.0.0.1 is my IP",
        "version 10.0.0.1",
        "SSN: 123-45-6789",
        "call (030) 555-0199",
        "part 123-45-6789 or 030 555 0199",
        "SSN: 000-45-6789",
        "SSN" + " far" * 20 + " 123-45-6789",
    ]
    expected = [
        [("ip", 0.7)],
        [("ip", 1.0)],
        [("ip", 0.5)],
        [("ssn", 0.65)],
        [("local_phone", 0.65)],
        [],
        [],
        [],
    ]
    assert [
        [span[2:] for span in doc_spans] for doc_spans in found(spark, texts)
    ] == expected


def test_scales_to_long_repetitive_texts_and_many_spans(spark):
    repeats = 300_000
    long_texts = [
        "a" * repeats + " @",
        "7" * repeats + ".",
        "1-" * repeats,
        "+1" + " " * repeats,
        "a@" + "b." * repeats + "c",
    ]
    dense_pii_text = "é a@b.cd " * 40_000
    spans = found(spark, [*long_texts, dense_pii_text])
    assert list(map(len, spans)) == [0, 0, 0, 0, 1, 40_000]
    assert [span[:3] for span in spans[-1]] == plain_spans(dense_pii_text)
    assert collect_column(mask_pii(documents(spark, [dense_pii_text])), "text") == [
        "é [EMAIL] " * 40_000
    ]


def test_masks_overlapping_spans_and_preserves_clean_texts(spark):
    clean_texts = [*EDGE_CASE_TEXTS, prose(1), "Licensed under version 2.0 since 1999."]
    docs = documents(
        spark,
        [
            "😀 jo@example.org,+1 (202) 555-0100.",
            "x 4111111111111111@10.0.0.1 y",
            *clean_texts,
        ],
    )
    assert collect_column(mask_pii(docs), "text") == [
        "😀 [EMAIL],[PHONE].",
        "x [CARD] y",
        *clean_texts,
    ]
    assert mask_pii(docs).columns == docs.columns


def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_query_plan(
        mask_pii(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_handles_edge_case_rows(spark):
    assert_row_wise_operator(spark, find_pii, ["pii"])
