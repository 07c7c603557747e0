"""Tests for format-preserving pseudonymization. All keys, numbers and addresses are synthetic."""

import hashlib
import itertools
import random
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from seqledger.llm.feistel import FeistelCipher, derive_working_key
from seqledger.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpora import frame
from tests.site import rows

KEY = "test key"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "123-45-6789": "social_security",
    "899-01-0001": "social_security",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "1900/01/01": "date",
    "2099-12-31": "date",
    "3/4/1985": "date",
    "25/4/1985": "date",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "Jane.Doe+1@mail.example.org": "email",
    "jane.doe+1@mail.example.org": "email",
    "ñßé.34@example.com": "email",
    "γιώργος@παράδειγμα.gr": "email",
    "山田たろう@例え.jp": "email",
}
PII_NEAR_MISSES = (
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "3.4111111111111111",
    "ab4111111111111111cd",
    "@home",
    "9" * 50_000,
    "a" * 50_000 + "@",
)


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value: str) -> list[str]:
    return [unicodedata.category(char) if char.isalnum() else char for char in value]


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    texts = [f"See {value}." for value in (*PII_TYPE_BY_VALUE, *PII_NEAR_MISSES)]
    long_text = "word " * 100_000 + ", and\n".join(
        [*PII_NEAR_MISSES, *PII_TYPE_BY_VALUE]
    )
    edge_cases = [
        (None, texts[0]),
        (-3, None),
        (-2, ""),
        (-1, long_text),
        (0, texts[0]),
    ]
    return [*edge_cases, *enumerate(texts)]


@pytest.fixture(scope="module")
def hidden(spark, docs) -> list[tuple]:
    return rows(pseudonymize(frame(spark, docs), KEY))


@pytest.fixture(scope="module")
def pseudonyms(hidden) -> dict[str, str]:
    return {
        value: text[4:-1] for value, (_, text, *_) in zip(PII_TYPE_BY_VALUE, hidden[5:])
    }


def test_replaces_only_valid_pii(docs, hidden):
    assert hidden[1:3] == [(-3, None, 0, []), (-2, "", 0, [])]
    assert [row[2:] for row in hidden[5 : 5 + len(PII_TYPE_BY_VALUE)]] == [
        (1, [pii_type]) for pii_type in PII_TYPE_BY_VALUE.values()
    ]
    assert hidden[5 + len(PII_TYPE_BY_VALUE) :] == [
        (*doc, 0, []) for doc in docs[5 + len(PII_TYPE_BY_VALUE) :]
    ]


def test_pseudonyms_differ_from_input_and_preserve_format_and_checksum_validity(
    pseudonyms,
):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if PII_TYPE_BY_VALUE[value] == "card":
            assert passes_luhn(pseudonym)
        if PII_TYPE_BY_VALUE[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def test_pseudonyms_are_consistent_across_documents_and_formats(hidden, pseudonyms):
    assert hidden[0][1:] == hidden[4][1:] == hidden[5][1:]
    assert hidden[3][1].endswith(
        ", and\n".join([*PII_NEAR_MISSES, *pseudonyms.values()])
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    assert datetime.strptime(pseudonyms["29.02.2024"], "%d.%m.%Y").date() == day
    phones = [
        re.sub(r"\D", "", pseudonyms[phone])
        for phone in ("+1 (202) 555-0143", "202.555.0143")
    ]
    assert phones[0] == "1" + phones[1]
    email = "Jane.Doe+1@mail.example.org"
    assert pseudonyms[email].lower() == pseudonyms[email.lower()]


def test_restore_recovers_original_texts(spark, docs, hidden):
    restored_df = restore(frame(spark, [row[:2] for row in hidden]), KEY)
    assert rows(restored_df, "doc_id", "text") == docs


def test_detects_pii_adjacent_to_other_numbers(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    templates = {
        "order 2024 {} paid": card,
        "{} 100 EUR": iban,
        "1234 5678 9012 {}": "2024-02-29",
    }
    texts = [template.format(value) for template, value in templates.items()] + [
        "გიორგი@example.ge"
    ]
    assert rows(pseudonymize(frame(spark, enumerate(texts)), KEY)) == [
        *(
            (doc_id, template.format(pseudonyms[value]), 1, [PII_TYPE_BY_VALUE[value]])
            for doc_id, (template, value) in enumerate(templates.items())
        ),
        (3, texts[3], 0, ["untreated"]),
    ]


def test_card_detection_in_digit_sequences_matches_sequential_scan(spark):
    rng = random.Random(6)
    sequences = [
        [f"{rng.randrange(10_000):04d}" for _ in range(3 + n % 12)] for n in range(300)
    ]
    pseudonymized = rows(
        pseudonymize(frame(spark, enumerate(map(" ".join, sequences))), KEY)
    )
    for groups, (_, text, n_replaced, _) in zip(sequences, pseudonymized, strict=True):
        output_groups, pos, n_cards = text.split(), 0, 0
        while pos < len(groups):
            card, pseudonym = (
                "".join(parts[pos : pos + 4]) for parts in (groups, output_groups)
            )
            if len(card) == 16 and passes_luhn(card):
                assert pseudonym != card and passes_luhn(pseudonym)
                pos, n_cards = pos + 4, n_cards + 1
            else:
                assert output_groups[pos] == groups[pos]
                pos += 1
        assert n_replaced == n_cards
    assert sum(row[2] for row in pseudonymized) > 100


def test_date_mapping_is_bijective_and_reversible_over_two_centuries(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(73_049)]
    slash_dates = sorted(
        {f"{day:{fmt}}" for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    texts = [*slash_dates, "1985-03-03", "March 3, 1985", "3 March 1985"]
    docs_df = frame(spark, enumerate(texts)).repartition(8)
    pseudonymized = rows(pseudonymize(docs_df, KEY), "doc_id", "text")
    *mapped_slash_dates, iso_date, month_first, day_first = (
        text for _, text in pseudonymized
    )
    assert sorted(mapped_slash_dates) == slash_dates
    day = date.fromisoformat(iso_date)
    assert (month_first, day_first) == (
        f"{day:%B} {day.day}, {day.year}",
        f"{day.day} {day:%B %Y}",
    )
    sample = pseudonymized[::97] + pseudonymized[-2:]
    assert all(
        texts[row[0]] == row[1] for row in rows(restore(frame(spark, sample), KEY))
    )


def test_permutation_differs_by_key_and_domain(spark):
    radices = [3, 10, 7]
    inputs = [list(digits) for digits in itertools.product(*map(range, radices))]
    permutations = [
        FeistelCipher(F.lit(key)).permute(F.col("digits"), F.lit(radices), domain)
        for key, domain in ((KEY, "one"), (KEY, "other"), ("other key", "one"))
    ]
    permuted_df = frame(spark, zip(inputs), "digits array<int>").select(permutations)
    outputs = list(zip(*permuted_df.collect()))
    assert all(sorted(output) == inputs for output in outputs)
    for first, second in itertools.combinations(outputs, 2):
        assert sum(a == b for a, b in zip(first, second)) < 10


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="empty"):
        derive_working_key(spark, "")


@pytest.mark.parametrize("rewrite", [pseudonymize, restore])
def test_query_plans_do_not_leak_key(spark, capsys, rewrite):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "'123-45-6789' AS text", "'other' AS key"
    )
    result_df = rewrite(docs_df, KEY)
    assert [row.n_replaced for row in result_df.collect()] == [1]
    for mode in ("extended", "formatted", "codegen"):
        result_df.explain(mode)
    plans = capsys.readouterr().out
    assert "sha2" in plans
    assert KEY not in plans
    assert hashlib.sha256(KEY.encode()).hexdigest() not in plans
