"""All names, addresses and numbers in this file are synthetic test data."""

import random
import re
from collections import Counter

import pytest

from closecall.llm.pii import replace_pii, build_surrogate_table
from closecall.llm.pii_detection import GIVEN_NAMES
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, uses_python_udf

PII_TEXTS = {
    "email": "😀 Jo.Doe42@mail3.example.com, jo.doe42@mail3.example.com; иван@mail3.example.com.",
    "card": "4111 1111 1111 1111 | 4111111111111111 | 5500000000000001",
    "phone": "+1 (202) 555-0143 | +1 202-555-0143 | +49 30 5550143 | (202) 555-0199",
    "address": "At 192.0.2.17!! and 192.0.2.17.",
    "account": "DE89 3704 0044 0532 0130 00 | DE89370400440532013000 | 000-12-3456",
    "latin": "Mary Quimby met Mr. Peter Vosk. Then Quimby's dog bit Vosk, said Mary.",
    "elsewhere": "Ask Mrs. Quimby at 192.0.2.17",
    "cyrillic": "Ольга Петрова и Иван Петров",
    "greek": "Νίκος Αλεξάκης",
    "long": "Call 192.0.2.17 now. " * 20_000,
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(random.Random(1), 3000),
    "Quimby sold 1,250 on 2024-04-16, v1.2.3.4.5, 999.1.1.1, +3.5",
]


def shape(text):
    return re.sub(
        r"\d",
        "9",
        re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[а-я]", "я", text))),
    )


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [(i, text, name) for i, (name, text) in enumerate(PII_TEXTS.items())]
    rows += [(100 + i, text, "clean") for i, text in enumerate(CLEAN_TEXTS)]
    rows += [
        rows[3],
        (3, PII_TEXTS["card"], "card"),
        (None, PII_TEXTS["address"], "address"),
    ]
    docs = documents(spark, rows)
    result = replace_pii(docs, "made-up key")
    assert result.columns == [*docs.columns, "n_replaced"] and not uses_python_udf(
        result
    )
    result_rows = result.collect()
    assert Counter((row.doc_id, row.source) for row in result_rows) == Counter(
        (row[0], row[2]) for row in rows
    )
    return result_rows


@pytest.fixture(scope="module")
def texts(rewritten):
    distinct = {(row.source, row.text) for row in rewritten if row.source != "clean"}
    assert len(distinct) == len(PII_TEXTS)
    return dict(distinct)


def test_texts_without_pii_are_unchanged(rewritten):
    clean = sorted(
        (row.doc_id, row.text, row.n_replaced)
        for row in rewritten
        if row.source == "clean"
    )
    assert clean == [(100 + i, text, 0) for i, text in enumerate(CLEAN_TEXTS)]


@pytest.mark.parametrize(
    "name", ["email", "card", "phone", "address", "account", "long"]
)
def test_replaces_identifiers_and_preserves_format(texts, name):
    assert shape(texts[name]) == shape(PII_TEXTS[name])
    originals = set(
        re.findall(r"\S+@[\w.]+\w|[A-Z+(]*\d[\d .()-]{8,}\d", PII_TEXTS[name])
    )
    assert originals and not any(original in texts[name] for original in originals)


def test_format_variants_of_same_entity_share_a_surrogate(texts):
    first, second, third = re.findall(r"\S+@[\w.]+\w", texts["email"])
    assert (
        first.lower() == second
        and second.split("@")[1] == third.split("@")[1]
        and third.endswith(".com")
    )
    for name in ("card", "phone", "account"):
        first, second, third, *_ = map(digits, texts[name].split(" | "))
        assert first == second != third
    assert texts["address"].count(texts["elsewhere"].split()[-1]) == 2


def test_surrogates_have_valid_check_digits_and_preserve_country_codes(texts):
    for card in map(digits, texts["card"].split(" | ")):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    iban = texts["account"].split(" | ")[1]
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )
    assert re.findall(r"\+\d+", texts["phone"]) == ["+1", "+1", "+49"]


def test_name_surrogates_preserve_gender_script_and_coreference(texts):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) (\w+)\. Then \2's dog bit \4, said \1\."
    mary, quimby, peter, vosk = names = re.fullmatch(pattern, texts["latin"]).groups()
    assert (
        mary in GIVEN_NAMES["Latin", "female"]
        and peter in GIVEN_NAMES["Latin", "male"]
        and quimby != vosk
    )
    assert not {*names} & {"Mary", "Quimby", "Peter", "Vosk"}
    assert texts["elsewhere"].startswith(f"Ask Mrs. {quimby} at ")
    female_name, female_surname, _, male_name, male_surname = texts["cyrillic"].split()
    assert female_name in GIVEN_NAMES["Cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]+[ая]", female_surname
    )
    assert male_name in GIVEN_NAMES["Cyrillic", "male"] and re.fullmatch(
        "[А-Я][а-я]+[внй]", male_surname
    )
    assert texts["greek"].split()[0] in GIVEN_NAMES["Greek", "male"] and texts[
        "greek"
    ].endswith("ς")


def test_different_key_produces_different_surrogates(spark, texts):
    assert (
        replace_pii(documents(spark, [(1, PII_TEXTS["card"])]), "other made-up key")
        .first()
        .text
        != texts["card"]
    )


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    addresses = [
        ("ipv4", ".".join(str(n)), None) for n in range(1111, 9000) if "0" not in str(n)
    ]
    names = [
        ("name", f"Ann{a}{b}", ("given", "female"))
        for a in "bcdfghklmn"
        for b in "aeiou"
    ]
    schema = "kind string, value string, style struct<role string, gender string>"
    mentions = spark.createDataFrame(addresses + names, schema)
    table = (
        build_surrogate_table(mentions, "made-up key")
        .select("value", "surrogate")
        .collect()
    )
    values, surrogates = map(set, zip(*table))
    assert (
        len(table) == len(surrogates) == len(addresses) + len(names)
        and not values & surrogates
    )


def test_no_documents(spark):
    assert replace_pii(documents(spark, []), "made-up key").collect() == []
