import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from airshed.llm import queries
from airshed.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.support import documents, make_edge_case_rows, generate_text, same_rows
from tests.support import get_executed_plan

# All PII values here are synthetic or published example numbers.
PII_SAMPLES = {
    "Jo.Doe-12@mail7.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "25/12/1990": "date",
    "29/02/2024": "date",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
}
NON_PII_TEXT = (
    "2023-02-29 1850-01-01 999.1.1.1 1.2.3.4.5 000-12-3456 DE00370400440532013000 a@b"
)


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    doubled = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(digits(text)[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


@pytest.fixture(scope="module")
def pseudonym(spark):
    rows = [(n, f"é {value}, x") for n, value in enumerate(PII_SAMPLES)]
    pseudonymized = pseudonymize(documents(spark, rows), "key").collect()
    assert [row.kinds for row in pseudonymized] == [
        [kind] for kind in PII_SAMPLES.values()
    ]
    return dict(
        zip(
            PII_SAMPLES,
            (row.text.removeprefix("é ").removesuffix(", x") for row in pseudonymized),
        )
    )


def test_feistel_network_permutes_entire_domain(spark):
    domain = list(map(list, product(range(3), range(10), range(7))))
    df = spark.createDataFrame(
        [(symbols,) for symbols in domain], "symbols array<long>"
    )
    permuted_cols = [
        feistel_permute(col("symbols"), lit([3, 10, 7]), lit(key)) for key in "ab"
    ]
    permuted_a, permuted_b = map(list, zip(*df.select(permuted_cols).collect()))
    assert sorted(permuted_a) == sorted(permuted_b) == domain
    assert (
        sum(a == b for a, b in zip(permuted_a + domain, permuted_b + permuted_a)) < 12
    )


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonym):
    def get_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))

    for value, kind in PII_SAMPLES.items():
        replacement = pseudonym[value]
        assert replacement != value and (
            IPv4Address(replacement)
            if kind == "ip"
            else get_format_mask(replacement) == get_format_mask(value)
        )
        if kind in ("card", "account"):
            assert passes_luhn(replacement) == (kind == "card")
        if kind == "iban":
            rotated = replacement[4:].replace(" ", "") + replacement[:4]
            assert int("".join(str(int(c, 36)) for c in rotated)) % 97 == 1
    assert pseudonym["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert digits(pseudonym["4111 1111 1111 1111"]) == pseudonym["4111111111111111"]
    assert digits(pseudonym["+1 (202) 555-0143"]) == "1" + digits(
        pseudonym["202.555.0143"]
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonym[day], fmt)
                for day, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_day_first_dates_are_permuted_among_themselves(spark):
    days = [date(1900, 1, 1) + timedelta(n) for n in range(73049)]
    leap_days = [day for day in days if (day.month, day.day) == (2, 29)]
    unambiguous_dates = sorted(
        {day for day in (*days[::97], *days[-19:], *leap_days) if day.day > 12}
    )
    text = " ".join(f"{day:%d/%m/%Y}" for day in unambiguous_dates)
    (pseudonymized,) = pseudonymize(documents(spark, [(1, text)]), "key").collect()
    permuted_dates = [
        datetime.strptime(value, "%d/%m/%Y").date()
        for value in pseudonymized.text.split()
    ]
    assert len(set(permuted_dates)) == len(unambiguous_dates) and all(
        permuted.day > 12 for permuted in permuted_dates
    )
    assert (
        sum(day == permuted for day, permuted in zip(unambiguous_dates, permuted_dates))
        < 5
    )
    (restored,) = pseudonymize(
        documents(spark, [pseudonymized[:2]]), "key", reverse=True
    ).collect()
    assert restored.text == text


def test_month_name_and_numeric_dates_get_consistent_pseudonyms(spark):
    invalid_dates = "31/04/1990; 29/02/1900; 25/13/1990; 25/12/1899; 30 February 2020"
    text = f"1990-03-05; March 5, 1990; 5 March 1990; {invalid_dates}"
    (pseudonymized,) = pseudonymize(documents(spark, [(1, text)]), "key").collect()
    day = date.fromisoformat(pseudonymized.text[:10])
    month_name_dates = f"{day:%B} {day.day}, {day:%Y}; {day.day} {day:%B %Y}"
    assert pseudonymized.text == f"{day}; {month_name_dates}; {invalid_dates}" != text
    (restored,) = pseudonymize(
        documents(spark, [pseudonymized[:2]]), "key", reverse=True
    ).collect()
    assert restored.text == text


def test_detects_card_number_after_date_without_year(spark):
    rows = [(1, "12 May 4111 1111 1111 1111"), (2, "May 12, 4111 1111 1111 1111")]
    pseudonymized = pseudonymize(documents(spark, rows), "key").collect()
    assert [row.kinds for row in pseudonymized] == [["card"], ["card"]]


def test_pseudonymization_is_reversible_with_same_key(spark):
    days = [
        str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73049, 400), 73048)
    ]
    ssns = [f"{area:03}-99-0001" for area in (1, 665, 667, 899)]
    texts = [
        " ".join(PII_SAMPLES),
        " ".join(days + ssns),
        f"{generate_text(0, 100_000)} 192.0.2.17",
    ]
    pseudonymized = pseudonymize(
        documents(spark, list(enumerate(texts))), "key"
    ).collect()
    assert [len(row.kinds) for row in pseudonymized] == [
        len(PII_SAMPLES),
        len(days + ssns),
        1,
    ]
    docs = documents(spark, [row[:2] for row in pseudonymized])
    assert [
        row.text for row in pseudonymize(docs, "key", reverse=True).collect()
    ] == texts


def test_preserves_non_pii_and_edge_case_rows_without_udfs_or_shuffle(spark, tmp_path):
    rows = [*make_edge_case_rows(), (1, NON_PII_TEXT), (2, "v2.0")]
    documents(spark, rows).write.parquet(path := str(tmp_path / "docs"))
    result_df = pseudonymize(spark.read.parquet(path), "key")
    assert same_rows(result_df.collect(), [(*row, []) for row in rows])
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    assert pseudonymize(documents(spark, []), "key").collect() == []


def test_query_replaces_pii_in_sample_data(spark, sample_data):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    table = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pydict()
    originals = dict(zip(table["doc_id"], table["text"]))
    for row in queries.pseudonymized_texts(
        spark, str(sample_data / "sf0.01")
    ).collect():
        pii_values = pii_pattern.findall(originals[row.doc_id])
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == originals[row.doc_id]
