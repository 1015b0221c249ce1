import re

from pyspark.sql import functions as F

from floodlens.llm.surrogates import assign_surrogates, replace_personal_data

# All names, numbers, addresses and tokens here are made up for the tests.
TEXTS = [
    "Write to Bo.X7@mail1.example.com or BO.X7@MAIL1.EXAMPLE.COM, call +1 (017) 555-7713 (+1 017 555 7713) from 10.2.3.4.",
    "4111 1111 1111 1111 4111111111111111 token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\" 123-45-6789",
    "04DBEBAB91AB85687D33EEAAF9AC699E1188F962 and DE89 3704 0044 0532 0130 00",
    "Mrs. Anna Smith met Mr. Smith and Dr. John Smith. Госпожа Анна Иванова, Господин Иванов.",
    "In 2024 version 1.2.3 cost 3.14, or 1,000,000 for 12345678 on 2024-01-02; a@ b, Mr. and Dr. of the.",
]


def test_surrogates_keep_type_form_and_identity(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None), (None, None, None), (7, "", None), (8, "w 1.1.1.1 " * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, new string")
    found = replace_personal_data(docs, "key")
    assert found.columns == docs.columns
    texts = {}
    for doc_id, text, _ in found.collect():
        assert texts.setdefault(doc_id, text) == text
    for old in re.findall(r"\S*@mail\S*|\d{3}-\d\d-\d{4}|\d{16}|555|[0-9a-f]{40}|10\.2\.3\.4", " ".join(TEXTS)):
        assert not any(old in (t or "") for t in texts.values())
    mails = re.findall(r"\S+@[\w.-]+\w", texts[0])
    assert len(mails) == 2 and mails[0].upper() == mails[1]
    phones = re.findall(r"\+\d \(?\d{3}\)? \d{3}[- ]\d{4}", texts[0])
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "(" in phones[0] and "(" not in phones[1]
    cards = re.match(r"(\d{4} \d{4} \d{4} \d{4}) (\d{16}) token = \"([0-9a-f]{40})\" \d{3}-\d\d-\d{4}$", texts[1])
    assert cards[1].replace(" ", "") == cards[2]
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(cards[2]))).first()[0]
    assert texts[2].startswith(cards[3].upper() + " and DE")
    family = re.match(r"Mrs\. (\w+a|Alice|Helen|Irene|Karin) ([\w-]+) met Mr\. ([\w-]+) and Dr\. (\w+) ([\w-]+)\. Госпожа [А-я]+ ([А-я-]+), Господин ([А-я-]+)\.$", texts[3])
    assert family[2] == family[3] == family[5] != "Smith" and family[6] == family[7] + "а"
    assert texts[4] == TEXTS[4] and texts[None] is None and texts[7] == ""
    assert len(set(texts[8].split())) == 2 and "1.1.1.1" not in texts[8]
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_clashing_surrogates_are_told_apart(spark):
    names = spark.range(300).select(F.lit("latin_family").alias("kind"), F.concat(F.lit("Name"), "id").alias("value"))
    real = spark.createDataFrame([("latin_family", "Baker"), ("latin_family", "Novak")], "kind string, value string")
    found = assign_surrogates(names.union(real), "key").collect()
    assert len({r.surrogate for r in found}) == len(found) == 302
    assert not {"Baker", "Novak"} & {r.surrogate for r in found}


def test_phone_forms_are_replaced_and_other_numbers_stay(spark):
    # Made-up numbers.
    phones = ["(555)123-4567", "+1(555)123-4567", "+1 (555) 123-4567", "01 23 45 67 89", "01.23.45.67.89", "+33 1 23 45 67 89", "+33 (0)1 23 45 67 89"]
    others = ["2024-01-02", "01.02.2024", "01 02 2024", "12:30", "10 20 30 40 50", "1 234 567", "(12) 34", "3.14", "12345678"]
    rows = [(i, f"on {t}, as said") for i, t in enumerate(phones + others)]
    found = dict(replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect())
    for i, text in rows:
        assert re.sub(r"\d", "0", found[i]) == re.sub(r"\d", "0", text)
        assert (found[i] != text) == (i < len(phones)), text
