"""Surrogates keep kind and format. All personal data and secrets here are made up."""

import re

from paddock.llm.private_data import replace_private

FOUND = ["und.34@mail7.example.com", "+1 (487) 555-7209", "4736962573099581", "129.38.82.176", "078-05-1120",
         "04dbebab91ab85687d33eeaaf9ac699e1188f962", "DE89 3704 0044 0532 0130 00"]
CLEAN = ["No data in 2021, only 3.5 of 12.", "a | b - c_d = 7", "", None]


def test_entities_go_and_other_text_stays(documents):
    text = "Start " + ", then ".join(FOUND) + ". Again " + FOUND[0] + "!"
    rows = {r["doc_id"]: r for r in replace_private(documents([text, *CLEAN, text]), "key").collect()}
    out = rows[0]["text"]
    assert not any(entity in out for entity in FOUND)
    assert re.sub(r"[A-Za-z]", "a", re.sub(r"\d+", "9", out)).count("aaaa") >= 7
    parts = re.match(r"Start (.*)\. Again (.*)!$", out)
    new = parts[1].split(", then ")
    assert new[0] == parts[2] and len(set(new)) == len(FOUND)
    assert re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", new[0])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[1]) and re.fullmatch(r"\d{16}", new[2])
    assert all(0 < int(part) < 256 for part in new[3].split("."))
    assert re.fullmatch(r"[0-9a-f]{40}", new[5])
    assert rows[5]["text"] == out
    assert [rows[i]["text"] for i in range(1, 5)] == CLEAN


def test_people_keep_gender_and_script(documents):
    text = "Mr. John Smith met Mrs. Smith and госпожа Анна Иванова; Mr. Smith left."
    out = replace_private(documents([text]), "key").first()["text"]
    names = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+) and госпожа ([А-Яа-я]+) ([А-Яа-я]+); Mr\. (\w+) left\.", out)
    assert names[2] == names[3] == names[6] != "Smith"


def test_key_changes_surrogates(documents):
    docs = documents([FOUND[2]])
    assert replace_private(docs, "a").first()["text"] != replace_private(docs, "b").first()["text"]
    assert replace_private(docs.limit(0), "a").collect() == []


def test_later_mentions_and_many_names_are_replaced(documents):
    many = [f"{a}{b}" for a in ("Kel", "Bau", "Wag", "Fis", "Sch", "Hof") for b in ("ler", "mer", "ner", "cher", "der", "ter")]
    texts = ["Mrs. Anna Keller spoke. Keller said that Anna left with Dr. McWeber.", " ".join(f"Mr. {name}" for name in many)]
    first, second = (r["text"] for r in replace_private(documents(texts), "key").orderBy("doc_id").collect())
    names = re.fullmatch(r"Mrs\. (\w+) (\w+) spoke\. (\w+) said that (\w+) left with Dr\. (\w+)\.", first)
    assert names[1] == names[4] and names[2] == names[3] and not set(names.groups()) & {"Anna", "Keller", "McWeber"}
    new = re.findall(r"Mr\. ([A-Z][a-z]+)(?= |$)", second)
    assert len(set(new)) == len(many) and not set(new) & set(many)


def test_secrets_after_names_in_any_case_and_quotes(documents):
    # These secrets are made up for the test.
    text = """API_KEY=zebra-lamp-42 {"password": "correct!horse", 'Token': 'paper%boat7'}"""
    out = replace_private(documents([text]), "key").first()["text"]
    assert re.fullmatch(r"""API_KEY=[a-z]{5}-[a-z]{4}-\d\d {"password": "[a-z]{7}![a-z]{5}", 'Token': '[a-z]{5}%[a-z]{4}\d'}""", out)
    assert not any(secret in out for secret in ("zebra", "horse", "boat"))


def test_texts_with_very_many_entities(documents):
    many = [f"user{i}@mail{i % 7}.example.com" for i in range(5000)]
    out = replace_private(documents([" ".join(many)]), "key").first()
    assert out["n_private"] == 5000 and len(set(out["text"].split()) - set(many)) == 5000


def test_entities_with_few_possible_surrogates_stay_distinct(documents):
    few = [f"{a}@{b}.com" for a in "abcdefghijklmno" for b in "pqrstuvwxyzabcde"]
    new = replace_private(documents([" ".join(few + few[:9])]), "key").first()["text"].split()
    assert new[-9:] == new[:9] and len(set(new)) == len(few) and not set(new) & set(few)
