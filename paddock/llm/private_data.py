"""Replacement of personal data and secrets by surrogates of the same kind.

Detected entities get replacements derived from a secret key and the entity,
so one entity has one surrogate wherever it occurs. A surrogate keeps the
entity's kind, format, letter case and script, and a person's gender. Within a
document, different entities never share a surrogate and no surrogate equals
an entity of the document: candidates are tried in turn until one is free.
Names are found after titles and then replaced wherever the document has them.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import table

MALE_TITLES = r"Mr\.?|Herr|Monsieur|Señor|господин"
FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|госпожа"
OTHER_TITLES = r"Dr\.?|Doctor|Prof\.?|Professor|Doktor|Docteur|Doctora?|доктор|профессор"
TITLES = f"{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}"
NAME = r"(?<!\p{L})(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}++)++(?!\p{L})"

PERSON = rf"(?<!\p{{L}})(?:{TITLES})(?: (?!(?:{TITLES}) ){NAME}(?:-{NAME})*){{1,2}}"

# Patterns of each kind of other entity, tried in this order at each place of a text.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![0-9A-Za-z_])(?:AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z_-]{20,}|[0-9a-f]{32,})"
              r"(?![0-9A-Za-z_])|(?<=(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']? ?[=:] ?[\"']?)[^\s\"']{8,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "number": r"(?<!\d)(?:(?:\d{4}[ -]){3}\d{4}|\d{13,19}|\d{3}-\d{2}-\d{4})(?!\d)",
}
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())
# No entity lacks all of these.
HINT = r"[@\d=:_-]"

# Parts of male, female and family names in Latin and Cyrillic script: beginnings, middles and endings.
NAME_PARTS = {
    "latin": (["Al", "Ber", "Car", "Dor", "El", "Fa", "Gil", "Har", "Jo", "Lu", "Mar", "Ro", "Ste", "Vi"],
              ["ba", "de", "fi", "la", "mi", "no", "ra", "ri", "sa", "ve"],
              (["n", "bert", "mund", "rik", "ton"], ["na", "lia", "line", "rina", "tta"],
               ["berg", "court", "dez", "field", "man", "nski", "relli", "son"])),
    "cyrillic": (["Бо", "Ве", "Га", "Да", "Ле", "Ма", "Ро", "Са", "Та", "Фе"],
                 ["ви", "го", "ди", "ла", "ми", "ре", "ро", "се"],
                 (["слав", "мир", "н"], ["на", "лия", "рина"], ["енко", "дзе", "ных", "швили"])),
}
LETTERS = {r"[0-9]": "0123456789", r"[a-zß-öø-ÿ]": "abcdefghijklmnopqrstuvwxyz", r"[A-ZÀ-ÖØ-Þ]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           r"[а-яё]": "абвгдежзиклмнопрстуфхцчшщыэюя", r"[А-ЯЁ]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"}
ATTEMPTS = 24


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def drawn(digest: Column, at: Column, choices: int) -> Column:
    """A number below ``choices`` from eight hex digits of ``digest``."""
    return F.pmod(F.conv(F.substring(digest, (F.pmod(at, F.lit(57)) + 1).cast("int"), F.lit(8)), 16, 10).cast("long"),
                  F.lit(choices))


def same_format(text: Column, digest: Column, hexadecimal: bool = False) -> Column:
    """Each letter or digit replaced by another of its case and script; marks stay."""
    def changed(char: Column, at: Column) -> Column:
        out = F.when(char.rlike("[0-9a-f]"), F.substring(digest, (F.pmod(at, F.lit(64)) + 1).cast("int"), F.lit(1))) \
            if hexadecimal else F.when(F.lit(False), char)
        for pattern, letters in LETTERS.items():
            out = out.when(char.rlike(pattern),
                           F.substring(F.lit(letters), (drawn(digest, at * 7, len(letters)) + 1).cast("int"), F.lit(1)))
        return out.when(char.rlike(r"\p{L}"), F.lit("x")).otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), changed), "")


def new_name(name: Column, digest: Column, attempt: Column, kind: Column) -> Column:
    """A name of ``name``'s script and of a ``kind``: 0 male, 1 female, 2 family; later attempts are longer."""
    def part(choices: list[str], at: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, choices)), (drawn(digest, at, len(choices)) + 1).cast("int"))

    def built(script: str) -> Column:
        begin, middle, (male, female, family) = NAME_PARTS[script]
        middles = F.transform(F.sequence(F.lit(0), F.floor(attempt / 4).cast("int")), lambda n: part(middle, n * 5 + 11))
        return F.concat(part(begin, F.lit(0)), F.array_join(middles, ""), F.when(kind == 0, part(male, F.lit(40))).when(
            kind == 1, part(female, F.lit(40))).otherwise(part(family, F.lit(40))))

    return F.when(name.rlike("[а-яё]"), built("cyrillic")).otherwise(built("latin"))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The ``attempt``-th candidate surrogate of an entity."""
    def digest_of(part: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), F.lower(part)), 256)

    is_kind = {kind: entity.rlike(f"^(?:{KINDS[kind]})$") for kind in ("email", "ip", "phone")}
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .-])", 0)
    top = F.regexp_extract(entity, r"\.[^.]+$", 0)

    def written(digest: Column) -> Column:
        address = F.array_join(F.transform(F.split(entity, r"\."), lambda _, at: (drawn(digest, at * 9, 254) + 1).cast("string")), ".")
        return (F.when(is_kind["email"], F.concat(same_format(F.substring(entity, F.lit(1), F.length(entity) - F.length(top)), digest), top))
                .when(is_kind["ip"], address)
                .when(is_kind["phone"], F.concat(country, same_format(F.substring(entity, F.length(country) + 1, F.length(entity)), digest)))
                .when(entity.rlike("^[0-9a-f]*[a-f][0-9a-f]*$"), same_format(entity, digest, hexadecimal=True))
                .otherwise(same_format(entity, digest)))

    return bound(digest_of(entity), written)


def replace_names(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Replace each name that follows a title wherever the text has it, and add ``_names``, how many were replaced.

    A given name follows the title's gender; after a title of either it is drawn from both.
    """
    people = F.when(F.col(text).rlike(TITLES), F.regexp_extract_all(F.col(text), F.lit(PERSON), F.lit(0)))

    def names_of(person: Column) -> Column:
        words = F.split(person, " ")
        given = F.when(words[0].rlike(f"^(?:{MALE_TITLES})$"), 0).when(words[0].rlike(f"^(?:{FEMALE_TITLES})$"), 1).otherwise(
            F.pmod(F.hash(words[1]), F.lit(2)))
        return F.flatten(F.transform(F.slice(words, 2, 2), lambda name, at: F.transform(F.split(name, "-"), lambda part: F.struct(
            part.alias("old"), F.when(at < F.size(words) - 2, given).otherwise(2).alias("kind")))))

    found = docs.withColumn("_people", F.flatten(F.transform(F.coalesce(people, F.array().cast("array<string>")), names_of)))
    found = found.withColumn("_words", F.when(F.size("_people") > 0, F.regexp_extract_all(
        F.col(text), F.lit(NAME), F.lit(0))))

    def choose(chosen: Column, name: Column) -> Column:
        def candidate(attempt: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), F.lower(name["old"])), 256)
            return new_name(name["old"], digest, attempt, name["kind"])

        free = F.filter(F.transform(F.sequence(F.lit(0), F.lit(ATTEMPTS - 1)), candidate),
                        lambda new: ~F.exists(chosen, lambda c: c["new"] == new) & ~F.array_contains("_words", new))
        return F.when(F.exists(chosen, lambda c: c["old"] == name["old"]), chosen).otherwise(
            F.concat(chosen, F.array(F.struct(name["old"].alias("old"), F.get(free, F.lit(0)).alias("new")))))

    pairs = F.aggregate("_people", F.array().cast("array<struct<old:string,new:string>>"), choose)
    mapped = found.withColumn("_new", F.when(F.size("_people") > 0, F.map_from_entries(pairs)))
    gaps = F.split(F.col(text), NAME, -1)
    joined = F.array_join(F.zip_with(gaps, F.col("_words"), lambda gap, word: F.concat(
        gap, F.coalesce(F.col("_new")[word], word, F.lit("")))), "")
    return (mapped.withColumn(text, F.when(F.size("_people") > 0, joined).otherwise(F.col(text)))
            .withColumn("_names", F.when(F.size("_people") > 0, F.size(F.filter("_words", lambda w: F.array_contains(
                F.map_keys("_new"), w)))).otherwise(0)).drop("_people", "_words", "_new"))


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace entities in column ``text`` and add ``n_private``, how many were replaced.

    Texts without entities, null ones included, stay as they are. Every entity gets
    its first candidate. Only where two of a text's entities share one, or one is an
    entity itself, are further candidates tried for those entities, so the work grows
    with the number of entities.
    """
    entities = F.when(F.col(text).rlike(HINT), F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0)))
    found = docs.withColumn("_entities", F.coalesce(entities, F.array().cast("array<string>")))
    found = found.withColumn("_first", F.transform("_entities", lambda entity: surrogate(entity, key, F.lit(0))))
    shared = (F.size(F.array_distinct("_first")) < F.size(F.array_distinct("_entities"))) | F.arrays_overlap("_first", "_entities")
    # In order, equal candidates of different entities follow each other, and so do a candidate and an equal entity.
    ordered = F.array_sort(F.concat(F.array_distinct("_entities"), F.transform(
        F.array_distinct("_entities"), lambda entity: surrogate(entity, key, F.lit(0)))))
    found = found.withColumn("_taken", F.when(shared, bound(ordered, lambda names: F.filter(
        names, lambda name, at: name == F.get(names, at + 1)))))

    def choose(chosen: Column, entity: Column) -> Column:
        free = F.filter(F.transform(F.sequence(F.lit(1), F.lit(ATTEMPTS - 1)), lambda n: surrogate(entity, key, n)),
                        lambda s: ~F.exists(chosen, lambda c: c["new"] == s) & ~F.array_contains("_entities", s)
                        & ~F.array_contains("_first", s))
        return F.concat(chosen, F.array(F.struct(entity.alias("old"), F.coalesce(
            F.get(free, F.lit(0)), F.sha2(F.concat(F.lit(key), entity), 256)).alias("new"))))

    blocked = F.array_distinct(F.filter("_entities", lambda entity, at: F.array_contains("_taken", F.get("_first", at))))
    pairs = F.aggregate(blocked, F.array().cast("array<struct<old:string,new:string>>"), choose)
    mapped = found.withColumn("_other", F.when(F.size("_taken") > 0, F.map_from_entries(pairs)))
    gaps = F.split(F.col(text), ENTITY, -1)
    new = F.when(F.col("_other").isNull(), F.col("_first")).otherwise(
        F.transform("_entities", lambda entity, at: F.coalesce(F.col("_other")[entity], F.get("_first", at))))
    joined = F.array_join(F.zip_with(gaps, new, lambda gap, surrogate: F.concat(gap, F.coalesce(surrogate, F.lit("")))), "")
    replaced = mapped.withColumn(text, F.when(F.size("_entities") > 0, joined).otherwise(F.col(text))).drop("_first", "_taken", "_other")
    return (replace_names(replaced, key, text)
            .withColumn("n_private", F.size("_entities") + F.col("_names")).drop("_entities", "_names"))


def documents_without_private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced; a key is drawn if none is given."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return replace_private(docs, key or secrets.token_hex(16))
