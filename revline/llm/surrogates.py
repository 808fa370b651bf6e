"""Replacing personal data and secrets with consistent surrogates.

Found in whole texts: e-mail addresses, phone numbers, card numbers, bank accounts (IBAN), US social
security numbers, IP addresses, values of passwords, tokens and keys, and the names of people after a form of
address.  Digits without separators are a card number only with a valid check digit, else they stay.  Each is replaced by
a made-up value of the same type, derived from a secret key:

* letters stay letters of the same alphabet and case, digits stay digits, marks stay in place;
* a card keeps its issuer's digit and an account its country, both with valid check digits; an address has valid parts;
* a name fits the gender of the form of address and the script it is written in.

Names keep all their parts together: several given names, initials, hyphens, apostrophes, particles.
Given and family names have surrogates of their own, so "Mr John Smith", "Mr Smith" and a mere
"Smith" elsewhere in the same text still share a family name.

The same entity gets the same surrogate everywhere, however it is written (e-mails in any case,
numbers with any separators, names after any form of address of the same gender).  Two entities never share a surrogate, and no surrogate is
an entity of the corpus: each candidate is checked against all others, and one that is taken is
derived anew from the next attempt.  Later attempts lengthen e-mail addresses and secrets, so those with few or
no others of their form (a password of six digits, or of asterisks) get one too.

Texts without such data come back unchanged; a null text stays null.  Repeated rows are replaced
alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.llm.common import free_name, let, stored

MALE = "Mr|Herr|Señor|Monsieur|господин"
FEMALE = "Mrs|Ms|Frau|Señora|Madame|госпожа"
RANK = "Dr|Prof|Professor|Doctor|доктор|профессор"
TITLE = rf"(?:(?:{MALE}|{FEMALE}|{RANK})\b\.? )(?:(?:{RANK})\b\.? ){{0,5}}+"
WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
PARTICLE = "von|van|der|den|de|del|della|di|da|dos|la|le|du|zu|ten|ter|bin|al"
NAME = rf"\b{TITLE}(?:(?:(?:\p{{Lu}}\.)++|(?:{PARTICLE})\b|{WORD}) ){{0,8}}{WORD}"
# Ten digits in threes and fours, perhaps after a country code.
SHORT_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?:\+?1)?[2-9]\d{2}[2-9]\d{6}(?!\d)"
HEX = "[0-9a-fA-F]"
# Every pattern begins where no earlier character could belong to it, so a long word is read once.  Groups that repeat
# without a bound never give back what they matched: a long text would need a call for each repetition.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "card": r"(?<![\p{N}.-])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"
            r"|3[0689]\d{2}[ -]?\d{6}[ -]?\d{4}|4\d{12})(?!\d)",
    "phone": rf"(?<![\p{{N}}.+(-])(?:{SHORT_PHONE}|\+\d(?:[ ./-]?\(?\d\)?){{7,14}}(?!\d))",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}"
            r"(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}.-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\p{L}\p{N}]|-\d)",
    # Global, private and link-local addresses, in full or with a gap.
    "ipv6": rf"(?<![\p{{L}}\p{{N}}.:])(?:[23]{HEX}{{3}}|[fF](?:[cCdD]{HEX}{{2}}|[eE]80))(?:(?::{HEX}{{1,4}}){{7}}"
            rf"|(?::{HEX}{{1,4}}){{0,6}}::(?:{HEX}{{1,4}}(?::{HEX}{{1,4}}){{0,5}})?)(?![\p{{L}}\p{{N}}:])",
    "ip": r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "secret": r"\b(?i:password|passwd|token|secret|api_?key)\s?[=:]\s?\"?[^\s\"]{6,}|\bAKIA[0-9A-Z]{16}\b",
    "name": NAME,
}
ANY = "|".join(PATTERNS.values())
BEFORE_SECRET = r"^(?i:password|passwd|token|secret|api_?key)\s?[=:]\s?\"?|^AKIA"

GIVEN = {  # by script and gender
    "latin": {"male": "Adrian Bruno Carl David Emil Felix Gustav Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul".split(),
              "female": "Alma Bella Clara Diana Emma Flora Greta Helena Irene Julia Klara Laura Maria Nora Olivia Paula".split()},
    "cyrillic": {"male": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
                 "female": "Анна Вера Галина Дарья Елена Жанна Ирина Ксения Лидия Мария Нина Ольга Полина Раиса Софья Юлия".split()},
}
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]
SCRIPTS = [r"\d", r"[\p{Ll}&&\p{IsLatin}]", r"[\p{L}&&\p{IsLatin}]", r"[\p{Ll}&&\p{IsCyrillic}]", r"[\p{L}&&\p{IsCyrillic}]",
           r"[\p{Ll}&&\p{IsGreek}]", r"[\p{L}&&\p{IsGreek}]"]


def _kind(found: Column) -> Column:
    """Which pattern an occurrence belongs to; ``number`` if it only looks like a card."""
    kind = F.lit("name")
    for name in ("ip", "ipv6", "ssn", "iban", "phone", "card", "email", "secret"):
        kind = F.when(found.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return F.when((kind == "card") & found.rlike(r"^\d+$") & ~F.call_function("luhn_check", found), "number").otherwise(kind)


def _family(name: Column) -> Column:
    """The last word of a name."""
    return F.regexp_extract(name, r"\S+$", 0)


def _families(found: Column) -> Column:
    """The family names among a text's occurrences as alternatives of a pattern, longest first; null if there are none."""
    names = F.array_distinct(F.transform(F.filter(found, lambda f: f.rlike(f"^{NAME}$")), _family))
    by_length = F.transform(F.reverse(F.array_sort(F.transform(names, lambda n: F.struct(F.length(n), n.alias("n"))))), lambda s: s["n"])
    return F.when(F.size(names) > 0, F.array_join(by_length, "|"))


def _with_families(families: Column) -> Column:
    """The pattern of everything to replace in a text that has these family names."""
    return F.concat(F.lit(ANY + r"|(?<![\p{L}\p{M}\p{N}])(?:"), families, F.lit(r")(?![\p{L}\p{M}\p{N}])"))


def _gender(name: Column, others: Column) -> Column:
    """``f`` or ``m``, by the form of address, or else by that of the same family name among ``others``."""
    gendered = rf"^(?:{MALE}|{FEMALE})\b"
    known = F.get(F.filter(others, lambda o: o.rlike(gendered) & (_family(o) == _family(name))), F.lit(0))
    return F.when(F.when(name.rlike(gendered), name).otherwise(known).rlike(rf"^(?:{FEMALE})\b"), "f ").otherwise(F.lit("m "))


def _given(name: Column) -> Column:
    """The given names and initials of a name, in lower case; null if there are none."""
    inner = F.regexp_replace(F.regexp_replace(name, rf"^{TITLE}", ""), r"\S+$", "")
    given = F.trim(F.regexp_replace(inner, rf"\b(?:{PARTICLE}) ", ""))
    return F.when(given != "", F.lower(given))


def _entity(kind: Column, found: Column, gender: Column) -> Column:
    """What stays the same however an entity is written; of a name, the family name."""
    digits = F.regexp_replace(found, r"\D", "")
    phone = F.when(found.rlike(f"^(?:{SHORT_PHONE})$"), F.right(digits, F.lit(10))).otherwise(F.concat(F.lit("+"), digits))
    return (F.when(kind == "phone", phone).when(kind.isin("card", "ssn"), digits).when(kind == "ip", found)
            .when(kind == "iban", F.replace(found, F.lit(" ")))
            .when(kind == "secret", F.regexp_replace(found, BEFORE_SECRET, ""))
            .when(kind == "name", F.concat(gender, F.lower(_family(found)))).otherwise(F.lower(found)))


def _draw(seed: Column, place: Column, n: Column | int) -> Column:
    """A number below ``n`` for each place of an entity, unpredictable without the key."""
    return F.pmod(F.xxhash64(seed, place), F.lit(n) if isinstance(n, int) else n).cast("int")


def _scramble(text: Column, seed: Column) -> Column:
    """``text`` with every letter and digit replaced by another of its alphabet."""

    def one(c: Column, i: Column) -> Column:
        new = c
        for letters, script in reversed(list(zip(ALPHABETS, SCRIPTS))):
            new = F.when(c.rlike(script), F.substring(F.lit(letters), _draw(seed, i, len(letters)) + 1, F.lit(1))).otherwise(new)
        return new

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _check_digit(body: Column) -> Column:
    """The digit that makes a card number of ``body`` and it valid."""
    doubled = F.transform(F.reverse(F.split(body, "")), lambda c, i: F.when(
        i % 2 == 0, F.get(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), c.cast("int"))).otherwise(c.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _account(country: Column, body: Column) -> Column:
    """A bank account of ``country`` with its two check digits: letters count from 10, and the whole leaves 1 modulo 97."""
    rest = F.aggregate(F.split(F.concat(body, country, F.lit("00")), ""), F.lit(0), lambda a, c: F.when(
        c.rlike(r"\d"), (a * 10 + c.cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), body)


def _name(kind: Column, entity: Column, seed: Column, attempt: int) -> Column:
    """A given or a family name; later attempts at a given name are double names."""
    female = entity.startswith("f ")
    cyrillic = entity.rlike(r"\p{IsCyrillic}")

    def pick(names: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, names)), _draw(seed, F.lit(0), len(names)))

    given = F.when(cyrillic, F.when(female, pick(GIVEN["cyrillic"]["female"])).otherwise(pick(GIVEN["cyrillic"]["male"]))) \
        .otherwise(F.when(female, pick(GIVEN["latin"]["female"])).otherwise(pick(GIVEN["latin"]["male"])))
    ends = F.when(cyrillic, F.when(female, "ова").otherwise("ов")).otherwise(F.lit("er"))
    family = F.initcap(F.concat(_scramble(F.when(cyrillic, "банокир").otherwise(F.lit("lanomir")), seed), ends))
    return F.when(kind == "name", family).otherwise(F.concat_ws("-", given, family) if attempt else given)


def _candidate(key: str, attempt: int) -> Column:
    """The surrogate of ``kind, entity`` at an attempt, in the entity's own plain form."""
    kind, entity = F.col("kind"), F.col("entity")
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, F.lit(str(attempt))), 256)
    mixed = _scramble(entity, seed)
    body = F.concat(F.left(entity, F.lit(1)), F.substring(mixed, F.lit(2), F.length(entity) - 2))
    abroad = F.concat(F.left(entity, F.lit(3)), F.substring(mixed, F.lit(4), F.length(entity)))  # keeps the country
    octets = F.concat_ws(".", *((_draw(seed, F.lit(i), 254) + 1).cast("string") for i in range(4)))
    security = F.concat(*(F.lpad((_draw(seed, F.lit(i), n) + 1).cast("string"), width, "0") for i, (n, width) in enumerate([(665, 3), (99, 2), (9999, 4)])))
    groups = F.transform(F.sequence(F.lit(1), F.when(entity.contains("::"), 4).otherwise(7)), lambda i: F.lower(F.hex(_draw(seed, i, 65535) + 1)))
    address = F.concat(F.left(entity, F.lit(4)), F.when(entity.contains("::"), "::").otherwise(F.lit(":")), F.array_join(groups, ":"))
    ending = F.regexp_extract(entity, r"\.[^.]+$", 0)
    longer = _scramble(F.lit("x" * (attempt // 3)), F.reverse(seed))
    email = F.concat(longer, mixed)
    email = F.concat(F.left(email, F.length(email) - F.length(ending)), ending)
    return (F.when(kind == "card", F.concat(body, _check_digit(body))).when(kind == "ip", octets)
            .when(kind == "iban", _account(F.left(entity, F.lit(2)), F.substring(mixed, F.lit(5), F.length(entity))))
            .when(kind == "ssn", security).when(kind == "ipv6", address)
            .when(kind == "email", email).when(kind.isin("name", "given"), _name(kind, entity, seed, attempt))
            .when((kind == "phone") & entity.startswith("+"), abroad)
            .when(kind == "secret", F.concat(mixed, longer)).otherwise(mixed))


def assign_surrogates(entities: DataFrame, key: str, attempts: int = 50) -> DataFrame:
    """``kind, entity, surrogate`` for distinct ``kind, entity``, no surrogate twice and none an entity itself."""
    entities = stored(entities.select("kind", "entity").distinct(), "entities")
    person = F.initcap(F.substring("entity", F.lit(3), F.length("entity")))
    real = entities.select("kind", F.when(F.col("kind").isin("name", "given"), person).otherwise(F.col("entity")).alias("surrogate"))
    waiting, done = entities, None
    for attempt in range(attempts):
        tried = waiting.withColumn("surrogate", _candidate(key, attempt)).join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            tried = tried.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = tried.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).select("kind", "entity", "surrogate")
        done = stored(won if done is None else done.unionByName(won), "surrogates")
        waiting = stored(waiting.join(done, ["kind", "entity"], "left_anti"), "entities")
        if waiting.isEmpty():
            return done
    raise ValueError(f"no free surrogate after {attempts} attempts, for example for a {waiting.first().kind}")


def _as_written(found: Column, kind: Column, surrogate: Column, given: Column) -> Column:
    """The surrogate in the form in which the entity was written; ``given`` is that of a given name, or null."""

    def filled(mark: str) -> Column:
        """``found`` with its characters other than ``mark`` taken from the surrogate, from the right."""

        def one(c: Column, i: Column) -> Column:
            left = F.length(F.regexp_replace(F.substring(found, i + 1, F.length(found)), mark, ""))
            at = F.length(surrogate) - left + 1
            return F.when(~c.rlike(mark) & (at > 0), F.substring(surrogate, at, F.lit(1))).otherwise(c)

        return F.array_join(F.transform(F.split(found, ""), one), "")

    upper = (F.upper(found) == found) & (F.lower(found) != found)
    title = F.regexp_extract(found, rf"^{TITLE}", 0)
    words = F.when(kind == "name", F.concat(title, F.concat_ws(" ", given, surrogate))).otherwise(surrogate)
    return (F.when(kind.isin("phone", "card", "ssn"), filled(r"\D")).when(kind == "iban", filled(" "))
            .when(kind == "secret", F.concat(F.regexp_extract(found, BEFORE_SECRET, 0), surrogate))
            .otherwise(F.when(upper, F.upper(words)).otherwise(words)))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, how many it holds.

    Only occurrences are shuffled and joined with their surrogates; a text is matched with its
    own replacements by id and hash, and put together again from the pieces between them.
    """
    pieces_id, pieces_hash, new, n, names, count = (
        free_name(docs, c) for c in ("of_doc", "of_text", "replacements", "n_replaced", "families", "n_found"))

    def occurrences(every: Column) -> Column:
        def with_names(families: Column) -> Column:
            # Only texts with names hand their occurrences on, to tell who is meant.
            others = F.when(families.isNotNull(), F.filter(every, lambda f: f.rlike(f"^{NAME}$")))
            found = F.when(families.isNull(), every).otherwise(F.regexp_extract_all("text", _with_families(families), F.lit(0)))
            return F.struct(families.alias("families"), others.alias("others"), found.alias("found"))

        return let(_families(every), with_names)

    # An outer explode, as the optimizer would search every text again to leave out the empty arrays of a plain one.
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        let(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), occurrences).alias("in_text"))
    found = found.select("doc_id", "text_hash", "in_text.families", "in_text.others",
                         F.posexplode_outer("in_text.found").alias("pos", "found")).filter(F.col("found").isNotNull())
    found = found.withColumn("kind", _kind(F.col("found")))
    gender = _gender(F.col("found"), F.col("others"))
    given = F.when(F.col("kind") == "name", F.concat(gender, _given(F.col("found"))))
    found = found.withColumn("entity", _entity(F.col("kind"), F.col("found"), gender)).withColumn("given", given).drop("others")
    found = stored(found, "occurrences")
    full = found.filter(F.col("given").isNotNull())
    private = F.col("kind") != "number"
    surrogates = assign_surrogates(found.filter(private).select("kind", "entity").union(full.select(F.lit("given"), "given")), key)
    first_names = surrogates.filter(F.col("kind") == "given").select(F.col("entity").alias("given"), F.col("surrogate").alias("new_given"))
    whole = full.join(first_names, "given").unionByName(
        found.filter(F.col("given").isNull() & private).withColumn("new_given", F.lit(None).cast("string")))
    written = _as_written(F.col("found"), F.col("kind"), F.col("surrogate"), F.col("new_given"))
    keys = ["doc_id", "text_hash", "families"]
    written = whole.join(surrogates, ["kind", "entity"]).select(*keys, F.struct("pos", written.alias("new"), F.lit(1).alias("private")).alias("new"))
    written = written.unionByName(found.filter(~private).select(*keys, F.struct("pos", F.col("found").alias("new"), F.lit(0).alias("private")).alias("new")))
    by_text = written.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("new")).alias("new"), F.max("families").alias(names)).select(
        F.col("doc_id").alias(pieces_id), F.col("text_hash").alias(pieces_hash), F.col("new.new").alias(new), names,
        F.size(F.filter("new.private", lambda p: p == 1)).alias(count)).filter(F.col(count) > 0)
    same = F.col("doc_id").eqNullSafe(F.col(pieces_id)) & (F.xxhash64("text") == F.col(pieces_hash))
    # Texts are shuffled at every size, so that the plan that works on a sample is the one that runs.
    joined = docs.join(stored(by_text, "replacements").hint("merge"), same, "left")
    between = F.when(F.col(names).isNull(), F.split("text", ANY, -1)).otherwise(F.split("text", _with_families(F.col(names)), -1))
    text = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    own = [F.when(F.col(new).isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*own, F.coalesce(count, F.lit(0)).alias(n))
