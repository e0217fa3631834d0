"""Personal data replaced by surrogates of the same kind.

E-mail addresses, phone numbers, IP addresses, payment card numbers and names after
a title are found by pattern. Each gets a keyed surrogate: digits for digits in the
written format, a name of the same gender and script. The same entity gets the same
surrogate wherever and however it is written, and different entities get different
ones: surrogates that collide are drawn again.

Within a document, a person named after a title is one entity with their surname
alone and with their names without a title, and all of these are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.store import stored

WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "госпожа")
MEN = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "господин")

# Repeats are possessive (++): a long run of letters is then read once and without recursion.
#: An address starts where its run of characters does, or after the mention before it.
EMAIL = r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
ADDRESS = r"(?<![\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{2,4}[ .-]\d{2,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?<![\p{N}.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
#: The groups in which card numbers are written: 16, 15 or 14 digits, the 19 of some issuers, or unbroken.
CARD_GROUPS = (
    r"(?:(?:5[06-8]|6\d)\d\d(?:[ -]\d{4}){3}[ -]\d{3}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?![\p{L}\p{N}_-])"
)
#: Other groupings count too, unless a number only stands before a card's.
CARD = rf"(?<![\p{{L}}\p{{N}}_.-])(?:{CARD_GROUPS}|(?!\d+[ -]{CARD_GROUPS})\d(?:[ -]?\d){{12,18}}(?![\p{{L}}\p{{N}}_-]))"
#: Hyphens and apostrophes belong to a name, a possessive s doesn't.
NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?![sS](?!\p{L})))++"
CAPITALS = r"\p{Lu}(?:\p{Lu}|['’-](?=\p{Lu})(?!S(?!\p{L})))++(?!\p{L})"
TITLES, TITLES_IN_CAPITALS = "|".join(WOMEN + MEN), "|".join(sorted({title.upper() for title in WOMEN + MEN}))
TITLE = rf"^(?:{TITLES}|{TITLES_IN_CAPITALS})\.? "
PERSON = rf"(?<!\p{{L}})(?:(?:{TITLES})\.? {NAME}(?: {NAME})?|(?:{TITLES_IN_CAPITALS})\.? {CAPITALS}(?: {CAPITALS})?)"
PATTERN = "|".join((EMAIL, ADDRESS, PHONE, CARD, PERSON))

#: First names and the syllables of last names, by script and gender.
NAMES = {
    "latin": {
        "f": "Ada Clara Dora Elsa Flora Greta Hanna Ida Julia Karla Laura Maria Nora Olga Paula Rosa".split(),
        "m": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Max Oscar Paul Simon".split(),
        "last": "ba de fi go ka le mi no pa re si to va we xi zu".split(),
    },
    "cyrillic": {
        "f": "Алла Анна Вера Дарья Ева Зоя Инна Ирина Кира Лидия Майя Мария Нина Ольга Раиса Софья".split(),
        "m": "Адам Антон Борис Вадим Глеб Денис Егор Иван Игорь Кирилл Лев Марк Олег Павел Роман Юрий".split(),
        "last": "ба ве га ди жу за ки ло ма не по ра со ту фи ча".split(),
    },
}
#: Draws after which the surrogates of a kind must have run out.
MOST_DRAWS = 40


def kind(mention: Column) -> Column:
    """email, address, phone, card or person."""
    digits = F.length(F.regexp_replace(mention, r"\D", ""))
    return (
        F.when(F.contains(mention, F.lit("@")), "email")
        .when(mention.rlike(r"^\p{L}"), "person")
        .when(mention.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "address")
        .when(mention.rlike(r"^[+(]") | (digits < 13), "phone")
        .otherwise("card")
    )


def entity(mention: Column) -> Column:
    """What a mention names, however it is written: bare digits, lower-cased address, or gender and lower-cased name.

    The gender is f, m, or n for a name without a title.
    """
    women = [title.upper() for title in WOMEN]
    gender = F.when(~mention.rlike(TITLE), "n ").when(F.upper(F.regexp_extract(mention, r"^\p{L}+", 0)).isin(*women), "f ").otherwise("m ")
    name = F.concat(gender, F.lower(F.regexp_replace(mention, TITLE, "")))
    of_kind = kind(mention)
    return (
        F.when(of_kind == "email", F.lower(mention))
        .when(of_kind == "person", name)
        .when(of_kind == "address", mention)
        .otherwise(F.regexp_replace(mention, r"\D", ""))
    )


def pattern_for(text: Column) -> Column:
    """``PATTERN``, and the names of the persons that ``text`` names after a title, wherever they stand without one."""
    names = F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), lambda mention: F.regexp_replace(mention, TITLE, ""))
    parts = F.flatten(F.transform(names, lambda name: F.split(name, " ")))
    full = F.filter(names, lambda name: F.contains(name, F.lit(" ")))
    either = F.array_join(F.array_distinct(F.concat(full, parts)), "|")
    untitled = F.concat(F.lit(PATTERN + r"|(?<!\p{L})(?=\p{Lu})(?iu:"), either, F.lit(r")(?!\p{L})"))
    return F.when(text.rlike(PERSON), untitled).otherwise(PATTERN)


def link_persons(found: DataFrame) -> DataFrame:
    """``found`` (text_key, at, entity, ...) with one entity for all mentions of a person in a text.

    A surname, or else a first name, stands for the first full name that has it, after a
    title only for one of the same gender.
    """
    name, gender = F.substring("entity", 3, 1 << 20), F.substring("entity", 1, 2)
    first, last = F.regexp_extract(name, "^[^ ]+", 0), F.regexp_extract(name, "[^ ]+$", 0)

    def form(start: Column, rest: Column, rank: int) -> Column:
        return F.struct(F.concat(start, rest).alias("form"), F.lit(rank).alias("rank"))

    untitled = F.lit("n ")
    of_full = F.array(
        form(untitled, name, 0), form(gender, last, 0), form(untitled, last, 0), form(gender, first, 1), form(untitled, first, 1)
    )
    forms = F.when(F.contains(name, F.lit(" ")), of_full).otherwise(F.array(form(untitled, name, 2)))
    titled = found.where((F.col("kind") == "person") & ~F.col("entity").startswith("n "))
    links = titled.select("text_key", "at", F.col("entity").alias("person"), F.inline(forms))
    links = links.groupBy("text_key", F.col("form").alias("entity")).agg(F.min_by("person", F.struct("rank", "at")).alias("person"))
    linked = found.join(links, ["text_key", "entity"], "left")
    return linked.withColumn("entity", F.coalesce("person", "entity")).drop("person")


def draw(of_kind: Column, value: Column, secret: str, attempt: int) -> Column:
    """The surrogate of an entity at this attempt."""
    seed = F.sha2(F.concat_ws("\n", F.lit(secret), of_kind, value, F.lit(str(attempt))), 256)

    def number(at: int, below: int) -> Column:
        return F.conv(F.substring(seed, at, 6), 16, 10).cast("bigint") % below

    digits = F.translate(seed, "abcdef", "012345")
    # the first digits of a phone number or card tell its country or issuer
    same_length = F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(2), F.length(value) - 1))
    octets = F.concat_ws(".", number(1, 223) + 1, number(9, 256), number(17, 256), number(25, 254) + 1)
    email = F.concat(F.lit("user"), F.substring(seed, 1, 12), F.lit("@example.com"))

    def full_name(script: str) -> Column:
        lists = NAMES[script]
        first = F.when(value.startswith("f "), F.get(F.lit(lists["f"]), number(1, 16).cast("int"))).otherwise(
            F.get(F.lit(lists["m"]), number(1, 16).cast("int"))
        )
        syllables = [F.get(F.lit(lists["last"]), number(7 + 6 * k, 16).cast("int")) for k in range(4 + attempt // 8)]
        last = F.initcap(F.concat(*syllables))
        return F.when(F.contains(F.substring(value, 3, 1 << 20), F.lit(" ")), F.concat_ws(" ", first, last)).otherwise(last)

    person = F.when(value.rlike(r"\p{IsCyrillic}"), full_name("cyrillic")).otherwise(full_name("latin"))
    return F.when(of_kind == "email", email).when(of_kind == "person", person).when(of_kind == "address", octets).otherwise(same_length)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, entity, surrogate): a different surrogate for each row of ``entities`` (kind, entity), none of them an entity itself.

    Persons get different surnames, as these also stand alone.
    """
    taken = stored(entities.select("kind", F.regexp_replace("entity", "^.* ", "").alias("name")).distinct(), "names-taken")
    waiting, done = entities, []
    for attempt in range(MOST_DRAWS):
        drawn = stored(waiting.withColumn("surrogate", draw(F.col("kind"), F.col("entity"), secret, attempt)), "drawn")
        # of the entities that draw the same, the first keeps it
        first = drawn.groupBy("kind", F.regexp_replace(F.lower("surrogate"), "^.* ", "").alias("name")).agg(F.min("entity").alias("entity"))
        free = stored(first.join(taken, ["kind", "name"], "left_anti"), "surrogates")
        done.append(drawn.join(free.select("kind", "entity"), ["kind", "entity"], "left_semi"))
        waiting = drawn.join(free, ["kind", "entity"], "left_anti").select("kind", "entity")
        taken = taken.union(free.select("kind", "name"))
        if waiting.isEmpty():
            break
    else:
        raise ValueError("no surrogates are left")
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def written_like(mention: Column, named: Column, surrogate: Column) -> Column:
    """The surrogate of the entity ``named`` in the mention's format: its title, names and capitals, or its signs between the digits."""
    of_kind = kind(mention)
    title = F.regexp_extract(mention, TITLE, 0)
    rest = F.regexp_replace(mention, TITLE, "")
    surname = F.regexp_extract(surrogate, "[^ ]+$", 0)
    part = (
        F.when(F.contains(rest, F.lit(" ")), surrogate)
        .when(F.endswith(named, F.concat(F.lit(" "), F.lower(rest))), surname)
        .otherwise(F.regexp_extract(surrogate, "^[^ ]+", 0))
    )
    person = F.concat(title, F.when(rest == F.upper(rest), F.upper(part)).otherwise(part))
    signs = F.split(mention, r"\d", -1)  # what stands before, between and after the digits
    digits = F.concat(F.split(surrogate, ""), F.array(F.lit("")))
    mixed = F.array_join(F.transform(signs, lambda sign, k: F.concat(sign, F.coalesce(F.get(digits, k), F.lit("")))), "")
    return F.when(of_kind == "person", person).when(of_kind.isin("email", "address"), surrogate).otherwise(mixed)


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``, the number of mentions.

    ``secret`` decides the surrogates; keep it to get the same ones again for the same
    corpus. Null and empty texts stay as they are, with 0 mentions. Repeated rows are
    kept. A column called replaced is overwritten.
    """
    docs = docs.drop("replaced")
    names = docs.columns
    mentions = F.coalesce(F.regexp_extract_all("text", pattern_for(F.col("text")), F.lit(0)), F.array().cast("array<string>"))
    held = docs.where(F.col("text").rlike(PATTERN))
    key = F.xxhash64("text")
    found = held.select(key.alias("text_key"), F.posexplode(mentions).alias("at", "mention")).distinct()
    found = stored(found.withColumns({"kind": kind(F.col("mention")), "entity": entity(F.col("mention"))}), "mentions")
    found = stored(link_persons(found), "linked-mentions")
    surrogates = assign_surrogates(found.select("kind", "entity").distinct(), secret)
    new = found.join(surrogates, ["kind", "entity"]).select(
        "text_key", F.struct("at", written_like(F.col("mention"), F.col("entity"), F.col("surrogate")).alias("new")).alias("one")
    )
    new = new.groupBy(F.col("text_key").alias("__text_key")).agg(F.sort_array(F.collect_list("one")).alias("__new"))
    new = stored(new, "replacements")
    between = F.split("text", pattern_for(F.col("text")), -1)
    text = F.array_join(F.transform(between, lambda part, k: F.concat(part, F.coalesce(F.get("__new", k)["new"], F.lit("")))), "")
    changed = held.withColumn("__text_key", key).join(new, "__text_key").withColumns({"replaced": F.size("__new"), "text": text})
    untouched = docs.where(~F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))).withColumn("replaced", F.lit(0))
    return untouched.select(*names, "replaced").union(changed.select(*names, "replaced"))
