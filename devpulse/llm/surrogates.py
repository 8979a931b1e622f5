"""Replacing personal data with surrogates of the same kind.

Emails, payment cards, phone numbers, IP addresses, social security numbers
and titled person names are found by pattern. What a mention refers to, such as a
surname or the digits of a phone number, gets one keyed surrogate for the whole
corpus, and each mention is written with it in its own format. So mentions that
refer to the same thing still do, and a check over all surrogates sees to it that
no two things share one and that none equals one that really occurs. Surrogates keep
the format (punctuation, letter case, country code, a card's check digit) and
names keep title, gender and script.

Null and empty texts stay as they are; texts without personal data are
unchanged. Repeated rows are rewritten alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.expressions import let
from devpulse.runs import stored

_MALE = "Mr\\.|Herr|Monsieur|Señor|господин"
_FEMALE = "Mrs\\.|Ms\\.|Frau|Madame|Señora|госпожа"
#: kind: pattern. The order settles which kind a text that fits several has. Groups that repeat
#: without a limit are possessive: others take a place on the stack for every repetition.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "card": r"(?<![0-9])(?=[0-9])(?:(?:[0-9]{4}[ -]?){3}[0-9]{4}(?:[ -]?[0-9]{1,3})?|[1-9][0-9]{12,18}"
            r"|[1-9][0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}|[1-9][0-9]{3}(?:[ -][0-9]{4}){2}[ -][0-9]{1,3}"
            r"|[1-9][0-9]{3}(?:[ -][0-9]{3}){3}|[1-9][0-9]{5}[ -][0-9]{13})(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])"
             r"|(?<![0-9])(?<![0-9][.,-])(?=[0-9])(?:(?:1[ .-])?[0-9]{3}[ .-][0-9]{3,4}[ .-][0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{3}"
             r"|0[1-9][0-9]{0,3}[ ./-][0-9]{6,8}|0[1-9][0-9]{2,3}[ ./-][0-9]{5}|0[1-9][ -][0-9]{4}[ -][0-9]{4}"
             r"|0[1-9][0-9]{1,3}(?:[ .-][0-9]{3,4}){2}|0[1-9][0-9]{1,3}(?:[ .-][0-9]{2,3}){3,4}"
             r"|0[1-9](?: [0-9]{2}){4}|0[1-9](?:\.[0-9]{2}){4}|0[1-9](?:-[0-9]{2}){4})(?![0-9])",
    "person": rf"(?<!\p{{L}})(?:{_MALE}|{_FEMALE}) \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Kinds whose surrogates keep every character's class, so that a form can run out of free values. After so
#: many attempts the values of such a form are dealt out anew.
BY_FORM, ATTEMPTS = ("email", "phone", "ssn"), 8
#: Shorter numbers are no phone numbers.
LEAST_PHONE_DIGITS = 7

#: Given names by script and gender, and syllables that surnames are made of.
GIVEN = {
    ("latin", "male"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leo", "Marco", "Oscar", "Paul"],
    ("latin", "female"): ["Alma", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Ida", "Laura", "Maria", "Nina", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Олег"],
    ("cyrillic", "female"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Нина", "Ольга"],
}
SYLLABLES = {
    "latin": ["ba", "be", "da", "do", "fe", "ga", "ka", "la", "le", "ma", "mo", "na", "ra", "ro", "sa", "ve"],
    "cyrillic": ["ба", "бе", "да", "до", "га", "ка", "ла", "ле", "ма", "мо", "на", "ра", "ро", "са", "ве", "зо"],
}
ENDINGS = {("latin", "male"): "r", ("latin", "female"): "r", ("cyrillic", "male"): "в", ("cyrillic", "female"): "ва"}
#: Endings of made-up given names, for when the listed ones are taken.
GIVEN_ENDINGS = {("latin", "male"): "us", ("latin", "female"): "lia", ("cyrillic", "male"): "слав", ("cyrillic", "female"): "слава"}


def _pick(seed: Column, place: Column | int, among: int) -> Column:
    """A number below ``among``, the same for the same seed and place."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.pmod(F.xxhash64(seed, place), F.lit(among)).cast("int")


def _same_format(value: Column, seed: Column) -> Column:
    """Digits for digits and letters for letters; all else stays."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: (
        F.when(c.rlike("[0-9]"), _pick(seed, i, 10).cast("string"))
        .when(c.rlike("[a-z]"), F.char(97 + _pick(seed, i, 26)))
        .when(c.rlike("[A-Z]"), F.char(65 + _pick(seed, i, 26))).otherwise(c))), "")


def _shifted(value: Column, seed: Column, keep: Column | int) -> Column:
    """The value with each digit and small letter after the first ``keep`` moved on by a step of its place.

    Different values of one form stay different, and none stays as it is.
    """
    moved = lambda c, i, first, among: F.char(first + F.pmod(F.ascii(c) - first + 1 + _pick(seed, i, among - 1), F.lit(among)))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: (
        F.when(i < keep, c).when(c.rlike("[0-9]"), moved(c, i, 48, 10)).when(c.rlike("[a-z]"), moved(c, i, 97, 26)).otherwise(c))), "")


def _luhn(digits: Column) -> Column:
    """The digits' Luhn sum modulo 10; 0 if the last one is a right check digit."""
    weighed = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), "").cast("array<int>"), weighed),
                       F.lit(0), lambda total, d: total + d) % 10


def _card(digits: Column, seed: Column) -> Column:
    """Another number with the same first digit and a right check digit."""
    drawn = F.concat(F.substr(digits, F.lit(1), F.lit(1)),
                     _same_format(F.substr(digits, F.lit(2), F.length(digits) - 2), seed))
    return let(drawn, lambda d: F.concat(d, F.pmod(-_luhn(F.concat(d, F.lit("0"))), F.lit(10)).cast("string")))


def _made_up(seed: Column, script: str, syllables: Column) -> Column:
    """A capitalised word of so many syllables."""
    among = F.array(*map(F.lit, SYLLABLES[script]))
    return F.initcap(F.array_join(F.transform(
        F.sequence(F.lit(1), syllables), lambda i: F.get(among, _pick(seed, i, len(SYLLABLES[script])))), ""))


def _cyrillic(name: Column) -> Column:
    return name.rlike(r"\p{IsCyrillic}")


def _given(name: Column, gender: str, seed: Column, attempt: Column) -> Column:
    """A given name of the same gender and script: a listed one, in later attempts a made-up one."""
    def of(script: str) -> Column:
        listed = GIVEN[script, gender]
        return F.when(attempt == 0, F.get(F.array(*map(F.lit, listed)), _pick(seed, 0, len(listed)))).otherwise(
            F.concat(_made_up(seed, script, attempt + 1), F.lit(GIVEN_ENDINGS[script, gender])))
    return F.when(_cyrillic(name), of("cyrillic")).otherwise(of("latin"))


def _dealt_anew() -> Column:
    return F.col("kind").isin(*BY_FORM) & (F.col("attempt") == ATTEMPTS)


def surrogate(secret: str) -> Column:
    """The surrogate of the row's ``entity`` under a secret key, another one for each ``attempt``.

    Surnames come without their ending, which depends on the gender. Later
    attempts make longer names. The last attempt of a kind in ``BY_FORM`` moves all
    values of a form on by the same steps.
    """
    kind, entity, attempt = F.col("kind"), F.col("entity"), F.col("attempt")
    seed = F.sha2(F.concat_ws("\n", F.lit(secret), attempt, kind, "scope", entity), 256)
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda _, i: (1 + _pick(seed, i, 254)).cast("string")), ".")
    phone = F.concat(F.substr(entity, F.lit(1), F.col("lead")), _same_format(F.substr(entity, F.col("lead") + 1), seed))
    top = F.regexp_extract(entity, r"\.[a-z0-9-]+$", 0)
    email = F.concat(_same_format(F.substr(entity, F.lit(1), F.length(entity) - F.length(top)), seed), top)
    surname = F.when(_cyrillic(entity), _made_up(seed, "cyrillic", attempt + 3)).otherwise(_made_up(seed, "latin", attempt + 3))
    steps = F.sha2(F.concat_ws("\n", F.lit(secret), kind), 256)
    # Phone numbers keep three digits, which hold any country code; emails their last label.
    again = F.when(kind == "email", F.concat(_shifted(F.substr(entity, F.lit(1), F.length(entity) - F.length(top)), steps, 0), top)).otherwise(
        _shifted(entity, steps, F.when(kind == "phone", 3).otherwise(0)))
    return (
        F.when(_dealt_anew(), again).when(kind == "email", email).when(kind == "card", _card(entity, seed)).when(kind == "ip", octets)
        .when(kind == "phone", phone).when(kind == "surname", surname)
        .when(kind == "male", _given(entity, "male", seed, attempt))
        .when(kind == "female", _given(entity, "female", seed, attempt))
        .otherwise(_same_format(entity, seed))
    )


def _is_male(person: Column) -> Column:
    return person.rlike(f"^(?:{_MALE}) ")


def entities(kind: Column, value: Column) -> Column:
    """What a mention refers to; for a person the surname and, if there is one, the given name.

    ``scope`` is where an entity's surrogate must be unique: given names are
    told apart among people of one surname. ``lead`` is the number of leading
    digits that stay, those of a country code or trunk prefix.
    """
    def entity(kind: Column | str, of: Column, scope: Column | str = "", lead: Column | int = 0) -> Column:
        lit = lambda c: c if isinstance(c, Column) else F.lit(c)
        return F.struct(lit(kind).alias("kind"), lit(scope).alias("scope"), of.alias("entity"), lit(lead).alias("lead"))

    digits = F.regexp_replace(value, "[^0-9]", "")
    words = F.split(value, " ")
    surname = F.element_at(words, -1)
    given = entity(F.when(_is_male(value), "male").otherwise("female"), F.get(words, F.lit(1)), surname)
    lead = F.length(F.regexp_extract(value, r"^\+([0-9]{1,3})(?=[ .(-])|^0", 0)) - value.startswith("+").cast("int")
    return (
        F.when(kind == "person", F.when(F.size(words) > 2, F.array(entity("surname", surname), given))
               .otherwise(F.array(entity("surname", surname))))
        .when(kind == "phone", F.array(entity(kind, digits, lead=F.greatest(lead, F.lit(0)))))
        .when(kind == "card", F.array(entity(kind, card_number(value))))
        .otherwise(F.array(entity(kind, F.lower(value))))
    )


def written_like(kind: Column, value: Column, new: Column) -> Column:
    """The surrogates ``new`` of a mention's entities in the format of the mention."""
    first = F.get(new, F.lit(0))
    ending = F.lit(None).cast("string")
    for (script, gender), end in ENDINGS.items():
        fits = (_cyrillic(first) == (script == "cyrillic")) & (_is_male(value) == (gender == "male"))
        ending = F.when(fits, end).otherwise(ending)
    person = F.concat_ws(" ", F.get(F.split(value, " "), F.lit(0)), F.get(new, F.lit(1)), F.concat(first, ending))
    characters = F.split(value, "")
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^0-9]", ""))
    number = F.array_join(F.transform(characters, lambda c, i: F.when(
        c.rlike("[0-9]") & (place(i) <= F.length(first)), F.substr(first, place(i), F.lit(1))).otherwise(c)), "")
    cased = let(F.split(first, ""), lambda new: F.array_join(F.transform(
        characters, lambda c, i: F.when(c.rlike("[A-Z]"), F.upper(F.get(new, i))).otherwise(F.get(new, i))), ""))
    return (
        F.when(kind == "person", person).when(kind.isin("card", "phone"), number)
        .when((kind == "email") & value.rlike("[A-Z]"), cased).otherwise(first)
    )


def card_number(value: Column) -> Column:
    """The digits of a payment card; null if it can't be one.

    Four groups of four digits count as they are, also before another number;
    any other form needs a right check digit.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(_luhn(digits) == 0, digits).when(
        value.rlike(r"^(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])"), F.substr(digits, F.lit(1), F.lit(16)))


def kind_of(value: Column) -> Column:
    """Which pattern a found value fits; null for long numbers that are no payment card, and for short ones."""
    out = F.lit(None).cast("string")
    also = {"card": card_number(value).isNotNull(),
            "phone": F.length(F.regexp_replace(value, "[^0-9]", "")) >= LEAST_PHONE_DIGITS}
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(rf"^(?:{pattern})$") & also.get(kind, F.lit(True)), kind).otherwise(out)
    return out


def assign_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """A surrogate for each distinct ``value`` that is personal data.

    Entities whose surrogate is taken, or is itself an entity, try again until
    no two share one. The least entity among those that share one keeps it.
    Where a form has too few values left, all its entities get each other's
    values or free ones, by steps that keep them apart.
    """
    mentions = stored(
        values.select("value").distinct().withColumn("kind", kind_of(F.col("value"))).filter("kind is not null")
        .select("value", F.col("kind").alias("_kind"), F.posexplode(entities(F.col("kind"), F.col("value"))).alias("_place", "_of"))
        .select("value", "_kind", "_place", "_of.*"),
        "mentions")
    drawn = lambda df: stored(df.withColumn("surrogate", surrogate(secret)), "surrogates")
    table = drawn(mentions.groupBy("kind", "scope", "entity").agg(F.max("lead").alias("lead")).withColumn("attempt", F.lit(0)))
    taken = ["kind", "scope", "surrogate"]
    form = F.when(F.col("kind") == "phone", F.length("entity").cast("string")).otherwise(
        F.regexp_replace(F.regexp_replace("entity", "[0-9]", "0"), "[a-z]", "a")).alias("form")
    while True:
        owners = table.groupBy(taken).agg(F.min("entity").alias("_owner"))
        real = table.select("kind", "scope", F.when(F.col("kind") == "surname", F.regexp_replace("entity", "(?:r|ва?)$", ""))
                            .otherwise(F.col("entity")).alias("surrogate"), F.lit(True).alias("_real")).distinct()
        checked = table.join(owners, taken).join(real, taken, "left").withColumn(
            "_again", ~_dealt_anew() & ((F.col("entity") != F.col("_owner")) | F.coalesce("_real", F.lit(False))))
        if checked.filter("_again").isEmpty():
            break
        tried = checked.select("kind", "entity", "scope", "lead", (F.col("attempt") + F.col("_again").cast("int")).alias("attempt"), form)
        full = tried.filter(_dealt_anew()).select("kind", "form", F.lit(ATTEMPTS).alias("_full")).distinct()
        table = drawn(tried.join(full, ["kind", "form"], "left").withColumn("attempt", F.coalesce("_full", "attempt")).drop("_full", "form"))
    new = F.transform(F.sort_array(F.collect_list(F.struct("_place", "surrogate"))), lambda s: s["surrogate"])
    return (
        mentions.drop("lead").join(table, ["kind", "scope", "entity"]).groupBy("value", "_kind").agg(new.alias("_new"))
        .select("value", written_like(F.col("_kind"), F.col("value"), F.col("_new")).alias("surrogate"))
    )


def replace_personal_data(
    docs: DataFrame, secret: str, *, text: str = "text", replaced: str = "n_replaced",
) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``replaced``.

    Only texts that hold personal data are shuffled, to meet their surrogates;
    the others pass through.
    """
    has = F.coalesce(F.col(text).rlike(ANY), F.lit(False))
    content = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))
    rich = docs.filter(has).withColumn("_content", content)
    found = (
        rich.select("_content", F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("_values"))
        .dropDuplicates(["_content"]).select("_content", F.posexplode("_values").alias("_place", "value"))
    )
    found = stored(found, "personal-data")
    new = found.join(assign_surrogates(found, secret), "value", "left").groupBy("_content").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_place", F.coalesce("surrogate", "value").alias("new")))),
                    lambda s: s["new"]).alias("_new"), F.count("surrogate").cast("int").alias("_count"))
    gaps = F.split(text, ANY, -1)
    rewritten = F.array_join(F.transform(gaps, lambda gap, i: F.concat(
        gap, F.coalesce(F.get("_new", i), F.lit("")))), "")
    return (
        rich.join(new, "_content").withColumn(text, rewritten).withColumn(replaced, F.col("_count"))
        .drop("_content", "_new", "_count").unionByName(docs.filter(~has).withColumn(replaced, F.lit(0)))
    )
