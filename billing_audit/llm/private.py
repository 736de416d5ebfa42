"""Replacing personal data and secrets by surrogates that keep texts natural.

Found are e-mail addresses, IPv4 addresses, payment card, phone, bank account (IBAN) and social security numbers, access
keys, and names that follow a title.  A name found once is replaced wherever it stands in its document as a capitalised
word, with or without a title, even where the same word means something else.  Each entity gets a surrogate of its own
type, drawn by a secret key:

* numbers keep their punctuation, cards also their first digit and a valid check digit, phones their first digit;
* letters stay letters and digits stay digits in addresses and keys; an e-mail address keeps its top-level domain;
* given names keep the gender that the title tells, and names keep their script (Latin or Cyrillic); upper case stays.
  "Dr. Ann Field" takes its gender from "Mrs. Ann Field" if the document has both, else it gets a neutral name.

One entity has one surrogate in the whole corpus, however it is written ("Mr. Stone" and "Mr. Paul Stone" keep their
surname in common), and two entities never share one: clashes, also with entities that occur themselves, are drawn again
until none is left.  With every second draw surrogates grow by a letter, digit or syllable, so that they never run out;
only IPv4 addresses keep their size.  Everything is built of Spark's own functions.

Defined cases: a null text stays null; rows with equal id and text are treated alike; rows with equal id and other texts
are kept apart by their text; a null id is treated as one more id; further columns are passed on.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.llm.frames import written

_MALE = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Господин", "Г-н")
_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа", "Г-жа")
_NEUTRAL = ("Dr", "Prof", "Doctor", "Professor", "Доктор", "Профессор")
_TITLE = rf"(?:{'|'.join(form for t in (*_MALE, *_FEMALE, *_NEUTRAL) for form in (t, t.upper()))})\.?"
_NAME = r"\p{Lu}(?:(?!['’][sS](?!\p{L}))['’]?\p{L}|-\p{Lu})+"  # without the endings of "Stone's" and "Stone-built"
_INITIALS = r"(?: \p{Lu}\.){0,3}"
#: Parts of names that are also articles or prepositions, so they are replaced beside a title only.
_PARTICLES = (
    "al", "bin", "da", "das", "de", "del", "den", "der", "des", "di", "die", "do", "dos", "du", "el", "la", "las", "le", "les",
    "los", "the", "van", "von",
)

#: Countries by the length of their bank account numbers (IBAN).
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT|ST",
    26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 29: "BR|PS|QA|UA", 30: "JO|KW|MU",
    31: "MT|SC", 32: "LC",
}
#: With letters in the account part, in groups of four or none.  The length decides, not the check digits: a mistyped
#: account number tells as much about its owner.
_IBAN = "|".join(
    rf"(?:{countries})\d{{2}}(?=(?:[A-Z ]*\d){{8}})(?: ?[A-Z\d]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z\d]{{{n % 4}}}" if n % 4 else "")
    for n, countries in _IBAN_LENGTHS.items()
)

#: Phone numbers: with an area code in brackets, international, North American, and national ones that begin with 0.
_PHONE = "|".join(
    (
        r"(?<!\d)(?:\+?\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
        r"\+(?=(?:[ ./()-]{0,2}\d){7})\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ ./-]?\d{2,4}){1,5}(?!\.?\d)",
        r"(?<![\d.-])(?:1[ .-])?(?:\d{3}-\d{3}-|[2-9]\d{2}(?:\.\d{3}\.| \d{3} ))\d{4}(?!-?\d)",
        r"(?<![\d.,/-])(?=(?:[ ./()-]{0,2}\d){8})\(?0\d{2,4}\)?[ ./-]{1,2}\d{2,8}(?:[ -]\d{2,4}){0,3}(?!\d)",
        r"(?<![\d.,/-])0[1-9](?:[ .-]\d{2}){4}(?!\d)",
    )
)

#: What each kind of entity looks like; the first that fits counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "key": r"\b(?:[0-9a-fA-F]{32,}|AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|xoxb|xoxp)[-_][0-9A-Za-z_-]{16,})\b",
    "iban": rf"\b(?:(?:{_IBAN})(?![\p{{L}}\d])|[A-Z]{{2}}\d{{2}}(?: ?\d{{4}}){{3,6}}(?: ?\d{{1,3}})?(?!\d))",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": _PHONE,
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\p{{L}}){_TITLE}(?: {_TITLE})*{_INITIALS} {_NAME}(?:{_INITIALS} {_NAME}){{0,2}}",
}
#: All of them.  The look-ahead passes over the inside of words, where none can begin, without trying each in turn.
_ANY = rf"(?=[\d+(]|(?<!\p{{L}})\S)(?:{'|'.join(f'(?:{p})' for p in PATTERNS.values())})"
#: In texts with a titled name, every capitalised word as well.
_ANY_OR_WORD = rf"{_ANY}|(?<!\p{{L}}){_NAME}"
_NUMBERS = ("iban", "card", "phone", "ssn")
_DRAWS = 200


def _kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(rf"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _parts(value: Column) -> Column:
    """The separately replaced parts of a match: kind, text as written, and what its entity is known by."""
    kind = _kind(value)
    words = F.split(value, " ")

    def titled(titles: tuple[str, ...]) -> Column:
        return F.exists(words, lambda word: F.lower(F.rtrim(word, F.lit("."))).isin(*map(str.lower, titles)))

    gender = F.when(titled(_FEMALE), "f").when(titled(_MALE), "m").otherwise("n")

    def name_part(word: Column, i: Column) -> Column:
        script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        role = F.when(i == F.size(words) - 1, "surname").otherwise(F.concat(F.lit("given-"), gender))
        known_as = F.when(~word.rlike(rf"^(?:{_TITLE}|\p{{Lu}}\.)$"), F.lower(word))  # titles and initials stay
        return F.struct(F.concat_ws("-", role, script).alias("kind"), word.alias("written"), known_as.alias("entity"))

    plain = F.when(kind.isin(*_NUMBERS), F.regexp_replace(F.lower(value), r"[^\p{L}\d]", "")).otherwise(F.lower(value))
    some = F.coalesce(kind, F.lit("word"))
    one = F.array(F.struct(some.alias("kind"), value.alias("written"), plain.alias("entity")))
    return F.when(kind == "name", F.transform(words, name_part)).otherwise(one)


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _shaped(entity: Column, digest: Column, letters: str) -> Column:
    """The entity with other digits and letters, drawn from a digest."""
    digits = F.translate(digest, "abcdef", "273849")
    other = F.translate(digest, "0123456789abcdef", letters)

    def swap(c: Column, i: Column) -> Column:
        at = i % 64 + 1
        return F.when(c.rlike(r"\d"), F.substring(digits, at, F.lit(1))).when(
            c.rlike(r"\p{L}"), F.substring(other, at, F.lit(1))
        ).otherwise(c)

    return F.array_join(F.transform(_characters(entity), swap), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its Luhn sum a multiple of ten."""
    front = F.reverse(F.substring(number, F.lit(1), F.char_length(number) - 1))

    def weight(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(_characters(front), weight), F.lit(0), lambda a, b: a + b)
    return F.concat(F.reverse(front), ((10 - total % 10) % 10).cast("string"))


def _surrogate(kind: Column, entity: Column, key: str, draw: Column) -> Column:
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, entity, draw.cast("string")), 256)
    more = F.floor(draw / 2).cast("int")
    longer = F.concat(entity, F.repeat(F.lit("0"), more))
    address = F.concat(F.repeat(F.lit("a"), more), F.regexp_replace(entity, r"\p{L}+$", ""))
    shaped = _shaped(longer, digest, "bcdfghjklmnprstv")
    first = F.substring(entity, 1, 1)
    octets = [F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") for i in range(4)]
    sounds = [F.translate(F.substring(digest, 1 + i, 1), "0123456789abcdef", "bdfgklmnprstvzhj") for i in (0, 2, 4)]
    vowels = [F.translate(F.substring(digest, 1 + i, 1), "0123456789abcdef", "aeiouaeiouaeioua") for i in (1, 3, 5)]
    ending = F.when(kind.startswith("given-f"), "a").when(kind.startswith("given-m"), "o").when(kind.startswith("given-n"), "i").otherwise("er")
    syllables = F.transform(
        _characters(F.substring(digest, F.lit(7), more)),
        lambda c: F.concat(F.translate(c, "0123456789abcdef", "bdfgklmnprstvzhj"), F.translate(c, "0123456789abcdef", "aeiouaeiouaeioua")),
    )
    name = F.concat(
        *(sounds[0], vowels[0], sounds[1], vowels[1], sounds[2], vowels[2]),
        *(F.array_join(syllables, ""), F.substring(sounds[0], 1, 1), ending),
    )
    cyrillic = F.translate(name, "abdfgklmnprstvzhjeiou", "абдфгклмнпрствзхжеиоу")
    return (
        F.when(kind == "email", F.concat(_shaped(address, digest, "bcdfghjklmnprstv"), F.regexp_extract(entity, r"\p{L}+$", 0)))
        .when(kind == "ip", F.concat_ws(".", octets[0] % 223 + 1, octets[1], octets[2], octets[3] % 254 + 1))
        .when(kind == "card", _with_check_digit(F.concat(first, F.substring(shaped, F.lit(2), F.char_length(shaped)))))
        .when(kind == "phone", F.concat(first, F.substring(shaped, F.lit(2), F.char_length(shaped))))
        .when(kind == "iban", F.concat(F.substring(entity, 1, 2), F.substring(shaped, F.lit(3), F.char_length(shaped))))
        .when(kind == "key", _shaped(longer, digest, "abcdefabcdefabcd"))
        .when(kind.endswith("cyrillic"), cyrillic)
        .when(kind.endswith("latin"), name)
        .otherwise(shaped)
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``kind`` and ``entity``, none of them shared or an entity itself."""
    drawn = written(entities.distinct().select("kind", "entity", F.lit(0).alias("draw")), "entities")
    for _ in range(_DRAWS):
        named = drawn.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), key, F.col("draw")))
        # Whoever kept its surrogate longest goes on keeping it.
        rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("draw", "entity"))
        real = drawn.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        named = written(
            named.withColumn("clash", rank > 1)
            .join(real, ["kind", "surrogate"], "left")
            .withColumn("clash", F.col("clash") | F.coalesce("real", F.lit(False)))
            .drop("real"),
            "surrogates",
        )
        if named.filter("clash").isEmpty():
            return named.select("kind", "entity", "surrogate")
        drawn = named.select("kind", "entity", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))
    raise ValueError(f"more entities of one kind than surrogates of their form: still clashes after {_DRAWS} draws")


def _as_written(kind: Column, text: Column, surrogate: Column) -> Column:
    """The surrogate in the punctuation and case of what it replaces; what it is longer by follows at the end."""
    def before(i: Column) -> Column:
        return F.char_length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), r"[^\p{L}\d]", ""))

    poured = F.array_join(
        F.transform(
            _characters(text),
            lambda c, i: F.when(c.rlike(r"[\p{L}\d]"), F.substring(surrogate, before(i), F.lit(1))).otherwise(c),
        ),
        "",
    )
    rest = F.substring(surrogate, before(F.char_length(text)) + 1, F.char_length(surrogate))
    filled = F.when(kind.isin(*_NUMBERS), F.concat(poured, rest)).otherwise(surrogate)
    shouted = (text == F.upper(text)) & (text != F.lower(text))
    return F.when(shouted, F.upper(filled)).when(kind.rlike("latin|cyrillic"), F.initcap(filled)).otherwise(filled)


def secret_key() -> str:
    """The secret in ``SURROGATE_KEY``; without it a new one for each run, so that nobody can recompute surrogates."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def _with_names_carried(found: DataFrame) -> DataFrame:
    """``found`` with capitalised words as what a title elsewhere in their document shows them to be.

    Words that no title tells about lose their entity, so they stay as they are.
    """
    name, word = F.col("kind").rlike("^(?:given|surname)-"), F.col("kind") == "word"
    known = (
        found.filter(name & ~F.col("entity").isin(*_PARTICLES))
        .groupBy("_row", "entity")
        .agg(F.min("kind").alias("known"))  # a gender before none, a given name before a surname
    )
    unsure = word | (F.col("kind").startswith("given-n") & F.col("entity").isNotNull())
    told = found.filter(unsure).join(known, ["_row", "entity"], "left")
    told = told.withColumn("entity", F.when(~word | F.col("known").isNotNull(), F.col("entity")))
    told = told.withColumn("kind", F.coalesce("known", "kind")).select(found.columns)
    return found.filter(~unsure).unionByName(told)


def anonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; all columns stay.

    The same ``key`` and documents give the same surrogates, so keep it as secret as the texts.  In other documents an entity
    can get another one, if its first surrogate clashes there.
    """
    row = F.xxhash64("doc_id", "text")
    part = F.col("part")

    def by_pattern(cut: Callable[[Column], Column]) -> Column:
        return F.when(F.col("text").rlike(PATTERNS["name"]), cut(F.lit(_ANY_OR_WORD))).otherwise(cut(F.lit(_ANY)))

    matches = by_pattern(lambda pattern: F.regexp_extract_all("text", pattern, F.lit(0)))
    found = (
        docs.select(row.alias("_row"), F.posexplode(matches).alias("at", "match"))
        .distinct()
        .select("_row", "at", F.posexplode(_parts(F.col("match"))).alias("word", "part"))
        .select("_row", "at", "word", part["kind"].alias("kind"), part["written"].alias("written"), part["entity"].alias("entity"))
    )
    found = _with_names_carried(written(found, "matches"))
    entities, others = found.filter("entity IS NOT NULL"), found.filter("entity IS NULL")
    chosen = surrogates(entities.select("kind", "entity"), key)
    new = F.coalesce(_as_written(F.col("kind"), F.col("written"), F.col("surrogate")), F.col("written"))

    def in_order(place: str) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.struct(place, "new"))), lambda x: x["new"])

    replaced = (
        entities.join(chosen, ["kind", "entity"], "left")
        .select("_row", "at", "word", new.alias("new"))
        .unionByName(others.select("_row", "at", "word", F.col("written").alias("new")))
        .repartition("_row")
        .groupBy("_row", "at")
        .agg(F.array_join(in_order("word"), " ").alias("new"))
        .groupBy("_row")
        .agg(in_order("at").alias("_new"))
    )
    between = by_pattern(lambda pattern: F.split("text", pattern, -1))
    filled = F.zip_with(between, "_new", lambda text, match: F.concat(text, F.coalesce(match, F.lit(""))))
    text = F.when(F.col("_new").isNull(), F.col("text")).otherwise(F.array_join(filled, ""))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row.alias("_row"), "text")
    both = whole.join(replaced.hint("merge"), "_row", "left").select("doc", text.alias("text"))
    return both.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
