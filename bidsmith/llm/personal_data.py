"""Personal data replaced by keyed surrogates of the same type and format.

Every detected entity gets a made-up value drawn from a keyed digest, so one person
keeps one name across all documents, and nobody without the key can draw it again.
The table of all distinct entities is checked for clashes, and those are redrawn
until different entities have different surrogates.  Only texts that hold an entity
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.llm.components import salted_join
from bidsmith.session import shared_dir

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Frau", "Madame", "Señora", "госпожа")

_TITLE = "(?:" + "|".join(MALE_TITLES + FEMALE_TITLES) + r")\.? "
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What leads up to a secret: a key word in any case, then = or :, with or without spaces and quotes.
_SIGN = r"[\"']?[ \t]{0,8}[=:][ \t]{0,8}[\"']?"
_PASSWORD = "(?i:p(?:ass(?:word|wd|phrase|code)|wd))" + _SIGN
_TOKEN = "(?i:token|secret|(?:api|access|auth|private|secret)[ _-]?key)" + _SIGN
_LABEL = f"(?:{_PASSWORD}|{_TOKEN})"
# Repeats are bounded, so that no text can exhaust the matcher's stack.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "ip": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|(?<![0-9])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
             r"|(?<![0-9-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "secret": r"\bAKIA[0-9A-Z]{16}\b"
              rf"|{_PASSWORD}(?=[^\s\"']{{0,99}}[\p{{L}}\p{{N}}])[^\s\"']{{6,500}}"
              rf"|{_TOKEN}[0-9A-Za-z_+/=.-]{{15,499}}[0-9A-Za-z_=-]",
    "name": rf"\b{_TITLE}\p{{Lu}}\p{{L}}{{1,30}}(?: \p{{Lu}}\p{{L}}{{1,30}})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Any entity holds one of these; texts without them are passed over quickly.
HINT = rf"[0-9@]|{_LABEL}|\b{_TITLE}"

_LATIN = ("ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "zo", "lu", "mi")
_CYRILLIC = ("ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "зо", "лу", "ми")


def _other_number(found: Column) -> Column:
    """Whether a match only looks like a card: time stamps and order numbers fail the check of the last digit."""
    digits = F.regexp_replace(found, "[ -]", "")
    return digits.rlike("^[0-9]{13,19}$") & ~F.call_function("luhn_check", digits)


def _kind(found: Column) -> Column:
    kind = F.when(found.rlike("^" + _TITLE), "name")
    for name in ("email", "ip", "phone", "card"):
        kind = kind.when(found.rlike("^(?:" + PATTERNS[name] + ")$"), name)
    return kind.otherwise("secret")


def _parts(found: Column) -> Column:
    """What of a match is replaced, as `kind:value` in a form that spelling variants share.

    A name gives one part for each word, so that a family name alone means the same person.
    """
    kind = _kind(found)
    words = F.split(F.regexp_replace(found, "^" + _TITLE, ""), " ")
    gender = F.when(found.rlike("^(?:" + "|".join(MALE_TITLES) + r")\.? "), "male:").otherwise("female:")
    names = F.transform(words, lambda w, i: F.concat(F.when(i + 1 < F.size(words), gender).otherwise(F.lit("family:")), w))
    plain = F.when(kind.isin("card", "phone"), F.regexp_replace(found, "[^0-9]", ""))
    plain = plain.when(kind == "email", F.lower(found)).otherwise(F.regexp_replace(found, "^" + _LABEL, ""))
    return F.when(kind == "name", names).otherwise(F.array(F.concat(kind, F.lit(":"), plain)))


def _draw(part: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a part at one attempt."""
    kind, value = F.substring_index(part, ":", 1), F.expr("substring(part, locate(':', part) + 1)")
    digest = F.sha2(F.concat_ws("|", F.lit(key), attempt, part), 512)
    digits, letters = F.translate(digest, "abcdef", "274916"), F.translate(digest, "0123456789abcdef", "bcdfghjklmnpqrst")
    hexes = F.translate(digest, "0123456789", "abcdefabcd")

    def same_shape(text: Column, lower: Column) -> Column:
        def swap(c: Column, i: Column) -> Column:
            at = i % 128 + 1
            return F.when(c.between("0", "9"), F.substr(digits, at, F.lit(1))).when(
                c.between("a", "z"), F.substr(lower, at, F.lit(1))).when(
                c.between("A", "Z"), F.upper(F.substr(letters, at, F.lit(1)))).when(
                c.rlike(r"\p{L}"), F.substr(letters, at, F.lit(1))).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), swap), "")

    def number(i: int, below: int) -> Column:
        return (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") % below).cast("string")

    # The last digit of a card makes its check sum right.
    body = F.concat(F.substring(value, 1, 1), same_shape(F.substr(value, F.lit(2), F.length(value) - 2), letters))
    doubled = F.transform(F.reverse(F.split(body, "")), lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    check = F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, x: a + x), F.lit(10)).cast("string")

    cyrillic = value.rlike(r"^\p{IsCyrillic}")
    syllables = F.when(cyrillic, F.array(*map(F.lit, _CYRILLIC))).otherwise(F.array(*map(F.lit, _LATIN)))
    # After some clashes names, addresses and secrets grow, so that one is free at last.
    more = F.greatest(attempt - 3, F.lit(0))
    stem = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), more + 4), lambda i: F.get(syllables, (F.conv(
        F.substr(digest, i % 16 * 8 + 1, F.lit(8)), 16, 10).cast("long") % 16).cast("int"))), ""))
    ending = F.when(kind == "female", F.when(cyrillic, "на").otherwise("na")).when(
        kind == "male", F.when(cyrillic, "н").otherwise("n")).otherwise(F.when(cyrillic, "р").otherwise("r"))

    longer = F.substr(letters, F.lit(1), more)

    return (F.when(kind == "email", F.concat(longer, same_shape(F.regexp_replace(value, r"\.[^.]*$", ""), letters), F.lit(".example")))
            .when(kind == "ip", F.concat_ws(".", number(0, 223).cast("int") + 1, number(1, 256), number(2, 256), number(3, 256)))
            .when(kind == "phone", F.concat(F.substring(value, 1, 1), same_shape(F.substr(value, F.lit(2)), letters)))
            .when(kind == "card", F.concat(body, check))
            .when(kind == "secret", F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), same_shape(F.substr(value, F.lit(5)), letters)))
                  .otherwise(F.concat(same_shape(value, F.when(value.rlike("^[0-9a-f]+$"), hexes).otherwise(letters)), longer)))
            .otherwise(F.concat(stem, ending)))


def _dress(found: Column, surrogates: Column) -> Column:
    """Put the surrogate into the format of one match: title, key word, separators and brackets stay."""
    kind, parts = _kind(found), _parts(found)
    drawn = F.transform(parts, lambda p: F.element_at(surrogates, p))
    first = F.get(drawn, F.lit(0))
    spaced = F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substr(first, F.length(F.regexp_replace(F.substr(found, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))
    ).otherwise(c)), "")
    return F.when(kind.isin("card", "phone"), spaced).when(
        kind == "name", F.concat(F.regexp_extract(found, "^" + _TITLE, 0), F.array_join(drawn, " "))).otherwise(
        F.concat(F.regexp_extract(found, "^" + _LABEL, 0), first))


def surrogate_table(parts: DataFrame, key: str) -> DataFrame:
    """`part` and `surrogate` of distinct parts: no two alike within a kind, and none like its original."""
    shared_dir(parts.sparkSession)
    table = parts.select("part", F.lit(0).alias("attempt"))
    while True:
        table = table.withColumn("surrogate", _draw(F.col("part"), F.col("attempt"), key)).checkpoint()
        kind = F.substring_index("part", ":", 1)
        first = table.groupBy(kind.alias("kind"), F.col("surrogate").alias("taken")).agg(F.min("part").alias("holder"))
        same = (kind == F.col("kind")) & (F.col("surrogate") == F.col("taken"))
        clash = (F.col("part") != F.col("holder")) | (F.col("part") == F.concat(kind, F.lit(":"), F.col("surrogate")))
        marked = table.join(first, same).select("part", "attempt", clash.alias("clash"))
        if marked.where("clash").isEmpty():
            return table.select("part", "surrogate")
        table = marked.select("part", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with `text_col` rewritten and `n_replaced` added.

    Detected are e-mail and IP addresses, phone and card numbers, access keys,
    passwords and tokens, and names after a title.  Numbers whose last digit is not a
    card's check digit are no cards.  Texts without any entity, and null and empty
    texts, stay as they are.  A column `n_replaced` of the input is replaced.
    """
    docs = docs.drop("n_replaced")
    text = F.col(f"`{text_col}`")
    some = F.coalesce(text.rlike(HINT) & text.rlike(ANY), F.lit(False))
    others = docs.where(~some).withColumn("n_replaced", F.lit(0))
    # A digest of the text ties it to its surrogates.
    held = docs.where(some).withColumn("_text", F.sha2(text, 256))
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    entities = F.filter(found, lambda m: ~_other_number(m))
    parts = held.select("_text", F.explode(F.array_distinct(F.flatten(F.transform(entities, _parts)))).alias("part")).distinct()
    table = surrogate_table(parts.select("part").distinct(), key)
    pairs = F.map_from_entries(F.collect_list(F.struct("part", "surrogate")))
    maps = salted_join(parts, table, "part").groupBy("_text").agg(pairs.alias("_surrogates"))
    joined = salted_join(held, maps, "_text", "left")
    between = F.split(text, ANY, -1)
    dressed = F.transform(found, lambda m: F.when(_other_number(m), m).otherwise(_dress(m, F.col("_surrogates"))))
    new = F.array_join(F.zip_with(between, F.array_append(dressed, F.lit("")), lambda a, b: F.concat(a, b)), "")
    rewritten = joined.withColumns({text_col: new, "n_replaced": F.size(entities)})
    return others.unionByName(rewritten.select(*(f"`{c}`" for c in others.columns)))


def documents_with_surrogates(spark: SparkSession, sf_dir: str, key: str = "bidsmith") -> DataFrame:
    """Every document's text with personal data replaced, and how many entities it held."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key)
