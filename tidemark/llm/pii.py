"""Replaces personal data by surrogates of the same kind.

One pattern finds e-mail addresses, access tokens and keys, IP addresses, phone
numbers, bank accounts (IBAN), payment cards and names after a title, which are
then replaced wherever the same document has them without one.  Every distinct entity of the
corpus gets one surrogate, drawn from a keyed hash, so all its mentions stay
the same in every document while the key is needed to repeat the mapping.
Surrogates keep what readers and models rely on: digits and separators of a
number, the check digits of cards and accounts, a phone number's country, a
name's gender and script, and letter case.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.staging import stage

FEMALE = "Mrs|Ms|Miss|Mme|Madame|Frau|Sra|Señora|г-жа|госпожа"
MALE = "Mr|Monsieur|Herr|Herrn|Sr|Señor|г-н|господин"
NEUTRAL = "Dr|Prof|Professor|Doctor|д-р|профессор"
GIVEN = r"\p{Lu}[\p{L}'’-]{1,30}"
#: A name without the ending of a possessive.
NAME = r"\p{Lu}[\p{L}'’-]{0,29}\p{L}(?<!['’]s)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP = rf"{OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
DAY, YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:19|20)?\d\d"
DATE = rf"(?:{DAY}/{YEAR}|{DAY}[./-]{DAY}[./-]{YEAR}|(?:19|20)\d\d-\d\d-\d\d)(?![./-]?\d)"
GROUPED_CARD = r"(?:\d{4}(?:[ -]\d{4}){3}(?![ -]?\d{4})|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)|\d{13,19}(?!\d))"

#: What begins after a space and is no part of the number before it.
NEXT_BUT_CARD = rf"(?<= )(?:{IP}|{DATE})"
NEXT = rf"(?:{NEXT_BUT_CARD}|(?<= ){GROUPED_CARD})"

#: Numbers of +1 and +7 have ten more digits, so that a number after them is another one.
TEN_DIGITS = r"\+[17][ .-]?(?:\(\d{3}\)[ .-]?|\d{3}[ .-]?)\d{3}[ .-]?\d{2}[ .-]?\d{2}(?!\d)"

#: Numbers without a country: three, three and four digits, or a leading zero and nine to twelve digits in groups.
NATIONAL = (rf"(?<![\d.+/-])(?<!\d )(?!{DATE})(?:(?:1[ .-])?(?:\(\d{{3}}\)[ .-]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
            rf"|(?=\(?0(?:[ ()/.-]{{0,2}}\d){{8,11}}(?![ .-]?\d))(?:\(0\d{{1,4}}\)[ -]?|0\d{{1,4}}[ /.-])\d{{2,8}}(?:[ .-]\d{{2,5}}){{0,4}})(?![.-]?\d)")

#: International dialling codes: one digit, the two-digit ones, and three digits for all others.
DIALLING_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What a phone number may have or leave out before the digits that tell one line from another.
PHONE_PREFIX = rf"^(?:{DIALLING_CODE}(?:[ .-]?\(0\))?|1(?=[ .-])|\(?0)"

#: Keys of well-known services: the beginning that names the service, and what follows it.
SERVICE_KEYS = {"(?:AKIA|ASIA)": "[0-9A-Z]{16}", "gh[oprsu]_": "[0-9A-Za-z]{36,}", "github_pat_": "[0-9A-Za-z_]{22,}", "glpat-": "[0-9A-Za-z_-]{20,}",
                "xox[abeoprs]-": "[0-9A-Za-z-]{10,}", "AIza": "[0-9A-Za-z_-]{35}", "sk-": "[0-9A-Za-z_-]{20,}"}
KEY_BEGINNING = "^(?:" + "|".join(SERVICE_KEYS) + ")"

#: Digits of a payment card, the most usual first.
CARD_SIZES = (16, 15, 14, 19, 18, 17, 13)
#: How cards are written beside other numbers; without this, one number in ten of a table would pass for a card.
CARD_FORM = r"^[ -]?(?=[3-6]|2[2-7])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13})$"

#: What entities of each kind look like; where several could match, the first does.
PATTERNS = {
    "email": r"[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]*[\p{L}\p{N}])+",
    "key": "(?:" + "|".join(map("".join, SERVICE_KEYS.items())) + r")(?![\p{L}\p{N}])",
    # hexadecimal sums that the text introduces as such are no secrets
    "secret": r"(?<!(?i:commit|revision|sha1|sha256|md5|digest|checksum)[ :=]{1,2})(?=[0-9A-Fa-f]*[A-Fa-f])(?=[0-9A-Fa-f]*[0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])",
    "ipv6": r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![:\p{L}\p{N}])",
    "ip": rf"(?<![\d.]){IP}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "phone": rf"(?<![\d+])(?:{TEN_DIGITS}|(?=\+(?:[ ().-]{{0,3}}\d){{8}})\+\d{{1,3}}[ .-]?(?:\(\d{{1,5}}\)[ .-]?)?\d{{2,5}}(?:[ .-]?(?!{NEXT})\d{{2,5}}){{1,4}}(?!\d)|{NATIONAL})",
    # all digit groups in a row; `_cards` finds the cards among them
    "card": rf"(?=\d(?:[ -]?\d){{12}})\d++(?![\p{{L}}\p{{N}}])(?:[ -](?!{NEXT_BUT_CARD})\d++(?![\p{{L}}\p{{N}}]))*+",
    "female": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{FEMALE})\.? ){NAME}(?= \p{{Lu}}\p{{Ll}})",
    "male": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{MALE})\.? ){NAME}(?= \p{{Lu}}\p{{Ll}})",
    "given": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{NEUTRAL})\.? ){NAME}(?= \p{{Lu}}\p{{Ll}})",
    "surname": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{FEMALE}|{MALE}|{NEUTRAL})\.? (?:{GIVEN} )?){NAME}",
}

#: Entities begin where a word could, which most places in a text rule out at once.
NAMES = ("female", "male", "given", "surname")
#: Only names have a group: what the others are shows in the mention itself.
PATTERN = r"(?<![\p{L}\p{N}])(?:" + "|".join(f"({p})" if k in NAMES else p for k, p in PATTERNS.items()) + ")"

#: A cheap test that every text with an entity passes.
TITLED = rf"(?:{FEMALE}|{MALE}|{NEUTRAL})\.? \p{{Lu}}"
HINT = rf"[0-9@]|{TITLED}"

DIGITS = ("abcdef", "012345")
LETTERS = ("0123456789abcdef", "bcdfghjklmnprstv")

#: How names are made up in each script: consonants, vowels, and endings for women, men, people of unknown gender and surnames.
SCRIPTS = {
    "Cyrillic": ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа", {"female": "на", "male": "н", "given": "ли", "surname": "в"}),
    "Greek": ("βγδζθκλμνξπρστφχ", "αειουαειουαειουα", {"female": "να", "male": "νος", "given": "λι", "surname": "κης"}),
    "Latin": ("bcdfghjklmnprstv", "aeiouaeiouaeioua", {"female": "na", "male": "n", "given": "li", "surname": "ck"}),
}


def entity_value(kind: Column, mention: Column) -> Column:
    """What all mentions of an entity share.

    Digits of cards, digits of phone numbers without the country's code, keys
    as they are, and the lower-case letters of the others.
    """
    number = F.when(kind == "phone", F.regexp_replace(mention, PHONE_PREFIX, "")).otherwise(mention)
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(number, r"\D", "")).when(kind == "key", mention)
            .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit(""))).otherwise(F.lower(mention)))


def _spelled(letters: Column, vowels: Column, length: Column) -> Column:
    """A name of `length` syllables."""
    syllables = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(
        F.substr(letters, i, F.lit(1)), F.substr(vowels, i + 30, F.lit(1))))
    return F.initcap(F.array_join(syllables, ""))


def _masked(text: Column, digits: Column, letters: Column) -> Column:
    """Other digits and letters in the places of the old ones, in their case."""
    def other(c: Column, i: Column) -> Column:
        letter = F.substr(letters, i % 64 + 1, F.lit(1))
        return (F.when(c.rlike(r"\p{N}"), F.substr(digits, i % 64 + 1, F.lit(1))).when(c.rlike(r"\p{Lu}"), F.upper(letter))
                .when(c.rlike(r"\p{L}"), letter).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def account_remainder(account: Column) -> Column:
    """The remainder by 97 of an IBAN without spaces, which is 1 if its check digits are right."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[A-Z]"), (rest * 100 + F.ascii(c) - 55) % 97).when(c == "", rest).otherwise((rest * 10 + F.ascii(c) - 48) % 97))


def surrogate(kind: Column, value: Column, key: str, attempt: int = 0) -> Column:
    """The entity's replacement, in the form of `entity_value`; another for each attempt.

    From the third attempt on numbers and short addresses grow, so that there is
    always one left, however many the corpus has.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    site = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("site"), F.substring_index(value, "@", -1)), 256)
    digits, letters = F.translate(digest, *DIGITS), F.translate(digest, *LETTERS)
    size, more = F.length(value), max(0, attempt - 1)
    local = F.concat(_masked(F.substring_index(value, "@", 1), digits, letters), F.substring(letters, 50, more))
    email = F.concat(local, F.lit("@"), F.substring(F.translate(site, *LETTERS), 1, 10), F.lit(".example.com"))
    number = F.concat(F.substring(value, 1, 1), F.substr(digits, F.lit(1), size - 1 + more))
    body = F.substr(number, F.lit(1), F.length(number) - 1)
    check = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
                     lambda d: F.call_function("luhn_check", F.concat(body, d)))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        F.conv(F.substr(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int") % 223 + 1).cast("string")), ".")
    sixteen = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substr(digest, 4 * i + 1, F.lit(4))), ":")
    beginning = F.regexp_extract(value, KEY_BEGINNING, 0)
    service_key = F.concat(beginning, _masked(F.regexp_replace(value, KEY_BEGINNING, ""), digits, letters), F.substring(digits, 50, more))
    inner = F.concat(_masked(F.substring(value, 5, 40), digits, letters), F.substring(digits, 50, more))
    country = F.substring(value, 1, 2)
    account = F.concat(country, F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), inner))).cast("string"), 2, "0"), inner)
    name = None
    for script, (consonants, vowels, endings) in SCRIPTS.items():
        ending = F.get(F.filter(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(e).alias("ending")) for k, e in endings.items()]),
                                lambda e: e["kind"] == kind), F.lit(0))["ending"]
        spelled = F.concat(_spelled(F.translate(digest, LETTERS[0], consonants), F.translate(digest, LETTERS[0], vowels), F.lit(3 + attempt)), ending)
        of_script = value.rlike(rf"\p{{Is{script}}}") if script != "Latin" else F.lit(True)
        name = F.when(of_script, spelled) if name is None else name.when(of_script, spelled)
    return (F.when(kind == "email", email).when(kind == "secret", F.substr(F.concat(digest, digest), F.lit(1), size))
            .when(kind == "ip", octets if attempt < 6 else sixteen).when(kind == "ipv6", sixteen).when(kind == "phone", number)
            .when(kind == "card", F.concat(body, F.get(check, F.lit(0)))).when(kind == "key", service_key).when(kind == "iban", account)
            .otherwise(name))


def render(kind: Column, mention: Column, new: Column) -> Column:
    """Writes a surrogate the way the mention was: into its separators and after its country's code, or in its letter case."""
    prefix = F.when(kind == "phone", F.regexp_extract(mention, PHONE_PREFIX, 0)).otherwise("")
    filled = F.aggregate(F.split(F.substr(mention, F.length(prefix) + 1), ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda s, c: F.when(
        c.rlike(r"[0-9A-Z]"), F.struct(F.concat(s["out"], F.substr(new, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: F.concat(s["out"], F.substr(new, s["at"])))
    shouted = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (F.when(kind.isin("phone", "card", "iban"), F.concat(prefix, filled)).when(kind == "key", new)
            .when(shouted, F.upper(new)).otherwise(new))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _piece(kind: Column | None, text: Column) -> Column:
    return F.struct((F.lit(None).cast("string") if kind is None else kind).alias("kind"), text.alias("text"))


def _cards(run: Column) -> Column:
    """Pieces of a row of digit groups: whole groups that make up a card and pass its check, and the rest."""
    def found(groups: Column) -> Column:
        last = F.size(groups) - 1

        def ending(i: Column, j: Column) -> Column:
            written = F.array_join(F.slice(groups, i + 1, j - i + 1), "")
            digits, alone = F.regexp_replace(written, r"\D", ""), (i == 0) & (j == last)
            rank = F.array_position(F.array(*map(F.lit, CARD_SIZES)), F.length(digits))
            return F.struct(F.when((alone | written.rlike(CARD_FORM)) & F.call_function("luhn_check", digits), rank).otherwise(0).alias("rank"), i.alias("first"), j.alias("last"))

        spans = F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(
            F.sequence(i, F.least(i + max(CARD_SIZES) - 1, last)), lambda j: ending(i, j))))
        ranked = F.array_sort(F.filter(spans, lambda c: c["rank"] > 0))
        return F.aggregate(ranked, F.filter(ranked, lambda c: F.lit(False)), lambda chosen, c: F.when(
            F.exists(chosen, lambda o: (o["first"] <= c["last"]) & (c["first"] <= o["last"])), chosen).otherwise(F.array_append(chosen, c)))

    def cut(groups: Column, cards: Column) -> Column:
        def piece(group: Column, i: Column) -> Column:
            digits = F.regexp_replace(group, r"^\D", "")
            return _let(F.get(F.filter(cards, lambda c: (c["first"] <= i) & (i <= c["last"])), F.lit(0)), lambda c: (
                F.when(c.isNull(), F.array(_piece(None, group)))
                .when(c["first"] < i, F.array_repeat(_piece(None, F.lit("")), 0))
                .otherwise(F.array(_piece(None, F.regexp_extract(group, r"^\D?", 0)), _piece(F.lit("card"), F.concat(
                    digits, F.array_join(F.slice(groups, i + 2, c["last"] - i), "")))))))
        return F.flatten(F.transform(groups, piece))

    return _let(F.regexp_extract_all(run, F.lit(r"[ -]?\d+"), F.lit(0)), lambda groups: _let(found(groups), lambda cards: (
        F.when(F.size(cards) == 0, F.array(_piece(None, run))).otherwise(cut(groups, cards)))))


def _with_bare_names(pieces: Column) -> Column:
    """Also cuts out the names found after a title where they stand alone, as written there or in capitals."""
    def cut(names: Column) -> Column:
        forms = F.array_distinct(F.flatten(F.transform(names, lambda n: F.array(n["text"], F.upper(n["text"])))))
        # longer names first, so that none is taken for its own beginning
        longest = F.transform(F.array_sort(F.transform(forms, lambda f: F.struct((-F.length(f)).alias("n"), f.alias("form")))), lambda f: f["form"])
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(longest, "|"), F.lit(r")(?![\p{L}\p{N}])"))

        def kind(mention: Column) -> Column:
            return F.get(F.filter(names, lambda n: F.lower(n["text"]) == F.lower(mention)), F.lit(0))["kind"]

        def split(text: Column, pattern: Column) -> Column:
            return _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.flatten(F.transform(
                F.split(text, pattern, -1), lambda part, i: F.when(i < F.size(found), F.array(
                    _piece(None, part), _piece(kind(F.get(found, i)), F.get(found, i)))).otherwise(F.array(_piece(None, part))))))

        return _let(pattern, lambda pattern: F.flatten(F.transform(pieces, lambda p: F.when(
            p["kind"].isNull(), split(p["text"], pattern)).otherwise(F.array(p)))))

    named = F.array_distinct(F.filter(pieces, lambda p: p["kind"].isin(*NAMES)))
    return _let(named, lambda names: F.when(F.size(names) == 0, pieces).otherwise(cut(names)))


def _kind(mention: Column) -> Column:
    """The kind of a mention that is no name."""
    return (F.when(mention.contains("@"), "email").when(mention.rlike(KEY_BEGINNING), "key").when(mention.rlike("^[0-9A-Fa-f]{32,64}$"), "secret")
            .when(mention.contains(":"), "ipv6").when(mention.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "ip").when(mention.rlike("^[A-Z]"), "iban")
            .when(mention.startswith("+") | (F.length(F.regexp_replace(mention, r"\D", "")) < min(CARD_SIZES)), "phone").otherwise("card"))


def text_pieces(text: Column) -> Column:
    """The text in pieces (`kind`, `text`): mentions of entities, and what lies between them without a kind."""
    titled = text.rlike(TITLED)
    names = F.array(*(F.struct(F.lit(k).alias("kind"), F.when(titled, F.regexp_extract_all(text, F.lit(PATTERN), F.lit(g))).alias("found"))
                      for g, k in enumerate(NAMES, 1)))

    def matched(found: Column, i: Column) -> Column:
        name = F.get(F.filter(found["names"], lambda n: F.get(n["found"], i) != ""), F.lit(0))["kind"]
        return _let(F.get(found["all"], i), lambda mention: _let(_piece(F.coalesce(name, _kind(mention)), mention), lambda p: (
            F.when(mention.isNull(), F.array_repeat(_piece(None, F.lit("")), 0))
            .when(p["kind"] == "card", _cards(p["text"]))
            .when((p["kind"] == "iban") & (account_remainder(F.replace(p["text"], F.lit(" "), F.lit(""))) != 1), F.array(_piece(None, p["text"])))
            .otherwise(F.array(p)))))

    found = F.struct(F.split(text, PATTERN, -1).alias("between"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("all"), names.alias("names"))
    pieces = _let(found, lambda found: F.flatten(F.transform(
        found["between"], lambda part, i: F.concat(F.array(_piece(None, part)), matched(found, i)))))
    return _let(pieces, _with_bare_names)


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Adds `surrogate` to distinct entities (`kind`, `value`), so that no two of a kind share one.

    A surrogate that another entity has, or that is itself an entity of the
    corpus, is drawn again; of several that drew the same one the smallest
    value keeps it.  Rounds go on until nobody is left, which takes one or two;
    later surrogates grow, so it always ends.
    """
    spark = entities.sparkSession
    real = entities.select("kind", F.lower("value").alias("taken"))
    settled, waiting, attempt = None, entities, 0
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt)).withColumn(
            "taken", F.lower("surrogate"))
        free = drawn.join(real, ["kind", "taken"], "left_anti")
        if settled is not None:
            free = free.join(settled.select("kind", F.lower("surrogate").alias("taken")), ["kind", "taken"], "left_anti")
        won = stage(spark, free.groupBy("kind", "taken").agg(F.min(F.struct("value", "surrogate")).alias("best"))
                    .select("kind", "best.value", "best.surrogate"), "surrogates")
        settled = won if settled is None else settled.unionByName(won)
        waiting = stage(spark, waiting.join(won, ["kind", "value"], "left_anti"), "surrogates-left")
        attempt += 1
        if waiting.isEmpty():
            return settled


def replace_entities(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """The documents with every entity in `text_col` replaced; all other columns and texts stay as they are.

    Digit groups that fail a payment card's check are no entities.  With
    `count_col` a column of that name tells how many mentions were replaced.
    Null and empty texts stay so.  Repeated rows, null ids and further columns
    pass through; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    count = [F.lit(0).cast("long").alias(count_col)] if count_col else []
    hinted = F.coalesce(F.col(text_col).rlike(HINT), F.lit(False))
    clean = docs.filter(~hinted).select("*", *count)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    held = docs.filter(hinted).select(F.struct(F.lit(0).alias(text_col), *others).alias("document"),
                                      F.monotonically_increasing_id().alias("row"), text_pieces(F.col(text_col)).alias("pieces"))
    held = stage(spark, held, "personal-data")
    mentions = (held.select("row", F.posexplode("pieces").alias("at", "piece")).filter("piece.kind is not null")
                .select("row", "at", "piece.kind", F.col("piece.text").alias("mention"))
                .withColumn("value", entity_value(F.col("kind"), F.col("mention"))))
    surrogates = draw_surrogates(mentions.select("kind", "value").distinct(), key)
    written = (mentions.join(surrogates, ["kind", "value"])
               .select("row", "at", render(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("new"))
               .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", "new"))).alias("new")))
    joined = F.array_join(F.transform("pieces", lambda p, i: F.coalesce(F.try_element_at("new", i), p["text"])), "")
    replaced = held.join(written, "row", "left").withColumn("replaced", joined)
    columns = [F.col("replaced").alias(c) if c == text_col else F.col("document")[c].alias(c) for c in docs.columns]
    count = [F.coalesce(F.size("new"), F.lit(0)).cast("long").alias(count_col)] if count_col else []
    return clean.unionByName(replaced.select(*columns, *count))


#: Key of the registered query; a deployment passes its own secret.
DEMO_KEY = "surrogates-1"


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of mentions."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, DEMO_KEY, count_col="n_replaced")
