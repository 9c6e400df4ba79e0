"""Format-preserving pseudonyms for personal data in texts.

Values that pass the check of their kind are replaced by others of the same form, through a
keyed Feistel network: letters stay letters, digits digits, a card number keeps a right
check digit, an address valid octets, a date is a real date.  The mapping is one to one and
depends on the key and the value alone, so equal values stay linked across documents and
different ones apart.  All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}\p{M}\p{N}_.%+-])[\p{L}\p{M}\p{N}_.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}+(?![0-9A-Za-z])"
#: Keys that open with the mark of the service that issues them.
ACCESS_KEY = r"(?<![0-9A-Za-z_-])(?:A[KS]IA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36}|[sp]k[-_][0-9A-Za-z_-]{20,200}+)(?![0-9A-Za-z_-])"
ACCESS_KEY_MARK = r"^(?:A[KS]IA|gh[a-z]_|[sp]k[-_](?:live_|test_|proj-)?)"
#: In one run or in groups of four; groups after the first hold a digit, so that no word is drawn in.
IBAN = (r"(?<![0-9A-Za-z])[A-Z]{2}\d{2} ?[0-9A-Z]{4}(?: ?(?=[A-Z]{0,3}\d)[0-9A-Z]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[0-9A-Z]{1,3})?"
        r"(?![0-9A-Za-z])")
#: All eight groups, or fewer round a double colon.
LONG_ADDRESS = (r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
DATE = r"(?<!\d)(?:\d{4}[-/.]\d{2}[-/.]\d{2}|\d{2}[-/.]\d{2}[-/.]\d{4})(?!\d)"
#: Grouped 3-3-4, with a country code in any grouping, or with an area code that starts with 0 and 9 digits or more.
PHONE = (r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
         r"|(?<![\w+])\+\d(?:[ .()/-]{0,2}\d){7,14}(?!\d)"
         r"|(?<![\w.,/+-])(?<!\d[ -])(?=\(?0[1-9](?:[ ()/-]{0,2}\d){7,10}(?!\d))(?:\(0\d{1,5}\) ?|0\d{1,5}[ /-])\d{2,8}(?:[ -]\d{2,8}){0,2}(?!\d)")
PERSON_NUMBER = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
#: One run of digits or the usual groups, from every number on, since any number may stand next to a card's.
CARD = r"(?<!\d)(?=(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d))"
CARD_IN_ANY_GROUPS = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: Numbers side by side, among which cards are looked for.
NUMBERS = r"\d(?:[ -]?\d){12,}+"
ANY = "|".join([EMAIL, SECRET, ACCESS_KEY, IBAN, LONG_ADDRESS, ADDRESS, DATE, PHONE, PERSON_NUMBER])

#: First letter and size of the alphabets, beside a-z, whose letters are moved: Latin with accents (twice),
#: Greek, Cyrillic (twice), Hebrew, Arabic, Hindi, Hiragana, Katakana, Chinese, Korean.
ALPHABETS = [(0xE0, 23), (0xF8, 8), (0x3B1, 25), (0x430, 32), (0x450, 16), (0x5D0, 27), (0x620, 43), (0x904, 54),
             (0x3041, 86), (0x30A1, 90), (0x4E00, 20992), (0xAC00, 11172)]

#: Dates from 1800 to 2199 form the days below this product; others are left as they are.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)
ROUNDS = 8
#: For trials only: pass a secret of your own to publish texts.
EXAMPLE_KEY = "change this key"


def _digest(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), 256)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shift(text: Column, digest: Column, letters: str) -> Column:
    """Each letter and digit moved round its own alphabet by the digest's next byte."""
    def moved(char: Column, place: Column) -> Column:
        by = F.conv(F.substring(digest, F.pmod(place, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(char)

        def turn(first: int, size: int) -> Column:
            return F.pmod(code - first + by, F.lit(size)) + first
        if letters == "hexadecimal":
            return F.when(char.rlike("[0-9a-f]"), F.lower(F.hex(F.pmod(F.conv(char, 16, 10).cast("int") + by, F.lit(16))))).otherwise(char)
        result = (F.when(char.between("0", "9"), F.chr(turn(48, 10))).when(char.between("a", "z"), F.chr(turn(97, 26)))
                  .when(char.between("A", "Z"), F.chr(turn(65, 26))))
        for first, size in ALPHABETS if letters == "any" else []:
            result = result.when(code.between(first, first + size - 1), F.decode(F.unhex(F.lpad(F.hex(turn(first, size)), 4, "0")), "UTF-16BE"))
        return result.otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(text: Column, key: str, letters: str = "basic") -> Column:
    """A keyed permutation of the texts that have letters, digits and other signs in the same places.

    ``letters`` are ``basic`` (a-z in both cases), ``any`` (those of ``ALPHABETS`` too) or
    ``hexadecimal`` (0-9a-f count as digits, and nothing else changes).
    """
    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def step(state: Column, number: Column) -> Column:
        def shifted(part: str, other: str) -> Column:
            return _once(_digest(key, number, state[other]), lambda digest: _shift(state[part], digest, letters)).alias(part)
        return F.when(number % 2 == 0, F.struct(shifted("a", "b"), state["b"].alias("b"))).otherwise(F.struct(state["a"].alias("a"), shifted("b", "a")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.concat(state["a"], state["b"]))


def permute_number(number: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``high * low - 1``."""
    start = F.struct(F.floor(number / low).cast("long").alias("a"), (number % low).cast("long").alias("b"))

    def drawn(turn: Column, half: Column) -> Column:
        return F.conv(F.substring(_digest(key, turn, half), 1, 15), 16, 10).cast("long")

    def step(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (state["a"] + drawn(turn, state["b"])) % high).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise((state["b"] + drawn(turn, state["a"])) % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: state["a"] * low + state["b"])


def _digits_into(form: Column, digits: Column) -> Column:
    """``form`` with its digits, from first to last, replaced by ``digits``."""
    def spelled(new: Column) -> Column:
        def placed(char: Column, place: Column) -> Column:
            nth = F.length(F.regexp_replace(F.substring(form, F.lit(1), place + 1), r"\D", ""))
            return F.when(char.between("0", "9"), F.substring(new, nth, F.lit(1))).otherwise(char)
        return F.array_join(F.transform(F.split(form, ""), placed), "")
    return _once(digits, spelled)


def _card(found: Column, key: str) -> Column:
    """The pseudonym of a number with a right check digit."""
    digits = F.regexp_replace(found, "[ -]", "")
    payload = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    # Ten candidates, of which one has the right check digit; built once, then filtered.
    candidates = F.transform(F.array(payload), lambda p: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(p, d.cast("string"))), lambda n: F.call_function("luhn_check", n))[0])
    return _digits_into(found, candidates[0])


def _replaced(text: Column, pattern: Column, new: Callable[[Column], Column], between: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` of every match of the pattern and ``between`` of what lies between them, in one pass."""
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new)
    others = F.transform(F.split(text, pattern, -1), between)
    return F.array_join(F.flatten(F.zip_with(others, matches, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _without_readings(numbers: Column, pattern: str, group: int, key: str, between: Callable[[Column], Column]) -> Column:
    """``numbers`` with pseudonyms for all readings of the pattern that have a right check digit."""
    cards = F.filter(F.array_distinct(F.regexp_extract_all(numbers, F.lit(pattern), F.lit(group))),
                     lambda found: F.call_function("luhn_check", F.regexp_replace(found, "[ -]", "")))
    # The pattern of exactly these cards is built once, then used.
    known = _once(F.array_join(cards, "|"), lambda these: F.when(these == "", F.lit("(?!)")).otherwise(
        F.concat(F.lit(r"(?<!\d)(?:"), these, F.lit(r")(?!\d)"))))
    return _once(known, lambda these: _replaced(numbers, these, lambda card: _card(card, key), between))


def _without_cards(text: Column, key: str) -> Column:
    """``text`` with pseudonyms for all card numbers, whatever numbers stand next to them."""
    def in_any_groups(numbers: Column) -> Column:
        return _without_readings(numbers, CARD_IN_ANY_GROUPS, 0, key, lambda other: other)
    replaced = _replaced(text, F.lit(NUMBERS), lambda numbers: _without_readings(numbers, CARD, 1, key, in_any_groups), lambda other: other)
    return F.when(text.rlike(NUMBERS), replaced).otherwise(text)


def _iban(found: Column, key: str) -> Column:
    """An account number of the same country and form with right check digits; the text itself if its own are wrong."""
    def remainder(account: Column, opening: Column) -> Column:
        return F.aggregate(F.split(F.concat(account, opening), ""), F.lit(0), lambda so_far, char: F.when(
            char.between("0", "9"), (so_far * 10 + F.ascii(char) - 48) % 97).otherwise((so_far * 100 + F.ascii(char) - 55) % 97))
    def replaced(account: Column, after: Column, otherwise: Column) -> Column:
        plain = F.regexp_replace(account, " ", "")
        country = F.substring(plain, 1, 2)
        spelled = _once(permute_text(F.substring(account, F.lit(5), F.length(account)), key), lambda new: F.concat(
            country, F.lpad((98 - remainder(F.regexp_replace(new, " ", ""), F.concat(country, F.lit("00")))).cast("string"), 2, "0"), new, after))
        return F.when(remainder(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)) == 1, spelled).otherwise(otherwise)
    # The last group may be a number of its own that follows the account.
    last = F.regexp_extract(found, " [0-9A-Z]+$", 0)
    return replaced(found, F.lit(""), replaced(F.substring(found, F.lit(1), F.length(found) - F.length(last)), last, found))


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda octet: octet.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda so_far, octet: so_far * 256 + octet)
    spelled = F.transform(F.array(permute_number(number, 65536, 65536, key)), lambda n: F.concat_ws(
        ".", *(F.pmod(F.floor(n / 256**power), F.lit(256)).cast("string") for power in (3, 2, 1, 0))))
    return F.when(F.forall(octets, lambda octet: octet < 256), spelled[0]).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Year first, or day before month, or month before day: the first reading that is a date."""
    digits = F.regexp_replace(found, r"\D", "")
    year_first = found.rlike(r"^\d{4}")
    result = found
    for form, fits in (("MMddyyyy", ~year_first), ("ddMMyyyy", ~year_first), ("yyyyMMdd", year_first)):
        day = F.datediff(F.try_to_timestamp(digits, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, *DAYS, key).cast("int")), form)
        result = F.when(fits & day.between(0, DAYS[0] * DAYS[1] - 1), _digits_into(found, new)).otherwise(result)
    return result


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; the match itself if it isn't a valid value."""
    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    domain_end = F.regexp_extract(found, r"\.[^.]*$", 0)
    before_end = F.substring(found, F.lit(1), F.length(found) - F.length(domain_end))
    return (F.when(found.contains("@"), F.concat(permute_text(F.lower(before_end), key, "any"), domain_end))
            .when(whole(SECRET), permute_text(found, key))
            .when(whole(ACCESS_KEY), F.concat(F.regexp_extract(found, ACCESS_KEY_MARK, 0), permute_text(F.regexp_replace(found, ACCESS_KEY_MARK, ""), key)))
            .when(whole(IBAN), _iban(found, key))
            .when(whole(LONG_ADDRESS), permute_text(F.lower(found), key, "hexadecimal"))
            .when(whole(ADDRESS), _address(found, key))
            .when(whole(DATE), _date(found, key))
            .otherwise(_digits_into(found, permute_text(F.regexp_replace(found, r"\D", ""), key))))


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced by pseudonyms of the same form.

    Covers mail addresses, card and account numbers (IBAN) with right check digits, phone and
    person numbers, IPv4 addresses (whose length can change) and IPv6 addresses, dates, long
    hexadecimal secrets and access keys with a known opening.  Letters of mail addresses count in
    any case.  Null and empty texts, other columns and repeated rows stay as they are, very long
    texts are treated whole, and an empty table stays empty.  Keep
    ``key`` secret: who has it can undo the mapping.
    """
    text = F.col(text_column)
    new = _replaced(text, F.lit(ANY), lambda found: pseudonym(found, key), lambda part: _without_cards(part, key))
    return docs.withColumn(text_column, F.when(text.rlike(f"{ANY}|{NUMBERS}"), new).otherwise(text))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
