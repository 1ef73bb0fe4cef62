"""Replacing personal data and credentials by keyed surrogates of the same kind and format.

Found are e-mail and IP addresses, payment card, phone and US social security numbers,
mixed letter-and-digit credentials, stated passwords, and names after a form of address
or beginning with a common given name.  A long number is a card only if its check digit
is right, and a dotted one is no address if it is called a version.  The surrogate of a
value depends on the value and a secret key alone, so mentions of one person or account
stay recognisable as the same across all texts:

- numbers, addresses, passwords and credentials go through a keyed permutation of all
  values of their format, so two of them never become equal; each letter or digit becomes
  one of its kind, letter case and punctuation stay, and so does a right check digit;
- name parts become invented names of the same script, letter case and gender.  Distinct
  ones that would become equal are looked for over the whole table and drawn again.

All of it is Spark SQL expressions.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.session import work_dir

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
#: The patterns start with what is cheapest to rule out, since they are tried at every character.
IP = r"(?=\d)(?<![\d.vV])(?=\d{1,3}\.\d)(?<!(?i:version|release|build) )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
#: Phone numbers of three, three and four digits, and with a leading zero or 00.  They count only
#: if grouped, since a run of digits without ``+`` may be any number.
THREES = r"(?:1[ .-])?(?:\([2-9]\d\d\)[ -]?\d{3}[ .-]\d{4}|[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3}[ -])\d{4})"
ZERO = (
    r"(?:\(0[1-9]\d{0,3}\)[ -]?|0[1-9]\d{1,3}[ /-]|0[1-9] )(?:\d{3,4}[ -]\d{3,4}|\d{3}[ -]\d\d[ -]\d\d|\d{6,8})"
    r"|0[1-9]-\d{3,4}-\d{4}|0[1-9](?:[ .-]\d\d){4}|00[1-9]\d{0,2}[ -]\d{2,4}(?:[ -]?\d{2,4}){1,4}"
)
PHONE = (
    r"(?:\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\d)"
    rf"|(?<![\p{{L}}\d])(?<!\d[.,/-])(?:{THREES}|{ZERO})(?![\p{{L}}\d]|[.,/-]\d))"
)
CARD = r"(?<![\p{L}\d])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\p{L}\d])"
CREDENTIAL = r"(?<![\p{L}\d])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z\d]{16,}(?![\p{L}\d])"
SOCIAL_SECURITY = r"(?<![\p{L}\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\d]|-\d)"
IP6 = (
    r"(?=[\da-fA-F]{1,4}:)(?<![\p{L}\d:])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
    r"|(?=[\da-fA-F:]*\d)(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\p{L}\d:])"
)
#: What follows the word password, if a digit is in it.
PASSWORD = r"""(?<=[ :="'])(?=[^\s"']{0,99}\d)(?<=(?i:password|passwort|passwd|pwd|contraseña)(?: is | ?[:=] ?)["']?)[^\s"',;]{6,}"""
#: Forms of address before a man's, a woman's and anybody's name.
MALE = "Mr|Sir|Herr|Monsieur|Señor|Signor|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Signora|Госпожа"
ANYBODY = "Dr|Prof|Professor"
#: Given names that tell a name without a form of address.
MEN = "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Peter|Hans|Klaus|Pierre|Jean|Carlos|José|Juan|Luis"
WOMEN = "Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Anna|Maria|María|Marie|Emma|Sophie|Carmen|Ursula|Petra|Julia"
_WORD = r"\p{Lu}[\p{L}'’-]+"
NAME = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?!Miss (?:Universe|World|Earth|America|USA|International)\b)(?:{FEMALE}|{MALE}|{ANYBODY})\.? {_WORD}(?: {_WORD})?"
    rf"|(?:{MEN}|{WOMEN}) {_WORD})"
)
ANY = "|".join((EMAIL, PASSWORD, IP, IP6, PHONE, SOCIAL_SECURITY, CARD, CREDENTIAL, NAME))


def _found() -> Column:
    """Everything that may be private in ``text``, in order; most texts hold no digit, ``@`` or name and are passed over."""
    worth = F.col("text").rlike(rf"[\d@]|{NAME}")
    return F.when(worth, F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(F.expr("cast(array() as array<string>)"))


#: Syllables of invented names, and their endings, by script and gender (f, m, and s for surnames).
SYLLABLES = {
    "latin": "ba be da do fa fe ga gi ka ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se ta te va vi".split(),
    "cyrillic": "ба бе да до фа фе га ги ка ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се та те ва ви".split(),
}
ENDINGS = {
    "latin": {"f": "ra na lia sa".split(), "m": "rd n lio s".split(), "s": "ston man berg ler".split()},
    "cyrillic": {"f": "ра на лия са".split(), "m": "рд н лий с".split(), "s": "ренко нюк дзе рян".split()},
}
#: Name parts drawn again are kept in a map that every task gets; if more collide, all names get longer, until few do.
MOST_REDRAWN = 10_000


def _draw(pad: Column, at: int | Column, n: int) -> Column:
    """A number below ``n`` from two bytes of a pad of 128 hexadecimal digits."""
    place = (F.lit(at) if isinstance(at, int) else at) % 31 * 4 + 1
    return (F.conv(F.substr(pad, place.cast("int"), F.lit(4)), 16, 10).cast("int") % n).cast("int")


def _pick(options: list[str], pad: Column, at: int) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), _draw(pad, at, len(options)) + 1)


#: Characters become others of the same row.
KINDS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõö", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω")
HEXADECIMAL = ("0123456789", "abcdef")


def _scrambled(value: Column, key: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """A keyed permutation of the strings with the same kinds of characters in the same places.

    Each character moves along its row of ``kinds`` by a hash of the key and of what came
    before it, first from the end to the start, then back.  Letter case neither matters nor changes.
    """

    def one_way(text: Column, way: str) -> Column:
        def add(out: Column, c: Column) -> Column:
            steps = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{way}|{key}|"), F.lower(out)), 256), 1, 12), 16, 10).cast("long")
            moved = c
            for kind in kinds:
                at = F.position(F.lower(c), F.lit(kind))
                other = F.substr(F.lit(kind), ((at - 1 + steps) % len(kind) + 1).cast("int"), F.lit(1))
                moved = F.when(at > 0, F.when(c == F.lower(c), other).otherwise(F.upper(other))).otherwise(moved)
            return F.concat(out, moved)

        return F.aggregate(F.split(text, ""), F.lit(""), add)

    return F.when(value == "", "").otherwise(one_way(F.reverse(one_way(F.reverse(value), "back")), "on"))


def _check_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits from the last on, every second one doubled, from the last (0) or the one before it (1)."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda c, i: c.cast("int") * F.when(i % 2 == doubled, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x))


def _is_private(value: Column) -> Column:
    """Whether a found value is what it looks like: a card number needs the right check digit."""
    digits = F.regexp_replace(value, r"\D", "")
    return ~value.rlike(f"^(?:{CARD})$") | value.rlike(f"^(?:{PHONE})$") | (_check_sum(digits, 1) % 10 == 0)


def _digits_replaced(value: Column, key: str) -> Column:
    """Permute the digits of a card, phone or social security number, and lay them out as before.

    A phone's country digit stays, or its leading zeros or 1 and the digit after them, which
    tell its format.  The last digit of a card number is its check digit.
    """
    digits = F.regexp_replace(value, r"\D", "")
    national = F.length(F.regexp_extract(digits, r"^(?:00\d|0[1-9]|1[2-9]|\d)", 0))
    kept = F.when(value.startswith("+"), 1).when(value.rlike(f"^(?:{PHONE})$"), national).otherwise(0)
    card = ~value.rlike(f"^(?:{PHONE}|{SOCIAL_SECURITY})$")
    body = _scrambled(F.substr(digits, kept + 1, F.length(digits) - kept - card.cast("int")), key)
    check = F.when(card, ((10 - _check_sum(body, 0) % 10) % 10).cast("string")).otherwise("")
    drawn = F.concat(F.substr(digits, F.lit(1), kept), body, check)
    return F.aggregate(
        F.split(value, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda s, c: F.when(
            c.rlike(r"^\d$"),
            F.struct(F.concat(s["out"], F.substr(drawn, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))),
        lambda s: s["out"],
    )


def _ip_replaced(value: Column, key: str) -> Column:
    """Four rounds in which each half of the address is changed by a keyed hash of the other."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))

    def mixed(halves: Column, turn: Column) -> Column:
        word = F.substring(F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), halves["b"].cast("string")), 256), 1, 4)
        return F.struct(halves["b"].alias("a"), halves["a"].bitwiseXOR(F.conv(word, 16, 10).cast("int")).alias("b"))

    start = F.struct((parts[0] * 256 + parts[1]).alias("a"), (parts[2] * 256 + parts[3]).alias("b"))
    halves = F.aggregate(F.array(*map(F.lit, range(4))), start, mixed)
    return F.aggregate(
        F.array(halves), F.lit(""),
        lambda _, h: F.concat_ws(".", *(x.cast("int").cast("string") for half in (h["a"], h["b"]) for x in (F.floor(half / 256), half % 256))),
    )


def _pad(value: Column, key: str, again: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), again.cast("string"), F.lower(value)), 512)


def _characters_replaced(value: Column, key: str) -> Column:
    """An e-mail address, credential, password or IPv6 address; a last domain label and hexadecimal digits stay what they are."""
    stem = F.regexp_extract(value, r"^(.*@.*\.|[^@]*$)", 1)
    stem = F.when(stem == "", value).otherwise(stem)
    moved = F.when(value.rlike("^[0-9a-fA-F:]+$"), _scrambled(stem, key, HEXADECIMAL)).otherwise(_scrambled(stem, key))
    return F.concat(moved, F.substr(value, F.length(stem) + 1))


def _invented_name(part: Column, role: Column, pad: Column, syllables: int) -> Column:
    """A name of the part's script and letter case, and of the role ``f``, ``m`` or ``s``."""

    def built(script: str, kind: str) -> Column:
        return F.concat(*(_pick(SYLLABLES[script], pad, i) for i in range(syllables)), _pick(ENDINGS[script][kind], pad, 14))

    def of(script: str) -> Column:
        return F.when(role == "f", built(script, "f")).when(role == "m", built(script, "m")).otherwise(built(script, "s"))

    name = F.initcap(F.when(part.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin")))
    return F.when((F.length(part) > 1) & (part == F.upper(part)), F.upper(name)).otherwise(name)


def _name_parts(value: Column) -> Column:
    """``(role, part)`` of the given name, if there are two, and the surname."""
    words = F.split(value, " ")
    title = value.rlike(rf"^(?:{FEMALE}|{MALE}|{ANYBODY})\b").cast("int")
    gender = F.when(value.rlike(rf"^(?:{FEMALE})\b|^(?:(?:{ANYBODY})\.? )?(?:{WOMEN}) "), "f").otherwise("m")
    return F.transform(
        F.slice(words, title + 1, F.size(words) - title),
        lambda w, i: F.struct(F.when(i == F.size(words) - title - 1, "s").otherwise(gender).alias("role"), w.alias("part")),
    )


def _unit_replaced(role: Column, part: Column, again: Column, key: str, syllables: int) -> Column:
    return _invented_name(part, role, _pad(F.concat(role, part), key, again), syllables)


def _redrawn(docs: DataFrame, key: str, syllables: int) -> dict[str, int] | None:
    """How many times name parts that collide with others are drawn again; None if too many do.

    Texts without a name are left out first, since looking for everything private takes longer.
    """
    units = (
        docs.filter(F.col("text").rlike(NAME))
        .select(F.explode(F.array_distinct(_found())).alias("value"))
        .filter(F.col("value").rlike(f"^(?:{NAME})$"))
        .select(F.explode(_name_parts(F.col("value"))).alias("unit"))
        .select("unit.role", F.lower("unit.part").alias("part"))
        .distinct()
        .withColumn("again", F.lit(0))
        .checkpoint()
    )
    drawn: dict[str, int] = {}
    while True:
        known = F.create_map(*(F.lit(x) for kv in drawn.items() for x in kv)) if drawn else None
        again = F.coalesce(known[F.concat("role", "part")], F.lit(0)) if drawn else F.lit(0)
        made = units.select("role", "part", _unit_replaced(F.col("role"), F.col("part"), again, key, syllables).alias("made"))
        first = made.groupBy("role", "made").agg(F.min("part").alias("first"), F.count(F.lit(1)).alias("n"))
        clash = made.join(first.filter("n > 1"), ["role", "made"]).filter("part != first")
        same = made.filter(F.col("made") == F.col("part"))
        found = clash.select("role", "part").unionByName(same.select("role", "part")).distinct().limit(MOST_REDRAWN + 1).collect()
        if not found:
            return drawn
        if len(found) + len(drawn) > MOST_REDRAWN:
            return None
        for role, part in found:
            drawn[role + part] = drawn.get(role + part, 0) + 1


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``.

    Texts without private data come back unchanged, as do null and empty ones.  An
    existing column ``n_replaced`` is replaced; all others are kept, as are repeated
    rows.  The same ``key`` gives the same surrogates for the same table; who has it can
    recognise a value, so keep it secret.
    """
    work_dir(docs.sparkSession)
    syllables = 3
    while (drawn := _redrawn(docs, key, syllables)) is None:
        syllables += 2
    known = F.create_map(*(F.lit(x) for kv in drawn.items() for x in kv)) if drawn else None

    def replaced(value: Column) -> Column:
        def unit(u: Column) -> Column:
            again = F.coalesce(known[F.concat(u["role"], F.lower(u["part"]))], F.lit(0)) if drawn else F.lit(0)
            return _unit_replaced(u["role"], u["part"], again, key, syllables)

        title = F.when(value.rlike(rf"^(?:{FEMALE}|{MALE}|{ANYBODY})\b"), F.split(value, " ")[0])
        return (
            F.when(value.rlike(f"^(?:{NAME})$"), F.concat_ws(" ", title, F.transform(_name_parts(value), unit)))
            .when(~_is_private(value), value)
            .when(value.rlike(f"^(?:{IP})$"), _ip_replaced(value, key))
            .when(value.rlike(f"^(?:{PHONE}|{SOCIAL_SECURITY}|{CARD})$"), _digits_replaced(value, key))
            .otherwise(_characters_replaced(value, key))
        )

    between = F.split("text", ANY, -1)
    joined = F.array_join(
        F.zip_with(between, F.transform("_found", replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    return (
        docs.drop("n_replaced")
        .withColumn("_found", _found())
        .withColumn("text", F.when(F.size("_found") > 0, joined).otherwise(F.col("text")))
        .withColumn("n_replaced", F.size(F.filter(F.coalesce("_found", F.array()), _is_private)))
        .drop("_found")
    )


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.salesloom.surrogateKey``; a new one for this call if it is unset."""
    return spark.conf.get("spark.salesloom.surrogateKey", None) or secrets.token_hex(32)


def documents_without_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with private data replaced."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_private_data(docs, surrogate_key(spark))
