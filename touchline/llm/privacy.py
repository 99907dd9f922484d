"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

Found values are validated (checksums, ranges, calendar) and replaced by a
keyed Feistel permutation within their own format. The same value always gets
the same pseudonym, so documents about one person stay linked, and no two
values share one. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
FIRST_DAY, DAYS_A, DAYS_B = "1900-01-01", 17, 4297  # 17 * 4297 days: 1900 to 2099

_SECRET_NAMES = r"(?:password|passwd|pwd|secret|token|api_key|apikey|access_key)"
# a value in quotes ends with them; another at a blank, or at a quote that no word follows
_QUOTED = "|".join(rf"{q}(?=[^{q}\n]{{8}})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+(?={q})" for q in "\"'")
_UNQUOTED = r"""["']?(?=(?:[^\s"']|["'](?=\w)){8})[^\s"']*+(?:["'](?=\w)[^\s"']*+)*+"""

PATTERNS = {
    "email": r"[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": rf"(?i:{_SECRET_NAMES})[ ]{{0,2}}[=:][ ]{{0,2}}(?:{_QUOTED}|{_UNQUOTED})|AKIA[0-9A-Z]{{16}}(?![A-Za-z0-9])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<!\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])|[0-9]{2}[./][0-9]{2}[./][0-9]{4}(?![0-9])",
    "ssn": r"(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    # after + or a leading 0 come 8 to 15 digits in groups of any size; numbers with +1 or neither have a fixed form
    "phone": (r"(?:\+(?!1[ .(-])|00?)[1-9](?:[ ()./-]{0,2}[0-9]){7,14}(?!\w|-\w)|"
              r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])|"
              r"\+[0-9]{8,15}(?![0-9])|\+1(?:[ ()./-]{0,2}[0-9]){10}(?![0-9])"),
}
# a value starts where a word does; one look at its first character rules most branches out
ANY = (r"(?<!\w)(?:(?=[0-9+(])(?:" + "|".join(PATTERNS[k] for k in ("ip", "date", "ssn", "card", "phone"))
       + r")|(?=[A-Z]{2})(?:" + PATTERNS["iban"] + r")|(?=[AaPpSsTt])(?:" + PATTERNS["secret"] + r")|" + PATTERNS["email"] + ")")
HINT = "[0-9@=:]|AKIA"  # every value, or the name before it, has one of these


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _number(key: str, *parts: Column | str | int) -> Column:
    """A keyed pseudo-random number below 2 ** 52."""
    text = F.concat_ws("|", F.lit(key), *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts], F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("long")


def permute_characters(value: Column, key: str, kind: str) -> Column:
    """Permute the ASCII letters and digits of ``value``, each within its own class.

    A Feistel network over the two halves: one half's characters move by amounts
    drawn from the key and the other half.
    """
    def moved(part: Column, other: Column, turn: int) -> Column:
        def one(c: Column, i: Column) -> Column:
            step, code = _number(key, kind, turn, i.cast("string"), other), F.ascii(c)
            turned = lambda first, n: F.char(F.lit(first) + F.pmod(code - first + step, F.lit(n)))
            return (F.when(code.between(48, 57), turned(48, 10)).when(code.between(65, 90), turned(65, 26))
                    .when(code.between(97, 122), turned(97, 26)).otherwise(c))
        return F.array_join(F.transform(F.filter(F.split(part, ""), lambda c: c != ""), one), "")

    half = F.floor(F.length(value) / 2).cast("int")
    state = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    # aggregate() evaluates each round once, where nested expressions would repeat the inner ones
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])

    def step(s: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        other = F.concat_ws("|", turn.cast("string"), F.when(even, s["b"]).otherwise(s["a"]))
        new = moved(F.when(even, s["a"]).otherwise(s["b"]), other, 0)
        return F.struct(F.when(even, new).otherwise(s["a"]).alias("a"), F.when(even, s["b"]).otherwise(new).alias("b"))

    return F.aggregate(turns, state, step, lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, a: int, b: int, key: str, kind: str) -> Column:
    """Permute whole numbers from 0 to ``a * b - 1``."""
    def step(s: Column, turn: Column) -> Column:
        x = F.pmod(s["x"] + _number(key, kind, turn.cast("string"), "x", s["y"].cast("string")), F.lit(a))
        return F.struct(x.alias("x"), F.pmod(s["y"] + _number(key, kind, turn.cast("string"), "y", x.cast("string")), F.lit(b)).alias("y"))

    start = F.struct(F.floor(value / b).cast("long").alias("x"), F.pmod(value, F.lit(b)).cast("long").alias("y"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS // 2)]), start, step, lambda s: s["x"] * b + s["y"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column, letters: bool = False) -> Column:
    """``value`` with its digits (and capitals) replaced in order, punctuation as it was."""
    marks = F.filter(F.split(value, ""), lambda c: c != "")
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    digit = lambda c: c.between("0", "9") | (c.between("A", "Z") if letters else F.lit(False))
    return _bind(digits, lambda new: F.aggregate(marks, start, lambda s, c: F.struct(
        F.concat(s["out"], F.when(digit(c), F.substring(new, s["at"], F.lit(1))).otherwise(c)).alias("out"),
        (s["at"] + digit(c).cast("int")).alias("at")), lambda s: s["out"]))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10; 0 for a valid number."""
    def worth(x: Column, i: Column) -> Column:
        d = F.substring(x, F.length(x) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, F.lit(9)).otherwise(F.lit(0)))
    return _bind(digits, lambda x: F.aggregate(
        F.sequence(F.lit(0), F.length(x) - 1), F.lit(0), lambda s, i: s + worth(x, i)) % 10)


def iban_remainder(value: Column) -> Column:
    """An IBAN's number modulo 97, its check digits read as they stand; 1 for a valid one."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), lambda s, c: F.when(
        c.between("0", "9"), (s * 10 + F.ascii(c) - 48) % 97).otherwise((s * 100 + F.ascii(c) - 55) % 97))


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one found value, or the value itself if it doesn't validate."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    digits = _digits(value)
    at = F.instr(value, "@")
    email = F.concat(permute_characters(F.substring(value, F.lit(1), at - 1), key, "email"), F.substring(value, at, F.length(value)))
    octet = lambda i: F.split(value, r"\.")[i].cast("int")
    packed = F.lit(0).cast("long")
    for i in range(4):
        packed = packed * 256 + octet(i)
    ip = _bind(permute_number(packed, 1 << 16, 1 << 16, key, "ip"), lambda x: F.concat_ws(
        ".", *[F.pmod(F.shiftright(x, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]))
    iso = value.rlike("^[0-9]{4}-")
    day = F.coalesce(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), F.try_to_timestamp(F.translate(value, "/", "."), F.lit("dd.MM.yyyy")),
                     F.try_to_timestamp(F.translate(value, "/", "."), F.lit("MM.dd.yyyy"))).cast("date")
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(number, DAYS_A, DAYS_B, key, "date").cast("int"))
    us = F.try_to_timestamp(F.translate(value, "/", "."), F.lit("dd.MM.yyyy")).isNull()
    form = F.when(iso, F.lit("yyyy-MM-dd")).when(us, F.lit("MM.dd.yyyy")).otherwise(F.lit("dd.MM.yyyy"))
    date = F.call_function("date_format", moved, F.when(value.contains("/"), F.translate(form, ".", "/")).otherwise(form))
    body = F.concat(F.substring(digits, 1, 1), permute_characters(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    card = _refill(value, _bind(body, lambda x: F.concat(x, ((10 - luhn_sum(F.concat(x, F.lit("0")))) % 10).cast("string"))))
    bank = permute_characters(F.substring(F.regexp_replace(value, " ", ""), F.lit(5), F.length(value)), key, "iban")
    land = F.substring(value, 1, 2)
    checked = lambda x: F.concat(land, F.lpad((98 - iban_remainder(F.concat(land, F.lit("00"), x))).cast("string"), 2, "0"), x)
    iban = _refill(value, _bind(bank, checked), letters=True)
    code = F.length(_digits(F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(/-])|^\+[0-9]{2}|^00[0-9]{2}|^0", 0)))
    phone = _refill(value, F.concat(F.substring(digits, F.lit(1), code),
                                    permute_characters(F.substring(digits, code + 1, F.length(digits)), key, "phone")))
    name = F.regexp_extract(value, rf"^(?i:{_SECRET_NAMES})[ ]*[=:][ ]*[\"']?", 0)
    # stops and brackets after a secret don't change its pseudonym
    bare = F.regexp_replace(F.substring(value, F.length(name) + 1, F.length(value)), r"(?<![.,;:!?)\]}>])[.,;:!?)\]}>]++$", "")
    secret = F.concat(name, _bind(bare, lambda x: permute_characters(x, key, "secret")),
                      F.substring(value, F.length(name) + F.length(bare) + 1, F.length(value)))
    ssn = _refill(value, permute_characters(digits, key, "ssn"))
    return (F.when(name != "", secret)
            .when(at > 0, email)
            .when(is_a("ip"), F.when((octet(0) < 256) & (octet(1) < 256) & (octet(2) < 256) & (octet(3) < 256), ip).otherwise(value))
            .when(is_a("date"), F.when(number.between(0, DAYS_A * DAYS_B - 1), date).otherwise(value))
            .when(is_a("ssn"), ssn)
            .when(is_a("card") & (luhn_sum(digits) == 0), card)
            .when(is_a("phone"), phone)
            .when(is_a("iban"), F.when(iban_remainder(value) == 1, iban).otherwise(value))
            .when(is_a("card"), value)
            .otherwise(secret))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, plus n_replaced.

    The same key gives the same pseudonyms in every run and table; whoever
    holds it can link them, so keep it secret. Values that look like a number
    of some kind but fail its checksum, range or calendar stay. NULL texts stay
    NULL with 0 replacements. Other columns are kept, an existing n_replaced is
    replaced.
    """
    docs = docs.drop("n_replaced")
    hinted = F.col(text_col).rlike(HINT)
    found = docs.withColumn("_found", F.when(hinted, F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0))))
    new = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    pieces = F.split(F.col(text_col), ANY, -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(pieces, "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return new.select(*[F.when(F.size("_found") > 0, rebuilt).otherwise(F.col(c)).alias(c) if c == text_col else F.col(f"`{c}`")
                        for c in docs.columns], F.greatest(changed, F.lit(0)).cast("long").alias("n_replaced"))
