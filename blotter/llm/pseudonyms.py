"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A Feistel network splits a value in two and lets each half shift the other by a keyed
hash, again and again.  That permutes all values of a format: equal values get equal
pseudonyms in every document, different ones stay different, and without the key
nobody can tell which value it was.  Only values that pass their format's check are
touched: card numbers with a right check digit, real calendar dates, and IP
addresses and phone numbers with parts in range.  E-mail names and long
hexadecimal secrets have no order to permute and become keyed hashes.

All of it is Spark SQL: two scans of the text, and work on the matches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import let

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.)++[A-Za-z]{2,}+"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{64}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{32})(?![0-9A-Za-z])"
IP = r"(?<![\d.])\d{1,3}+(?:\.\d{1,3}+){3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![/.-]?\d)"
CARD = r"(?<![\d.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)"
# Numbers under +1 have ten digits.  Others have up to 15 with the country, and end before another value or a time;
# a short number that follows them after a space can't be told from their last group.
OTHER = "|".join([EMAIL, SECRET, IP, DATE, r"(?<!\d)(?:[2-6]\d{3}(?:[ -]\d{4}){3}(?![ -]?\d)|\d\d:\d\d)"])
PHONE = (r"(?<![\w+])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
         r"|\d{1,3}+[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?(?!" + OTHER + r")\d{2,4}){1,4}(?!\d)"
         r"(?<!\+" + r"[ .()-]{0,2}\d" * 16 + r"[\d .()-]{0,20}))")
# Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ANY = "|".join([EMAIL, SECRET, IP, DATE, PHONE, CARD])

ROUNDS = 10
DAYS = (17, 4297)  # 17 * 4297 days are exactly the years 1900 to 2099
LUHN = "0246813579"  # a digit doubled, its digits summed


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permuted(left: Column, right: Column, sizes: tuple, key: str, kind: str) -> Column:
    """Permute all pairs (left < sizes[0], right < sizes[1]); gives a struct ``a, b``."""
    size = [s if isinstance(s, Column) else F.lit(s).cast("long") for s in sizes]

    def turn(pair: Column, i: Column) -> Column:
        moved = F.conv(F.substring(_keyed(key, F.lit(kind), i, pair["b"]), 1, 15), 16, 10).cast("long")
        return F.struct(pair["b"].alias("a"), F.pmod(pair["a"] + moved, pair["n"]).alias("b"),
                        pair["m"].alias("n"), pair["n"].alias("m"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"), size[0].alias("n"), size[1].alias("m"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits_permuted(digits: Column, key: str, kind: str) -> Column:
    """Permute all digit strings of the same length, which is 2 to 18."""
    half = F.length(digits).cast("int") / 2
    half = F.floor(half).cast("int")
    rest = F.length(digits) - half
    sizes = (F.pow(F.lit(10.0), half).cast("long"), F.pow(F.lit(10.0), rest).cast("long"))
    pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes, key, kind)
    return let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))


def luhn_digit(payload: Column) -> Column:
    """The check digit that follows ``payload``."""
    doubled = F.split(F.reverse(payload), "")
    total = F.aggregate(
        F.transform(doubled, lambda d, i: F.when(i % 2 == 0, F.substring(F.lit(LUHN), d.cast("int") + 1, F.lit(1)))
                    .otherwise(d).cast("int")), F.lit(0), lambda s, d: s + d)
    return F.pmod(-total, F.lit(10)).cast("string")


def _filled(template: Column, digits: Column) -> Column:
    """The template with its digits replaced, in order."""
    return F.aggregate(
        F.split(template, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
            F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))["text"]


def _card(found: Column, key: str) -> Column:
    def swap(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        valid = luhn_digit(payload) == F.substring(digits, -1, 1)
        return F.when(valid, let(_digits_permuted(payload, key, "card"),
                                 lambda p: _filled(found, F.concat(p, luhn_digit(p))))).otherwise(found)

    return let(F.regexp_replace(found, "[ -]", ""), swap)


def _phone(found: Column, key: str) -> Column:
    """All digits after the country's code are permuted, however the number is spaced."""
    def swap(digits: Column) -> Column:
        country = F.regexp_extract(digits, COUNTRY, 0)
        rest = F.substring(digits, F.length(country) + 1, F.length(digits))
        return _filled(found, F.concat(country, _digits_permuted(rest, key, "phone")))

    return let(F.regexp_replace(found, r"\D", ""), swap)


def _ip(found: Column, key: str) -> Column:
    def swap(parts: Column) -> Column:
        pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key, "ip")
        return F.when(F.array_max(parts) < 256, let(pair, lambda p: F.concat_ws(
            ".", *[F.floor(v).cast("string") for h in "ab" for v in (p[h] / 256, p[h] % 256)]))).otherwise(found)

    return let(F.split(found, r"\.").cast("array<int>"), swap)


def _date(found: Column, key: str) -> Column:
    def swap(form: Column) -> Column:
        def moved(day: Column) -> Column:
            number = F.date_diff(day, F.lit("1900-01-01").cast("date"))
            pair = permuted(F.floor(number / DAYS[1]), number % DAYS[1], DAYS, key, "date")
            new = let(pair, lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (p["a"] * DAYS[1] + p["b"]).cast("int")))
            pick = [F.date_format(new, f) for f in ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy")]
            return F.when(day.between("1900-01-01", "2099-12-31"), F.element_at(F.array(*pick), form)).otherwise(found)

        parts = F.regexp_extract_all(found, F.lit(r"\d+"), F.lit(0))
        order = {1: (0, 1, 2), 2: (2, 1, 0), 3: (2, 1, 0), 4: (2, 0, 1)}
        iso = F.element_at(F.array(*[F.concat_ws("-", *[parts[i] for i in o]) for o in order.values()]), form)
        return let(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), moved)

    second = F.substring(found, 4, 2).try_cast("int")
    form = F.when(found.contains("-"), 1).when(found.contains("."), 3).when(second > 12, 4).otherwise(2)
    return F.coalesce(let(form, swap), found)


def _email(found: Column, key: str) -> Column:
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    return F.concat(F.lit("user-"), F.substring(_keyed(key, F.lit("email"), F.lower(name), F.lower(domain)), 1, 12),
                    F.lit("@"), domain)


def _secret(found: Column, key: str) -> Column:
    new = F.substring(_keyed(key, F.lit("secret"), F.lower(found)), F.lit(1), F.length(found))
    return F.when((found == F.upper(found)) & (found != F.lower(found)), F.upper(new)).otherwise(new)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; a value that fails its check comes back unchanged."""
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike("^[0-9A-Fa-f]{32,}$"), _secret(found, key))
            .when(found.rlike(f"^(?:{IP})$"), _ip(found, key))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
            .when(found.startswith("+"), _phone(found, key))
            .otherwise(_card(found, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; all columns are kept.

    Null and empty texts stay as they are, and each row depends on its own text alone.
    Keep ``key`` secret and the same for all runs whose documents should stay linked.
    """
    def rewrite(found: Column) -> Column:
        new = F.transform(found, lambda m: pseudonym(m, key))
        return F.array_join(F.zip_with(F.split("text", ANY, -1), new,
                                       lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")

    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    replaced = let(found, lambda f: F.when(F.size(f) > 0, rewrite(f)).otherwise(F.col("text")))
    # Every kind of match has a digit or an @; most texts have neither.
    return documents.withColumn("text", F.when(F.col("text").rlike("[0-9@]"), replaced).otherwise(F.col("text")))
