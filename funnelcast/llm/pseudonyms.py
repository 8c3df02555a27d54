"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IPv4 addresses, dates, e-mail
addresses, access keys and tokens are found by pattern and checked (Luhn sum and issuer, octet
and calendar ranges), so look-alikes stay as they are. Each value is then permuted within
its own format by a keyed Feistel network: half of the value is shifted by a hash of the
other half, in turns. That is one-to-one, so equal values stay equal across documents and
different ones stay different, without any table of values. Everything is a Spark
expression; texts are neither shuffled nor sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# The host's labels are taken for good (++): a group that may give them back exhausts the stack on long runs.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)(?![\d/-]|\.\d)"
CARD = r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w)"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
# Ten digits as 3-3-4, or a plus sign and 8 to 15 digits, also in groups.
PHONE = (r"(?<![\w+])(?:(?:\+1[ .-]?|\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         r"|\+\d{11,15}|\+(?!0\.)\d(?:\)?[ .-]?\(?\d){7,14})(?!\w)")
# The country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
TOKEN = (r"(?<![\w+/-])(?=[\w+/-]{16})"
         r"(?<=(?i:token|secret|password|passwd|key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?)[\w+/-]++")
# Access keys that their first four characters give away.
ACCESS_KEY = r"(?<!\w)(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36})(?!\w)"
# International bank account numbers, written together or in groups of four.
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"
_ALL = "|".join((EMAIL, IPV4, DATE, CARD, SSN, IBAN, PHONE, ACCESS_KEY, TOKEN))
# Every text with a value to replace has one of these.
_HINT = "[0-9@=:]|A[KS]IA|gh[oprsu]_"
# Leading digits of card issuers.
ISSUER = r"^(?:4|5[1-5]|2(?:22[1-9]|2[3-9]|[3-6]|7[01]|720)|3[47]|3(?:0[0-5]|[68])|35|6(?:011|4[4-9]|5|2))"

# Days from 1900-01-01 to 2099-12-31: 319 * 229.
_FIRST_DAY, _DAYS = "1900-01-01", (319, 229)


def _digest(key: str, *parts) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p if isinstance(p, Column) else F.lit(p) for p in parts)), 256)


def _permuted_number(key: str, kind: str, number: Column, left: int, right: int) -> Column:
    """A keyed permutation of 0 to ``left * right - 1``."""
    def turn(state, i):
        a, b = state["a"], state["b"]
        shift_a = F.conv(F.substring(_digest(key, kind, i, b), 1, 14), 16, 10).cast("bigint")
        shift_b = F.conv(F.substring(_digest(key, kind, i, a), 1, 14), 16, 10).cast("bigint")
        return F.struct(F.when(i % 2 == 0, (a + shift_a) % left).otherwise(a).alias("a"),
                        F.when(i % 2 == 1, (b + shift_b) % right).otherwise(b).alias("b"))

    number = number.cast("bigint")
    start = F.struct(F.floor(number / right).cast("bigint").alias("a"), (number % right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * right + s["b"])


def _permuted_symbols(key: str, kind: str, symbols: Column) -> Column:
    """A keyed permutation of the strings of digits and letters with the same kinds in the same places."""
    def shifted(half: Column, digest: Column) -> Column:
        def step(c, i):
            shift = F.conv(F.substr(digest, i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(c)
            first = F.when(code <= 57, 48).when(code <= 90, 65).otherwise(97)
            return F.chr(first + (code - first + shift) % F.when(code <= 57, 10).otherwise(26))
        return F.when(half == "", half).otherwise(F.array_join(F.transform(F.split(half, "(?!^)(?!$)"), step), ""))

    def turn(state, i):
        return F.struct(state["b"].alias("a"), shifted(state["a"], _digest(key, kind, i, state["b"])).alias("b"))

    half = F.floor(F.length(symbols) / 2).cast("int")
    start = F.struct(F.substr(symbols, F.lit(1), half).alias("a"), F.substr(symbols, half + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _refilled(value: Column, symbols: Column) -> Column:
    """``value`` with its digits and letters replaced, in order, by ``symbols``."""
    def put(done, c):
        own = c.rlike("[A-Za-z0-9]")
        return F.struct(F.concat(done["out"], F.when(own, F.substr(symbols, done["n"], F.lit(1))).otherwise(c)).alias("out"),
                        (done["n"] + own.cast("int")).alias("n"))
    return F.aggregate(F.split(value, "(?!^)(?!$)"), F.struct(F.lit("").alias("out"), F.lit(1).alias("n")), put,
                       lambda s: s["out"])


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits; a valid card number's is a multiple of ten."""
    def add(done, c):
        d = c.cast("int") * F.when(done["double"], 2).otherwise(1)
        return F.struct((done["sum"] + d - F.when(d > 9, 9).otherwise(0)).alias("sum"), (~done["double"]).alias("double"))
    return F.aggregate(F.split(F.reverse(digits), "(?!^)(?!$)"),
                       F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double")), add, lambda s: s["sum"])


def _card(key: str, value: Column) -> Column:
    """Issuer digits stay, the account part is permuted and the check digit follows from both."""
    digits = F.regexp_replace(value, "[ -]", "")
    body = F.concat(F.substr(digits, F.lit(1), F.lit(4)), _permuted_symbols(
        key, "card", F.substr(digits, F.lit(5), F.length(digits) - 5)))
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    valid = digits.rlike(ISSUER) & (luhn_sum(digits) % 10 == 0)
    return F.when(valid, _refilled(value, F.concat(body, check.cast("string")))).otherwise(value)


def _ssn(key: str, value: Column) -> Column:
    """Social security numbers permute among the valid ones: 898 areas, 99 groups and 9,999 serial numbers."""
    area, group, serial = (part.cast("bigint") for part in (
        F.substr(value, F.lit(1), F.lit(3)), F.substr(value, F.lit(5), F.lit(2)), F.substr(value, F.lit(8), F.lit(4))))
    # Area 666 is never given out.
    place = area - 1 - (area > 666).cast("int")
    new = _permuted_number(key, "ssn", (place * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999)
    place = F.floor(new / (99 * 9999))
    return F.format_string("%03d-%02d-%04d", place + 1 + (place >= 665).cast("int"), F.floor(new / 9999) % 99 + 1, new % 9999 + 1)


def _mod97(symbols: Column) -> Column:
    """The remainder by 97 of an account number's symbols, with A to Z standing for 10 to 35."""
    def add(done, c):
        code = F.ascii(c)
        return F.when(code <= 57, (done * 10 + code - 48) % 97).otherwise((done * 100 + code - 55) % 97)
    return F.aggregate(F.split(symbols, "(?!^)(?!$)"), F.lit(0), add)


def _iban(key: str, value: Column) -> Column:
    """The country stays, the account is permuted and the check digits follow from both."""
    symbols = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substr(symbols, F.lit(1), F.lit(2)), F.substr(symbols, F.lit(5))
    new = _permuted_symbols(key, "iban", account)
    check = F.lpad((98 - _mod97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    valid = _mod97(F.concat(account, country, F.substr(symbols, F.lit(3), F.lit(2)))) == 1
    return F.when(valid, _refilled(value, F.concat(country, check, new))).otherwise(value)


def _email(key: str, value: Column) -> Column:
    """The name is permuted without regard to case, which then returns to its places; the host stays."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    new = _any_symbols(key, "email", F.lower(name))
    cased = F.zip_with(F.split(name, "(?!^)(?!$)"), F.split(new, "(?!^)(?!$)"),
                       lambda old, c: F.when(old.rlike("[A-Z]"), F.upper(c)).otherwise(c))
    return F.concat(F.array_join(cased, ""), F.lit("@"), host)


def _ipv4(key: str, value: Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda n, octet: n * 256 + octet.cast("bigint"))
    new = _permuted_number(key, "ipv4", number, 1 << 16, 1 << 16)
    return F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: (
        F.floor(new / F.pow(F.lit(2), s)).cast("bigint") % 256).cast("string")), ".")


def _date(key: str, value: Column) -> Column:
    """Dates permute among the days of 1900 to 2099; an impossible date stays."""
    def moved(form: str) -> Column:
        day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
        days = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
        new = F.date_add(F.lit(_FIRST_DAY).cast("date"), _permuted_number(key, "date", days, *_DAYS).cast("int"))
        return F.coalesce(F.date_format(new, form), value)
    return (F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("."), moved("dd.MM.yyyy"))
            .when(F.substr(value, F.lit(1), F.lit(2)) > "12", moved("dd/MM/yyyy")).otherwise(moved("MM/dd/yyyy")))


def _phone(key: str, value: Column) -> Column:
    """A country code stays and the digits after it are permuted; without a plus sign these are the last ten."""
    digits = F.regexp_replace(value, r"\D", "")
    keep = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY_CODE, 0))).otherwise(
        F.greatest(F.length(digits) - 10, F.lit(0)))
    return _refilled(value, F.concat(F.substr(digits, F.lit(1), keep), _permuted_symbols(
        key, "phone", F.substr(digits, keep + 1))))


def _any_symbols(key: str, kind: str, value: Column) -> Column:
    return _refilled(value, _permuted_symbols(key, kind, F.regexp_replace(value, "[^A-Za-z0-9]", "")))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value, by its kind."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (F.when(value.contains("@"), _email(key, value))
            .when(whole(IPV4), _ipv4(key, value)).when(whole(DATE), _date(key, value))
            .when(whole(CARD), _card(key, value)).when(whole(SSN), _ssn(key, value)).when(whole(IBAN), _iban(key, value))
            .when(whole(PHONE), _phone(key, value))
            .when(whole(ACCESS_KEY), F.concat(F.substr(value, F.lit(1), F.lit(4)), _any_symbols(key, "access", F.substr(value, F.lit(5)))))
            .otherwise(_any_symbols(key, "token", value)))


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced`` values.

    The same ``key`` gives the same pseudonyms in every run; keep it secret. A null text stays
    null with nothing replaced. All other columns stay, except an earlier ``n_replaced``.
    """
    columns = [c for c in documents.columns if c != "n_replaced"]
    found = F.when(F.col("text").rlike(_HINT), F.regexp_extract_all("text", F.lit(_ALL), F.lit(0)))
    rows = documents.select(*columns, F.coalesce(found, F.array().cast("array<string>")).alias("_found"))
    rows = rows.withColumn("_new", F.transform("_found", lambda value: pseudonym(key, value)))
    joined = F.array_join(F.zip_with(F.split("text", _ALL, -1), F.concat("_new", F.array(F.lit(""))),
                                      lambda between, new: F.concat(between, new)), "")
    changed = F.size(F.filter(F.arrays_zip("_found", "_new"), lambda p: p["_found"] != p["_new"]))
    text = F.when(F.size("_found") > 0, joined).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(c) for c in columns], changed.alias("n_replaced"))
