"""Personal data and secrets replaced by look-alikes.

E-mail addresses, phone, card and account numbers, IP addresses, access tokens and
people's names are found by pattern.  Each gets a surrogate of its own type: the
same length and punctuation, valid check digits where the original has them,
names of the same gender and script.  A surname that stands alone is replaced where its
text also has the full name.  Surrogates follow from the value and a
secret key alone, by a keyed permutation.  So one value has one surrogate in the
whole corpus, two values never share one, and no table of values is kept or sent.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructType

from lakeworks.llm.given_names import GIVEN_NAMES
from lakeworks.llm.permutation import HEX, Keyed, another, disguise
from lakeworks.llm.tables import read_table


_GROUP = {name: names for names in GIVEN_NAMES.values() for name in names}
# Forms of address before a surname.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")

SECRET_BLOCK = 64  # characters of a secret disguised together; keeps the cost linear in its length

_LETTERS = [chr(c) for c in (*range(0x41, 0x530), *range(0x1E00, 0x2000))]  # Latin, Greek and Cyrillic ones
_UPPER, _LOWER = ("".join(filter(case, _LETTERS)) for case in (str.isupper, str.islower))
# A capitalised word, also with an apostrophe or capitals inside: O'Brien, McDonald.
_CAPITAL = rf"(?:[{_UPPER}]['’])?[{_UPPER}][{_LOWER}]+(?:['’]?[{_UPPER}][{_LOWER}]+)*"
# Small words inside surnames.
_PARTICLES = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ter|zu) ){0,3}"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}",
    "secret": r"(?i:\b(?:api[_-]?key|access[_-]?key|token|secret|password|passwd)\b\s{0,3}[:=]\s{0,3}[\"']?)(?P<secret_value>[\w+/=.~-]{8,}+)",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{13,19})(?![\w])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
_MARKED = re.compile("|".join(f"(?P<{kind}>{p.replace(chr(92) + '1', '(?P=gap)').replace('([ -]?)', '(?P<gap>[ -]?)')})" for kind, p in PATTERNS.items()))


def _any_of(names: list[str]) -> str:
    """A pattern for any of ``names``, the longest first, that reads common beginnings once."""
    by_first: dict[str, list[str]] = {}
    for name in names:
        by_first.setdefault(name[:1], []).append(name[1:])
    end = by_first.pop("", None)
    rest = "|".join(re.escape(first) + _any_of(ends) for first, ends in by_first.items())
    return (f"(?:{rest})" + ("?" if end else "")) if rest else ""


_GIVEN = _any_of(list(_GROUP))
_NAMED = re.compile(
    rf"\b(?:(?P<given>{_GIVEN})(?P<last>(?:[ -]{_GIVEN}(?= ))?(?: [{_UPPER}]\.){{0,2}}(?: {_PARTICLES}{_CAPITAL}(?:-{_CAPITAL})?){{1,2}})\b"
    rf"|(?:{'|'.join(TITLES)})\.? (?P<known>{_GIVEN}\b)?(?P<surname> ?{_PARTICLES}{_CAPITAL}(?:[ -]{_CAPITAL})?)\b)")
_CAPITALISED = re.compile(rf"\b{_CAPITAL}\b")
_SECRET_HINTS = ("key", "token", "secret", "passw")
_NUMBER_HINT = re.compile(r"[@\d]")


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def iban(number: str) -> bool:
    s = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def _ip(value: str) -> bool:
    return all(part == str(int(part)) and int(part) < 256 for part in value.split("."))


def secret_surrogate(value: str, key: bytes) -> str:
    """The surrogate of a secret of any length, in blocks that are each keyed by their position."""
    plain = next((h for h in HEX if h.keys() >= set(value)), None)
    classes = {"classes": plain} if plain else {}
    return "".join(disguise(value[at:at + SECRET_BLOCK], Keyed(key, f"secret {at}" if at else "secret"), **classes)
                   for at in range(0, len(value), SECRET_BLOCK))


@lru_cache(1 << 16)
def surrogate(kind: str, value: str, key: bytes) -> str | None:
    """The surrogate of one value; None if it only looks like the kind."""
    keyed = Keyed(key, kind)
    if kind == "email":
        name, _, top = value.lower().rpartition(".")
        return disguise(name, keyed) + "." + top  # letters in any case are one address
    if kind == "account":
        body = lambda s: value[:2] + s
        return body(disguise(value[2:], keyed, lambda s: iban(body(s)))) if iban(value) else None
    if kind == "card":
        good, digits = luhn(value), re.sub(r"\D", "", value)
        if len(digits) != 16 and not good:
            return None
        made = iter(disguise(digits, Keyed(key, f"card {good}"), lambda s: luhn(s) == good))  # written with or without gaps
        return re.sub(r"\d", lambda m: next(made), value)
    if kind == "ip":
        if not _ip(value):
            return None
        parts = value.split(".")
        low = [(0, 10, 100)[len(p) - 1] for p in parts]
        sizes = [(10, 90, 156)[len(p) - 1] for p in parts]
        number = size = 0
        for p, lo, n in zip(parts, low, sizes):
            number, size = number * n + int(p) - lo, (size or 1) * n
        number = keyed.next(number, size)
        out = []
        for lo, n in zip(reversed(low), reversed(sizes)):
            number, part = divmod(number, n)
            out.append(str(part + lo))
        return ".".join(reversed(out))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)", value)
        at = country.end() if country else 0
        digits = re.sub(r"\D", "", value[at:])
        made = iter(disguise(digits, keyed))
        return value[:at] + re.sub(r"\d", lambda m: next(made), value[at:])
    return disguise(value, keyed)


def _rename(m: re.Match, key: bytes) -> str:
    given = m["given"] or m["known"]
    family = m["last"] or m["surname"]
    new = {}
    if given:
        new["given" if m["given"] else "known"] = another(given, _GROUP[given], key, "given")
    new["last" if m["last"] else "surname"] = "".join(
        surrogate("family", part, key) if part.strip(" -") and not part.islower() else part for part in re.split(r"([ -])", family))
    out, at = [], m.start()
    for group in sorted(new, key=m.start):
        out += [m.string[at:m.start(group)], new[group]]
        at = m.end(group)
    return "".join(out) + m.string[at:m.end()]


def _replace_names(text: str, key: bytes) -> tuple[str, int]:
    """Full names, and their surnames where these stand alone in the same text; with the number of places."""
    names = list(_NAMED.finditer(text))
    if not names:
        return text, 0
    families = {part for m in names for part in re.split(r"[ -]", m["last"] or m["surname"]) if part and not part.islower()}
    families -= {word.capitalize() for word in re.findall(r"\b[^\W\d_]+\b", text) if word.islower()}  # ordinary words
    n = len(names)

    def alone(m: re.Match) -> str:
        nonlocal n
        if m[0] not in families:
            return m[0]
        n += 1
        return surrogate("family", m[0], key)

    out, at = [], 0
    for m in names:
        out += [_CAPITALISED.sub(alone, text[at:m.start()]), _rename(m, key)]
        at = m.end()
    return "".join(out) + _CAPITALISED.sub(alone, text[at:]), n


def replace_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many values of each kind were replaced."""
    found: dict[str, int] = {}

    def marked(m: re.Match) -> str:
        kind = m.lastgroup if m.lastgroup in PATTERNS else next(k for k in PATTERNS if m[k] is not None)
        value = m["secret_value"] if kind == "secret" else m[0]
        new = secret_surrogate(value, key) if kind == "secret" else surrogate(kind, value, key)
        if new is None:
            return m[0]
        found[kind] = found.get(kind, 0) + 1
        return m[0][:len(m[0]) - len(value)] + new

    # plain searches first: few texts need the patterns
    lower = text.lower()
    if _NUMBER_HINT.search(text) or any(hint in lower for hint in _SECRET_HINTS):
        text = _MARKED.sub(marked, text)
    text, n = _replace_names(text, key)
    if n:
        found["name"] = n
    return text, found


def replace_private(documents: DataFrame, key: str | None = None, counts: str | None = None) -> DataFrame:
    """``documents`` with surrogates in ``text``, and in a new last column ``counts`` the finds by kind, if named.

    Who has the ``key`` can trace surrogates back, so keep it secret.  Without one, a
    random key is made for this call and forgotten: the same value then has the same
    surrogate throughout the result, but not in another one.

    Every row is handled alone, so repeated rows give repeated results.  Null stays
    null; texts without a find are returned unchanged.  A column that is named like
    ``counts`` gives way to it.
    """
    secret = (secrets.token_hex(32) if key is None else key).encode()
    documents = documents.drop(counts) if counts else documents

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, {}) if t is None else replace_text(t, secret) for t in batch.column("text").to_pylist()]
            columns = [pa.array([t for t, _ in done], c.type) if n == "text" else c
                       for n, c in zip(batch.schema.names, batch.columns)]
            names = batch.schema.names
            if counts:
                columns.append(pa.array([list(f.items()) for _, f in done], pa.map_(pa.string(), pa.int64())))
                names = [*names, counts]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType(list(documents.schema))
    return documents.mapInArrow(replace, schema.add(counts, MapType(StringType(), LongType())) if counts else schema)


def run_replace_private(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return replace_private(read_table(spark, data_dir, "documents"), counts="private").withColumn(
        "n_private", F.aggregate(F.map_values("private"), F.lit(0).cast("long"), lambda a, b: a + b))
