"""Personal data and secrets replaced by made-up values of the same kind and form.

A value's digits and letters are permuted with a secret key among all values of the same form: digits
stay digits, vowels vowels, upper case upper case, each script its own, and a name keeps its title
and the last letter of each word, which carry its gender where names are inflected.  Card and account
numbers count if their check digits are right, and get new right ones.  Names are found after a title and replaced
word by word, wherever the text has these words with a capital letter.  The permutation is one-to-one and leaves no value as it
is, so different values never meet in one surrogate, and a value has the same surrogate everywhere.
``clashes`` checks that on the data.
"""

from __future__ import annotations

import functools
import hashlib
import re
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señora", "Señor", "Господин", "Госпожа"]
# Small words inside names; they stay.
_PARTICLES = ["von", "van", "vom", "zu", "zur", "der", "den", "ter", "de", "del", "della", "da", "dos", "di", "du", "des",
              "la", "las", "los", "le", "el", "al", "bin", "ibn", "y"]
_CAPITALS = "".join(c for c in map(chr, [*range(0x530), *range(0x1E00, 0x2000)]) if c.isupper())
_LETTERS = re.compile(r"[^\W\d_]+")
_TITLE, _SMALL = rf"(?:{'|'.join(_TITLES)})\b", rf"(?:(?:{'|'.join(_PARTICLES)})[ \xa0])*"
# What is recognised; the group ``kind_value`` is what gets replaced.
_FOUND = re.compile("|".join([
    r"(?<![\w.+%-])(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)",
    rf"(?<![\d.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?![\d.]*\d)",
    r"\+\d{1,3}(?P<phone>[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\d)",
    r"(?<!\d)(?P<card>\d(?:[ -]?\d){12,18})(?!\d)",
    r"(?<!\d)(?P<number>\(?\d{3}\)?[ .-]\d{2,3}[ .-]\d{4})(?!\d)",
    r"(?<![\d.,])0(?P<landline>\d{1,4}[ /-]\d{5,8})(?![\d.,]*\d)",
    r"\b(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    r"\bAKIA(?P<key>[0-9A-Z]{16})\b",
    r"\b(?i:password|passwd|secret|token|api_key)\s*[=:]\s*[\"']?(?P<secret>[^\s\"']{6,})",
    # Words are joined by a space, a hyphen, an apostrophe or the dot of an initial.
    rf"\b(?:{_TITLE}\.?[ \xa0])+(?P<name>{_SMALL}(?!{_TITLE})[^\W\d_]+"
    rf"(?:(?:[ \xa0'’-]|(?<=\b[{_CAPITALS}])\.[ \xa0]?){_SMALL}(?!{_TITLE})(?=[{_CAPITALS}])[^\W\d_]+)*)",
]))
# Everything recognised has one of these characters or follows one of these words; most texts have neither.
_SIGN, _MARKS = re.compile(r"[\d@=:]"), ["AKIA", *_TITLES]
# Characters that stand in for each other, lower case.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
            "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_CLASS_OF = {c: group for group in _CLASSES for c in group}
# Stand in for each other in a secret that has nothing else.
_SIGNS = "!#$%&()*+,-./:;<=>?@[]^_{|}~"
_HEX = "0123456789abcdef"


@functools.lru_cache(10_000)
def _class_of(c: str) -> str:
    """The lower-case letters that may replace ``c``: of a listed class, else its neighbours in Unicode of the same kind.

    Empty for what is neither letter nor digit.
    """
    def kind(x: str) -> tuple:
        return x.isalpha(), x.isnumeric(), x.upper() != x, len(x.upper()) == 1 and x.upper().lower() == x

    c = c.lower()
    if c in _CLASS_OF or len(c) > 1 or not c.isalnum():
        return _CLASS_OF.get(c, "")
    page = map(chr, range(ord(c) & ~127, (ord(c) & ~127) + 128))
    return "".join(x for x in page if x.lower() == x and x not in _CLASS_OF and kind(x) == kind(c))


def _scramble(key: bytes, form: str, size: int, value: int, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse: a Feistel network, repeated until inside."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1

    def mixed(turn: int, x: int) -> int:
        data = f"{form}|{turn}|{x}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            if back:
                left, right = right ^ mixed(5 - turn, left), left
            else:
                left, right = right, left ^ mixed(turn, right)
        value = left << half | right
        if value < size:
            return value


def _moved(key: bytes, form: str, size: int, value: int) -> int:
    """One-to-one like ``_scramble``, but no value stays where it is: the next one in scrambled order."""
    return _scramble(key, form, size, (_scramble(key, form, size, value, back=True) + 1) % size) if size > 1 else value


def _check_digit(digits: str) -> str:
    """The last digit that makes a payment card number valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _valid_card(value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    return _check_digit(digits[:-1]) == digits[-1]


def _iban_check(country: str, account: str) -> str:
    """The two digits that make an account number valid: ISO 7064, modulo 97."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _valid_iban(value: str) -> bool:
    plain = value.replace(" ", "")
    return _iban_check(plain[:2], plain[4:]) == plain[2:4]


def _replaced(key: bytes, kind: str, text: str, places: list[int], classes: list[str]) -> str:
    """``text`` with the characters at ``places`` permuted within their classes; case stays."""
    number, size = 0, 1
    for i, group in zip(places, classes):
        number, size = number * len(group) + group.index(text[i].lower()), size * len(group)
    chosen = set(places)
    form = kind + "".join(f"<{_CLASSES.index(g) if g in _CLASSES else g[0]}>" for g in classes)
    form += "".join(c.lower() for i, c in enumerate(text) if i not in chosen and c.isalnum())
    number, out = _moved(key, form, size, number), list(text)
    for i, group in zip(reversed(places), reversed(classes)):
        number, at = divmod(number, len(group))
        out[i] = group[at].upper() if text[i].isupper() else group[at]
    return "".join(out)


@functools.lru_cache(100_000)
def surrogate(key: bytes, kind: str, value: str) -> str:
    """The stand-in for ``value``: valid octets, a valid check digit, the same domain ending, and so on."""
    if kind == "ip":
        # Octets of as many digits; zeros in front stay.
        bounds = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
        parts, number, size = value.split("."), 0, 1
        ranges = [bounds[len(str(int(part)))] for part in parts]
        for part, (low, n) in zip(parts, ranges):
            number, size = number * n + int(part) - low, size * n
        number, out = _moved(key, f"ip{[(len(p), n) for p, (_, n) in zip(parts, ranges)]}", size, number), []
        for part, (low, n) in zip(reversed(parts), reversed(ranges)):
            number, at = divmod(number, n)
            out.append(str(at + low).zfill(len(part)))
        return ".".join(reversed(out))
    if kind == "iban":
        places = [i for i, c in enumerate(value) if i > 3 and c != " "]
        out = _replaced(key, f"iban{value[:2]}", "____" + value[4:], places, [_class_of(value[i]) for i in places])[4:]
        return value[:2] + _iban_check(value[:2], out.replace(" ", "")) + out
    end = len(value)
    if kind == "email":
        end = value.rindex(".")
    elif kind == "name" and end > 1 and value[-1].lower() in _CLASS_OF:
        end -= 1
    places = [i for i, c in enumerate(value[:end]) if _class_of(c)]
    if not places:
        places = [i for i, c in enumerate(value[:end]) if c in _SIGNS]
        return _replaced(key, kind, value, places, [_SIGNS] * len(places))
    if kind == "card":
        last = places.pop()
        out = _replaced(key, "card", value[:last], places, [_class_of(value[i]) for i in places])
        return out + _check_digit("".join(out[i] for i in places)) + value[last + 1:]
    hexadecimal = kind == "secret" and all(value[i].lower() in _HEX for i in places)
    return _replaced(key, kind, value, places, [_HEX if hexadecimal else _class_of(value[i]) for i in places])


_VALID = {"card": _valid_card, "iban": _valid_iban}


def _places(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything to replace, in order."""
    places, names = [], set()
    for match in _FOUND.finditer(text):
        kind = match.lastgroup
        if kind != "name":
            # Other long numbers, such as timestamps, stay.
            if _VALID.get(kind, bool)(match[kind]):
                places.append((*match.span(kind), kind))
            continue
        for word in _LETTERS.finditer(text, *match.span(kind)):
            if word[0] not in _PARTICLES:
                places.append((*word.span(), kind))
                if len(word[0]) > 1 and word[0][0].isupper():
                    names.add(word[0].lower())
    if not names:
        return places
    found, done = [], 0
    for place in [*places, (len(text), len(text), "")]:
        for word in _LETTERS.finditer(text, done, place[0]):
            name = word[0].lower()
            # The name itself, or with the s of a genitive or plural.
            size = len(name) if name in names else len(name) - 1 if name[-1] == "s" and name[:-1] in names else 0
            if size and word[0][0].isupper():
                found.append((word.start(), word.start() + size, "name"))
        found.append(place)
        done = place[1]
    return found[:-1]


def _rewrite(key: bytes, text: str | None) -> dict:
    if text is None or not (_SIGN.search(text) or any(mark in text for mark in _MARKS)):
        return {"text": text, "found": []}
    found, parts, done = [], [], 0
    for start, end, kind in _places(text):
        value = text[start:end]
        new = surrogate(key, kind, value)
        of = hashlib.blake2b(f"{kind}|{value.lower()}".encode(), key=key, digest_size=16).hexdigest()
        found.append({"kind": kind, "value": of, "surrogate": new})
        parts += [text[done:start], new]
        done = end
    return {"text": "".join(parts) + text[done:] if found else text, "found": found}


def with_surrogates(text: Column, key: bytes) -> Column:
    """Struct of the rewritten ``text`` and what was ``found``: kind, keyed digest of the value, surrogate.

    ``key`` (up to 64 bytes) must stay secret and the same for all texts whose values should match.
    A null text stays null.
    """
    entry = pa.struct([("kind", pa.string()), ("value", pa.string()), ("surrogate", pa.string())])
    kind = pa.struct([("text", pa.string()), ("found", pa.list_(entry))])

    @F.arrow_udf("struct<text: string, found: array<struct<kind: string, value: string, surrogate: string>>>")
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array([_rewrite(key, t.as_py()) for t in texts], kind)

    return rewrite(text)


def clashes(found: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value, from a column ``found``; there should be none."""
    values = found.select(F.explode("found").alias("f")).select("f.kind", F.lower("f.surrogate").alias("surrogate"), "f.value")
    return values.groupBy("kind", "surrogate").agg(
        F.min("value").alias("one"), F.max("value").alias("other")).where("one <> other")


def document_surrogates(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for its personal data; without a ``key``, a new one is drawn.

    Before any text is returned, the table is searched for values that share a surrogate; if there are
    any, all surrogates are drawn again with a key derived from the first one.
    """
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    key = key or secrets.token_bytes(32)
    for _ in range(10):
        done = documents.select("doc_id", with_surrogates(F.col("text"), key).alias("new"))
        if not clashes(done.select("new.found")).first():
            break
        key = hashlib.blake2b(key, digest_size=32).digest()
    else:
        raise RuntimeError("ten keys in a row gave two values one surrogate")
    return done.select("doc_id", F.size("new.found").alias("n_replaced"), "new.text",
                       F.transform("new.found", lambda f: f["kind"]).alias("kinds"))
