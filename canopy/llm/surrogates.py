"""Replace personal data and secrets by keyed surrogates of the same type and format.

Numbers, addresses and secrets go through a keyed permutation of all values of their own format, so
equal values stay equal everywhere in the corpus and different values stay different. Names are
drawn from syllables of their script; how many syllables it takes to keep all names of the corpus
apart is checked over the whole corpus first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_WORD = r"[^\W\d_]"
#: Forms of address by the gender they tell ("" for none), in the languages covered.
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Don", "г-н", "Господин", "Κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña", "г-жа", "Госпожа", "Κυρία"],
    "": ["Dr", "Prof"],
}
_GENDER = {t: g for g, titles in TITLES.items() for t in titles}
#: Words with which people give their own name.
INTRODUCTIONS = ["my name is", "mein Name ist", "ich heiße", "je m'appelle", "je m’appelle", "mon nom est", "me llamo",
                 "mi nombre es", "меня зовут", "με λένε"]
_NAME = re.compile(rf"(?<!\w)(?:({'|'.join(sorted(_GENDER, key=len, reverse=True))})\.?|(?i:{'|'.join(INTRODUCTIONS)}))"
                   rf" ((?=[^\W\d_a-z]){_WORD}{{2,}})(?: ((?=[^\W\d_a-z]){_WORD}{{2,}}))?")
_DATE = r"(?:(?:1\d|20)\d\d[./-]\d\d?[./-]\d\d?|[0-3]?\d[./-][0-3]?\d[./-](?:(?:1\d|20)\d\d|\d\d(?![./-]\d)))(?!\d)"
_THOUSANDS = r"[1-9]\d?(?:(?: \d{3}){2,}(?! ?\d)|(?:\.\d{3}){2,}(?!\.?\d))"
_GAP = r"(?: ?[/-] ?|[ .])"
#: A gap that the same phone number goes on behind: neither a date nor another number begins there.
_NEXT = rf"(?:{_GAP}(?=\d\d)(?!{_DATE}|0\d{{1,5}}[ /-]\d{{5}})|-(?=\d(?!\d)))"
#: Decimals, a year before a number, and ranges of round numbers, which look like a phone number with one gap.
_NO_PHONE = re.compile(r"[1-9]\d*\.\d+|(?:1[5-9]|20)\d\d(?: ?[/-] ?| )\d+|\d*00(?: ?[/-] ?| )\d*00")
_PATTERNS = {      # by priority: a later match that overlaps an earlier one is left out
    "email": ("@", re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")),
    "secret": ("", re.compile(r"""(?i)(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?([\w+/-]{8,})""")),
    "key": ("", re.compile(r"(?<!\w)(?:A[KS]IA|gh[pousr]_|sk[-_]|xox[abp]-)([\w-]{16,})")),
    "address": (".", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)")),
    "account": ("", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b")),
    "card": ("", re.compile(rf"(?<![\w.+])(?:{_DATE}|0\d{{1,5}}[ -]\d{{5,9}}(?!\d)|(\d(?:[ -]?\d){{12,18}})(?!\w))")),
    "phone": ("", re.compile(
        rf"(?<!\w)(?<!\d[./-])(?=[+(\d])(?:{_DATE}|{_THOUSANDS}|(?:[18][ .-])?("
        rf"\+\d{{1,3}}{_GAP}?(?:\(\d{{1,5}}\){_GAP}?)?\d(?:{_NEXT}?\d){{4,11}}"
        rf"|\(\d{{2,6}}\){_GAP}?\d(?:{_NEXT}?\d){{4,10}}"
        rf"|(?:0\d{{1,5}}|\d{{2,5}})(?={_GAP})(?:{_NEXT}?\d){{3,13}})(?!\w|[./-]\d))")),
}
_DIGIT = re.compile(r"\d")
#: Country codes of phone numbers; those not named here have three digits.
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_CONSONANTS, _VOWELS = "bdfgklmnprstvz", "aeiou"
_SCRIPTS = {       # the same sounds in each script
    "Latin": {}, "Cyrillic": str.maketrans(_CONSONANTS + _VOWELS, "бдфгклмнпрствз" + "аеиоу"),
    "Greek": str.maketrans(_CONSONANTS + _VOWELS, "βδφγκλμνπρστχζ" + "αειου"),
}


def luhn(number: str) -> bool:
    """Whether the digits end in a valid check digit."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


class Surrogates:
    def __init__(self, key: bytes, syllables: int):
        self._key, self._syllables = key, syllables

    def _hash(self, *parts: object) -> int:
        return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), key=self._key).digest(), "big")

    def permute(self, value: int, size: int, tweak: str) -> int:
        """A keyed permutation of 0 .. size - 1: a Feistel network over the next even number of
        bits, walked on until it comes back below ``size``."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for step in range(8):
                left, right = right, left ^ self._hash(tweak, size, step, right) & mask
            value = left << half | right
            if value < size:
                return value

    def format_kept(self, text: str, tweak: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Another text with digits for digits, letters for letters (a-f in a hexadecimal one), the
        same capitals and everything else unchanged. Walks on until the outcome is ``valid`` just
        as the text is, which keeps different texts apart."""
        low = text.lower()
        letters = "abcdef" if re.fullmatch("[0-9a-f]+", low) else "abcdefghijklmnopqrstuvwxyz"
        sets = ["0123456789" if c in "0123456789" else letters if c in letters else c for c in low]
        size, value = 1, 0
        for char, choice in zip(low, sets):
            value, size = value * len(choice) + choice.index(char), size * len(choice)
        form = "".join(c if len(c) == 1 else str(len(c)) + "." for c in sets)
        wanted = valid(text)
        while True:
            value = rest = self.permute(value, size, tweak + form)
            out = []
            for choice, old in zip(reversed(sets), reversed(text)):
                rest, i = divmod(rest, len(choice))
                out.append(choice[i].upper() if old.isupper() else choice[i] if len(choice) > 1 else old)
            made = "".join(reversed(out))
            if valid(made) == wanted:
                return made

    def name(self, word: str, gender: str = "") -> str:
        """A made-up name of the word's script; a given name ends as its gender's names often do."""
        script = "Cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "Greek" if "Ͱ" <= word[0] <= "Ͽ" else "Latin"
        drawn, out = self._hash("name", word.lower(), gender), []
        for _ in range(self._syllables):
            drawn, c = divmod(drawn, len(_CONSONANTS))
            drawn, v = divmod(drawn, len(_VOWELS))
            out.append(_CONSONANTS[c] + _VOWELS[v])
        made = ("".join(out) + {"m": "n", "f": "na", "": "s"}[gender]).translate(_SCRIPTS[script])
        return made.upper() if word.isupper() else made.capitalize()

    def _number(self, kind: str, text: str, abroad: bool) -> str:
        """For digits and letters without what separates them; ``abroad`` if a country code leads."""
        if kind == "card":
            return text[0] + self.format_kept(text[1:], kind + text[0], lambda rest: luhn(text[0] + rest))
        kept = 2 if kind == "account" else _COUNTRY.match(text).end() if abroad else 0      # the number's region
        return text[:kept] + self.format_kept(text[kept:], kind + text[:kept])

    def of(self, kind: str, text: str) -> str:
        if kind in ("card", "phone", "account"):       # one value however it is spaced
            made = iter(self._number(kind, "".join(filter(str.isalnum, text)), text[0] == "+"))
            return "".join(next(made) if c.isalnum() else c for c in text)
        if kind == "email":
            person, _, host = text.partition("@")
            site, _, top = host.rpartition(".")
            return f"{self.format_kept(person, 'person ' + host.lower())}@{self.format_kept(site, 'site')}.{top}"
        if kind == "address":
            value = 0
            for part in text.split("."):
                value = value << 8 | int(part)
            value = self.permute(value, 1 << 32, kind)
            return ".".join(str(value >> s & 255) for s in (24, 16, 8, 0))
        return self.format_kept(text, kind)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many places were replaced."""
        found = [(s, e, self.of(kind, text[s:e])) for kind, s, e in entities(text)]
        found += [(s, e, self.name(text[s:e], g)) for s, e, g in names(text)]
        out, at, count = [], 0, 0
        for start, end, made in sorted(found):
            if start >= at:
                out += text[at:start], made
                at, count = end, count + 1
        return "".join(out) + text[at:], count


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of numbers, addresses and secrets; none of them overlap."""
    has_digit, found = bool(_DIGIT.search(text)), []
    for kind, (mark, pattern) in _PATTERNS.items():
        if kind in ("email", "secret", "key") or has_digit:
            if mark in text:
                for m in pattern.finditer(text):
                    start, end = m.span(m.lastindex or 0)
                    if kind == "address" and max(map(int, m[0].split("."))) > 255:
                        continue
                    if kind in ("card", "phone") and not m[1]:
                        continue
                    if kind == "phone" and (not 8 <= len(_DIGIT.findall(m[1])) <= 15 or _NO_PHONE.fullmatch(m[1])):
                        continue
                    if all(end <= s or start >= e for _, s, e in found):
                        found.append((kind, start, end))
    return found


def names(text: str) -> list[tuple[int, int, str]]:
    """(start, end, gender) of each word of a name that stands behind a title or an introduction, and
    of the same word elsewhere in the text. Only given names have a gender; a single word is a family
    name."""
    known: dict[str, str] = {}
    for m in _NAME.finditer(text):
        words = [w for w in m.group(2, 3) if w and w[0].isupper()]
        if len(words) == 2:
            known.setdefault(words[0], _GENDER.get(m[1], ""))
        if words:
            known.setdefault(words[-1], "")
    if not known:
        return []
    words = "|".join(map(re.escape, sorted(known, key=len, reverse=True)))
    return [(*m.span(), known[m[0]]) for m in re.finditer(rf"(?<!\w)(?:{words})(?!\w)", text)]


def syllables_needed(docs: DataFrame, key: bytes) -> int:
    """Fewest syllables (3 at least) with which all names of the corpus get surrogates of their own."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = {(t[s:e].lower(), g) for t in batch.column("text").to_pylist() if t for s, e, g in names(t)}
            yield pa.RecordBatch.from_pylist([{"name": n, "gender": g} for n, g in met],
                                             pa.schema([("name", pa.string()), ("gender", pa.string())]))

    met = docs.select("text").mapInArrow(collect, "name string, gender string").distinct()
    count = 3
    while True:
        made = Surrogates(key, count)

        def draw(batches: Iterator[pa.RecordBatch], made=made) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                drawn = [made.name(n, g) for n, g in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(drawn, pa.string())], names=["made"])

        twice = met.mapInArrow(draw, "made string").groupBy("made").count().where("count > 1")
        if twice.isEmpty():
            return count
        count += 1


def replace_private(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced`` (int).

    Other columns stay as they are, but for one named ``n_replaced``. A null text stays null with
    0 replaced; a text without private data is unchanged; repeated rows get the same surrogates.
    The same key gives the same surrogates in every run over the same corpus; without the key they
    cannot be traced back.

    Names are found where they stand behind one of ``TITLES`` or ``INTRODUCTIONS``, as one or two
    capitalized words, and wherever the same text repeats these words. A name that a text gives in
    no such place stays. Phone numbers have 8 to 15 digits and a plus sign, brackets or a gap; digits
    without any of these stay, as do dates, decimals and numbers in thousands.
    """
    made = Surrogates(key, syllables_needed(docs, key))
    docs = docs.drop("n_replaced")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            done = [made.replace(t) if t else (t, 0) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([n for _, n in done], pa.int32())]
            columns[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "n_replaced"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_replaced", T.IntegerType())])
    return docs.mapInArrow(apply, schema)
