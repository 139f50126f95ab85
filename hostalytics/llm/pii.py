"""Personal data in texts, found with SQL functions only.

Regular expressions propose spans, checksums and digit counts confirm them, and
words close by raise or lower a span's score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "array<struct<start: int, place: int, end: int, kind: string, score: double>>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is a sign that every match holds; ``words`` are context that speaks for it."""

    name: str
    pattern: str
    score: float
    words: str
    hint: str = ""
    added: bool = False  # kept only if its score reaches the threshold

    def valid(self, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        if self.name == "ip":
            return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
        if self.name == "card":
            return F.call_function("luhn_check", digits)
        if self.name == "phone":
            return F.length(digits).between(9, 15)
        if self.name == "iban":
            return _mod_97(F.replace(value, F.lit(" "), F.lit(""))) == 1
        return F.lit(True)


#: Countries by the length of their account numbers (IBAN), also those that use such numbers outside the official register.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, codes in IBAN_LENGTHS.items())

#: Runs are matched possessively and from their first sign, so that long texts take linear time; the matches are the same.
#: A card's run of digits is matched only if it has 12 to 19 of them.
#: An account number ends where its country's length says, so a capital letter or digit after a space isn't taken in.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write|escr|schreib", "@"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", 0.6, r"\bip\b|address|host|server|login", "."),
    Kind("card", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", 0.8, "card|visa|master|credit|tarjeta|carte|karte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax|llama", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])", 0.6, "iban|account|bank|cuenta|konto|compte", added=True),
)
#: Context that speaks against personal data.
AGAINST = r"version|order no|invoice no|part no|serial|isbn|sku|build"


def _mod_97(value: Column) -> Column:
    """Remainder by which an account number is checked: its first four signs go last, and letters count from 10."""
    signs = F.filter(F.split(F.concat(F.substring(value, 5, 99), F.substring(value, 1, 4)), ""), lambda c: c != "")
    number = lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48)
    return F.aggregate(signs, F.lit(0), lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + number(c)) % 97)


def _spans(text: Column, kind: Kind, place: int, near: int) -> Column:
    """Confirmed spans of one kind; matches and the text between them alternate, so their lengths add up to positions."""
    pattern = F.lit(kind.pattern)
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.char_length(piece["gap"])
        end = (start + F.coalesce(F.char_length(piece["value"]), F.lit(0))).cast("int")
        context = F.lower(F.right(piece["gap"], F.lit(near)))
        score = kind.score + F.when(context.rlike(kind.words), 0.1).otherwise(0.0) - F.when(context.rlike(AGAINST), 0.2).otherwise(0.0)
        span = F.array(F.struct(start.cast("int").alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")))
        found = F.when(piece["value"].isNotNull() & kind.valid(piece["value"]), F.concat(seen["spans"], span.cast(SPAN))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(SPAN)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(F.contains(text, F.lit(kind.hint)), spans).otherwise(none) if kind.hint else spans


def find_personal_data(text: Column, threshold: float = 0.5, near: int = 40) -> Column:
    """Spans of personal data as an array of (start, place, end, kind, score), by start and then in the order of ``KINDS``.

    Positions count code points, ends are exclusive. Matches of one kind don't
    overlap, those of different kinds may. E-mail and IP addresses, card and phone
    numbers are always returned once confirmed; added kinds need ``threshold``.
    ``near`` is the number of signs before a span that count as context. Null and
    empty texts have no spans.
    """
    text = F.coalesce(text, F.lit(""))
    added = {kind.name for kind in KINDS if kind.added}
    spans = F.concat(*(_spans(text, kind, place, near) for place, kind in enumerate(KINDS)))
    return F.array_sort(F.filter(spans, lambda s: ~s["kind"].isin(*added) | (s["score"] >= threshold)))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; a span that overlaps an earlier one is merged into it."""
    def step(seen: Column, s: Column) -> Column:
        fresh = s["start"] >= seen["at"]
        gap = F.substring(text, seen["at"] + 1, s["start"] - seen["at"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.when(fresh, F.concat(seen["out"], gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise(seen["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.char_length(text))))
