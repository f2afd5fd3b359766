"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs in.

Everything is column expressions, one pass and no shuffle.  Each kind has a pattern; what
it matches is confirmed where the kind has a checksum (Luhn for cards, mod-97 for bank
accounts) or a range of lengths.  Every span gets a score, raised when a word such as
``card`` or ``token`` stands close before it.  E-mail addresses, IP addresses, cards and
phone numbers are always reported once confirmed; the other kinds need a score of 0.6:

========  =====================================  ==========  =============
kind      pattern                                score       with context
========  =====================================  ==========  =============
email     name@host.domain                       0.9         1.0
ip        four numbers up to 255                 0.6         0.9
card      12 to 19 digits that pass Luhn         0.8         1.0
phone     ``+`` and 9 to 15 digits               0.7         1.0
iban      as long as its country has it, mod-97  0.9         1.0
number    12 to 19 digits that fail Luhn         0.3         0.7
secret    32 or more hexadecimal digits          0.4         0.8
========  =====================================  ==========  =============
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK, _STAND_IN = "\x01", "\x02"  # neither is part of any pattern
_CONTEXT_CHARS = 24
_REPORTED = 0.6
BASE_KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class Kind:
    """``pattern`` is possessive where it can be, so long runs cost linear time and no stack.

    With ``anywhere``, a match may start inside another one, so that an unconfirmed match
    never hides a confirmed one.
    """

    name: str
    needs: str | None  # a character that every match has
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    context_score: float
    anywhere: bool = False


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _mod_97_is_1(match: Column) -> Column:
    """The bank account checksum: first four characters last, letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    code = F.split(turned, "")

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(letter >= 10, (rest * 100 + letter) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(F.filter(code, lambda c: c != ""), F.lit(0), step) == 1


def _parts_to_255(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return match.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


# A run of digits with single spaces or hyphens between them; it starts where no longer run does.
_DIGIT_RUN = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"

# Characters of a bank account number by country, without spaces.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, countries in _IBAN_COUNTRIES.items()
)
_CARD_WORDS = r"card|visa|account|konto|karte|carte|compte|tarjeta|cuenta"

KINDS = (
    Kind(
        "email", "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.9, r"mail|contact|kontakt|correo", 1.0,
    ),
    Kind(
        "ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _parts_to_255, 0.6, r"\bip\b|address|host|server", 0.9,
    ),
    Kind("card", None, _DIGIT_RUN, _passes_luhn, 0.8, _CARD_WORDS, 1.0),
    Kind(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15), 0.7, r"phone|call|tel|mobile|fax", 1.0,
    ),
    Kind(
        "iban", None, rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
        _mod_97_is_1, 0.9, r"iban|account|konto|compte|cuenta", 1.0, anywhere=True,
    ),
    Kind("number", None, _DIGIT_RUN, lambda m: ~_passes_luhn(m), 0.3, _CARD_WORDS, 0.7),
    Kind(
        "secret", None, r"(?<![A-Za-z0-9])[0-9a-f]{32,}+(?![A-Za-z0-9])",
        lambda m: F.lit(True), 0.4, r"token|key|secret|passw|credential", 0.8,
    ),
)

_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind, in order.

    Marks around the matches split the text into gaps and matches in turn; their
    lengths add up to the positions.  Matches that may start anywhere are put in as copies
    before the text they match, and only the gaps count.
    """
    if kind.anywhere:
        marked = F.regexp_replace(text, f"(?=({kind.pattern}))", f"{_MARK}$1{_MARK}")
    else:
        marked = F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}")
    start = F.struct(
        F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"),
        F.array().cast(f"array<{_SPAN}>").alias("found"),
    )

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        near = F.lower(state["before"]).rlike(kind.context)
        score = F.when(near, F.lit(kind.context_score)).otherwise(F.lit(kind.score))
        span = F.struct(
            state["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), score.alias("score"),
        )
        keep = state["inside"] & kind.confirmed(piece) & (score >= _REPORTED)
        at, before = end, piece
        if kind.anywhere:
            last_end = F.coalesce(F.get(state["found"], F.size(state["found"]) - 1)["end"], F.lit(0))
            keep &= state["at"] >= last_end
            at = F.when(state["inside"], state["at"]).otherwise(end)
            before = F.when(state["inside"], state["before"]).otherwise(F.concat(state["before"], piece))
        return F.struct(
            at.alias("at"), (~state["inside"]).alias("inside"),
            F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(F.split(marked, _MARK), start, step, lambda state: state["found"])
    there = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike(kind.pattern)
    return F.when(there, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_personal_data(docs: DataFrame, into: str = "personal_data") -> DataFrame:
    """``docs`` plus the column ``into``: spans by start, then in the order of ``KINDS``.

    Positions count code points, the end is exclusive.  Spans of one kind never overlap,
    those of different kinds may.  A null text has none.  A column of ``docs`` that is
    already called so is replaced.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(_MARK), F.lit(_STAND_IN))
    found = F.concat(*[_spans(text, rank, kind) for rank, kind in enumerate(KINDS)])
    return docs.withColumn(into, F.array_sort(found))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a null text stays null.

    Of overlapping spans the first gives the name, and what later ones add is cut out too.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, tag)).otherwise(state["out"]).alias("out"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
