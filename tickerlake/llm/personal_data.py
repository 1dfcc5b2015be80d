"""Personal data in text: patterns propose spans, checks confirm them, context scores them.

Everything is built from Spark SQL functions. Emails, IP addresses, payment cards (Luhn) and
international phone numbers that pass their check are always reported. Bank accounts (IBAN,
remainder 1 when divided by 97) and US social security numbers are weaker patterns: they are
reported only if their score, raised by telling words close by, reaches ``MIN_SCORE``.

Patterns use possessive quantifiers and start only at the edge of a run of their characters,
so the time stays proportional to the text however long such a run is.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.6
_NEAR = 40  # code points of context on each side
_CHUNK = 512


class Kind(NamedTuple):
    name: str
    pattern: str
    passes: Callable[[Column], Column]
    always: bool  # reported whenever the check passes
    base: float  # score without context
    context: str  # words that raise the score


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_parts(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _remainder_97(value: Column) -> Column:
    """IBAN check: country and check digits go last, letters count as 10 to 35."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step) == 1


# Countries by the length of their account numbers, country code and check digits included.
_ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC",
    32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """An account number ends where its country says, so that words after it are not taken for a part of it.

    Other countries' numbers go on as far as they can, but not into a number of a country listed here.
    """
    listed = f"(?:{'|'.join(_ACCOUNTS.values())})[0-9]{{2}}"
    fixed = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in _ACCOUNTS.items()]
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:(?!\x20{listed})\x20?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*fixed, other])})(?![A-Za-z0-9])"


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), True, 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, True, 0.6, "address|server|host|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)), True, 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), True, 0.7,
         "phone|call|tel|mobile|fax"),
    Kind("iban", _account_pattern(), _remainder_97, False, 0.7,
         "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"),
         False, 0.3, r"ssn|social\s+security"),
)


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, the combination of 0 and all before it; in chunks, so that time stays nearly linear."""
    zero = F.array(F.lit(0).cast("long"))
    grow = lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x))
    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _CHUNK).cast("int")),
        lambda i: F.aggregate(F.slice(values, i * _CHUNK + 1, F.lit(_CHUNK)), zero, grow),
    )
    firsts = F.aggregate(chunks, zero, lambda done, c: grow(done, F.element_at(c, -1)))
    return F.flatten(F.zip_with(chunks, F.slice(firsts, F.lit(1), F.size(firsts) - 1), lambda c, first: F.transform(
        F.slice(c, F.lit(1), F.size(c) - 1), lambda x: combine(x, first))))


def find_spans(docs: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """Add ``name``: an array of ``(kind, start, end, value, score)`` in the order of ``KINDS``, then start.

    Positions count code points from 0, the end excluded. Spans of one kind never overlap;
    those of different kinds may. Null and empty texts have none.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kept = docs.columns
    found = docs.withColumns({f"_{k.name}": F.regexp_extract_all(content, F.lit(k.pattern), F.lit(0)) for k in KINDS})
    # The text between the matches gives their positions and context.
    found = found.withColumns({
        f"_{k.name}_gaps": F.when(F.size(f"_{k.name}") > 0, F.split(content, k.pattern, -1)) for k in KINDS
    })

    def spans(k: Kind) -> Column:
        values, gaps = F.col(f"_{k.name}"), F.col(f"_{k.name}_gaps")
        count = F.size(values)
        steps = F.zip_with(values, F.slice(gaps, F.lit(1), count), lambda v, g: (F.length(v) + F.length(g)).cast("long"))
        left = F.zip_with(F.slice(gaps, F.lit(1), count), _before(steps, operator.add), lambda g, s: F.struct(
            (s + F.length(g)).alias("start"), F.right(g, F.lit(_NEAR)).alias("near")))
        around = F.zip_with(left, F.slice(gaps, F.lit(2), count), lambda a, g: F.struct(
            a["start"].alias("start"), F.concat_ws(" ", a["near"], F.left(g, F.lit(_NEAR))).alias("near")))
        scored = F.zip_with(values, around, lambda v, a: F.struct(
            F.lit(k.name).alias("kind"), a["start"].alias("start"), (a["start"] + F.length(v)).alias("end"), v.alias("value"),
            (F.lit(k.base) + F.when(a["near"].rlike(f"(?i){k.context}"), 1 - k.base).otherwise(0) * 0.9).alias("score")))
        good = F.filter(scored, lambda s: k.passes(s["value"]) & (F.lit(k.always) | (s["score"] >= MIN_SCORE)))
        return F.when(count > 0, good).otherwise(F.array().cast(
            "array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>"))

    return found.withColumn(name, F.concat(*map(spans, KINDS))).select(*kept, name)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets, such as ``[EMAIL]``; other text stays as it is.

    Overlapping spans become one replacement, named after the first. Null texts stay null.
    """
    found = find_spans(docs, text, "_spans")
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    found = found.withColumn("_sorted", F.when(F.size("_spans") > 0, ordered))
    # How far the spans before each one reach: a span that starts earlier continues them.
    found = found.withColumn("_reach", _before(F.transform("_sorted", lambda s: s["end"]), F.greatest))
    part = lambda start, size: F.substr(F.col(text), (start + 1).cast("int"), size.cast("int"))
    pieces = F.zip_with(F.col("_sorted"), F.col("_reach"), lambda s, reach: F.when(s["start"] < reach, "").otherwise(
        F.concat(part(reach, s["start"] - reach), F.lit("["), F.upper(s["kind"]), F.lit("]"))))
    rest = F.array_max(F.transform("_sorted", lambda s: s["end"]))
    whole = F.concat(F.array_join(pieces, ""), part(rest, F.length(text) - rest))
    return found.withColumn(text, F.when(F.col("_sorted").isNull(), F.col(text)).otherwise(whole)).select(*docs.columns)
