"""Find and mask personal data: e-mail and IP addresses, payment cards, phone numbers, bank accounts.

Regular expressions propose spans, check digits confirm them (Luhn's formula for
cards, mod 97 for bank accounts), and words nearby raise or lower how sure a
span is.  Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import documents

#: Possessive repeats keep long runs of digits or letters from piling up on the stack.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: A whole run of digits, if there are enough of them for a card.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"

#: Words that speak for a kind when they stand shortly before a span.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|host|server|address",
    "card": "card|visa|master|amex|credit|debit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
CONTEXT_CHARACTERS = 40
#: Numbers that one fold adds up.
SUMMED_AT_ONCE = 256
#: Spans beyond the plain formats need this score.
LEAST_SCORE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits carries Luhn's check digit."""
    length = F.length(digits)

    def weighed(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        double = digit * 2
        return F.when((length - at) % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.sequence(F.lit(1), length), F.lit(0), lambda total, at: total + weighed(at)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number carries its check digits."""
    packed = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(packed, F.lit(5), F.length(packed)), F.substring(packed, 1, 4))

    def value(letter: Column) -> Column:
        return F.when(letter.between("0", "9"), F.ascii(letter) - 48).otherwise(F.ascii(letter) - 55)

    def fold(rest: Column, at: Column) -> Column:
        number = value(F.substring(turned, at, F.lit(1)))
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), fold) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, a character no match lacks, and how a match is judged.

    ``score`` is what a confirmed match is worth before its context; kinds that
    are always kept need no more.
    """

    name: str
    pattern: str
    mark: str
    score: float
    always: bool


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: ~part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return digits.between(16, 19) & passes_luhn(_digits(value))
    if kind == "short_card":
        return digits.between(13, 15) & passes_luhn(_digits(value))
    if kind == "phone":
        return digits.between(8, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


KINDS = (
    Kind("email", EMAIL, "@", 0.9, True),
    Kind("ip", IP, ".", 0.7, True),
    Kind("card", CARD, "", 0.9, True),
    Kind("phone", PHONE, "+", 0.7, True),
    Kind("iban", IBAN, "", 0.9, False),
    # Fewer digits pass by chance more often, so the context has to speak for them.
    Kind("short_card", CARD, "", 0.6, False),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.always)


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once and not wherever it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums_before(numbers: Column) -> Column:
    """For each number in an array, the sum of those before it.

    The fold copies its array at each step, so long arrays are summed in chunks.
    """

    def sums(part: Column) -> Column:
        start = F.struct(F.array().cast("array<int>").alias("sums"), F.lit(0).alias("total"))
        return F.aggregate(part, start, lambda state, number: F.struct(
            F.concat(state["sums"], F.array(state["total"])).alias("sums"), (state["total"] + number).alias("total")), lambda state: state["sums"])

    def joined(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda total, number: total + number))
        return _with(sums(totals), lambda before: F.flatten(F.transform(
            chunks, lambda chunk, at: F.transform(sums(chunk), lambda total: total + F.get(before, at)))))

    places = F.sequence(F.lit(0), F.greatest(F.size(numbers) - 1, F.lit(0)), F.lit(SUMMED_AT_ONCE))
    return _with(F.transform(places, lambda at: F.slice(numbers, at + 1, F.lit(SUMMED_AT_ONCE))), joined)


def _placed(text: Column, kind: Kind, found: Column) -> Column:
    """All matches with their place: a match begins after all text between matches and all matches before it."""

    def spans(between: Column) -> Column:
        sizes = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: gap + F.length(value))
        ends = F.zip_with(_sums_before(sizes), F.slice(between, F.lit(1), F.size(found)), lambda before, gap: before + gap)
        return F.zip_with(found, ends, lambda value, start: F.struct(value.alias("value"), start.alias("start")))

    return _with(F.transform(F.split(text, kind.pattern, -1), F.length), spans)


def _spans(text: Column, kind: Kind, found: Column) -> Column:
    """Confirmed matches with their place in code points, end exclusive, and their score."""
    placed = _placed(text, kind, found)
    words = CONTEXT[kind.name.removeprefix("short_")]

    def judge(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
        before = F.lower(F.substring(text, first + 1, span["start"] - first))
        score = F.lit(kind.score) + F.when(before.rlike(words), 0.2).otherwise(-0.05)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"),
                        (span["start"] + F.length(span["value"])).alias("end"), F.least(score, F.lit(1.0)).alias("score"))

    judged = F.transform(F.filter(placed, lambda span: _confirmed(kind.name, span["value"])), judge)
    return judged if kind.always else F.filter(judged, lambda span: span["score"] >= LEAST_SCORE)


def find_spans(docs: DataFrame, text_col: str = "text", out: str = "pii_spans") -> DataFrame:
    """Add ``out``: kind, start, end and score of every span, by kind, then start.

    Of one kind, matches are leftmost and do not overlap; kinds may overlap each
    other.  A null or empty text has no spans.  All other columns stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = {
        kind.name: F.when(F.contains(text, F.lit(kind.mark)), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
        for kind in KINDS if kind.name != "short_card"
    }
    matched = docs.withColumns({f"_{out}_{name}": matches for name, matches in found.items()})
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = []
    for kind in KINDS:
        matches = F.col(f"_{out}_{kind.name.removeprefix('short_')}")
        spans.append(F.when(F.size(matches) > 0, _spans(text, kind, matches)).otherwise(nothing))
    return matched.withColumn(out, F.concat(*spans)).drop(*(f"_{out}_{name}" for name in found))


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Where kinds overlap, the span that begins first gives its name to the whole
    stretch.  Texts without personal data, null ones included, stay as they are.
    """
    marked = find_spans(docs, text_col, "_spans")
    text = F.col(text_col)
    in_order = F.array_sort(F.transform("_spans", lambda span: F.struct(span["start"], span["end"], span["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.when(span["start"] >= state["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["done"], kept, name).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    masked = F.aggregate(in_order, begin, replace,
                         lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    return marked.withColumn(text_col, F.when(F.size("_spans") > 0, masked).otherwise(text)).drop("_spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, by place."""
    spans = find_spans(documents(spark, folder).select("doc_id", "text"), out="found").select("doc_id", "found")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda span: span["kind"].isin(*BASE_KINDS))
    return spans.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
