"""Find personal data in texts by patterns, checksums and the words around a match.

Patterns propose spans; a checksum, where the kind has one, or a range confirms them.
What is still in doubt, such as a phone number without a country code, counts
only with a word like "phone" next to it. Everything is a column function: texts
are read where they lie, and nothing is shuffled or sent to Python.

The patterns give back no characters once taken and start at most once in a row of
characters of their own kind, so that the time for a text grows with its
length, even if it is a single word.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a match that are searched for telling words.
CONTEXT_CHARS = 40
#: What a telling word adds to the score of a match.
CONTEXT_SCORE = 0.3
#: Running sums are taken over so many matches at a time.
_BLOCK = 1000


class Detector(NamedTuple):
    """A pattern for one kind of data; ``score`` rates a match from 0 to 1 by itself."""

    kind: str
    pattern: str
    holds: str  # every text with a match fits this cheaper pattern
    score: Callable[[Column], Column]
    words: str  # telling words


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if the last of the digits is right by the Luhn formula."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (F.ascii(d) - 48) * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda done, d: done + d - F.when(d > 9, 9).otherwise(0))
    return total % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """True if an international account number, without spaces, has the right check digits."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda done, c: F.when(
        F.ascii(c) < 58, done * 10 + F.ascii(c) - 48).otherwise(done * 100 + F.ascii(c) - 55) % 97)
    return rest == 1


def _card_score(found: Column) -> Column:
    digits = _digits(found)
    return (F.when(~F.length(digits).between(13, 19), 0.0).when(~passes_luhn(digits), 0.0)
            .when(F.length(digits) >= 16, 0.7).otherwise(0.3))


def _phone_score(found: Column) -> Column:
    count = F.length(_digits(found))
    return (F.when(found.startswith("+"), F.when(count.between(8, 15), 0.6).otherwise(0.0))
            .when(count.between(7, 12) & ~found.rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"), 0.3).otherwise(0.0))


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_CARD_WORDS = r"(?i)\b(?:card|visa|mastercard|amex|carte|tarjeta|karte|kreditkarte)\b"

DETECTORS = (
    Detector("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             "@", lambda found: F.lit(0.9), r"(?i)\bmail\b"),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
             lambda found: F.when(found.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"), 0.6).otherwise(0.0),
             r"(?i)\b(?:ip|host|server|address)\b"),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", _card_score, _CARD_WORDS),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]|[0-9(][\x20().0-9-]+[0-9]", "[0-9]", _phone_score,
             r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|téléphone|teléfono|telefon|handy)\b"),
    Detector("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?(?![A-Za-z0-9])",
             "[A-Z]{2}[0-9]{2}", lambda found: F.when(passes_mod_97(F.replace(found, F.lit(" "))), 0.9).otherwise(0.0),
             r"\bIBAN\b"),
)
KINDS = [detector.kind for detector in DETECTORS]


def running_sums(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it."""
    def sums(values: Column, start: Column) -> Column:
        """The start and its sums with the first 1, 2, ... values; each step copies the array."""
        return F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / _BLOCK).cast("int")),
                         lambda i: F.slice(numbers, i * _BLOCK + 1, _BLOCK))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda done, x: done + x))
    each = F.zip_with(blocks, F.slice(sums(totals, F.lit(0)), F.lit(1), F.size(totals)),
                      lambda b, start: F.slice(sums(b, start), F.lit(1), F.size(b)))
    return F.flatten(each)


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Spans of personal data in every whole text, with the score of each.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id`` and
    ``spans``, an array of ``kind``, ``start`` and ``end`` (characters from 0, end
    exclusive), ``certain`` (the match needs no telling word) and ``score``
    (``least`` or more), by kind in the order of ``KINDS``, then start. A null
    or empty text has none; repeated rows get equal spans; an empty table gives
    no rows. Spans of one kind never overlap, those of different kinds may. Matches
    are looked for in the whole text, however long.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    for d in DETECTORS:
        may = F.col("text").rlike(d.holds)
        rows = rows.withColumns({
            f"gaps_{d.kind}": F.when(may, F.split("text", d.pattern, -1)).otherwise(none),
            f"found_{d.kind}": F.when(may, F.regexp_extract_all("text", F.lit(d.pattern), F.lit(0))).otherwise(none)})
    rows = rows.drop("text").withColumns({
        f"before_{d.kind}": running_sums(F.zip_with(
            f"gaps_{d.kind}", f"found_{d.kind}", lambda gap, found: F.length(gap) + F.coalesce(F.length(found), F.lit(0))))
        for d in DETECTORS})
    spans = [_rate(number, d, least) for number, d in enumerate(DETECTORS)]
    named = F.transform(F.flatten(F.array(*spans)), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["number"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end"), s["certain"].alias("certain"), s["score"].alias("score")))
    return rows.select("doc_id", named.alias("spans"))


def _rate(number: int, d: Detector, least: float) -> Column:
    """Spans of one detector that score ``least`` or more, from its gaps, matches and running sums."""
    gaps, before = F.col(f"gaps_{d.kind}"), F.col(f"before_{d.kind}")

    def rate(found: Column, i: Column) -> Column:
        start = F.get(before, i) + F.length(F.get(gaps, i))
        near = F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)))
        alone = d.score(found)
        told = F.when((alone > 0) & near.rlike(d.words), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(number).alias("number"), start.alias("start"), (start + F.length(found)).alias("end"),
                        (alone >= least).alias("certain"), F.least(F.lit(1.0), alone + told).alias("score"))

    return F.filter(F.transform(f"found_{d.kind}", rate), lambda s: s["score"] >= least)
