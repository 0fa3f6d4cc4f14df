"""Finding and redacting personal data with built-in functions only.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words nearby move the
score. Everything happens within the row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    isnotnull,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from starloom.llm.columns import (
    array_sum,
    gaps_between,
    let,
    lengths_to_offsets,
    empty_if_null,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Words that suggest that a number nearby names a thing, not a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "tracking",
    "version",
)

# The countries whose account numbers (ISO 13616) end with a whole group of four, by their length. Only the length tells
# where such a number stops and a following "EUR" or "BIC" begins.
_WHOLE_GROUP_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def worth(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return array_sum(transform(split(reverse(digits), ""), worth)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number of capitals and digits has the check digits of ISO 13616."""

    def extend(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), extend) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_card_validator(fewest: int, most: int) -> Callable[[Column], Column]:
    return lambda match: let(
        _extract_digits(match),
        lambda d: when(F.length(d).between(fewest, most), passes_luhn(d)),
    )


def _is_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    """Eight groups, or three to seven around one ``::``. Fewer are more likely a name in program code."""
    groups = regexp_count(match, lit("[^:]++"))
    gaps = regexp_count(match, lit(":(?=:)"))
    return ((groups == 8) & (gaps == 0)) | (groups.between(3, 7) & (gaps == 1))


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _iban_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    exact = [
        f"(?<=(?:{codes})..){group}{{{length // 4 - 1}}}"
        for length, codes in _WHOLE_GROUP_COUNTRIES.items()
    ]
    bodies = "|".join([*exact, group + "{2,7}(?: ?[A-Z0-9]{1,3})?"])
    return rf"[A-Z](?<![A-Za-z0-9]{{2}})[A-Z][0-9]{{2}}(?:{bodies})\b"


def _is_iban(match: Column) -> Column:
    return let(
        replace(match, lit(" ")),
        lambda account: F.length(account).between(15, 34) & passes_mod_97(account),
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _has_character_diversity(match: Column) -> Column:
    return (
        match.rlike("[0-9]")
        & match.rlike("[A-Za-z]")
        & (size(array_distinct(split(match, ""))) >= 10)
    )


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Its matches are leftmost and do not overlap; one that fails is not tried again."""

    kind: str
    pattern: str
    score: float
    """That of a confirmed match without context. From ``MIN_SCORE + DOUBT`` on, no context can dismiss it."""
    supporting_words: Sequence[str]
    confirm: Callable[[Column], Column] = isnotnull
    needs: str = "[0-9]"
    """A pattern for a character that every confirmed match has. A text without one is not searched."""


# Possessive quantifiers and look-behinds keep the time linear, and the stack flat, on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip"),
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "mastercard", "visa"),
        _make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel"),
        _is_phone,
    ),
    Recognizer(
        "iban", _iban_pattern(), 0.8, ("account", "bank", "iban", "transfer"), _is_iban
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+)-]|[0-9)][ .])"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}\b(?![ .-][0-9])",
        0.3,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.3,
        ("amex", "card", "credit", "diners"),
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("social", "ssn"),
        _is_ssn,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{24,}+",
        0.3,
        ("bearer", "key", "password", "secret", "token"),
        _has_character_diversity,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        0.7,
        ("address", "client", "host", "ip"),
        _is_ipv6,
        needs=":",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each find, by recognizer and then by start.

    Places are code points from 0, and the end is exclusive. Spans of different kinds may overlap. A null or empty text
    has none. Every row is judged on its own and keeps its columns, but for an earlier ``spans``.
    """
    return docs.withColumn(
        "spans", _find_spans(empty_if_null("text"), recognizers, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each find in ``text`` by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced together, under the kind of the first (on a tie, the first in the alphabet). All
    rows stay, null stays null, and no other column changes.
    """
    text = col("text").cast("string")
    spans = _find_spans(empty_if_null(text), recognizers, min_score)
    return docs.withColumn(
        "text",
        let(spans, lambda s: when(size(s) > 0, _redact_spans(text, s)).otherwise(text)),
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    found = [
        when(
            text.rlike(needs), concat(*(_apply_recognizer(text, one) for one in group))
        ).otherwise(array())
        for needs, group in groupby(recognizers, lambda recognizer: recognizer.needs)
    ]
    return F.filter(concat(*found), lambda span: span["score"] >= min_score)


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    """All matches of a recognizer; those that it does not confirm have no score.

    No function gives the places of all matches, so they follow from the lengths of the matches and the gaps.
    """

    def located(matches: Column, between: Column) -> Column:
        def span(match: Column, number: Column, end: Column) -> Column:
            reach = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(between[number], reach), left(between[number + 1], reach)
            )
            score = when(recognizer.confirm(match), _score_match(context, recognizer))
            return struct(lit(recognizer.kind), end - F.length(match), end, score)

        steps = transform(
            matches, lambda match, number: F.length(between[number]) + F.length(match)
        )
        return let(
            lengths_to_offsets(steps),
            lambda ends: transform(
                matches, lambda match, n: span(match, n, ends[n + 1])
            ),
        )

    def spans(matches: Column) -> Column:
        found = let(
            split(text, recognizer.pattern), lambda between: located(matches, between)
        )
        return when(size(matches) > 0, found.cast(_SPANS_SCHEMA)).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), spans)


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def mentions(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
        ).cast("int")

    score = (
        recognizer.score
        + CONTEXT_BOOST * mentions(recognizer.supporting_words)
        - CONTEXT_PENALTY * mentions(NEGATIVE_CONTEXT_WORDS)
    )
    return least(F.round(score, 6), lit(1.0))


def _redact_spans(text: Column, spans: Column) -> Column:
    kinds = sort_array(
        transform(spans, lambda span: struct(span["start"], span["kind"].alias("kind")))
    )["kind"]

    def rebuilt(characters: Column) -> Column:
        def gap_and_label(gap: Column, kind: Column) -> Column:
            kept = array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            )
            label = concat(lit("["), upper(kind), lit("]"))
            return when(gap["start"] <= gap["end"], concat_ws("", kept, label))

        return array_join(
            zip_with(gaps_between(spans, F.length(text)), kinds, gap_and_label), ""
        )

    # Unlike a substring, a slice of an array does not scan all that comes before it.
    return let(split(text, ""), rebuilt)
