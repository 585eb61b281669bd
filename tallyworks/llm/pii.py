"""PII detection and masking using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum filters out false positives, and context keywords
raise or lower the confidence score of each validated span.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    format_string,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from tallyworks.llm.spans import bind, replace_spans, running_sums
from tallyworks.operators.placement import with_column_evaluated_once
from tallyworks.sources.files import unique_name

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5
# Context keywords that suggest a number is a non-personal identifier.
NEGATIVE_CUES = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class PiiDetector:
    """Detection rule for one kind of PII.

    `pattern` runs only on texts that contain the substring `needs`. A match that passes the `confirms` validator
    gets the base `score`, which is boosted if a keyword from `cues` appears nearby.
    """

    kind: str
    pattern: str
    needs: str
    confirms: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits passes the Luhn (mod 10) checksum."""

    def add_digit(total: Column, position: Column) -> Column:
        digit = digits.substr(-position, lit(1))
        weighted = when(
            position % 2 == 0, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit)
        return total + weighted.cast("int")

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces is 1 mod 97, with its first four characters moved last and A as 10."""

    def update_remainder(remainder: Column, position: Column) -> Column:
        value = conv(
            iban.substr((position + 3) % length(iban) + 1, lit(1)), 36, 10
        ).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(sequence(lit(1), length(iban)), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _always_valid(_match: Column) -> Column:
    return lit(True)


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return bind(
        _extract_digits(match),
        lambda digits: length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return bind(
        replace(match, lit(" ")),
        lambda iban: length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


# Possessive quantifiers and lookbehinds keep matching linear and avoid JVM stack overflows on long runs of letters
# or digits. The last two detectors have a base score below MIN_SCORE, so they require a nearby context keyword.
DETECTORS = (
    PiiDetector(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        confirms=_always_valid,
        score=0.9,
        cues=("contact", "e-mail", "email", "mailto", "write"),
    ),
    PiiDetector(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=".",
        confirms=_is_ipv4_address,
        score=0.7,
        cues=("address", "client", "host", "ip", "login"),
    ),
    PiiDetector(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        needs="",
        confirms=_is_card,
        score=0.75,
        cues=(
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
    ),
    PiiDetector(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        confirms=_is_phone,
        score=0.75,
        cues=("call", "fax", "mobile", "phone", "tel", "telefon", "telephone"),
    ),
    PiiDetector(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        needs="",
        confirms=_is_iban,
        score=0.85,
        cues=("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    ),
    PiiDetector(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="-",
        confirms=_is_valid_ssn,
        score=0.3,
        cues=("social security", "ssn", "taxpayer"),
    ),
    PiiDetector(
        kind="local_phone",
        pattern=r"[0-9(](?<![\w+(.-].)(?<![0-9] .)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        needs="",
        confirms=_is_phone,
        score=0.3,
        cues=("call", "fax", "mobile", "phone", "tel", "telefon", "telephone"),
    ),
)


def find_pii(
    docs: DataFrame,
    text: str = "text",
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
    name: str = "pii",
) -> DataFrame:
    """Add an array of PII spans (start, end, kind, score) for the full text, ordered by detector and then by start.

    Offsets are zero-based code point indices with an exclusive end. Matches of one kind are leftmost and
    non-overlapping, and a match that fails validation is dropped without rematching. Spans of different kinds may
    overlap. At the default `min_score`, the context penalty never removes an email, ip, card, phone or iban span.

    A text that is null, empty or has neither a digit nor an @ yields an empty array. Rows are processed
    independently, so duplicates are kept and empty input gives empty output. An existing column called `name` is
    overwritten, and all other columns are preserved.
    """
    text_col = col(text)
    temp_name = unique_name("found")
    validated_spans = concat(
        *(_find_validated_spans(text_col, detector) for detector in detectors)
    )
    accepted_spans = F.filter(validated_spans, lambda span: span["score"] >= min_score)
    spans = when(text_col.rlike("[0-9@]"), accepted_spans).otherwise(array())
    return (
        with_column_evaluated_once(docs, temp_name, spans)
        .withColumn(name, col(temp_name))
        .drop(temp_name)
    )


def mask_pii(
    docs: DataFrame,
    text: str = "text",
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by `find_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Texts without PII, including null and empty
    ones, are unchanged. All rows and other columns are preserved.
    """
    temp_name = unique_name("pii")
    masked = replace_spans(
        col(text),
        col(temp_name),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    return (
        find_pii(docs, text, detectors, min_score, temp_name)
        .withColumn(text, masked)
        .drop(temp_name)
    )


def _find_validated_spans(text: Column, detector: PiiDetector) -> Column:
    """Return a scored span for each match that passes the detector's validator.

    Splitting on the pattern yields the gaps between matches, which provide each match's offsets and context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                _score_match(detector, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(detector.confirms(matches[i]), fields)

        ends = running_sums(
            transform(matches, lambda match, i: length(gaps[i]) + length(match))
        )
        return F.filter(transform(ends, build_span), lambda span: span.isNotNull())

    def matches_to_spans(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind(
                split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    candidates = when(
        text.contains(detector.needs),
        regexp_extract_all(text, lit(detector.pattern), 0),
    )
    return coalesce(bind(candidates, matches_to_spans), array())


def _score_match(detector: PiiDetector, before: Column, after: Column) -> Column:
    context_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, context_size), left(after, context_size))

    def has_keyword(keywords: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b").cast("int")

    score = (
        detector.score
        + CONTEXT_BOOST * has_keyword(detector.cues)
        - CONTEXT_PENALTY * has_keyword(NEGATIVE_CUES)
    )
    return F.round(least(score, lit(1.0)), 2)
