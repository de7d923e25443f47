"""PII candidate patterns and the labelers that vote on the candidates.

A candidate has a ``kind``, a ``value`` and the context ``before`` and ``after`` it. All patterns
run in linear time and constant stack space, so they are safe on a megabyte of digits or letters.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PiiKind(NamedTuple):
    """A PII kind, its regex, and a cheap prefilter (``clue``) that any text with a match passes."""

    name: str
    pattern: str
    clue: str = "[0-9]"


_MAILBOX = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"

# Well-formed matches of these kinds are treated as PII regardless of the votes.
BASE_KINDS = (
    PiiKind("email", _MAILBOX + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    PiiKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    PiiKind("card", r"[0-9](?:[ -]?+[0-9])++"),
    PiiKind("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)
VOTED_KINDS = (
    PiiKind(
        "name", r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}[\p{L}-]*+(?! \p{Lu}\p{Ll})", ""
    ),
    PiiKind("address", r"[0-9](?<![\w.].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+"),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![ -]?\d)",
    ),
    PiiKind("national_id", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    PiiKind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    PiiKind(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    PiiKind(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
    ),
    PiiKind(
        "masked_email",
        _MAILBOX
        + r" ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        r"[\[(]at",
    ),
)

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Catherine
    Charles Christian Claire Claudia Daniel David Elena Elizabeth Emily Emma Francisco François
    George Hannah Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Luis Lukas Manuel Maria María
    Marie Mark Martin Mary Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul
    Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang
""".split()
# Street name suffixes.
STREET_WORDS = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
)
# Capitalised words that are not part of a person's name or address.
COMMON_WORDS = """
    An And Bank Company Corporation Das Der Die For Foundation In Inc Institute Is It Les Licence
    License Los Ltd Of On Public That The This To Und University Version With
""".split()
# Personal email providers.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()
# Context keywords that precede each PII kind or, in TECHNICAL_CUES, a non-personal identifier.
CUES = {
    "email": "e-?mail|contact|write to|reach",
    "masked_email": "e-?mail|contact|write to|reach",
    "ip": "ip|client|logged in|connected",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "call|phone|tel|telephone|telefon|teléfono|téléphone|mobile|fax",
    "local_phone": "call|phone|tel|telephone|telefon|teléfono|téléphone|mobile|fax",
    "name": "mr|mrs|ms|mx|dr|prof|dear|name|signed|regards|herr|frau|mme|monsieur|señora?",
    "address": "address|lives?|living|resides?|ship to|deliver to",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "secret": "token|secret|password|passwd|key|bearer",
}
TECHNICAL_CUES = (
    "build|checksum|commit|doi|hash|invoice|isbn|md5|order|part|serial|sha\\d*|version"
)


def is_well_formed() -> Column:
    """Return whether the value passes validation for its kind, or null if no check applies."""
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    return _by_kind(
        email=F.lit(True),
        masked_email=F.lit(True),
        ip=F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        card=F.length(digits).between(12, 19) & _passes_luhn(digits),
        phone=F.length(digits).between(9, 15),
        iban=_passes_mod_97(F.replace(value, F.lit(" "))),
        national_id=~value.rlike("^(000|666|9)|-00-|0000$"),
        local_phone=F.when(
            value.rlike(r"^(\([2-9]\d\d\) |[2-9]\d\d-)\d{3}-\d{4}$"), True
        ),
        secret=F.when(value.rlike("^(AKIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)"), True),
    )


def _format_labeler() -> Column:
    return 2 * is_well_formed().cast("int") - 1


def _dummy_labeler() -> Column:
    normalised = F.regexp_replace(F.lower("value"), r"[^a-z0-9]", "")
    return F.when(normalised.rlike(r"(.)\1{6}|^0?123456789|^(john|jane)doe$"), -1)


def _given_name_labeler() -> Column:
    return _by_kind(
        name=F.when(F.substring_index("value", " ", 1).isin(GIVEN_NAMES), 1)
    )


def _street_labeler() -> Column:
    return _by_kind(address=F.when(_has_word(STREET_WORDS), 1))


def _provider_labeler() -> Column:
    vote = F.when(_has_word(MAIL_PROVIDERS), 1)
    return _by_kind(email=vote, masked_email=vote)


def _common_word_labeler() -> Column:
    vote = F.when(_has_word(COMMON_WORDS), -1)
    return _by_kind(name=vote, address=vote)


def _cue_labeler() -> Column:
    return _by_kind(
        **{kind: F.when(_follows_cue(cues), 1) for kind, cues in CUES.items()}
    )


def _speech_labeler() -> Column:
    return _by_kind(
        name=F.when(F.col("after").rlike(r"^,? (said|says|wrote|was born|lives)\b"), 1)
    )


def _technical_labeler() -> Column:
    return F.when(_follows_cue(TECHNICAL_CUES), -1)


def _bare_labeler() -> Column:
    """Vote against ambiguous kinds with no supporting evidence, as these are rarely PII."""
    evidence_labelers = (
        _format_labeler,
        _given_name_labeler,
        _street_labeler,
        _cue_labeler,
        _speech_labeler,
    )
    is_ambiguous = F.col("kind").isin("name", "address", "birth_date", "secret")
    return F.when(
        is_ambiguous
        & F.coalesce(*(labeler() for labeler in evidence_labelers)).isNull(),
        -1,
    )


# Each labeler returns 1 for PII, -1 for not PII, or null to abstain.
LABELERS: dict[str, Callable[[], Column]] = {
    "regex: format and checksum": _format_labeler,
    "regex: dummy value": _dummy_labeler,
    "gazetteer: given name": _given_name_labeler,
    "gazetteer: street": _street_labeler,
    "gazetteer: mail provider": _provider_labeler,
    "gazetteer: common word": _common_word_labeler,
    "context: announced": _cue_labeler,
    "context: speaks or lives": _speech_labeler,
    "context: technical": _technical_labeler,
    "context: nothing personal": _bare_labeler,
}


def labeler_votes() -> Column:
    """Return an array of all labelers' votes, with 0 for abstentions."""
    return F.array(*(F.coalesce(labeler(), F.lit(0)) for labeler in LABELERS.values()))


def candidate_features() -> Column:
    """Build the classifier's non-vote features: kind, length, word shape and adjacent words."""
    shape = F.col("value")
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    features = {
        "any": F.lit(""),
        "size": F.floor(2 * F.log2(F.length("value"))),
        "shape": F.left(shape, F.lit(8)),
        "before": F.regexp_extract(F.lower("before"), r"(\p{L}+)\P{L}*$", 1),
        "after": F.regexp_extract(F.lower("after"), r"\p{L}+", 0),
    }
    return F.array(
        *(F.concat_ws(" ", "kind", F.lit(name), x) for name, x in features.items())
    )


def _by_kind(**values: Column) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in values.items())
    )


def _has_word(words: Iterable[str]) -> Column:
    return F.col("value").rlike(rf"(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})")


def _follows_cue(cues: str) -> Column:
    """Return whether a cue precedes the value, with at most two filler words in between."""
    fillers = r"(?:\W+(?:is|at|on|to|me|us|as|no|number|address)){0,2}"
    return F.lower("before").rlike(
        rf"(?<!\p{{L}})(?:{cues}){fillers}[\s.:=#\"'(]{{1,5}}$"
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
