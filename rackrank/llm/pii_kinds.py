"""PII kind definitions: candidate patterns and the labellers that vote on their matches.

Patterns use Java regex syntax. They are possessive or anchored to the start of a run, so matching
takes linear time and does not overflow the stack on very long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# A labelling function: maps a text to true, false, or null to abstain.
Labeller = Callable[[Column], Column]


def any_of(alternatives: str) -> str:
    return f"(?:{'|'.join(alternatives.split())})"


# Gazetteers: common names, suffixes of street, place and institution names, and well-known prefixes.
GIVEN_NAMES = any_of(
    "Alejandro Alice Andreas Barbara Carlos Carmen Catherine Charles Daniel David Elizabeth Emily "
    "Francisco François Hans Isabelle Jacques James Javier Jennifer Jessica John Joseph Juan Klaus "
    "Linda Margaret Maria Mary Michael Monika Nathalie Patricia Peter Philippe Pierre Richard "
    "Robert Sarah Sophie Susan Thomas Ursula William Wolfgang"
)
FAMILY_NAMES = any_of(
    "Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González "
    "Jackson Johnson Jones Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Petit "
    "Rodríguez Sánchez Schmidt Schneider Smith Taylor Thompson Wagner Weber Williams Wilson"
)
TITLES = any_of("Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora")
STREET_ENDINGS = any_of("Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street")
INSTITUTIONS = any_of(
    "Airport Bay Bridge City College County Foundation Hospital Hotel Institute Island Lake Museum "
    "Park River School Square Station Street University Valley"
)
MAIL_ENDINGS = any_of("com de edu es fr gov io net org uk")
KEY_PREFIXES = any_of("AIza AKIA ASIA ghp_ gho_ glpat- sk_live_ xoxb- xoxp-")
CARD_PREFIXES = any_of("2[2-7] 3[04-8] 4 5[1-5] 6011 62 65")

# Common words that are often capitalised but do not start a person's name.
COMMON_WORDS = any_of(
    "And At Big Bright Dark Deep East For From Golden Great In Light New North Of Old On Pale "
    "South That The This To West With"
)

# Words other than titles that introduce a name.
NAME_CUES = any_of("dear name signed")

# Words that introduce non-personal numbers and codes.
IMPERSONAL_CUES = any_of(
    "build checksum commit digest invoice isbn order part serial sku version"
)


def make_regex_labeller(yes: str | None = None, no: str | None = None) -> Labeller:
    """Build a labeller that votes true if ``yes`` matches, else false if ``no`` matches.

    It abstains if neither matches. An empty pattern always matches.
    """

    def label(text: Column) -> Column:
        negative_vote = (
            lit(None).cast("boolean") if no is None else when(text.rlike(no), False)
        )
        return (
            negative_vote
            if yes is None
            else when(text.rlike(yes), True).otherwise(negative_vote)
        )

    return label


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates from texts that match the cheaper prefilter ``needs``.
    ``check`` and ``form`` are regex labellers, ``head`` and ``tail`` look up a candidate's prefix
    and suffix in a gazetteer, and the context labellers search for ``cues``. Base kinds are decided
    by ``check`` alone. ``overlaps`` lets a candidate start inside another, so a false positive
    cannot hide a real match. ``is_open`` marks an open-vocabulary kind that no list can cover, for
    which the classifier learns from the words in and around each candidate.
    """

    name: str
    needs: str
    pattern: str
    cues: str
    check: Labeller = make_regex_labeller()
    form: Labeller = make_regex_labeller()
    head: Labeller = make_regex_labeller()
    tail: Labeller = make_regex_labeller()
    is_base: bool = False
    overlaps: bool = False
    is_open: bool = False


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _passes_luhn_check(text: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(text)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_extract_digits(text)) <= 19, checksum % 10 == 0).otherwise(
        False
    )


def _passes_iban_check(text: Column) -> Column:
    """Check that the IBAN equals 1 mod 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(text, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_octets(text: Column) -> Column:
    return forall(
        split(text, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
COUNTRY_CODE = r"\+[1-9]\d{0,2}"
GROUPED_CARD = r"\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{4,5}"
AFTER_NAME_CUE = rf"(?<=\b(?i:{NAME_CUES}(?: by| is)?)[\s:,=\"'-]{{1,40}})"

KINDS = (
    PiiKind(
        "email",
        needs="@",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        cues="contact e-?mail mailto",
        check=make_regex_labeller(""),
        form=make_regex_labeller(r"^\w.{0,63}@.*\.\p{Alpha}{2,}$", no=""),
        tail=make_regex_labeller(
            rf"(?i)\.{MAIL_ENDINGS}$", no=r"\.(?:css|gif|jpe?g|js|png|svg)$"
        ),
        is_base=True,
    ),
    PiiKind(
        "ip",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="client host ip login",
        check=_has_valid_octets,
        form=make_regex_labeller(r"^(?:(?:0|[1-9]\d{0,2})(?:\.|$)){4}", no=""),
        head=make_regex_labeller(r"^(?!0\.|127\.|255\.)", no=""),
        is_base=True,
    ),
    PiiKind(
        "card",
        needs="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9]){13,}+",
        cues="amex card credit mastercard visa",
        check=_passes_luhn_check,
        form=make_regex_labeller(
            r"^\d{4}(?:[ -]?\d{4}){3}$|^\d{4}[ -]?\d{6}[ -]?\d{4,5}$", no=""
        ),
        head=make_regex_labeller(f"^{CARD_PREFIXES}", no=""),
        is_base=True,
    ),
    PiiKind(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        cues="call fax mobile phone tel telephone",
        check=lambda text: length(_extract_digits(text)).between(10, 15),
        form=make_regex_labeller(
            r"^\+[1-9]\d{0,2}(?:[ .-]?\(?\d{1,4}+\)?){2,6}$", no=""
        ),
        is_base=True,
    ),
    # Catches cards next to another number, where the base pattern matches both and fails its check.
    PiiKind(
        "adjacent_card",
        needs="[0-9]",
        pattern=rf"(?<![\w.])(?={CARD_PREFIXES})(?:\d{{14,19}}|{GROUPED_CARD})(?!\w)",
        cues="amex card credit mastercard visa",
        check=_passes_luhn_check,
        overlaps=True,
    ),
    PiiKind(
        "local_phone",
        needs="[0-9]",
        pattern=r"(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![.-]?\w)",
        cues=f"call fax mobile phone tel telephone {COUNTRY_CODE}",
        check=make_regex_labeller(r"^\(?[2-9]\d\d\D+[2-9]", no=""),
        form=make_regex_labeller(r"^\(|^\d+([.-])\d+\1", no=""),
    ),
    PiiKind(
        "national_id",
        needs="[0-9]",
        pattern=r"(?<![\w.-])\d{3}[ -]\d{2}[ -]\d{4}(?![.-]?\w)",
        cues="security ssn taxpayer",
        check=make_regex_labeller(r"^(?!000|666|9)\d{3}.(?!00)\d\d.(?!0000)", no=""),
        form=make_regex_labeller(r"-\d\d-", no=""),
    ),
    PiiKind(
        "birth_date",
        needs="[0-9]",
        pattern=r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![./-]?\w)",
        cues="birth birthday born dob",
    ),
    PiiKind(
        "address",
        needs="[0-9]",
        pattern=rf"(?<!\w)\d{{1,5}}(?: {CAPITALISED_WORD}){{1,3}} {STREET_ENDINGS}\b",
        cues="address lives resides",
        form=make_regex_labeller("^[1-9]", no=""),
        tail=make_regex_labeller(f"{STREET_ENDINGS}$"),
    ),
    PiiKind(
        "iban",
        needs="[0-9]",
        pattern=r"(?=[A-Z]{2}\d\d)(?<!\w).{4}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
        cues="account iban",
        check=_passes_iban_check,
    ),
    PiiKind(
        "ipv6",
        needs=":",
        pattern=r"(?<![\w:])\p{XDigit}{1,4}:(?:\p{XDigit}{0,4}:){1,6}\p{XDigit}{1,4}(?![\w:])",
        cues="client host ip ipv6 login",
        check=make_regex_labeller(
            r"^(?=.*\d)(?:(?:\w+:){7}\w+$|(?!.*::.*::|.*:::).*::)", no=""
        ),
        head=make_regex_labeller(r"(?i)^(?:2\w{3}|fd\w\w|fe80):", no=""),
    ),
    PiiKind(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?\d)(?=[\w-]*?[A-Za-z])[\w-]++",
        cues="apikey bearer key passwd password secret token",
        form=make_regex_labeller(r"^(?:A[A-Z2-7]{19}|gh._\w{36}|AIza.{35})$"),
        head=make_regex_labeller(f"^{KEY_PREFIXES}"),
    ),
    PiiKind(
        "name",
        needs="",
        pattern=(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?:"
            rf"(?={CAPITALISED_WORD} \p{{Lu}})(?!(?i:{NAME_CUES}|{TITLES}) ){CAPITALISED_WORD} {CAPITALISED_WORD}"
            rf"|(?<=\b{TITLES}\.? ){CAPITALISED_WORD})"
        ),
        cues=f"{NAME_CUES}(?![.!?]) {TITLES}",
        check=make_regex_labeller(no=f"^{COMMON_WORDS} | {INSTITUTIONS}$"),
        form=make_regex_labeller(no=r"^(\S+) \1$"),
        head=make_regex_labeller(f"^{GIVEN_NAMES} ", no=f"^{COMMON_WORDS} "),
        tail=make_regex_labeller(rf"\b{FAMILY_NAMES}$", no=f" {INSTITUTIONS}$"),
        overlaps=True,
        is_open=True,
    ),
)
