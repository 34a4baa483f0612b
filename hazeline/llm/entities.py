"""Detect PII and secrets in text using only Spark's built-in regex functions.

A single pattern extracts the candidates: structured entities, and capitalised words that may be names. Every
quantifier in it is bounded or possessive, so matching is linear in the length of the text.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.columns import let
from hazeline.llm.person_names import GIVEN_NAMES, TITLES

EMAIL = "email"
SECRET = "secret"
IBAN = "iban"
CARD = "card"
SSN = "ssn"
IP_ADDRESS = "ip_address"
PHONE = "phone"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
STREET_ADDRESS = "street_address"
IPV6_ADDRESS = "ipv6_address"
# Entity kinds that are normalized by stripping separators.
GROUPED_KINDS = (IBAN, CARD, SSN, PHONE)
# Entity kinds that are normalized by lowercasing.
CASE_INSENSITIVE_KINDS = (EMAIL, IPV6_ADDRESS)

# English, French and Spanish street types, German street suffixes, and the particles that precede a street name.
_STREET_EN = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St|Terrace"
_STREET_FR = "allée|avenue|boulevard|chemin|impasse|quai|rue"
_STREET_ES = "Avenida|Calle|Paseo|Plaza"
_STREET_DE = "allee|gasse|platz|straße|strasse|weg"
_STREET_PARTICLES = "de|del|des|du|la|las|los"
# Matches the non-identifying part of a word in an address.
STREET_WORD_PATTERN = (
    f"(?:^(?:{_STREET_EN}|{_STREET_FR}|{_STREET_ES}|{_STREET_PARTICLES})|{_STREET_DE})$"
)


class EntityPattern(NamedTuple):
    """Regexes for an entity format: a non-identifying prefix to preserve (``lead``) and the ``body`` to replace."""

    kind: str
    lead: str
    body: str


_ALPHANUMERIC = r"\p{LC}\d"
_CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_STREET_NAME = f"(?:(?:{_STREET_PARTICLES}) ){{0,2}}{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,2}}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Fa-f]?"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_COUNTRY_CODE = r"\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)[ .-]?"
_SECRET_NAME = (
    r"(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? {0,3}"
)

# Order matters: the first matching pattern takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        EMAIL,
        "",
        rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}_.%+-]{{0,63}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}",
    ),
    # After a colon, require a digit to distinguish a secret from ordinary prose.
    EntityPattern(
        SECRET,
        rf"{_SECRET_NAME}(?:=|:(?= {{0,3}}\S{{0,64}}\d)) {{0,3}}[\"']?",
        r"[^\s\"',;]{5,4096}[A-Za-z0-9]",
    ),
    EntityPattern(SECRET, "A[KS]IA", "[A-Z0-9]{16}"),
    EntityPattern(
        SECRET, "gh[opsu]_|sk_live_|xox[abp]-", "[A-Za-z0-9][A-Za-z0-9-]{19,255}"
    ),
    EntityPattern(
        IBAN, "", r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    # The check digit is not validated, because a mistyped card number is still PII.
    EntityPattern(
        CARD, "", r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})"
    ),
    EntityPattern(SSN, "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(IP_ADDRESS, "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    # Require a global, unique local or link-local prefix to avoid matching scoped names in source code.
    EntityPattern(
        IPV6_ADDRESS,
        "(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):",
        f"(?:{_HEXTET}(?::{_HEXTET}){{6}}|(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}})",
    ),
    EntityPattern(
        PHONE,
        f"(?:{_COUNTRY_CODE})?",
        r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
    ),
    EntityPattern(PHONE, _COUNTRY_CODE, r"\(?\d(?:\)?[ .-]?\d){6,11}"),
    EntityPattern(
        STREET_ADDRESS, "", f"{_HOUSE_NUMBER} {_STREET_NAME} (?:{_STREET_EN})"
    ),
    EntityPattern(
        STREET_ADDRESS, "", f"{_HOUSE_NUMBER},? (?:{_STREET_FR}) {_STREET_NAME}"
    ),
    EntityPattern(
        STREET_ADDRESS, "", f"(?:{_STREET_ES}) {_STREET_NAME},? {_HOUSE_NUMBER}"
    ),
    EntityPattern(
        STREET_ADDRESS, "", rf"\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_DE}) {_HOUSE_NUMBER}"
    ),
)

_START = f"(?<![{_ALPHANUMERIC}])"
_END = f"(?![{_ALPHANUMERIC}])"
CANDIDATE_PATTERN = f"{_START}(?:{'|'.join(f'(?:{lead}){body}' for _, lead, body in ENTITY_PATTERNS)}|{_CAPITALISED_WORD}){_END}"

# The lookahead allows overlapping matches, so every adjacent word pair in a longer name is captured.
_WORD_PAIR = (
    rf"{_START}(?=({_CAPITALISED_WORD}\.? (?:\p{{Lu}}\. )?{_CAPITALISED_WORD}){_END})"
)
_ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES.values()).split()


def extract_candidates(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)


def find_mentions(text: Column) -> Column:
    """Return each entity mention as its matched text (``piece``) and its ``index`` in ``extract_candidates(text)``.

    A person's name is a known given name or title followed by a capitalised word. When a text contains such a name,
    standalone occurrences of either name part anywhere in that text also count as mentions.
    """

    def filter_candidates(candidates: Column) -> Column:
        may_contain_names = F.exists(
            candidates, lambda candidate: candidate.isin(*_ALL_GIVEN_NAMES, *TITLES)
        )
        indexed = F.transform(
            candidates,
            lambda candidate, i: F.struct(i.alias("index"), candidate.alias("piece")),
        )
        return let(
            F.when(may_contain_names, _extract_name_parts(text)),
            lambda names: F.filter(
                indexed,
                lambda x: ~x["piece"].rlike(f"^{_CAPITALISED_WORD}$")
                | F.array_contains(names, x["piece"]),
            ),
        )

    return let(extract_candidates(text), filter_candidates)


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``body`` and normalized ``value``."""

    def build_struct(kind: Column, lead: Column, body: Column, value: Column) -> Column:
        return F.struct(
            kind.alias("kind"),
            lead.alias("lead"),
            body.alias("body"),
            value.alias("value"),
        )

    branches = []
    for entity_pattern in ENTITY_PATTERNS:
        pattern = f"^({entity_pattern.lead})({entity_pattern.body})$"
        lead, body = (F.regexp_extract(mention, pattern, group) for group in (1, 2))
        value = F.lower(body) if entity_pattern.kind in CASE_INSENSITIVE_KINDS else body
        if entity_pattern.kind in GROUPED_KINDS:
            value = F.regexp_replace(body, "[^A-Z0-9]", "")
        branches.append(
            F.when(
                mention.rlike(pattern),
                build_struct(F.lit(entity_pattern.kind), lead, body, value),
            )
        )
    name_kind = F.when(mention.isin(_ALL_GIVEN_NAMES), GIVEN_NAME).otherwise(
        FAMILY_NAME
    )
    return F.coalesce(*branches, build_struct(name_kind, F.lit(""), mention, mention))


def _extract_name_parts(text: Column) -> Column:
    """Return the distinct words of the full names in a text, excluding titles."""

    def is_name(pair: Column) -> Column:
        is_name_start = pair[0].isin(
            *_ALL_GIVEN_NAMES, *TITLES, *(f"{title}." for title in TITLES)
        )
        return is_name_start & (pair[0] != pair[1])

    matches = F.regexp_extract_all(text, F.lit(_WORD_PAIR), 1)
    pairs = F.transform(matches, lambda pair: F.split(pair, r" (?:\p{Lu}\. )?"))
    return F.array_except(F.flatten(F.filter(pairs, is_name)), F.lit(TITLES))
