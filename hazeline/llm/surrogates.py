"""Keyed pseudonymization: map each entity to a unique surrogate that is consistent across the corpus."""

import hashlib
import hmac
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm import entities
from hazeline.llm.columns import let
from hazeline.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES
from hazeline.session import materialize_as_parquet

# After this many collisions, an entity's format is considered saturated and each further retry adds a character.
EXACT_FORMAT_ATTEMPTS = 4
MAX_ATTEMPTS = 40

# Replacement alphabet for each character pattern. This keeps words pronounceable and in their original script.
ALPHABETS = {
    "[0-9]": string.digits,
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def assign_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind, value`` in ``entities_df``.

    A surrogate is derived from its entity's HMAC. It collides if it equals a real value of the same kind in
    ``entities_df`` or another entity's surrogate, and collisions are retried. If several entities generate the same
    surrogate, the smallest value keeps it. The pool of given names is too small for retries, so they use a keyed
    cyclic permutation instead.
    """
    originals_df = materialize_as_parquet(
        entities_df.select("kind", "value").distinct()
    )
    is_given_name = F.col("kind") == entities.GIVEN_NAME
    assigned_df = originals_df.filter(is_given_name).withColumn(
        "surrogate", _build_given_name_mapping(secret_key)[F.col("value")]
    )
    pending_df = originals_df.filter(~is_given_name)
    # Reserved surrogates have a null value, so they sort first and take precedence over new candidates.
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        F.asc_nulls_first("value")
    )
    for attempt in range(MAX_ATTEMPTS):
        reserved_df = originals_df.toDF("kind", "surrogate").union(
            assigned_df.select("kind", "surrogate")
        )
        candidates_df = materialize_as_parquet(
            pending_df.withColumn(
                "surrogate",
                _generate_surrogate(F.col("kind"), F.col("value"), secret_key, attempt),
            )
            .unionByName(reserved_df, allowMissingColumns=True)
            .withColumn("is_free", F.row_number().over(collision_window) == 1)
            .filter(F.isnotnull("value"))
        )
        assigned_df = assigned_df.unionByName(
            candidates_df.filter("is_free").drop("is_free")
        )
        pending_df = candidates_df.filter(~F.col("is_free")).select("kind", "value")
        if pending_df.isEmpty():
            return assigned_df
    raise RuntimeError(
        f"Some entities have no free surrogate after {MAX_ATTEMPTS} draws."
    )


def format_surrogate(mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the prefix, separators and casing of a parsed mention."""
    body = mention["body"]
    with_separators = F.zip_with(
        F.split(body, "[A-Z0-9]"),
        F.split(surrogate, ""),
        lambda a, b: F.concat_ws("", a, b),
    )
    case_matched = F.zip_with(F.split(body, ""), F.split(surrogate, ""), _match_case)
    return F.concat(
        mention["lead"],
        F.when(
            mention["kind"].isin(*entities.GROUPED_KINDS),
            F.concat_ws("", with_separators),
        )
        .when(
            mention["kind"].isin(*entities.CASE_INSENSITIVE_KINDS),
            F.concat_ws("", case_matched),
        )
        .otherwise(surrogate),
    )


def _build_given_name_mapping(secret_key: str) -> Column:
    """Build a one-to-one map from each given name to another of the same script and gender."""
    names, successors = [], []
    for name_group in GIVEN_NAMES.values():
        shuffled_names = sorted(
            name_group.split(),
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        names += shuffled_names
        successors += shuffled_names[1:] + shuffled_names[:1]
    return F.map_from_arrays(
        F.split(F.lit(" ".join(names)), " "), F.split(F.lit(" ".join(successors)), " ")
    )


def _generate_surrogate(
    kind: Column, value: Column, secret_key: str, attempt: int
) -> Column:
    extra_length = max(attempt - EXACT_FORMAT_ATTEMPTS + 1, 0)
    # Some kinds preserve a prefix or suffix: the top-level domain, gendered ending, issuer digit or country code.
    affix_pattern = (
        F.when(kind == entities.EMAIL, r"^()(.+)(\.[^.]+)$")
        .when(
            kind == entities.FAMILY_NAME, f"^()(..+?)({'|'.join(GENDERED_ENDINGS)}|)$"
        )
        .when(kind == entities.CARD, r"^(\d)(.+)()$")
        .when(kind == entities.IBAN, "^([A-Z]{2})(.+)()$")
        .otherwise("(?s)^()(.+)()$")
    )
    prefix, body, suffix = (
        F.regexp_extract_all(value, affix_pattern, group)[0] for group in (1, 2, 3)
    )
    padded_body = F.concat(body, F.repeat(F.right(body, F.lit(1)), extra_length))

    def generate_from_seed(seed: Column) -> Column:
        def apply_format_rules(candidate: Column) -> Column:
            return (
                F.when(kind == entities.CARD, _with_luhn_digit(candidate))
                .when(kind == entities.IBAN, _with_iban_check(candidate))
                .when(
                    kind == entities.PHONE,
                    F.overlay(candidate, _pick(F.lit("23456789"), seed, F.lit(-1)), 1),
                )
                .when(
                    kind == entities.IP_ADDRESS,
                    _generate_ip_address(value, seed, keeps_widths=not extra_length),
                )
                .when(
                    kind == entities.STREET_ADDRESS,
                    _restore_street_words(value, candidate),
                )
                .otherwise(candidate)
            )

        return let(
            F.concat(
                prefix,
                let(padded_body, lambda text: _randomize_preserving_format(text, seed)),
                suffix,
            ),
            apply_format_rules,
        )

    return let(
        _hmac_sha256(secret_key, F.concat_ws(" ", F.lit(str(attempt)), kind, value)),
        generate_from_seed,
    )


def _randomize_preserving_format(text: Column, seed: Column) -> Column:
    """Randomize each digit and letter within its alphabet. Long hex numbers and hex addresses remain hexadecimal."""

    def randomize_text(is_hexadecimal: Column) -> Column:
        def randomize_character(character: Column, index: Column) -> Column:
            alphabet = F.when(is_hexadecimal & character.rlike("[a-fA-F]"), "abcdef")
            for pattern, letters in ALPHABETS.items():
                alphabet = alphabet.when(F.lower(character).rlike(pattern), letters)
            return F.coalesce(
                let(
                    _pick(alphabet, seed, index),
                    lambda replacement: _match_case(character, replacement),
                ),
                character,
            )

        return F.concat_ws("", F.transform(F.split(text, ""), randomize_character))

    return let(
        text.rlike("^(?:[0-9a-fA-F]{12,}|[0-9a-f]*:[0-9a-f:]*)$"), randomize_text
    )


def _generate_ip_address(value: Column, seed: Column, keeps_widths: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        low, high = F.lit(1), F.lit(254)
        if keeps_widths:
            low, high = (
                F.element_at(F.lit(limits), F.length(octet))
                for limits in ([1, 10, 100], [9, 99, 254])
            )
        return (low + F.pmod(F.xxhash64(seed, index), high - low + 1)).cast("string")

    return F.concat_ws(".", F.transform(F.split(value, r"\."), randomize_octet))


def _restore_street_words(address: Column, surrogate: Column) -> Column:
    """Restore the original street designators in a surrogate address, and avoid a leading 0 in its house number."""

    def restore_designator(old_word: Column, new_word: Column) -> Column:
        designator = F.regexp_extract(old_word, entities.STREET_WORD_PATTERN, 0)
        return F.concat(
            F.left(new_word, F.length(new_word) - F.length(designator)), designator
        )

    new_words = F.split(F.regexp_replace(surrogate, r"(?<!\d)0", "1"), " ")
    return F.concat_ws(
        " ", F.zip_with(F.split(address, " "), new_words, restore_designator)
    )


def _with_luhn_digit(number: Column) -> Column:
    payload = F.left(number, F.length(number) - 1)
    digits = F.split(F.reverse(payload), "").cast("array<int>")
    terms = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 1, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.concat(
        payload,
        F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10)).cast(
            "string"
        ),
    )


def _with_iban_check(number: Column) -> Column:
    rotated = F.concat(
        F.substr(number, F.lit(5)), F.left(number, F.lit(2)), F.lit("00")
    )
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.overlay(number, F.lpad((98 - remainder).cast("string"), 2, "0"), 3)


def _pick(alphabet: Column, seed: Column, index: Column) -> Column:
    def sample_character(letters: Column) -> Column:
        return F.substr(
            letters,
            F.pmod(F.xxhash64(seed, index), F.length(letters)).cast("int") + 1,
            F.lit(1),
        )

    return let(alphabet, sample_character)


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _hmac_sha256(secret_key: str, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104), keyed with the SHA-256 digest of ``secret_key``."""
    padded_key = hashlib.sha256(secret_key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
