"""Spark SQL expressions that generate keyed, format-preserving surrogates for PII."""

import hmac
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    initcap,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from carelake.llm.entities import GIVEN_NAMES

# Entity kinds whose separators can vary between mentions, and kinds that are case-insensitive.
GROUPED_KINDS = ("phone", "card", "national_id", "iban")
CASE_INSENSITIVE_KINDS = ("email", "device")

# Replacement alphabet for each character class. The first matching class is used.
ALPHABETS = {
    r"\p{Nd}": string.digits,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطعفقكلمنهوي",
    r"\p{IsHan}": "山川田中本木林森石金水火天月日明华文安平",
    r"\p{L}": string.ascii_lowercase,
}

# Synthetic surname parts by script: syllables, masculine suffix, feminine suffix, feminine regex.
SURNAMES = {
    "Latin": (
        "bar bel cor dal fen gar hol kel lan mar nor ren sal tor val",
        "son",
        "son",
        "^$",
    ),
    "Cyrillic": (
        "бар вел гор дан жур зор кал лес мир нос рад сол тар фед",
        "ов",
        "ова",
        "[ая]$",
    ),
    "Greek": (
        "βαρ γαλ δημ ζερ καλ λαμ μαρ νικ παπ ραλ σαμ τερ φιλ",
        "ίδης",
        "ίδου",
        "[^ς]$",
    ),
}

# Lengthen a surrogate after this many collisions, so short formats never run out of unique values.
ATTEMPTS_PER_LENGTH = 6


def canonicalize(kind: Column, mention: Column) -> Column:
    """Return the canonical form shared by all mentions of the same entity."""
    return (
        when(kind.isin(*GROUPED_KINDS), regexp_replace(mention, r"\W", ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(mention))
        .otherwise(mention)
    )


def apply_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate with the separators and case of the original mention."""
    is_uppercase = (
        kind.isin(*CASE_INSENSITIVE_KINDS)
        & mention.rlike(r"\p{Lu}")
        & ~mention.rlike(r"\p{Ll}")
    )
    return (
        when(
            kind.isin(*GROUPED_KINDS),
            interleave(split(mention, r"\w"), split(surrogate, "")),
        )
        .when(is_uppercase, upper(surrogate))
        .otherwise(surrogate)
    )


def interleave(left: Column, right: Column) -> Column:
    """Interleave two arrays into one string: left[0], right[0], left[1] and so on."""
    return array_join(zip_with(left, right, lambda x, y: concat_ws("", x, y)), "")


def generate_surrogate(
    key: str, kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a surrogate for a canonical value from a secret seed. Check digits are set later."""
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    prefix = when(kind == "iban", F.left(value, lit(2))).otherwise("")
    suffix = when(kind == "email", regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    body = value.substr(
        length(prefix) + 1, length(value) - length(prefix) - length(suffix)
    )
    body = concat(body, lit("0" * extra_length))
    return (
        when(kind == "ipv4", _generate_ipv4_address(seed))
        .when(
            kind == "surname",
            _dispatch_by_script(
                value, lambda s: _generate_surname(s, value, seed, attempt)
            ),
        )
        .when(
            kind == "female_name",
            _generate_given_name(key, "female", value, seed, attempt),
        )
        .when(
            kind == "male_name", _generate_given_name(key, "male", value, seed, attempt)
        )
        .otherwise(concat(prefix, _randomize_characters(body, seed), suffix))
    )


def with_check_digits(kind: Column, surrogate: Column) -> Column:
    """Set valid check digits: Luhn for card numbers and mod-97 for IBANs."""
    return (
        when(kind == "card", _with_luhn_digit(surrogate))
        .when(kind == "iban", _with_iban_digits(surrogate))
        .otherwise(surrogate)
    )


def _random_index(
    seed: Column, counter: Column | int, num_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(counter)), lit(num_choices)).cast("int")


def _random_choice(choices: Sequence[str], seed: Column, counter: int) -> Column:
    return split(lit(" ".join(choices)), " ")[
        _random_index(seed, counter, len(choices))
    ]


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Randomize letters and digits, preserving script and case. Hex values remain valid hex."""

    def randomize(alphabets: dict[str, str]) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            branches = (
                when(char.rlike(pattern), chars) for pattern, chars in alphabets.items()
            )
            alphabet = coalesce(*branches, char)
            new_char = alphabet.substr(
                _random_index(seed, index, length(alphabet)) + 1, lit(1)
            )
            return when(char.rlike(r"\p{Lu}"), upper(new_char)).otherwise(new_char)

        return array_join(transform(split(value, ""), replace_char), "")

    hex_surrogate = randomize({r"\d": string.digits, r"\p{L}": "abcdef"})
    return when(value.rlike(r"^[\p{XDigit}:-]+\z"), hex_surrogate).otherwise(
        randomize(ALPHABETS)
    )


def _generate_ipv4_address(seed: Column) -> Column:
    """Generate a unicast IPv4 address."""
    octets = (
        _random_index(seed, i, size) + 1 for i, size in enumerate((223, 255, 255, 254))
    )
    return concat_ws(".", *octets)


def _dispatch_by_script(value: Column, build_expr: Callable[[str], Column]) -> Column:
    non_latin_scripts = (script for script in SURNAMES if script != "Latin")
    branches = (
        when(value.rlike(rf"\p{{Is{script}}}"), build_expr(script))
        for script in non_latin_scripts
    )
    return coalesce(*branches, build_expr("Latin"))


def _generate_surname(script: str, value: Column, seed: Column, attempt: int) -> Column:
    syllables, masculine_suffix, feminine_suffix, feminine_pattern = SURNAMES[script]
    stem = (_random_choice(syllables.split(), seed, i) for i in range(3 + attempt // 2))
    suffix = when(value.rlike(feminine_pattern), feminine_suffix).otherwise(
        masculine_suffix
    )
    return initcap(concat(*stem, suffix))


def _generate_given_name(
    key: str, gender: str, value: Column, seed: Column, attempt: int
) -> Column:
    """Map known names through a keyed cyclic permutation and other names to hyphenated names."""

    def generate_for_script(script: str) -> Column:
        names = GIVEN_NAMES[script, gender].split()
        names.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        mapping = ",".join(
            f"{old}:{new}" for old, new in zip(names, names[1:] + names[:1])
        )
        fallback = concat_ws(
            "-", *(_random_choice(names, seed, i) for i in range(2 + attempt // 2))
        )
        return coalesce(try_element_at(str_to_map(lit(mapping)), value), fallback)

    return _dispatch_by_script(value, generate_for_script)


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    body = F.left(number, length(number) - 1)
    digits = transform(split(reverse(body), ""), weight_digit)
    return concat(
        body, pmod(-aggregate(digits, lit(0), lambda acc, x: acc + x), lit(10))
    )


def _with_iban_digits(number: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder, conv(char, 36, 10)).cast("int") % 97

    country = F.left(number, lit(2))
    account = substr(number, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
