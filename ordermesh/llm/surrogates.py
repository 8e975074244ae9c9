"""Column expressions that generate format-preserving surrogates for personal data (PII)."""

import hashlib
import re
from itertools import filterfalse

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.llm.columns import let
from ordermesh.llm.name_patterns import SCRIPTS, Script
from ordermesh.llm.people import lemma

# Later attempts widen the candidate space: names are generated instead of picked from a list, and
# IP address octets may change length.
_SYNTHETIC_NAMES_FROM_ATTEMPT = 2
_ANY_LENGTH_OCTETS_FROM_ATTEMPT = 4

# Russian names with irregular case endings are not used as surrogates.
_IRREGULAR_NAME = re.compile("(?:[йя]|га|ел|тр)$")

_DIGITS = "0123456789"
_HEX_ALPHABETS = {r"\d": _DIGITS, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
_ALPHABETS = {
    r"\d": _DIGITS,
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"[\p{L}\p{N}]": "abcdefghijklmnopqrstuvwxyz",
}


def propose_surrogate(key: bytes, attempt: int) -> Column:
    """Build a candidate surrogate from the ``kind``, ``value`` and, for names, ``style`` columns.

    Generation is seeded with an HMAC of the entity and attempt number, so the surrogate for a known
    value cannot be predicted without the key.
    """
    kind, value = F.col("kind"), F.col("value")

    def build_surrogate(seed: Column) -> Column:
        return (
            F.when(kind == "name", lemma(_name(value, F.col("style"), seed, attempt)))
            .when(kind == "email", _email_surrogate(value, seed))
            .when(kind == "phone", _phone_surrogate(value, seed))
            .when(kind == "card", _card_surrogate(value, seed))
            .when(kind == "iban", _iban_surrogate(value, seed))
            .when(
                kind == "ipv4",
                _ipv4_surrogate(
                    value, seed, attempt >= _ANY_LENGTH_OCTETS_FROM_ATTEMPT
                ),
            )
            .when(
                value.rlike(r"^[\p{XDigit}:]+$"),
                _randomize_characters(value, seed, _HEX_ALPHABETS),
            )
            .otherwise(_randomize_characters(value, seed))
        )

    return let(
        hmac(key, F.concat_ws(":", F.lit(attempt), kind, value)), build_surrogate
    )


def hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104) as a hex string."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def luhn_sum(number: Column) -> Column:
    """Compute the Luhn sum of a digit string, which is divisible by 10 for a valid card number."""
    terms = F.transform(
        split_characters(F.reverse(number)).cast("array<int>"),
        lambda digit, index: F.when(index % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)


def _draw(seed: Column, salt: Column | int, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(num_choices)).cast("int")


def _random_letter(alphabet: str, seed: Column, salt: Column | int) -> Column:
    return F.substring(F.lit(alphabet), _draw(seed, salt, len(alphabet)) + 1, 1)


def _randomize_characters(
    value: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each letter and digit with a random one from its alphabet, preserving punctuation."""

    def randomize_character(character: Column, index: Column) -> Column:
        replacements = [
            F.when(character.rlike(pattern), _random_letter(alphabet, seed, index))
            for pattern, alphabet in alphabets.items()
        ]
        return F.coalesce(*replacements, character)

    return F.array_join(F.transform(split_characters(value), randomize_character), "")


def _email_surrogate(value: Column, seed: Column) -> Column:
    """Randomize an email address, preserving its format and top-level domain."""
    without_tld = F.regexp_replace(value, r"[^.]+$", "")
    return F.concat(
        _randomize_characters(without_tld, seed), F.substring_index(value, ".", -1)
    )


def _phone_surrogate(value: Column, seed: Column) -> Column:
    """Generate a number of equal length whose first digit cannot be mistaken for a trunk prefix."""
    remaining_digits = F.substring(value, 2, F.length(value))
    return F.concat(
        _random_letter(_DIGITS[2:], seed, -1),
        _randomize_characters(remaining_digits, seed),
    )


def _card_surrogate(value: Column, seed: Column) -> Column:
    """Randomize a card number, preserving its first digit and Luhn checksum, and thus validity."""
    middle = F.substring(value, 2, F.length(value) - 2)

    def append_check_digit(body: Column) -> Column:
        check_digit = F.pmod(
            luhn_sum(value) - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)
        )
        return F.concat(body, check_digit.cast("string"))

    return let(
        F.concat(F.substring(value, 1, 1), _randomize_characters(middle, seed)),
        append_check_digit,
    )


def _iban_surrogate(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code, a random account and valid check digits."""
    country = F.substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        characters = split_characters(F.concat(account, country, F.lit("00")))
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, number: (acc * F.when(number < 10, 10).otherwise(100) + number)
            % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(
        _randomize_characters(F.substring(value, 5, F.length(value)), seed), build_iban
    )


def _ipv4_surrogate(value: Column, seed: Column, any_length: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        if any_length:
            return _draw(seed, index, 256)
        return (
            F.when(F.length(octet) == 1, 1 + _draw(seed, index, 9))
            .when(F.length(octet) == 2, 10 + _draw(seed, index, 90))
            .otherwise(100 + _draw(seed, index, 155))
        )

    return F.array_join(
        F.transform(F.split(value, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _name(value: Column, style: Column, seed: Column, attempt: int) -> Column:
    """Generate a name with the same role, gender and script, using Latin for unsupported scripts."""

    def choose_by_style(words_by_style: dict[str, str]) -> Column:
        regular_words = {
            name: " ".join(filterfalse(_IRREGULAR_NAME.search, words.split()))
            for name, words in words_by_style.items()
        }
        choices = F.coalesce(
            *(F.when(style == name, words) for name, words in regular_words.items())
        )
        return let(
            F.split(choices, " "),
            lambda words: F.get(words, _draw(seed, -1, F.size(words))),
        )

    def generate_name(script: Script) -> Column:
        if attempt < _SYNTHETIC_NAMES_FROM_ATTEMPT:
            return choose_by_style(script.names)
        alphabets = [script.consonants, script.vowels] * attempt
        letters = [
            _random_letter(alphabet, seed, index)
            for index, alphabet in enumerate(alphabets)
        ]
        return F.concat(
            F.upper(letters[0]), *letters[1:], choose_by_style(script.endings)
        )

    non_latin_names = [
        F.when(value.rlike(rf"^\p{{Is{name}}}"), generate_name(script))
        for name, script in SCRIPTS.items()
        if name != "Latin"
    ]
    return F.coalesce(*non_latin_names, generate_name(SCRIPTS["Latin"]))
