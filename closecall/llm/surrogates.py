"""Column expressions that generate keyed surrogates for PII.

An *entity* is a kind and a canonical value, so a card number is the same entity with or without
spaces. A candidate surrogate depends only on the secret key, the entity and the attempt number.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.llm.frames import bind_once
from closecall.llm.pii_detection import GIVEN_NAMES

# Consonants and vowels by script.
_CONSONANTS_AND_VOWELS = {
    "Latin": ("bdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρστφ", "αειουη"),
}

# Replacement alphabets for other scripts, as (first code point, number of consecutive letters).
_LETTER_RANGES = {
    "Arabic": (0x062A, 17),
    "Devanagari": (0x0915, 20),
    "Han": (0x4E00, 512),
    "Hangul": (0xAC00, 512),
    "Hebrew": (0x05D0, 27),
    "Hiragana": (0x304B, 24),
    "Katakana": (0x30AB, 24),
}

# Common family name suffixes by script and gender.
_FAMILY_ENDINGS = {
    ("Cyrillic", "female"): ("кова", "лова", "нина", "рская"),
    ("Cyrillic", "male"): ("ков", "лов", "нин", "рский"),
    ("Greek", "female"): ("δάκη", "λίδου", "πούλου"),
    ("Greek", "male"): ("δάκης", "λίδης", "πουλος"),
    ("Latin", "unknown"): ("lez", "man", "ner", "rd", "son", "ton"),
}

_DIGITS = "0123456789"


def canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to the canonical value shared by all spellings of its entity."""
    return (
        F.when(kind == "email", _map_characters(mention, _simple_lower))
        .when(kind.isin("ipv4", "name"), mention)
        .otherwise(F.regexp_replace(mention, "[^A-Z0-9]", ""))
    )


def generate_surrogate_candidate(
    secret: str,
    kind: Column,
    value: Column,
    style: Column,
    attempt: Column,
    widening: int = 0,
) -> Column:
    """Generate a canonical surrogate with the same kind, script, gender and format as ``value``.

    ``style`` holds a name's role and gender. When a format has no unused values left, ``widening``
    extends it by that many name parts, syllables or characters.
    """
    seed = _keyed_hash(secret, kind, value, attempt.cast("string"))

    def generate_for_kind(seed: Column) -> Column:
        padded = F.concat(value, F.lit("0" * widening))
        return (
            F.when(kind == "email", _generate_email(secret, value, seed, widening))
            .when(kind == "ipv4", _generate_ip_address(value, seed, widening))
            .when(kind == "card", _generate_card_number(padded, seed))
            .when(kind == "iban", _generate_iban(padded, seed))
            .when(kind == "phone", _generate_phone_number(padded, seed))
            .when(kind == "ssn", _randomize_characters(padded, seed))
            .when(
                style["role"] == "given",
                _generate_given_name(value, style["gender"], seed, widening),
            )
            .otherwise(_generate_family_name(value, style["gender"], seed, widening))
        )

    return bind_once(seed, generate_for_kind)


def apply_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the separators and capitalization of ``mention`` to the canonical ``surrogate``."""
    cased = F.zip_with(
        _split_characters(mention),
        _split_characters(surrogate),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    separated = interleave_strings(
        F.split(mention, "[A-Z0-9]"), _split_characters(surrogate)
    )
    return (
        F.when(kind == "email", F.array_join(cased, ""))
        .when(kind.isin("ipv4", "name"), surrogate)
        .otherwise(separated)
    )


def interleave_strings(separators: Column, values: Column) -> Column:
    """Interleave two string arrays into one string, starting with the first separator."""
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _keyed_hash(secret: str, *parts: Column) -> Column:
    """Compute a keyed SHA-256 hash, nested to prevent length extension attacks."""
    key = F.lit(secret)
    return F.sha2(F.concat(key, F.sha2(F.concat_ws("\x00", key, *parts), 256)), 256)


def _random_int(seed: Column, salt: Column | str, n: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(n)).cast("int")


def _random_word(options: Sequence[str], seed: Column, salt: Column | str) -> Column:
    return _to_word_array(options)[_random_int(seed, salt, len(options))]


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _map_characters(text: Column, func: Callable[..., Column]) -> Column:
    return F.array_join(F.transform(_split_characters(text), func), "")


def _simple_lower(character: Column) -> Column:
    return F.left(F.lower(character), F.lit(1))


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Replace each digit and letter with a pseudorandom one of the same class and script."""
    alphabets = {
        r"\d": _DIGITS,
        "[A-Z]": "".join(_CONSONANTS_AND_VOWELS["Latin"]).upper(),
    }
    for script, (consonants, vowels) in _CONSONANTS_AND_VOWELS.items():
        alphabets |= {f"[{vowels}]": vowels, rf"\p{{Is{script}}}": consonants}
    for script, (first, n) in _LETTER_RANGES.items():
        alphabets[rf"\p{{Is{script}}}"] = "".join(map(chr, range(first, first + n)))
    alphabets[r"\p{L}"] = "".join(_CONSONANTS_AND_VOWELS["Latin"])

    def replace_character(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(char.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            ),
            char,
        )
        return bind_once(
            alphabet,
            lambda chars: chars.substr(
                _random_int(seed, position, F.length(chars)) + 1, F.lit(1)
            ),
        )

    return _map_characters(text, replace_character)


def _randomize_digits(
    text: Column, seed: Column, prefix_length: Column | int
) -> Column:
    """Replace everything after the first ``prefix_length`` characters with pseudorandom digits."""
    return _map_characters(
        text,
        lambda char, position: F.when(position < prefix_length, char).otherwise(
            _random_word(_DIGITS, seed, position)
        ),
    )


def _generate_email(secret: str, value: Column, seed: Column, widening: int) -> Column:
    """Generate an email address. Each domain maps to one surrogate with the same top-level domain."""
    local_part = F.concat(F.substring_index(value, "@", 1), F.lit("b" * widening))
    host = F.regexp_extract(value, r"(@.*\.)[^.]+$", 1)
    parts = F.zip_with(
        F.array(local_part, host),
        F.array(seed, _keyed_hash(secret, host)),
        _randomize_characters,
    )
    return F.concat(F.array_join(parts, ""), F.substring_index(value, ".", -1))


def _generate_ip_address(value: Column, seed: Column, widening: int) -> Column:
    """Generate an IP address with the same number of digits per octet as ``value``.

    A ``widening`` of 1 allows any octets. Higher values, used once IPv4 is exhausted, fall back to
    the IPv6 documentation range.
    """
    if widening > 1:
        return F.concat_ws(
            ":",
            F.lit("2001:db8"),
            *(seed.substr(1 + 4 * group, 4) for group in range(6)),
        )

    def generate_octet(octet: Column, position: Column) -> Column:
        if widening:
            return _random_int(seed, position, 256).cast("string")
        width_index = F.length(octet) - 1
        return (
            F.lit([1, 10, 100])[width_index]
            + _random_int(seed, position, F.lit([9, 90, 155])[width_index])
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_phone_number(value: Column, seed: Column) -> Column:
    """Generate a phone number, keeping the zone prefix if it is long enough to have a country code."""
    return _randomize_digits(
        value,
        seed,
        F.when(F.length(value) <= 10, 0).when(value.rlike("^[17]"), 1).otherwise(2),
    )


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.reverse(_split_characters(payload)).cast("array<int>"),
            lambda digit, position: F.when(position % 2 == 0, doubled[digit]).otherwise(
                digit
            ),
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return bind_once(
        _randomize_digits(F.left(value, F.length(value) - 1), seed, 1),
        append_check_digit,
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = value.substr(1, 2)

    def build_iban(account: Column) -> Column:
        rotated = _split_characters(F.concat(account, country, F.lit("00")))
        numbers = F.transform(
            rotated, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)

    return bind_once(_randomize_characters(F.substr(value, F.lit(5)), seed), build_iban)


def _select_by_script_and_gender(
    value: Column, gender: Column, options: dict[tuple[str, str], Column]
) -> Column:
    """Select the option matching both the script of ``value`` and ``gender``.

    Falls back to the same script, then Latin with the same gender, then any Latin option.
    """
    matches_script = {
        script: value.rlike(rf"^\p{{Is{script}}}") for script, _ in options
    }
    latin_options = {
        sex: option for (script, sex), option in options.items() if script == "Latin"
    }
    return F.coalesce(
        *(
            F.when(matches_script[script] & (gender == sex), option)
            for (script, sex), option in options.items()
        ),
        *(
            F.when(matches_script[script], option)
            for (script, _), option in options.items()
        ),
        *(F.when(gender == sex, option) for sex, option in latin_options.items()),
        *latin_options.values(),
    )


def _to_word_array(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _random_element(options: Column, seed: Column, salt: str) -> Column:
    return options[_random_int(seed, salt, F.size(options))]


def _generate_given_name(
    value: Column, gender: Column, seed: Column, widening: int
) -> Column:
    gender = F.when(
        gender == "unknown", _random_word(("female", "male"), seed, "gender")
    ).otherwise(gender)
    name_pool = _select_by_script_and_gender(
        value,
        gender,
        {key: _to_word_array(names) for key, names in GIVEN_NAMES.items()},
    )
    return bind_once(
        name_pool,
        lambda names: F.concat_ws(
            "-", *(_random_element(names, seed, f"{i}") for i in range(1 + widening))
        ),
    )


def _generate_family_name(
    value: Column, gender: Column, seed: Column, widening: int
) -> Column:
    component_pools = {
        (script, sex): F.array(
            *map(_to_word_array, (*_CONSONANTS_AND_VOWELS[script], endings))
        )
        for (script, sex), endings in _FAMILY_ENDINGS.items()
    }
    name_pattern = [0, 1] * (2 + widening) + [2]
    return bind_once(
        _select_by_script_and_gender(value, gender, component_pools),
        lambda pools: F.initcap(
            F.concat(
                *(
                    _random_element(pools[part], seed, f"{i}")
                    for i, part in enumerate(name_pattern)
                )
            )
        ),
    )
