"""Regex patterns and column expressions for detecting PII in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.llm.frames import bind_once

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Ana Anna Barbara Carmen Claire Claudia Elena Elizabeth Emily Emma Greta Hannah "
        "Isabel Jane Jennifer Julia Laura Linda Lucía Margaret Maria María Marie Mary Monika Olivia "
        "Patricia Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Alejandro Andreas Andrew Carlos Charles Daniel David Diego François George Hans Henry Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Oliver Pablo Paul "
        "Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος".split(),
}

# Honorifics by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа κυρία".split(),
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr господин κύριος".split(),
    "unknown": "Dr Prof".split(),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_STARTS_WORD = r"(?<![\p{L}\d])"
_ENDS_WORD = r"(?![\p{L}\d])"

# Order matters: the first matching pattern determines the kind.
_NUMERIC_ID_PATTERNS = {
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ -]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+(?=(?:[ .-]?\d){8})\d{1,3}(?:[ .-]\d{1,8}){1,5}"
    ),
}
_IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,127}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    **_NUMERIC_ID_PATTERNS,
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{4}\d{6}[A-Z\d]{1,20}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
}

_NAME_WORD = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+){0,3}"
_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)

# The lookaheads are only an optimisation: they reject most words before the alternations are tried.
_PERSON = (
    r"(?=[\p{Lu}гκ]\p{L}{1,11}+\.?[ -]\p{Lu})"
    rf"(?:(?:(?:{_TITLE})\.? ){{1,3}}{_NAME_WORD}(?: {_NAME_WORD})?"
    rf"|(?:(?:{_GIVEN_NAME})[ -]){{0,2}}(?:{_GIVEN_NAME}) (?:\p{{Lu}}\. )?{_NAME_WORD})"
)
_ANY_IDENTIFIER = rf"{_IDENTIFIER_PATTERNS['email']}|(?=[\d+(])(?:{'|'.join(_NUMERIC_ID_PATTERNS.values())})|{_IDENTIFIER_PATTERNS['iban']}"


def contains_pii(text: Column) -> Column:
    """Return whether ``text`` contains a formatted identifier or a person's name; false for null."""
    return F.coalesce(
        text.rlike(_add_word_boundaries(f"{_ANY_IDENTIFIER}|{_PERSON}")), F.lit(False)
    )


def extract_name_words(text: Column) -> Column:
    """Return a (word, role, gender) struct for each name word in ``text``; role is "given" or "family".

    A name is a known given name followed by a capitalised word, or capitalised words after an honorific.
    """
    person_names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_add_word_boundaries(_PERSON)), 0)
    )
    return F.flatten(F.transform(person_names, _parse_person_name))


def candidate_pattern(has_names: Column) -> Column:
    """Return the regex for PII candidates: identifiers, plus all capitalised words if ``has_names``.

    Matching capitalised words lets a bare "Smith" be linked to "Mr. Smith" in the same text.
    """
    return F.when(
        has_names, _add_word_boundaries(f"{_ANY_IDENTIFIER}|{_NAME_WORD}")
    ).otherwise(_add_word_boundaries(_ANY_IDENTIFIER))


def classify_identifier(mention: Column) -> Column:
    """Return the identifier kind of ``mention``, or null if no pattern matches."""
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _IDENTIFIER_PATTERNS.items()
        )
    )


def _add_word_boundaries(pattern: str) -> str:
    return f"{_STARTS_WORD}(?:{pattern}){_ENDS_WORD}"


def _parse_person_name(person: Column) -> Column:
    def tag_words(words: Column) -> Column:
        def tag_word(word: Column, position: Column) -> Column:
            is_given_name = (position < F.size(words) - 1) | word.rlike(
                f"^(?:{_GIVEN_NAME})$"
            )
            title_gender = F.coalesce(
                *(
                    F.when(person.rlike(rf"^(?:{'|'.join(titles)})\.? "), label)
                    for label, titles in TITLES.items()
                )
            )
            gender = F.when(
                is_given_name, F.coalesce(_infer_given_name_gender(word), title_gender)
            ).otherwise(_infer_family_name_gender(word))
            return F.struct(
                word.alias("word"),
                F.when(is_given_name, "given").otherwise("family").alias("role"),
                F.coalesce(gender, F.lit("unknown")).alias("gender"),
            )

        return F.transform(words, tag_word)

    name_without_titles = F.regexp_replace(person, rf"^(?:(?:{_TITLE})\.? )+", "")
    return bind_once(
        F.regexp_extract_all(name_without_titles, F.lit(_NAME_WORD), 0), tag_words
    )


def _infer_given_name_gender(word: Column) -> Column:
    gender_patterns = (
        (gender, "|".join(names)) for (_, gender), names in GIVEN_NAMES.items()
    )
    return F.coalesce(
        *(
            F.when(word.rlike(f"^(?:{pattern})(?:-|$)"), gender)
            for gender, pattern in gender_patterns
        )
    )


def _infer_family_name_gender(word: Column) -> Column:
    """Infer gender from the suffix of a Russian or Greek family name."""
    return F.when(word.rlike("[аяαηυύ]$"), "female").when(
        word.rlike(r"[\p{IsCyrillic}ς]$"), "male"
    )
