"""PII definitions: regex patterns for identifiers and secrets, and lists of names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma"
    " Ingrid Isabel Jane Jennifer Julia Laura Linda Lucia Maria Mary Olivia Sarah Sophie Susan",
    (
        "latin",
        "male",
    ): "Carlos Charles Daniel David Diego George Hans Jacques James Javier John"
    " Joseph Juan Klaus Louis Michael Pablo Paul Peter Pierre Richard Robert Thomas William",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Honorifics that precede a name.
TITLES = "Dr Frau Herr Mlle Mme Mr Mrs Ms Prof Sr Sra".split()

CAPITALISED_WORD_PATTERN = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}+(?![\p{L}\p{N}])"
)
_WORD_START = r"(?<![\p{L}\p{N}])"
_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
# Matches a capitalised word (group 2) preceded by known given names (group 1), a title or both.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){_WORD_START}(?={_TITLE_PATTERN}|(?:{_GIVEN_NAME_PATTERN}) )"
    rf"(?:{_TITLE_PATTERN}){{0,3}}+((?:(?:{_GIVEN_NAME_PATTERN}) ){{0,3}})({CAPITALISED_WORD_PATTERN})"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?"""
)
# Text patterns, which start at a word boundary, then numeric patterns. The first match wins.
_TEXT_PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
    "secret": _SECRET_LABEL + r"(?=[\w+/-]{0,256}\d)[\w+/-]{8,}+",
    "access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}",
}
_NUMERIC_PATTERNS = {
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[\s.-]?)?(?:\(\d{3}\)\s?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,11}",
}
PATTERNS_BY_KIND = _TEXT_PATTERNS | _NUMERIC_PATTERNS
IDENTIFIER_PATTERN = (
    rf"{_WORD_START}(?:{'|'.join(_TEXT_PATTERNS.values())})"
    rf"|(?=[\d+(])(?<!\d)(?:{'|'.join(_NUMERIC_PATTERNS.values())})(?!\d)"
)
IDENTIFIER_OR_CAPITALISED_PATTERN = (
    f"{IDENTIFIER_PATTERN}|{_WORD_START}{CAPITALISED_WORD_PATTERN}"
)

# Prefixes that are preserved because they indicate a mention's type without identifying its owner.
_PREFIX_PATTERNS = {
    "secret": f"^{_SECRET_LABEL}",
    "access_key": "^.{4}",
    "phone": r"^\+(?:\d{1,3}(?=\D)|\d{1,3}?(?=\d{10}$))",
}


def select_by_kind(kind: Column, values_by_kind: dict[str, Column]) -> Column:
    """Return the ``values_by_kind`` entry for each row's kind, or null if there is none."""
    return F.coalesce(
        *(F.when(kind == name, value) for name, value in values_by_kind.items())
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity kind of an ``IDENTIFIER_PATTERN`` match, or null for any other string."""
    matches = (
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in PATTERNS_BY_KIND.items()
    )
    return F.coalesce(*matches)


def extract_preserved_prefix(kind: Column, mention: Column) -> Column:
    """Extract the prefix to preserve from a mention, such as a country code or a secret's label."""
    prefixes = {
        name: F.regexp_extract(mention, pattern, 0)
        for name, pattern in _PREFIX_PATTERNS.items()
    }
    return F.coalesce(select_by_kind(kind, prefixes), F.lit(""))


def is_numeric_kind(kind: Column) -> Column:
    """Return whether entities of this kind are identified by digits alone, ignoring separators."""
    return kind.isin("card", "national_id", "phone")


def normalize_entity(kind: Column, raw_value: Column) -> Column:
    """Return the canonical form shared by all spellings of an entity."""
    return (
        F.when(is_numeric_kind(kind), F.regexp_replace(raw_value, r"\D", ""))
        .when(kind == "email", F.lower(raw_value))
        .otherwise(raw_value)
    )
