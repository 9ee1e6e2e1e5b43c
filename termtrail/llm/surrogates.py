"""PII pseudonymization using keyed surrogates of the same type, script and format.

Each distinct entity in the corpus gets a surrogate derived from a keyed hash of its value.
Collisions with a real value or another entity's surrogate are detected with joins and retried. All
mentions of an entity therefore get the same surrogate, and different entities never share one.
"""

import hashlib
import hmac
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.llm import entities
from termtrail.llm.rows import DOC_KEY, join_by_doc_key, text_or_empty, key_columns
from termtrail.operators.joins import join_skewed
from termtrail.storage.scratch import Materializer, materialize_compressed, workspace

# After this many attempts, assume the format's values are exhausted and generate longer surrogates.
SAME_FORMAT_ATTEMPTS = 6

# Replacement alphabet for each character class.
_ALPHABETS = {
    r"\p{Nd}": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsHebrew}": "".join(map(chr, range(0x05D0, 0x05EB))),
    r"\p{IsArabic}": "".join(map(chr, range(0x0627, 0x063B))),
    r"\p{IsHiragana}": "".join(map(chr, range(0x304B, 0x3063))),
    r"\p{IsHan}": "".join(map(chr, range(0x4E00, 0x4E40))),
    r"\p{IsHangul}": "".join(map(chr, range(0xAC00, 0xAC40))),
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
# Family names are built from syllables and an ending. Both match the script of the real name and,
# if its ending indicates one, the gender.
_FAMILY_NAMES = {
    r"\p{IsCyrillic}[ая]$": (
        "ба ве го ду ка ле ми но ра си те фо",
        "дова лина мова рина ская",
    ),
    r"\p{IsCyrillic}$": ("ба ве го ду ка ле ми но ра си те фо", "дов лин мов рин ский"),
    r"\p{IsGreek}ς$": (
        "βα γε δη κα λο μα νι πα ρο σα τε φι",
        "δάκης λίδης νάτος ρόπουλος",
    ),
    r"\p{IsGreek}$": (
        "βα γε δη κα λο μα νι πα ρο σα τε φι",
        "δάκη λίδου νάτου ροπούλου",
    ),
    "": (
        "ba ce do fa gi ha ke lo ma ni pe ra su te vi wa",
        "der ford ley mann nez rot son ton",
    ),
}

# Maps a position in a value and an upper bound to a pseudo-random integer in [0, bound).
_RandomDraw = Callable[[Column | int, Column | int], Column]


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def _interleave(first: Column, second: Column) -> Column:
    """Interleave two string arrays into one string, appending the rest of the longer array."""
    return F.array_join(
        F.zip_with(first, second, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _scramble(
    value: Column, rand_int: _RandomDraw, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each character with one of the same class and case, preserving punctuation."""

    def replace_char(character: Column, pos: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), rand_int(pos, len(alphabet)) + 1, 1)

        candidates = (
            F.when(character.rlike(pattern), sample_char(alphabets[pattern]))
            for pattern in alphabets
        )
        return _match_case(character, F.coalesce(*candidates, character))

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to a card number."""

    def weight_digit(digit: Column, pos: Column) -> Column:
        product = digit.cast("int") * (2 - pos % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.concat(
        digits, F.pmod(-F.aggregate(terms, F.lit(0), lambda a, b: a + b), 10)
    )


def _generate_ip_address(
    value: Column, rand_int: _RandomDraw, same_format: bool
) -> Column:
    """Generate an IPv4 address, matching the digits per octet of ``value`` if ``same_format``."""

    def generate_octet(original: Column, pos: Column) -> Column:
        low, size = (
            F.element_at(F.lit(by_digits), F.length(original))
            for by_digits in ([0, 10, 100], [10, 90, 156])
        )
        return (low + rand_int(pos, size) if same_format else rand_int(pos, 256)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _substitute_given_name(value: Column, secret: bytes) -> Column:
    """Map a given name to its successor in a keyed cyclic permutation per script and gender."""
    successors = []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        successors += zip(cycle, cycle[1:] + cycle[:1])
    successor_map = F.map_from_arrays(*(F.lit(list(side)) for side in zip(*successors)))
    return F.try_element_at(successor_map, value)


def _generate_family_name(
    value: Column, rand_int: _RandomDraw, syllables: int
) -> Column:
    def sample(options: Sequence[str], pos: int) -> Column:
        return F.get(F.lit(options), rand_int(pos, len(options)))

    def build_name(parts: str, endings: str) -> Column:
        stem = (sample(parts.split(), pos) for pos in range(syllables))
        return F.initcap(F.concat(*stem, sample(endings.split(), syllables)))

    candidates = (
        F.when(value.rlike(pattern), build_name(*parts))
        for pattern, parts in _FAMILY_NAMES.items()
    )
    return F.coalesce(*candidates)


def _with_surrogates(entities_df: DataFrame, secret: bytes, attempt: int) -> DataFrame:
    """Add this attempt's candidate ``surrogate`` for each ``(kind, value)``."""
    kind, value = F.col("kind"), F.col("value")
    pad_length = max(attempt - SAME_FORMAT_ATTEMPTS + 1, 0)
    padded = F.concat(F.lit("0" * pad_length), value)

    def rand_int(pos: Column | int, bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("seed", F.lit(pos)), bound).cast("int")

    tld = F.regexp_extract(value, r"\.[^.]*$", 0)
    hex_alphabets = {r"\d": "0123456789", "[a-fA-F]": "abcdef"}
    account_digits = _scramble(F.substr(padded, F.lit(3)), rand_int)
    # If the address space is exhausted, append a port to keep surrogates unique.
    port = F.lit(f":{'0' * pad_length}" if pad_length > SAME_FORMAT_ATTEMPTS else "")
    surrogates_by_kind = {
        "email": F.concat(
            _scramble(F.regexp_replace(padded, r"\.[^.]*$", ""), rand_int), tld
        ),
        "secret": F.when(
            value.rlike(r"^\p{XDigit}+$"), _scramble(padded, rand_int, hex_alphabets)
        ),
        "card": _append_luhn_digit(F.concat(F.left(value, F.lit(1)), account_digits)),
        "ip": F.concat(
            _generate_ip_address(value, rand_int, not pad_length),
            _scramble(port, rand_int, hex_alphabets),
        ),
        "given_name": _substitute_given_name(value, secret),
        "family_name": _generate_family_name(value, rand_int, syllables=2 + attempt),
    }
    seed = hmac_sha256(secret, F.concat_ws(" ", kind, F.lit(attempt), value))
    surrogate = F.coalesce(
        entities.select_by_kind(kind, surrogates_by_kind), _scramble(padded, rand_int)
    )
    return entities_df.withColumn("seed", seed).select(
        *entities_df.columns, surrogate.alias("surrogate")
    )


def assign_surrogates(
    entities_df: DataFrame, secret: bytes, materialize: Materializer
) -> DataFrame:
    """Assign each distinct ``(kind, value)`` a ``surrogate`` that is unique within its kind.

    On a collision, the smallest entity keeps the surrogate and the others retry. Surrogates never
    equal a real value of the same kind, except for given names, where both come from the same list.
    """
    real_values = entities_df.filter(F.col("kind") != "given_name")
    reserved = real_values.select("kind", F.col("value").alias("surrogate"))
    pending, assignments = entities_df, []
    for attempt in count():
        assigned = materialize(
            _with_surrogates(pending, secret, attempt)
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct(*entities_df.columns)).alias("entity"))
            .join(reserved, ["kind", "surrogate"], "anti")
            .select("entity.*", "surrogate")
        )
        assignments.append(assigned)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = materialize(pending.join(assigned, ["kind", "value"], "anti"))
        if pending.isEmpty():
            return reduce(lambda acc, df: acc.union(df), assignments)


def _apply_mention_pattern(
    has_people: Column, apply: Callable[[str], Column]
) -> Column:
    """Call ``apply`` with the mention pattern appropriate to each text.

    In texts that name people, all capitalised words match too, as any of them may repeat a name.
    """
    with_names = apply(entities.IDENTIFIER_OR_CAPITALISED_PATTERN)
    return F.when(has_people, with_names).otherwise(apply(entities.IDENTIFIER_PATTERN))


def _extract_mentions(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per regex match, with the ``kind`` and ``value`` of its entity, if any."""
    people = F.regexp_extract_all(text_or_empty(), F.lit(entities.PERSON_PATTERN), 0)
    has_people = (F.size("people") > 0).alias("has_people")
    matches = _apply_mention_pattern(
        has_people,
        lambda pattern: F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0),
    )
    doc_matches = materialize(
        docs.select(*key_columns(), "text", people.alias("people")).select(
            *DOC_KEY,
            F.array_distinct("people").alias("people"),
            matches.alias("matches"),
        )
    )
    given, family = (
        F.regexp_extract("person", entities.PERSON_PATTERN, group) for group in (1, 2)
    )
    names = (
        doc_matches.select(*DOC_KEY, F.explode("people").alias("person"))
        .withColumns(
            {"given_name": F.split(F.rtrim(given), " "), "family_name": F.array(family)}
        )
        .unpivot(DOC_KEY, ["given_name", "family_name"], "role", "names")
        .select(*DOC_KEY, "role", F.explode("names").alias("mention"))
        .groupBy(F.struct(*DOC_KEY, "mention").alias("name"))
        .agg(F.max("role").alias("role"))
    )
    kind, mention = F.col("kind"), F.col("mention")
    return materialize(
        doc_matches.select(
            *DOC_KEY, has_people, F.posexplode("matches").alias("pos", "mention")
        )
        .withColumn("name", F.struct(*DOC_KEY, "mention"))
        .join(names, "name", "left")
        .withColumn("kind", F.coalesce("role", entities.classify_mention(mention)))
        .withColumn("lead", entities.extract_preserved_prefix(kind, mention))
        .withColumn("written", F.substr(mention, F.length("lead") + 1))
        .withColumn("value", entities.normalize_entity(kind, F.col("written")))
        .drop("name", "role", "mention")
    )


def _match_mention_format() -> Column:
    """Format the surrogate to match the digit grouping or letter case of the original mention."""
    kind = F.col("kind")
    characters = F.split("surrogate", "")
    case_matched = F.array_join(
        F.zip_with(F.split("written", ""), characters, _match_case), ""
    )
    return (
        F.when(
            entities.is_numeric_kind(kind),
            _interleave(F.split("written", r"\d"), characters),
        )
        .when(kind == "email", case_matched)
        .otherwise(F.col("surrogate"))
    )


def _build_replacements(docs: DataFrame, secret: bytes) -> DataFrame:
    """Build the ordered replacements, one per match, for each document that has matches."""
    with workspace(docs.sparkSession) as materialize:
        mentions = _extract_mentions(docs, materialize)
        pii_mentions = mentions.filter(F.col("kind").isNotNull())
        surrogates = assign_surrogates(
            materialize(pii_mentions.groupBy("kind", "value").count()),
            secret,
            materialize,
        )
        entity = F.struct("kind", "value").alias("entity")
        replaced = join_skewed(
            pii_mentions.select("*", entity),
            surrogates.select(entity, "count", "surrogate"),
            "entity",
            rows="count",
            deal_by="doc_id",
        ).withColumn("written", F.concat("lead", _match_mention_format()))
        edit = F.struct("pos", "written", F.col("kind").isNotNull().alias("replaced"))
        return materialize_compressed(
            replaced.select(*mentions.columns)
            .union(mentions.filter(F.col("kind").isNull()))
            .groupBy(*DOC_KEY, "has_people")
            .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
        )


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and count the replaced mentions in ``n_replaced``.

    Covers email and IPv4 addresses, phone, card and national id numbers, labelled secrets, access
    keys, and person names. A person is detected as a capitalised word after a known given name or
    a title, and all other uses of those names in the document are replaced too. Script, case, digit
    grouping and name gender are preserved, and card numbers pass the Luhn check.

    All other text is unchanged. Null texts stay null, with no replacements. Surrogates are the same
    for duplicate rows and across runs over the same corpus with the same ``secret``. Anyone with
    access to the secret or to the run's query plans can test guesses at the original values.
    """

    def apply_replacements(result: Column) -> dict[str, Column]:
        edits = result["edits"]
        unmatched_parts = _apply_mention_pattern(
            result["has_people"], lambda pattern: F.split("text", pattern)
        )
        text = F.when(result.isNull(), F.col("text")).otherwise(
            _interleave(unmatched_parts, edits["written"])
        )
        n_replaced = F.array_size(F.array_remove(edits["replaced"], False))
        return {"text": text, "n_replaced": F.zeroifnull(n_replaced).cast("long")}

    return join_by_doc_key(docs, _build_replacements(docs, secret), apply_replacements)
