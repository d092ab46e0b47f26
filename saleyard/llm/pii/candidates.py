"""Generate candidate PII spans and extract their format and context features.

The patterns use possessive quantifiers and match only at the start of a character run, so they take
linear time and constant stack space on any input.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    flatten,
    forall,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from saleyard.llm.spans import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32
MAX_FEATURE = 99


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind, applied only to texts that pass the prefilter named by ``clue``.

    Every match must also satisfy the prefilter. Matches from a ``strict`` generator count as PII if
    they pass validation for their kind. Matches from other generators are scored by the model.
    """

    kind: str
    clue: str
    pattern: str
    strict: bool = False


_PREFILTER_PATTERNS = {"digit": "[0-9]", "at": r"@|[\[({](?i:at)[\])}]| (?i:dot) "}
_AT = r"(?: ?[\[({]at[\])}] ?| ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_NAME = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"

GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=True,
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", strict=True
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", strict=True),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", strict=True),
    CandidateGenerator(
        "email",
        "at",
        rf"(?i)(?<!{_NAME}){_NAME}++(?:{_AT}| at (?={_LABEL} dot )){_LABEL}(?:{_DOT}{_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?i)(?<![\w:])(?=[a-f:]{0,38}\d)[\da-f]{0,4}+(?::[\da-f]{0,4}+){2,7}+",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<!\d)(?:\d{13,19}+|\d{4}([ .-])\d{4,6}(?:\1\d{4,5}){1,2})(?!\d)",
    ),
    CandidateGenerator("phone", "digit", r"[+(]{0,2}+\d(?:[ ()./-]{0,2}+\d){6,}+"),
    CandidateGenerator(
        "phone", "digit", r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "national_id", "digit", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "iban", "digit", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}+(?: ?\d{1,3})?"
    ),
    CandidateGenerator(
        "secret", "digit", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+={0,2}"
    ),
)

# Context keywords that indicate each PII kind, and keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "ipv6", "host", "address", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "apikey", "secret", "password", "passwd", "bearer"),
}
NON_PII_KEYWORDS = (
    *("order", "invoice", "tracking", "serial", "isbn", "part", "sku", "total"),
    *("version", "build", "commit", "checksum", "sha256", "md5", "timestamp"),
)

# Characteristic patterns for each kind: common domains, address formats and issuer prefixes.
_SIGNATURE_PATTERNS = {
    "email": r"(?i)\S@\S|[\[({]at|\W(com|org|net|edu|gov|info|de|fr|es|uk|io)$",
    "ip": r"(?i)[\da-f]{4}::|^([\da-f]{1,4}:){5}",
    "secret": r"^(AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-|eyJ)",
}
_DATE = r"^\(?((19|20)\d\d([./-]\d\d?[./-]\d\d?|-(19|20)\d\d)|\d\d?[./-]\d\d?[./-](19|20)\d\d)(?!\d)"
_OCTET = r"^0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"


def find_candidates(text: Column) -> Column:
    """Return an array of all candidate matches in ``text``.

    Each match has ``start``, ``end``, ``kind``, ``strict``, ``value``, ``before`` and ``after``.
    Each generator yields its leftmost non-overlapping matches; matches from different generators
    may overlap. Strict matches that fail validation are dropped. A null text has no matches.
    """

    def apply_generator(generator: CandidateGenerator, flags: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            result = struct(
                lit(generator.kind).alias("kind"),
                lit(generator.strict).alias("strict"),
                values.alias("values"),
                split(text, generator.pattern).alias("gaps"),
            )
            return when(size(values) > 0, result)

        values = regexp_extract_all(text, lit(generator.pattern), 0)
        return when(flags[generator.clue], let(values, with_gaps))

    prefilter_flags = struct(
        *(
            text.rlike(pattern).alias(name)
            for name, pattern in _PREFILTER_PATTERNS.items()
        )
    )
    results = let(
        prefilter_flags,
        lambda flags: array(
            *(apply_generator(generator, flags) for generator in GENERATORS)
        ),
    )
    matches = flatten(transform(array_compact(results), _locate))
    return F.filter(matches, lambda match: ~match["strict"] | _is_valid_match(match))


def features(match: Column) -> Column:
    """Return a match's format features followed by its context ones, capped at ``MAX_FEATURE``."""
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    count_patterns = (
        r"\d",
        r"\p{L}",
        r"\p{Lu}",
        r"[\p{L}\d]+",
        " ",
        r"\.",
        "-",
        r"[(\[{]",
    )
    feature_cols = [
        array_position(lit(list(KINDS)), kind),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        length(regexp_extract(value, r"\w+", 0)),
        length(regexp_extract(reverse(value), r"\w+", 0)),
        value.rlike(r"^[0+(]"),
        value.rlike(_DATE),
        passes_luhn(regexp_replace(value, r"\D", "")),
        _check_by_kind(
            kind,
            {
                name: value.rlike(pattern)
                for name, pattern in _SIGNATURE_PATTERNS.items()
            },
        ),
        before.rlike(r"([\p{L}\d$€£]|\d[.,])\z") | after.rlike(r"^([\p{L}\d]|[.,]\d)"),
        _check_by_kind(
            kind,
            {
                name: _has_nearby_keyword(before, keywords)
                for name, keywords in CONTEXT_KEYWORDS.items()
            },
        ),
        _has_nearby_keyword(before, NON_PII_KEYWORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
    ]
    return array(
        *(least(feature.cast("int"), lit(MAX_FEATURE)) for feature in feature_cols)
    )


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(i % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _locate(run: Column) -> Column:
    """Compute a generator's match offsets from the cumulative lengths of matches and gaps."""
    values, gaps = run["values"], run["gaps"]
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    return transform(
        prefix_scan(segment_lengths, add),
        lambda end, i: struct(
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            run["kind"].alias("kind"),
            run["strict"].alias("strict"),
            values[i].alias("value"),
            substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
        ),
    )


def _is_valid_match(match: Column) -> Column:
    value = match["value"]
    digits = regexp_replace(value, r"\D", "")
    checks = {
        "email": lit(True),
        "ip": forall(split(value, r"\."), lambda octet: octet.rlike(_OCTET)),
        "card": length(digits).between(14, 19) & passes_luhn(digits),
        "phone": length(digits).between(10, 15),
    }
    return _check_by_kind(match["kind"], checks)


def _has_nearby_keyword(before: Column, keywords: tuple[str, ...]) -> Column:
    """Check whether any keyword appears in the last three words of ``before``."""
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})({'|'.join(keywords)})(\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
    )


def _check_by_kind(kind: Column, checks: dict[str, Column]) -> Column:
    return coalesce(
        *(when(kind == name, check) for name, check in checks.items()), lit(False)
    )
