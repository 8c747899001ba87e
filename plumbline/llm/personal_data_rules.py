"""PII detection rules: patterns that generate candidate spans, and labelers that vote on them.

Conditions and votes are SQL expressions over ``found`` (the matched text) and ``before`` and ``after`` (its context).
Patterns use possessive quantifiers and match only at the start of a run, so they need linear time and constant stack.
"""

from typing import NamedTuple

from plumbline.llm.expressions import let, literal, literals

# Gazetteers.
GIVEN_NAMES = """
    aisha alice ana andrea anna antonio barbara carlos carmen chen daniel david elena elizabeth emily emma fatima
    francisco hans isabel ivan james jane javier jean jennifer jessica john josé juan julia karen klaus laura linda luis
    manuel maria marie mary maría michael michel mohammed monika nathalie olga patricia paul peter philippe pierre
    priya richard robert sarah sophie stefan susan thomas ursula wei william wolfgang yuki
""".split()
NAME_STOPWORDS = """
    and avenue city commons company das del der die for foundation general les license of public road software street
    the this university version
""".split()
MAIL_DOMAINS = "com org net edu gov de es fr io uk".split()
# Country calling codes and issuer prefixes of the major card networks.
CALLING_CODES = "1 7 31 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
CARD_ISSUERS = "4 34 37 51 52 53 54 55 65 6011".split()
# Unspecified, loopback and broadcast addresses, which do not identify a person.
RESERVED_NETWORKS = "0 127 255".split()
IBAN_COUNTRIES = "AT BE CH DE ES FR GB IE IT NL PL PT".split()
KEY_PREFIXES = "AKIA AIza ghp_ github_pat_ sk_live_ xoxb-".split()
STREET_TYPES = "Street Avenue Road Boulevard Lane Drive".split()
# Context words indicating that the following number or name is not personal data.
NEGATIVE_CUES = "version release build isbn order invoice serial sku commit checksum sha md5 digest".split()


def _matches(value: str, pattern: str) -> str:
    return f"{value} RLIKE {literal(pattern)}"


def _starts_with(value: str, prefixes: list[str]) -> str:
    return _matches(value, f"^(?:{'|'.join(prefixes)})")


def _preceded_by_cue(cues: list[str]) -> str:
    """Build a SQL condition that checks for a cue in the three words preceding the span."""
    return _matches(
        "before", rf"(?iU)(?<!\p{{L}})(?:{'|'.join(cues)})(?:\W++\w++){{0,2}}\W*+\z"
    )


def _vote(positive_condition: str, negative_condition: str) -> str:
    return f"CASE WHEN {negative_condition} THEN -1 WHEN {positive_condition} THEN 1 ELSE 0 END"


_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term))"""
_LUHN = let(
    f"if(length(digits) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)", digits=_DIGITS
)
_PHONE_LENGTH = f"length({_DIGITS}) BETWEEN 9 AND 15"
_OCTETS = f"forall(split(found, '[.]'), part -> {_matches('part', '^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')})"
_NAME_WORDS = "split(lower(found), ' ')"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


class PiiRecognizer(NamedTuple):
    """A pattern whose leftmost, non-overlapping matches are candidates for one ``kind`` of personal data.

    Only texts that pass the ``needs`` prefilter are searched, and matches shorter than ``min_length`` are discarded.
    ``valid`` and ``invalid`` are format checks, ``listed`` and ``excluded`` are gazetteer lookups, and ``cues`` are
    context words for this kind. Valid matches of a ``base`` recognizer are reported regardless of classifier score.
    """

    kind: str
    pattern: str
    cues: str
    valid: str = "false"
    invalid: str | None = None
    listed: str = "false"
    excluded: str = "false"
    needs: str = "has_digit"
    min_length: int = 1
    base: bool = False

    def votes(self) -> dict[str, str]:
        """Return the SQL vote expression for each of the `LABELERS`: 1 for PII, -1 for non-PII and 0 to abstain."""
        adjacent_alnum = f"{_matches('before', r'[\p{L}\p{N}]\z')} OR {_matches('after', r'^[\p{L}\p{N}]')}"
        return {
            "format": (
                _vote(self.valid, self.invalid)
                if self.invalid
                else f"if({self.valid}, 1, -1)"
            ),
            "boundary": _vote("false", adjacent_alnum),
            "gazetteer": _vote(self.listed, self.excluded),
            "cue": _vote(_preceded_by_cue(self.cues.split()), "false"),
            "counter_cue": _vote("false", _preceded_by_cue(NEGATIVE_CUES)),
        }


# Prior accuracies of the two regex labelers, the gazetteer labeler and the two context labelers.
LABELERS = {
    "format": 0.95,
    "boundary": 0.8,
    "gazetteer": 0.8,
    "cue": 0.85,
    "counter_cue": 0.9,
}

_CARD = PiiRecognizer(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    cues="card visa mastercard amex karte carte tarjeta",
    valid=_LUHN,
    listed=f"length({_DIGITS}) IN (15, 16) AND {_starts_with(_DIGITS, CARD_ISSUERS)}",
    min_length=12,
    base=True,
)
_PHONE = PiiRecognizer(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    cues="phone tel call mobile fax telefon téléphone teléfono",
    valid=_PHONE_LENGTH,
    listed=f"{_PHONE_LENGTH} AND startswith(found, '+') AND {_starts_with(_DIGITS, CALLING_CODES)}",
    min_length=8,
    base=True,
)

FINDERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="email mail contact write courriel correo",
        valid="true",
        listed=f"lower(substring_index(found, '.', -1)) IN ({literals(MAIL_DOMAINS)})",
        needs="contains(text, '@')",
        base=True,
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="ip host server address client",
        valid=_OCTETS,
        excluded=f"substring_index(found, '.', 1) IN ({literals(RESERVED_NETWORKS)})",
        base=True,
    ),
    _CARD,
    _PHONE,
    # Fixed-format patterns catch national numbers and those that the open-ended patterns merge with an adjacent number.
    _CARD._replace(
        pattern=r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        base=False,
    ),
    _PHONE._replace(
        pattern=r"(?<![0-9])(?:\+[0-9]{1,3}\x20)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        base=False,
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="ssn security",
        valid=f"NOT {_matches('found', '^(?:000|666|9)|-00-|-0000')}",
    ),
    PiiRecognizer(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?![A-Z0-9])",
        cues="iban account konto compte cuenta",
        invalid=f"length({_DIGITS}) < 10",
        listed=_starts_with("found", IBAN_COUNTRIES),
    ),
    PiiRecognizer(
        "credential",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        cues="token secret password passwd key bearer",
        invalid=f"NOT {_matches('found', '[A-Za-z]')}",
        listed=_starts_with("found", KEY_PREFIXES),
    ),
    PiiRecognizer(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?:\x20{_CAPITALISED}){{1,3}}\x20(?:{'|'.join(STREET_TYPES)}|St|Ave|Rd)\b",
        cues="address lives live resides ship",
        invalid="false",
        listed=f"substring_index(found, ' ', -1) IN ({literals(STREET_TYPES)})",
    ),
    PiiRecognizer(
        "name",
        # Match a known given name plus one or two capitalised words, or the last two words of a capitalised sequence.
        rf"(?=\p{{Lu}})(?:(?:{'|'.join(GIVEN_NAMES).title()})(?:\x20{_CAPITALISED}){{1,2}}"
        rf"|{_CAPITALISED}\x20{_CAPITALISED}(?!\x20{_CAPITALISED}))",
        cues="mr mrs ms dr herr frau mme señor señora dear name signed",
        invalid=f"size(array_distinct({_NAME_WORDS})) < size({_NAME_WORDS})",
        listed=f"{_NAME_WORDS}[0] IN ({literals(GIVEN_NAMES)})",
        excluded=f"arrays_overlap({_NAME_WORDS}, array({literals(NAME_STOPWORDS)}))",
        needs="true",
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in FINDERS if recognizer.base)
