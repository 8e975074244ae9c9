"""Java regular expressions for detecting PII."""

from ordermesh.llm.name_patterns import WORD_END, WORD_START, WORD

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN_FORMS = [
    *(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ),
    r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
]

# International calling codes: the known one- and two-digit codes, otherwise any three digits.
_CALLING_CODE = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PHONE_FORMS = [
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    rf"\+{_CALLING_CODE}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d(?:[ -]?\d){{6,11}}",
    # National numbers start with trunk prefix 0, have 10 to 12 digits, and use one separator type.
    *(
        rf"(?=(?:\D{{0,2}}\d){{10}})(?:0[1-9]\d{{0,3}}|\(0[1-9]\d{{0,3}}\))"
        rf"(?=(?:{sep}?\d){{6,9}}+(?!{sep}?\d))(?:{sep}\d{{2,8}}+){{1,4}}+(?! \d\d:)"
        for sep in (" ", "-", r"\.")
    ),
]

# Identifiers detectable by format alone. If several patterns match, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_IBAN_FORMS)})",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
    rf"|\p{{XDigit}}{{4}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}",
    "phone": "|".join(_PHONE_FORMS),
}

# An ungrouped number that is not 16 digits long may be a timestamp or product code, not a card.
AMBIGUOUS_CARD = r"^(?!\d{16}$)\d+$"
CARD_ISSUER = "^[2-6]"
# A number shortly after a payment card keyword. Group 1 captures the number.
CARD_AFTER_KEYWORD = (
    r"(?i)\b(?:amex|card|carte|cc|karte|mastercard|tarjeta|visa)\b\D{0,24}+(\d{13,19})"
)

SECRET = "|".join(
    [
        r"\p{XDigit}{32,}+",
        r"(?:AKIA|gh[pousr]_|sk-|xox[bp]-)[\w-]{16,}+",
        r"(?<=[\"'=:]|[=:] )(?<=(?i:token|secret|key|password)[\"']? ?[=:] ?[\"']?)"
        r"(?=[\w+/-]{0,40}\d)[\w+/-]{8,}+",
    ]
)
# Every identifier has a digit, @, _ or - near its start, or begins with the AWS access key prefix.
# Checking this first lets the regex engine skip an ordinary word in one step.
_IDENTIFIER_LOOKAHEAD = r"(?=[^\s\d@_-]{0,64}+[\d@_-]|AKIA)"
_IDENTIFIER = (
    f"{_IDENTIFIER_LOOKAHEAD}(?:{'|'.join(IDENTIFIER_PATTERNS.values())}|{SECRET})"
)

# Text that fails this prefilter has no identifiers. It is many times faster than the full pattern.
IDENTIFIER_PREFILTER = r"[\d@_-]|AKIA"
ANY_IDENTIFIER = f"{WORD_START}{_IDENTIFIER}{WORD_END}"
# Any capitalised word may be another mention of a person.
POSSIBLE_MENTION = f"{WORD_START}(?:{_IDENTIFIER}|{WORD}){WORD_END}"

# Non-identifying prefixes by kind: they indicate an identifier's type, not its owner.
PUBLIC_PREFIXES = {
    "phone": rf"^(?:\+{_CALLING_CODE}(?: ?\(0\))?|\(?0)",
    "secret": "^(?:AKIA|gh[pousr]_|sk-|xox[bp]-)",
}
