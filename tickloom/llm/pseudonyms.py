"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms.

Card numbers, IBANs, social security numbers, phone numbers, IP addresses, dates and email addresses are matched by
regex, validated, and permuted within the valid values of their format. A pseudonym depends only on the key and the
value, not on its separators or document. Equal values therefore get equal pseudonyms and distinct values stay
distinct, without a lookup table or a shuffle. Anyone with the key can restore the originals.
"""

import datetime
import functools
import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.alphabets import alphabet_of, fold_case
from tickloom.llm.common.chunks import map_column
from tickloom.llm.feistel import Permutation

_MIN_KEY_BYTES = 16
_DATE_ORDINALS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid SSN area, group and serial numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Month names, and the date patterns that use them, by language.
_MONTHS = {
    "en": "January February March April May June July August September October November December".split(),
    "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split(),
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
}
_TEXT_DATE_PATTERNS = {
    "en": r"(?:MONTH \d\d?(?:st|nd|rd|th)?,?|\d\d?(?:st|nd|rd|th)? MONTH) \d{4}",
    "de": r"\d\d?\. MONTH \d{4}",
    "es": r"\d\d? de MONTH de \d{4}",
    "fr": r"\d\d? MONTH \d{4}",
}
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_ALPHANUMERIC = r"[^\W_]"
# Matches Thai, Lao, Chinese, Japanese or Korean text that precedes an ASCII email local part with no separator.
_TEXT_BEFORE_LOCAL_PART = re.compile(
    r"(?:.*[\u0e00-\u0eff\u3000-\u9fff\uac00-\ud7ff](?=[!-~]*[A-Za-z][!-~]*$|[0-9]{5,}$))?"
)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise PII throughout each ``text`` and add ``n_replaced``, the number of values replaced.

    All other text is unchanged, including numbers that fail validation. Pseudonyms preserve length, except for month
    names and single-digit fields in dates. Null and empty texts are unchanged. Each input row yields one output row,
    and duplicates yield identical rows. An existing ``n_replaced`` column is overwritten; other columns pass through.
    """
    return _rewrite_documents(documents, Permutation(key))


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key. A day or month below 10 may gain or lose a leading zero."""
    return _rewrite_documents(documents, Permutation(key, step=-1))


def rewrite_text(text: str, permute: Permutation) -> tuple[str, int]:
    """Permute every valid PII value and return the rewritten text and the replacement count."""
    parts, last_end, position = [], 0, 0
    while match := _PII_CANDIDATE_PATTERN.search(text, position):
        pseudonym = _PII_RULES[match.lastgroup][1](match[0], permute)
        if pseudonym is None:
            position = match.start() + 1
        else:
            parts += [text[last_end : match.start()], pseudonym]
            last_end = position = match.end()
    return "".join([*parts, text[last_end:]]), len(parts) // 2


def _rewrite_documents(documents: DataFrame, permute: Permutation) -> DataFrame:
    if len(permute.key) < _MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {_MIN_KEY_BYTES} bytes")

    def rewrite_batch(texts: pa.Array) -> list:
        may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        rewritten = [
            rewrite_text(text, permute)
            for text in texts.filter(may_contain_pii).to_pylist()
        ]
        counts = np.zeros(len(texts), np.int64)
        counts[np.asarray(may_contain_pii)] = [count for _, count in rewritten]
        return [
            pc.replace_with_mask(
                texts,
                may_contain_pii,
                pa.array([text for text, _ in rewritten], texts.type),
            ),
            counts,
        ]

    return map_column(
        documents, "text", rewrite_batch, "text string, n_replaced bigint"
    )


def _replace_matches(value: str, pattern: str, replacements: Iterable) -> str:
    """Replace each match of ``pattern`` with the next replacement, zero-padded to the length of the match."""
    remaining = iter(replacements)
    return re.sub(
        pattern, lambda match: str(next(remaining)).zfill(len(match[0])), value
    )


def _permute_alphanumeric(
    value: str,
    permute: Permutation,
    tweak: str,
    pattern: str = _ALPHANUMERIC,
    get_alphabet: Callable = alphabet_of,
) -> str:
    """Permute characters matching ``pattern`` within their alphabets. Case is preserved but does not affect the mapping."""
    chars = re.findall(pattern, value)
    folded_chars = [fold_case(char) for char in chars]
    permuted = permute.fields(
        folded_chars, [get_alphabet(char) for char in folded_chars], tweak
    )
    return _replace_matches(
        value,
        pattern,
        (
            new if old == fold_case(old) else new.upper()
            for old, new in zip(chars, permuted)
        ),
    )


def _permute_email(value: str, permute: Permutation) -> str:
    """Permute an email address, preserving the TLD. Addresses that share a domain map to the same new domain."""
    local_part, domain = value.split("@")
    labels, tld = domain.rsplit(".", 1)
    leading_text = _TEXT_BEFORE_LOCAL_PART.match(local_part)[0]
    local_part = _permute_alphanumeric(
        local_part.removeprefix(leading_text), permute, "mailbox"
    )
    return f"{leading_text}{local_part}@{_permute_alphanumeric(labels, permute, 'domain')}.{tld}"


def _permute_iban(value: str, permute: Permutation) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""

    def compute_check_digits(account: str) -> str:
        number = int(
            "".join(str(int(char, 36)) for char in account.replace(" ", "") + value[:2])
        )
        return f"{98 - number * 100 % 97:02d}"

    if compute_check_digits(value[4:]) != value[2:4]:
        return None
    account = _permute_alphanumeric(value[4:], permute, f"account {value[:2]}")
    return value[:2] + compute_check_digits(account) + account


def _permute_card_number(value: str, permute: Permutation) -> str | None:
    """Permute a card number, preserving the first digit (industry identifier) and recomputing the Luhn check digit."""

    def append_check_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - index % 2)
            for index, digit in enumerate(reversed(payload))
        )
        return payload + str(-sum(sum(divmod(number, 10)) for number in weighted) % 10)

    digits = re.sub("[ -]", "", value)
    if append_check_digit(digits[:-1]) != digits:
        return None
    payload = digits[0] + _permute_alphanumeric(
        digits[1:-1], permute, f"card {digits[0]}"
    )
    return _replace_matches(value, "[0-9]", append_check_digit(payload))


def _permute_ssn(value: str, permute: Permutation) -> str | None:
    return _permute_numeric_fields(value, _SSN_PARTS, permute, "social security")


def _permute_ipv4_address(value: str, permute: Permutation) -> str | None:
    return _permute_numeric_fields(
        value,
        [_OCTETS_BY_LENGTH[len(octet)] for octet in value.split(".")],
        permute,
        "address",
    )


def _permute_ipv6_address(value: str, permute: Permutation) -> str | None:
    """Permute an IPv6 address, keeping the first group and all zeros so compressed and full forms stay equivalent."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return value[:4] + _permute_alphanumeric(
        value[4:],
        permute,
        "long address",
        "[1-9A-Fa-f]",
        lambda char: "123456789" if char.isdigit() else "abcdef",
    )


def _permute_numeric_fields(
    value: str, alphabets: Iterable, permute: Permutation, tweak: str
) -> str | None:
    numbers = [int(digits) for digits in re.findall("[0-9]+", value)]
    if not all(number in alphabet for number, alphabet in zip(numbers, alphabets)):
        return None
    return _replace_matches(value, "[0-9]+", permute.fields(numbers, alphabets, tweak))


def _permute_north_american_phone(value: str, permute: Permutation) -> str:
    """Permute the last ten digits (the national number). Dialable area codes and exchanges remain dialable."""
    digits = re.findall("[0-9]", value)
    prefix = digits[:-10]
    national_number = digits[-10:]
    alphabets = [string.digits] * 10
    for index in (0, 3):
        alphabets[index] = "01" if national_number[index] in "01" else "23456789"
    return _replace_matches(
        value, "[0-9]", prefix + permute.fields(national_number, alphabets, "phone 1")
    )


def _permute_international_phone(value: str, permute: Permutation) -> str:
    """Permute a phone number, preserving the first two digits, which identify the country or region."""
    digits = re.sub("[^0-9]", "", value)
    return _replace_matches(
        value,
        "[0-9]",
        digits[:2] + _permute_alphanumeric(digits[2:], permute, f"phone {digits[:2]}"),
    )


def _permute_numeric_date(value: str, permute: Permutation) -> str | None:
    """Permute a numeric date within the years 1900 to 2099.

    Slash-separated dates are parsed month before day unless they can only be day-first, in which case the pseudonym
    is also unambiguously day-first.
    """
    numbers = [int(digits) for digits in re.findall("[0-9]+", value)]
    year_first = value[:4].isdigit()
    must_be_day_first = not year_first and "/" in value and numbers[0] > 12
    month_first = "/" in value and not must_be_day_first
    field_order = (
        "year month day"
        if year_first
        else "month day year" if month_first else "day month year"
    ).split()
    for date in _iter_permuted_dates(permute, **dict(zip(field_order, numbers))):
        if not must_be_day_first or date.day > 12:
            return _replace_matches(
                value, "[0-9]+", (getattr(date, field) for field in field_order)
            )
    return None


def _permute_text_date(
    months: list[str], value: str, permute: Permutation
) -> str | None:
    """Permute a date written with a month name, mapping it to the same date as its numeric form."""
    day, year = re.findall("[0-9]+", value)
    month = next(name for name in value.split() if name in months)
    date = next(
        _iter_permuted_dates(permute, int(year), months.index(month) + 1, int(day)),
        None,
    )
    if date is None:
        return None
    replacements = iter([f"{date.day:02d}" if day[0] == "0" else date.day, date.year])
    value = re.sub(
        "[0-9]+",
        lambda _: str(next(replacements)),
        value.replace(month, months[date.month - 1]),
    )
    return re.sub("(?<=[0-9])[a-z]{2}", _ORDINAL_SUFFIXES.get(date.day, "th"), value)


def _iter_permuted_dates(
    permute: Permutation, year: int, month: int, day: int
) -> Iterator[datetime.date]:
    """Yield successive permutations of a date for cycle walking. Invalid or out-of-range dates yield nothing."""
    try:
        ordinal = datetime.date(year, month, day).toordinal()
    except ValueError:
        return
    while ordinal in _DATE_ORDINALS:
        (ordinal,) = permute.fields([ordinal], [_DATE_ORDINALS], "date")
        yield datetime.date.fromordinal(ordinal)


def _build_iban_pattern() -> str:
    """Build the IBAN regex, using known country lengths to distinguish the last group from a following word or number."""
    country_patterns = (
        rf"(?:{'|'.join(countries.split())})\d\d(?: [A-Z0-9]{{4}}){{{(length - 5) // 4}}}"
        rf" [A-Z0-9]{{{(length - 1) % 4 + 1}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d[A-Z0-9]{0,2})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _build_text_date_rule(
    language: str,
) -> tuple[str, Callable[[str, Permutation], str | None]]:
    months = _MONTHS[language]
    pattern = _TEXT_DATE_PATTERNS[language].replace("MONTH", f"(?:{'|'.join(months)})")
    return pattern + _AFTER, functools.partial(_permute_text_date, months)


# Lookarounds that reject numbers inside a longer word, a decimal or a dotted version string.
_BEFORE = r"(?<![0-9A-Za-z])(?<!\d\.)"
_AFTER = r"(?![0-9A-Za-z]|\.\d)"
_NUMERIC_PII_RULES = {
    "iban": (_build_iban_pattern() + _AFTER, _permute_iban),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        + _AFTER,
        _permute_card_number,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}" + _AFTER, _permute_ssn),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}" + _AFTER, _permute_ipv4_address),
    "ipv6_address": (
        r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!::?[0-9A-Fa-f])" + _AFTER,
        _permute_ipv6_address,
    ),
    "date": (
        rf"(?:\d{{4}}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:\.\d\d?\.|/\d\d?/)\d{{4}})(?:(?=T\d)|{_AFTER})",
        _permute_numeric_date,
    ),
    **{f"date_in_{language}": _build_text_date_rule(language) for language in _MONTHS},
    "north_american_phone": (
        r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?"
        r"|(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-])\d{4}" + _AFTER,
        _permute_north_american_phone,
    ),
    "international_phone": (
        r"\+[2-9](?:[ ()-]{0,2}\d){7,14}" + _AFTER,
        _permute_international_phone,
    ),
}
_EMAIL_PATTERN = r"(?u:(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}(?:[A-Za-z]{2,24}|[а-я]{2,24}))"
_PII_RULES: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (_EMAIL_PATTERN, _permute_email),
    **_NUMERIC_PII_RULES,
}
_NUMERIC_PII_PATTERN = "|".join(
    f"(?P<{name}>{pattern})" for name, (pattern, _) in _NUMERIC_PII_RULES.items()
)
_PII_CANDIDATE_PATTERN = re.compile(
    f"(?P<email>{_EMAIL_PATTERN})|(?=[0-9A-Z+(]){_BEFORE}(?:{_NUMERIC_PII_PATTERN})",
    re.ASCII,
)
