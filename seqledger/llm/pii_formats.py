"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqledger.llm.corpus import let
from seqledger.llm.feistel import FeistelCipher

# Characters are substituted within their alphabet, defined here by its first and last character.
_ALPHABETS = (
    *("09", "AZ", "az", "ÀÖ", "ØÞ", "àö", "øþ"),
    *("АЯ", "ая", "ΑΡ", "ΣΩ", "αρ", "σω", "άί", "όώ"),
    *("ぁゖ", "ァヺ", "一龥", "가힣"),
)
_SYMBOL_RANGES = "".join(f"{first}-{last}" for first, last in _ALPHABETS)

UNTREATED = "untreated"

_MONTHS = (
    """January February March April May June July August September October November
    December""".split()
)

# Country codes from the IBAN registry, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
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

# A match must not start or end inside a word or a decimal number.
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}]|\.\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A regex and a function that returns a match's pseudonym, or null if the match is invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _interleave(separators: Column, tokens: Column) -> Column:
    """Interleave two arrays into one string. Expects one more separator than there are tokens."""
    return F.array_join(
        F.zip_with(separators, tokens, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _extract_symbols(value: Column) -> Column:
    return F.regexp_replace(value, f"[^{_SYMBOL_RANGES}]", "")


def _restore_layout(value: Column, symbols: Column) -> Column:
    """Reinsert the original value's spaces and punctuation between the symbols."""
    return _interleave(F.split(value, f"[{_SYMBOL_RANGES}]"), F.split(symbols, ""))


def _lookup_alphabet(symbol: Column) -> Column:
    def match_alphabet(first: str, last: str) -> Column:
        radix = ord(last) - ord(first) + 1
        alphabet = F.struct(
            F.lit(ord(first)).alias("first"), F.lit(radix).alias("radix")
        )
        return F.when(symbol.between(first, last), alphabet)

    return F.coalesce(*(match_alphabet(*bounds) for bounds in _ALPHABETS))


def _code_point_to_char(code_point: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")


def _permute_symbols(symbols: Column, cipher: FeistelCipher, domain: str) -> Column:
    """Permute a string, keeping each symbol in its alphabet. The mapping is case-insensitive."""

    def permute_chars(chars: Column, alphabets: Column) -> Column:
        digits = F.zip_with(
            chars, alphabets, lambda char, alphabet: F.ascii(char) - alphabet["first"]
        )
        permuted = cipher.permute(digits, alphabets["radix"], domain)
        return F.zip_with(
            permuted,
            alphabets,
            lambda digit, alphabet: _code_point_to_char(digit + alphabet["first"]),
        )

    def lookup_and_permute(chars: Column) -> Column:
        return let(
            F.transform(chars, _lookup_alphabet),
            lambda alphabets: permute_chars(chars, alphabets),
        )

    return F.array_join(
        let(F.regexp_extract_all(symbols, F.lit("."), 0), lookup_and_permute), ""
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    prefix = F.regexp_replace(value, r"\.[^.]*$", "")
    permuted = _restore_layout(
        prefix, _permute_symbols(_extract_symbols(prefix), cipher, "email")
    )
    address = F.concat_ws(".", permuted, F.substring_index(value, ".", -1))
    return F.when(_extract_symbols(F.substring_index(value, "@", 1)) != "", address)


def _luhn_check_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (2 - index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), apply_weight)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, value: acc + value)
    return F.pmod(-total, F.lit(10)).cast("string")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, keeping the leading industry digit and recomputing the check digit."""
    digits = _extract_symbols(value)
    payload = F.left(digits, F.length(digits) - 1)
    check_digit = F.right(digits, F.lit(1))
    permuted = F.concat(
        payload.substr(1, 1),
        _permute_symbols(F.substr(payload, F.lit(2)), cipher, "card"),
    )
    card_number = let(
        permuted,
        lambda new_payload: F.concat(new_payload, _luhn_check_digit(new_payload)),
    )
    return F.when(
        _luhn_check_digit(payload) == check_digit, _restore_layout(value, card_number)
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        number = F.conv(symbol, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, keeping the country code and recomputing the check digits."""
    country = value.substr(1, 2)
    check_digits = value.substr(3, 2)
    account = F.substr(_extract_symbols(value), F.lit(5))
    iban = let(
        _permute_symbols(account, cipher, "iban"),
        lambda new_account: F.concat(
            country, _iban_check_digits(country, new_account), new_account
        ),
    )
    return F.when(
        _iban_check_digits(country, account) == check_digits,
        _restore_layout(value, iban),
    )


def _build_iban_pattern() -> str:
    """Build an IBAN regex with country-specific lengths to avoid matching trailing text."""
    patterns = []
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items():
        n_groups, remainder = divmod(length - 4, 4)
        spaced_pattern = rf"(?: [A-Z\d]{{4}}){{{n_groups}}}" + (
            rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        )
        patterns.append(
            rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z\d]{{{length - 4}}}|{spaced_pattern})"
        )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*patterns, fallback_pattern])})"


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without a country code."""
    digits = _extract_symbols(value)
    permuted = _permute_symbols(F.right(digits, F.lit(10)), cipher, "phone")
    return _restore_layout(
        value, F.concat(F.left(digits, F.length(digits) - 10), permuted)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN within valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.permute(digits, F.lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.").cast("array<int>")

    def select_by_width(*choices: int) -> Column:
        return F.transform(
            octets, lambda octet: F.lit(list(choices))[F.length(octet) - 1]
        )

    lower_bounds = select_by_width(0, 10, 100)
    radices = select_by_width(10, 90, 156)
    permuted = cipher.permute(
        F.zip_with(octets, lower_bounds, lambda a, b: a - b), radices, "ip"
    )
    new_octets = F.zip_with(permuted, lower_bounds, lambda a, b: (a + b).cast("string"))
    return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))


def _build_day_classes() -> list[list[int]]:
    """Group the days of the year, encoded as 100 * month + day, into format-equivalent classes.

    Dates in a class share the same day width and month width, and either all or none of their days
    could be parsed as a month. February 29 has its own class because it occurs only in leap years.
    """
    day_classes: dict[tuple, list[int]] = {}
    for dt in (date(2001, 1, 1) + timedelta(offset) for offset in range(365)):
        class_key = (dt.month > 9, dt.day > 9, dt.day > 12)
        day_classes.setdefault(class_key, []).append(100 * dt.month + dt.day)
    return [*day_classes.values(), [229]]


def _permute_day(
    year: Column, month: Column, day: Column, cipher: FeistelCipher
) -> Column:
    """Return the permuted year, month and day for a valid date in 1900-2099, otherwise null."""
    month_day = 100 * month + day
    # Years in which this day occurs: the first year, the step, and two factors of the year count.
    year_spec = F.when(month_day == 229, F.lit([1904, 4, 7, 7])).otherwise(
        F.lit([1900, 1, 20, 10])
    )
    first_year, year_step, n_blocks, block_size = (
        year_spec[index] for index in range(4)
    )
    year_index = F.floor((year - first_year) / year_step)

    def permute_within_class(day_class: Column) -> Column:
        def decode_date(permuted: Column) -> Column:
            new_year = first_year + year_step * (permuted[1] * block_size + permuted[2])
            new_month_day = day_class[permuted[0].cast("int")]
            return F.array(
                new_year, F.floor(new_month_day / 100), new_month_day % 100
            ).cast("array<int>")

        digits = F.array(
            F.array_position(day_class, month_day) - 1,
            F.floor(year_index / block_size),
            year_index % block_size,
        )
        is_valid = (
            day_class.isNotNull()
            & (year % year_step == 0)
            & year_index.between(0, n_blocks * block_size - 1)
        )
        radices = F.array(F.size(day_class), n_blocks, block_size)
        return F.when(
            is_valid, let(cipher.permute(digits, radices, "date"), decode_date)
        )

    day_classes = F.from_json(F.lit(str(_build_day_classes())), "array<array<int>>")
    return let(
        F.get(
            F.filter(
                day_classes, lambda day_class: F.array_contains(day_class, month_day)
            ),
            0,
        ),
        permute_within_class,
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date within its day class, consistently across date formats.

    Slash-separated dates are parsed month-first if the first field can be a month.
    """
    fields = F.regexp_extract_all(value, F.lit(r"\w+"), 0)
    # Indices of the year, month and day fields.
    ymd_indices = (
        F.when(value.rlike(r"^\d{4}"), F.lit([0, 1, 2]))
        .when(value.rlike(r"^(\D|(0?\d|1[0-2])/)"), F.lit([2, 0, 1]))
        .otherwise(F.lit([2, 1, 0]))
    )

    def parse_field(index: Column) -> Column:
        month_number = F.array_position(F.lit(_MONTHS), fields[index]).cast("int")
        return F.coalesce(fields[index].try_cast("int"), month_number)

    def format_date(new_ymd: Column) -> Column:
        def format_field(original: Column, index: Column) -> Column:
            number = new_ymd[F.array_position(ymd_indices, index).cast("int") - 1]
            digits = F.lpad(number.cast("string"), F.length(original), "0")
            return F.when(original.isin(_MONTHS), F.lit(_MONTHS)[number - 1]).otherwise(
                digits
            )

        separators = F.split(value, r"\w+")
        return F.when(
            new_ymd.isNotNull(),
            _interleave(separators, F.transform(fields, format_field)),
        )

    original_ymd = F.transform(ymd_indices, parse_field)
    return let(
        let(original_ymd, lambda ymd: _permute_day(ymd[0], ymd[1], ymd[2], cipher)),
        format_date,
    )


def _build_numeric_format(
    kind: str, pattern: str, pseudonym_fn: Callable[[Column, FeistelCipher], Column]
) -> PiiFormat:
    return PiiFormat(
        kind, f"{_LEFT_BOUNDARY}(?:{pattern}){_RIGHT_BOUNDARY}", pseudonym_fn
    )


_MAILBOX = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]{1,63}"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_EMAIL_PATTERN = rf"(?<!{_MAILBOX}){_MAILBOX}++@(?:{_LABEL}\.){{1,8}}\p{{L}}{{2,24}}"
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_DATE_PATTERNS = (
    r"\d{4}-\d\d-\d\d",
    r"\d{4}/\d\d/\d\d",
    r"\d\d\.\d\d\.\d{4}",
    r"\d\d?/\d\d?/\d{4}",
    rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
    rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
)

# If a value matches several formats, the first one that validates it takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiFormat(UNTREATED, _EMAIL_PATTERN, lambda value, cipher: value),
    _build_numeric_format("iban", _build_iban_pattern(), _pseudonymize_iban),
    PiiFormat(
        "date",
        rf"{_LEFT_BOUNDARY}(?:{'|'.join(_DATE_PATTERNS)})(?:(?=T\d)|{_RIGHT_BOUNDARY})",
        _pseudonymize_date,
    ),
    _build_numeric_format(
        "ip_address", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ip_address
    ),
    _build_numeric_format("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _build_numeric_format(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    _build_numeric_format(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _pseudonymize_phone,
    ),
    _build_numeric_format("phone", r"\+\d(?:[ ()-]{0,2}\d){7,14}", _pseudonymize_phone),
)
