"""Format-preserving pseudonymization of PII, implemented entirely as Spark expressions.

Each value that passes its format's validation is parsed into a list of fields, each an integer within a range:
the octets of an IP address, the characters of an email address, the quotient and remainder of a day number. A
keyed Feistel network permutes that list within those ranges (Bellare et al., "Format-Preserving Encryption", SAC
2009), and the result is rendered in the original format with new check digits. Equal values therefore always map
to the same pseudonym and distinct values to distinct ones, without a lookup table or a shuffle.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    find_in_set,
    floor,
    forall,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

FEISTEL_STEPS = 10

# The 73,049 days from 1900 to 2099 are 17 times 4,297, so two fields cover them exactly.
_FIRST_DAY = date(1900, 1, 1)
_ERAS = 17
_ERA_DAYS = 4297
_MONTHS = "January February March April May June July August September October November December".split()
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
# Every format contains one of these characters, so texts without them can skip the full regex search.
_PREFILTER_PATTERN = r"[0-9@=:]"


@dataclass(frozen=True)
class PiiFormat:
    """One textual format for a kind of PII. Formats of the same `kind` share a permutation."""

    kind: str
    pattern: str
    # Parses a value into fields. The value is invalid if the array or any field is null.
    read: Callable[[Column], Column]
    # Renders the value with new numbers in its fields.
    write: Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Replace the PII in `text` with pseudonyms, and count the replacements in `n_replaced`.

    This covers payment cards, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates from 1900
    to 2099, email addresses, access keys and labelled secrets. Matches that fail validation are left unchanged.
    The same `key` with `reverse` restores the text. A digest of the key is part of the query plan, so protect
    event logs as you would the key.

    Null and empty texts are unchanged, with a count of 0, and long texts are searched in full. Every input row,
    including duplicates, yields one row with its other columns untouched; an existing `n_replaced` is overwritten.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    formats = _build_formats()
    text = col("text")
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    may_contain_pii = text.rlike(_PREFILTER_PATTERN) | text.contains("AKIA")
    matches = when(
        may_contain_pii, regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    digest = hashlib.sha256(key.encode()).hexdigest()

    def build_replacement(value: Column) -> Column:
        return struct(
            value.alias("old"),
            _pseudonymize_value(value, formats, digest, reverse).alias("new"),
        )

    # Stage the replacements in the output column, since a temporary column could collide with an input column.
    replacements = col("n_replaced")
    rewritten = _interleave(
        split(text, pattern),
        transform(replacements, lambda value: coalesce(value.new, value.old)),
    )
    return docs.withColumn(
        "n_replaced", transform(matches, build_replacement)
    ).withColumns(
        {
            "text": when(size(replacements) > 0, rewritten).otherwise(text),
            "n_replaced": size(array_compact(replacements.new)),
        }
    )


def _pseudonymize_value(
    value: Column, formats: Sequence[PiiFormat], key: str, reverse: bool
) -> Column:
    """Return the pseudonym for a matched value, or null if the value is invalid."""
    parse_attempts = [
        when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            struct(
                lit(index).alias("layout"),
                lit(fmt.kind).alias("kind"),
                fmt.read(value).alias("fields"),
            ),
        )
        for index, fmt in enumerate(formats)
    ]

    def build_pseudonym(parsed: Column) -> Column:
        def write(numbers: Column) -> Column:
            writers = enumerate(fmt.write for fmt in formats)
            return coalesce(
                *(
                    when(parsed.layout == index, writer(value, numbers))
                    for index, writer in writers
                )
            )

        numbers = _feistel_permute(
            parsed.fields, concat(lit(key), parsed.kind), reverse
        )
        return when(
            forall(parsed.fields, lambda field: field.isNotNull()),
            _evaluate_once(numbers, write),
        )

    return _evaluate_once(coalesce(*parse_attempts), build_pseudonym)


def _feistel_permute(fields: Column, key: Column, reverse: bool) -> Column:
    """Permute the field values. Rounds alternately shift the even and odd fields by a keyed hash of the other half."""
    rounds = list(range(FEISTEL_STEPS))
    direction = -1 if reverse else 1

    def apply_round(digits: Column, round_index: Column) -> Column:
        def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
            radix = fields[index].radix
            shifted = pmod(
                digit + direction * pmod(xxhash64(digest, index), radix), radix
            )
            return when((index + round_index) % 2 == 0, shifted).otherwise(digit)

        fixed_half = F.filter(
            digits, lambda _, index: (index + round_index) % 2 == 1
        ).cast("array<string>")
        round_digest = sha2(
            concat_ws(
                "|",
                key,
                round_index.cast("string"),
                size(digits).cast("string"),
                fixed_half,
            ),
            256,
        )
        return _evaluate_once(
            round_digest,
            lambda digest: transform(
                digits, lambda digit, index: shift_digit(digest, digit, index)
            ),
        )

    permuted = aggregate(
        lit(rounds[::direction]), fields.digit.cast("array<long>"), apply_round
    )
    return zip_with(permuted, fields.low, lambda digit, low: (digit + low).cast("int"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _bounded_field(number: Column, *ranges: tuple[int, int]) -> Column:
    """Encode a number as a field bounded by whichever of the inclusive `ranges` contains it; null if none does."""
    cases = [
        when(
            number.between(low, high),
            struct(
                (number - low).alias("digit"),
                lit(low).alias("low"),
                lit(high - low + 1).alias("radix"),
            ),
        )
        for low, high in ranges
    ]
    return coalesce(*cases)


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_fields(digits: Column) -> Column:
    return transform(
        split(digits, ""), lambda digit: _bounded_field(digit.try_cast("int"), (0, 9))
    )


def _concat_numbers(numbers: Column, separator: str = "") -> Column:
    return array_join(numbers.cast("array<string>"), separator)


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving all other characters."""
    return _interleave(split(value, "[0-9]"), split(digits, ""))


def _digit_group_format(
    kind: str, pattern: str, *groups: Sequence[tuple[int, int]]
) -> PiiFormat:
    """Build a format that ends in digit groups, each with its own valid ranges. Preceding digits are preserved."""
    widths = [len(str(ranges[-1][1])) for ranges in groups]

    def read(value: Column) -> Column:
        numbers = [
            substring(_extract_digits(value), -sum(widths[i:]), width)
            for i, width in enumerate(widths)
        ]
        return array(
            *(
                _bounded_field(number.cast("int"), *ranges)
                for number, ranges in zip(numbers, groups, strict=True)
            )
        )

    def write(value: Column, numbers: Column) -> Column:
        prefix = left(
            _extract_digits(value), length(_extract_digits(value)) - sum(widths)
        )
        padded = [
            lpad(numbers[i].cast("string"), width, "0")
            for i, width in enumerate(widths)
        ]
        return _replace_digits(value, concat(prefix, *padded))

    return PiiFormat(kind, pattern, read, write)


def _character_format(
    kind: str,
    prefix_pattern: str,
    body_pattern: str,
    char_pattern: str,
    *alphabets: str,
) -> PiiFormat:
    """Build a format that keeps the prefix and maps each later `char_pattern` match within its alphabet, e.g. `a-z`."""
    ranges = [(ord(alphabet[0]), ord(alphabet[-1])) for alphabet in alphabets]

    def read(value: Column) -> Column:
        characters = regexp_extract_all(
            regexp_replace(value, f"^{prefix_pattern}", ""), lit(char_pattern), 0
        )
        return transform(
            characters, lambda character: _bounded_field(F.ascii(character), *ranges)
        )

    def write(value: Column, numbers: Column) -> Column:
        segments = split(regexp_replace(value, f"^{prefix_pattern}", ""), char_pattern)
        characters = transform(numbers, lambda number: char(number))
        return concat(
            regexp_extract(value, f"^{prefix_pattern}", 0),
            _interleave(segments, characters),
        )

    return PiiFormat(kind, prefix_pattern + body_pattern, read, write)


def _payment_card_format() -> PiiFormat:
    """Build the card format, which preserves the leading network digit and recomputes the Luhn check digit."""

    def append_check_digit(digits: Column) -> Column:
        weighted = transform(
            split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (2 - i % 2),
        )
        total = aggregate(
            weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )
        return concat(digits, pmod(-total, 10).cast("string"))

    def read(value: Column) -> Column:
        payload = left(_extract_digits(value), length(_extract_digits(value)) - 1)
        return when(
            append_check_digit(payload) == _extract_digits(value),
            _digit_fields(substr(payload, lit(2))),
        )

    def write(value: Column, numbers: Column) -> Column:
        return _replace_digits(
            value,
            append_check_digit(
                concat(substring(value, 1, 1), _concat_numbers(numbers))
            ),
        )

    pattern = r"(?<!\d)(?<!\d\.)[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)"
    return PiiFormat("card", pattern, read, write)


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which preserves the country and letters and recomputes the ISO 7064 mod 97 checksum."""

    def build_iban(country: Column, account: Column) -> Column:
        def update_checksum(acc: Column, character: Column) -> Column:
            number = conv(character, 36, 10).cast("int")
            return (acc * when(number > 9, 100).otherwise(10) + number) % 97

        characters = split(concat(replace(account, lit(" ")), country, lit("00")), "")
        check_digits = 98 - aggregate(characters, lit(0), update_checksum)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    def read(value: Column) -> Column:
        account = substr(value, lit(5))
        return when(
            build_iban(substring(value, 1, 2), account) == value,
            _digit_fields(_extract_digits(account)),
        )

    def write(value: Column, numbers: Column) -> Column:
        return build_iban(
            substring(value, 1, 2),
            _replace_digits(substr(value, lit(5)), _concat_numbers(numbers)),
        )

    pattern = r"\b[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?)\b"
    return PiiFormat("iban", pattern, read, write)


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def read(value: Column) -> Column:
        return transform(
            split(value, r"\."),
            lambda octet: _bounded_field(
                octet.cast("int"), (0, 9), (10, 99), (100, 255)
            ),
        )

    octet_pattern = r"(?:0|[1-9]\d{0,2})"
    pattern = rf"(?<!\d)(?<!\d\.){octet_pattern}(?:\.{octet_pattern}){{3}}(?!\.?\d)"
    return PiiFormat(
        "ip", pattern, read, lambda _, numbers: _concat_numbers(numbers, ".")
    )


def _date_format(pattern: str, group_order: str, output_format: str) -> PiiFormat:
    """Build a date format whose `pattern` captures year, month and day in `group_order`, written as `output_format`."""

    def read(value: Column) -> Column:
        year, month, day = (
            regexp_extract(value, pattern, group_order.index(part) + 1)
            for part in "ymd"
        )
        if "MMMM" in output_format:
            month = find_in_set(month, lit(",".join(_MONTHS))).cast("string")
        days = datediff(
            concat_ws("-", year, month, day).try_cast("date"), lit(_FIRST_DAY)
        )
        return _evaluate_once(days, split_era_and_day)

    def split_era_and_day(days: Column) -> Column:
        era = floor(days / _ERA_DAYS).cast("int")
        return array(
            _bounded_field(era, (0, _ERAS - 1)),
            _bounded_field(days % _ERA_DAYS, (0, _ERA_DAYS - 1)),
        )

    def write(_: Column, numbers: Column) -> Column:
        return date_format(
            date_add(lit(_FIRST_DAY), numbers[0] * _ERA_DAYS + numbers[1]),
            output_format,
        )

    return PiiFormat("date", rf"(?<!\d){pattern}(?!\d)", read, write)


def _build_formats() -> list[PiiFormat]:
    """Return all formats in priority order. If two match at the same position, the earlier one is used."""
    month_pattern = f"({'|'.join(_MONTHS)})"
    local_part_char = r"[\p{L}\d._%+-]"
    email_pattern = rf"(?<!{local_part_char}){local_part_char}{{1,254}}+@(?:[\p{{L}}\d-]{{1,63}}+\.){{1,16}}\p{{L}}{{2,63}}+"
    nanp_phone_pattern = r"(?<!\d)(?:\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4})(?!\d)"
    prefix_ranges = [(0, 199), (200, 999)]
    secret_pattern = r"(?![A-Za-z]{0,15}+(?![\w+/-]))[\w+/-]{8,}+"
    return [
        _character_format(
            "email", "", email_pattern, r"[A-Za-z0-9](?=[^.]*+\.)", "0-9", "A-Z", "a-z"
        ),
        _character_format(
            "key", "AKIA", "[A-Z0-9]{16}", "[A-Z0-9]", "0-1", "2-7", "8-9", "A-Z"
        ),
        _character_format(
            "secret",
            _SECRET_LABEL_PATTERN,
            secret_pattern,
            "[A-Za-z0-9]",
            "0-9",
            "A-F",
            "G-Z",
            "a-f",
            "g-z",
        ),
        _iban_format(),
        _payment_card_format(),
        _ip_address_format(),
        _digit_group_format(
            "ssn",
            r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)",
            [(1, 665), (667, 899)],
            [(1, 99)],
            [(1, 9999)],
        ),
        _digit_group_format(
            "phone", nanp_phone_pattern, prefix_ranges, prefix_ranges, [(0, 9999)]
        ),
        _character_format(
            "phone",
            r"\+[1-9][ .-]?\d",
            r"(?:(?:[ .-]| ?\(|\) ?)?\d){6,13}(?!\.?\d)",
            r"\d",
            "0-9",
        ),
        _date_format(r"(\d{4})-(\d\d)-(\d\d)", "ymd", "yyyy-MM-dd"),
        _date_format(r"(\d\d)/(\d\d)/(\d{4})", "mdy", "MM/dd/yyyy"),
        _date_format(r"(\d\d)\.(\d\d)\.(\d{4})", "dmy", "dd.MM.yyyy"),
        _date_format(rf"{month_pattern} ([1-9]\d?), (\d{{4}})", "mdy", "MMMM d, yyyy"),
        _date_format(rf"([1-9]\d?) {month_pattern} (\d{{4}})", "dmy", "d MMMM yyyy"),
    ]
