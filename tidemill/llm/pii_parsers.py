"""Anchors of personal data, and the parsers that grow an anchor into a span. These run in tasks.

A parser gets the text, the anchor's bounds, and the `floor` where the last candidate of its kind
ended. It returns a candidate's start, its end and whether it is valid, or None if the anchor is
part of none. No parser backtracks, so a text takes time in proportion to its length.
"""

import string

Candidate = tuple[int, int, bool] | None

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _LETTERS | _DIGITS
_MAILBOX_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&*+,;=:")
_URL_CHARS = _USER_INFO_CHARS | frozenset("@/?#[]")
_KEY_CHARS = _ALPHANUMERIC | frozenset("_-")
_SECRET_CHARS = _KEY_CHARS | frozenset("!#$%*+./=?@^~")
_IBAN_CHARS = _DIGITS | frozenset(string.ascii_uppercase)
_PADDING_CHARS = frozenset(" \t\"'")
_KEYWORD_SEPARATOR_CHARS = _PADDING_CHARS | frozenset(":=#.")


def _find_run_end(text: str, at: int, charset: frozenset) -> int:
    while text[at : at + 1] in charset:
        at += 1
    return at


def _find_run_start(text: str, at: int, floor: int, charset: frozenset) -> int:
    while at > floor and text[at - 1] in charset:
        at -= 1
    return at


def _find_grouped_end(text: str, at: int, charset: frozenset) -> int:
    """Return the end offset of `charset` runs separated by single spaces or hyphens."""
    end = _find_run_end(text, at, charset)
    while (
        end > at
        and text[end : end + 1] in (" ", "-")
        and text[end + 1 : end + 2] in charset
    ):
        end = _find_run_end(text, end + 1, charset)
    return end


def _find_dotted_end(
    text: str, at: int, charset: frozenset, max_parts: int
) -> tuple[int, int]:
    """Return the end offset and count of consecutive '.part' segments starting from `at`."""
    n_parts = 0
    while (
        n_parts < max_parts
        and text[at : at + 1] == "."
        and text[at + 1 : at + 2] in charset
    ):
        at = _find_run_end(text, at + 1, charset)
        n_parts = n_parts + 1
    return at, n_parts


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _find_value_after_keyword(
    text: str, at: int, after: int, charset: frozenset
) -> tuple[int, int]:
    """Return the span of the grouped value after a keyword; empty if the keyword is in a word."""
    if text[at - 1 : at] in _LETTERS or text[after : after + 1] in _LETTERS:
        return after, after
    start = _find_run_end(text, after, _KEYWORD_SEPARATOR_CHARS)
    return start, _find_grouped_end(text, start, charset)


def _parse_email(text: str, at: int, after: int, floor: int) -> Candidate:
    start = _find_run_start(text, at, floor, _MAILBOX_CHARS)
    label_end = _find_run_end(text, after, _HOST_LABEL_CHARS)
    end, n_parts = _find_dotted_end(text, label_end, _HOST_LABEL_CHARS, len(text))
    return (start, end, True) if start < at and label_end > after and n_parts else None


def _parse_ip_address(text: str, at: int, after: int, floor: int) -> Candidate:
    start = _find_run_start(text, at, floor, _DIGITS)
    end, n_parts = _find_dotted_end(text, at, _DIGITS, 3)
    if start == at or n_parts < 3:
        return None
    octets = [octet.lstrip("0") for octet in text[start:end].split(".")]
    return (
        start,
        end,
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> Candidate:
    end = _find_grouped_end(text, at, _DIGITS)
    digits = _extract_digits(text[at:end])
    return at, end, 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(text: str, at: int, after: int, floor: int) -> Candidate:
    end = _find_run_start(
        text, _find_run_end(text, after, _PHONE_CHARS), after, _PHONE_CHARS - _DIGITS
    )
    return at, end, 8 <= len(_extract_digits(text[at:end])) <= 15


def _parse_phone_link(text: str, at: int, after: int, floor: int) -> Candidate:
    start, end = _find_value_after_keyword(text, at, after, _DIGITS)
    return start, end, 7 <= len(_extract_digits(text[start:end])) <= 15


def _parse_credential_url(text: str, at: int, after: int, floor: int) -> Candidate:
    user_info_end = _find_run_end(text, after, _USER_INFO_CHARS)
    if user_info_end == after or text[user_info_end : user_info_end + 1] != "@":
        return None
    end = _find_run_start(
        text,
        _find_run_end(text, user_info_end, _URL_CHARS),
        user_info_end,
        frozenset(".,;:!?"),
    )
    start = _find_run_start(text, at, floor, _ALPHANUMERIC)
    return start, end, start < at and end > user_info_end + 1


def _parse_iban(text: str, at: int, after: int, floor: int) -> Candidate:
    """Match the longest run of whole groups with a valid checksum, as uppercase text may follow."""
    start, max_end = _find_value_after_keyword(text, at, after, _IBAN_CHARS)
    for end in range(min(max_end, start + 42), start + 14, -1):
        iban = text[start:end].replace(" ", "").replace("-", "")
        if (
            text[end - 1] in _IBAN_CHARS
            and text[end : end + 1] not in _ALPHANUMERIC
            and iban[:2].isalpha()
            and 15 <= len(iban) <= 34
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return start, end, True
    return start, max_end, False


def _parse_account_number(text: str, at: int, after: int, floor: int) -> Candidate:
    start, end = _find_value_after_keyword(text, at, after, _DIGITS)
    return start, end, 6 <= len(_extract_digits(text[start:end])) <= 20


def _parse_ssn(text: str, at: int, after: int, floor: int) -> Candidate:
    start, end = _find_value_after_keyword(text, at, after, _DIGITS)
    digits = _extract_digits(text[start:end])
    has_valid_groups = all(map(any, (digits[:3], digits[3:5], digits[5:]))) and digits[
        :3
    ] != [6, 6, 6]
    return start, end, len(digits) == 9 and digits[0] != 9 and has_valid_groups


def _parse_secret_assignment(text: str, at: int, after: int, floor: int) -> Candidate:
    operator_pos = _find_run_end(text, after, _PADDING_CHARS)
    if text[operator_pos : operator_pos + 1] not in (":", "="):
        return None
    start = _find_run_end(text, operator_pos + 1, _PADDING_CHARS)
    value = text[start : _find_run_end(text, start, _SECRET_CHARS)].rstrip(".")
    return start, start + len(value), len(value) >= 8 and not value.isalpha()


def _parse_prefixed_key(text: str, at: int, after: int, floor: int) -> Candidate:
    end = _find_run_end(text, after, _KEY_CHARS)
    return at, end, end - after >= 16 and text[at - 1 : at] not in _ALPHANUMERIC


def _expand_case_variants(*keywords: str) -> set[str]:
    case_fns = (str.lower, str.upper, str.title, str.capitalize)
    return {change_case(keyword) for keyword in keywords for change_case in case_fns}


# (kind, parser, anchors) for each PII kind, in the order that spans are reported.
RULES = [
    ("email", _parse_email, ["@"]),
    ("ip", _parse_ip_address, [f".{digit}" for digit in string.digits]),
    ("card", _parse_card, string.digits),
    ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
    ("phone_link", _parse_phone_link, _expand_case_variants("tel:", "sms:", "fax:")),
    ("login_url", _parse_credential_url, ["://"]),
    ("iban", _parse_iban, _expand_case_variants("iban")),
    (
        "account",
        _parse_account_number,
        _expand_case_variants(
            "account number", "account no", "account #", "account:", "acct"
        ),
    ),
    ("ssn", _parse_ssn, _expand_case_variants("ssn", "social security number")),
    (
        "secret",
        _parse_secret_assignment,
        _expand_case_variants("password", "passwd", "secret", "token", "api_key"),
    ),
    ("key", _parse_prefixed_key, ["AKIA", "ghp_", "sk_live_", "xoxb-"]),
]
