"""Fallback parser for JSON that exceeds Spark's parser limits. Runs on the executors.

Spark's parser rejects very long strings, numbers and keys, as well as deep nesting. Python's has no
length limits, and deep nesting is validated in segments. Valid input is split into JSON fragments
within Spark's limits and the long strings between them, which Spark reassembles into a variant.
"""

import json
import re

# Spark traverses variants recursively, so a container at this depth is replaced with an array
# holding its JSON string.
MAX_DEPTH = 100

# Input shorter than this cannot exceed any of Spark's parser limits.
SMALLEST_PARSER_LIMIT = 1000

CONTAINERS = """array<struct<
    names: array<string>, members: array<struct<json: string, text: string, nested: int>>,
    n_nested: int>>"""

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)


def to_containers(text: str) -> list[dict] | None:
    """Return the large arrays and objects in `text`, or None unless it is one valid JSON value.

    Containers are listed in post-order, ending with an array that wraps the root value. Only
    objects have `names`. Each member is a short `json` fragment, a long `text` string, or a
    `nested` placeholder: a one-based index into the container's `n_nested` large child containers.
    """
    containers: list[dict] = []
    try:
        root = _encode_member(_parse_json(_stringify_deep_nesting(text)), containers)
    except ValueError:
        return None
    return [*containers, _build_container(None, [root])]


def _parse_json(text: str):
    def parse_integer(digits: str) -> int | float:
        fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        return int(digits) if fits_int64 else float(digits)

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is no JSON value")

    return json.loads(text, parse_int=parse_integer, parse_constant=reject_constant)


def _stringify_deep_nesting(text: str) -> str:
    """Stringify containers at `MAX_DEPTH`, validating them `MAX_DEPTH` levels at a time."""
    segments = [[]]
    depth = 0
    offset = 0
    subtree_start = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth += bool(token[1])
        if token[1] and depth % MAX_DEPTH == 0:
            segments[-1].append(text[offset : token.start()])
            segments.append([])
            offset = token.start()
            subtree_start = offset if depth == MAX_DEPTH else subtree_start
        elif token[2] and depth % MAX_DEPTH == 0:
            if not depth:
                raise ValueError("a bracket closes nothing")
            _parse_json("".join([*segments.pop(), text[offset : token.end()]]))
            offset = token.end()
            segments[-1].append(
                json.dumps([text[subtree_start:offset]] if depth == MAX_DEPTH else [])
            )
        depth -= bool(token[2])
    if depth:
        raise ValueError("a bracket is never closed")
    return "".join([*segments[0], text[offset:]])


def _encode_member(value, containers: list[dict]) -> dict:
    """Encode `value` as a member. For a large container, append to `containers` and return {}."""
    match value:
        case list():
            names, members = None, [
                _encode_member(element, containers) for element in value
            ]
        case dict():
            by_name = {
                _replace_surrogates(name): child for name, child in value.items()
            }
            names, members = list(by_name), [
                _encode_member(child, containers) for child in by_name.values()
            ]
        case float():
            return {"json": repr(value).replace("inf", "1e999")}
        case _:
            text = json.dumps(value)
            is_short = len(text) < SMALLEST_PARSER_LIMIT
            return {"json": text} if is_short else {"text": _replace_surrogates(value)}
    if all(parts := [member.get("json") for member in members]):
        pairs = (f"{json.dumps(name)}:{part}" for name, part in zip(names or (), parts))
        text = (
            "[" + ",".join(parts) + "]"
            if names is None
            else "{" + ",".join(pairs) + "}"
        )
        if len(text) < SMALLEST_PARSER_LIMIT:
            return {"json": text}
    containers.append(_build_container(names, members))
    return {}


def _build_container(names: list[str] | None, members: list[dict]) -> dict:
    placeholders = [member for member in members if not member]
    for idx, member in enumerate(placeholders, 1):
        member["nested"] = idx
    return {"names": names, "members": members, "n_nested": len(placeholders)}


def _replace_surrogates(text: str) -> str:
    return text.encode(errors="replace").decode()
