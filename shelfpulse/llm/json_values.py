"""Strict parsing and canonical serialisation of JSON values in tool calls, with no loss of numeric precision."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import (
    MAX_EMAX,
    MAX_PREC,
    MIN_EMIN,
    Context,
    Decimal,
    Inexact,
    InvalidOperation,
)

_SPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_CANONICAL_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False
)

_EXACT_CONTEXT = Context(
    MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX, traps=[Inexact, InvalidOperation]
)
# Numbers that need more leading or trailing zeros than this are written in scientific notation.
_MAX_ZEROS = 20


def parse(text: str):
    """Parse JSON nested to any depth. Whole numbers of ordinary size become `int`, and all others `Decimal`.

    Raises `ValueError` for malformed JSON and for input with no canonical form: duplicate keys, unpaired
    surrogates, and numbers that are not finite or whose exponent has more than 18 digits.
    """
    number_hooks = dict.fromkeys(
        ("parse_int", "parse_float", "parse_constant"), _parse_number
    )
    decoder = json.JSONDecoder(object_pairs_hook=_build_object, **number_hooks)
    try:
        value = decoder.decode(text)
    except RecursionError:
        value = _parse_iterative(text, decoder)
    canonical(value).encode()
    return value


def canonical(value) -> str:
    """Serialise to canonical JSON: keys sorted by code point, no whitespace, and only the required escapes."""
    try:
        return _CANONICAL_ENCODER.encode(value)
    except (RecursionError, TypeError):
        return _canonical_iterative(value)


def is_multiple(number: int | Decimal, step: int | Decimal) -> bool:
    """Return whether `number` is an integer multiple of a positive `step`, without expanding large powers of ten."""
    (_, digits, exponent), (_, step_digits, step_exponent) = (
        _EXACT_CONTEXT.normalize(x).as_tuple() for x in (number, step)
    )
    modulus = int(Decimal((0, step_digits, 0)))
    remainder = int(_EXACT_CONTEXT.remainder(Decimal((0, digits, 0)), modulus))
    return number == 0 or (
        exponent >= step_exponent
        and remainder * pow(10, exponent - step_exponent, modulus) % modulus == 0
    )


def walk(value) -> Iterator[object]:
    """Yield the value and all nested values, in no particular order."""
    stack = [value]
    while stack:
        yield (value := stack.pop())
        if isinstance(value, dict | list):
            stack += value.values() if isinstance(value, dict) else value


def _parse_iterative(text: str, decoder: json.JSONDecoder):
    """Parse JSON with an explicit stack. Slower than `decoder.decode`, but not subject to the recursion limit."""

    def consume_token(token: str, pos: int) -> int:
        if not text.startswith(token, pos):
            raise ValueError(f"expected {token} at {pos}")
        return _SPACE.match(text, pos + len(token)).end()

    def consume_scalar(pos: int) -> int:
        value, end = decoder.raw_decode(text, pos)
        item_stack[-1].append(value)
        return consume_token("", end)

    # Track the closing bracket and parsed items of each open container. Object items alternate keys and values.
    closers, item_stack, pos = [], [[]], consume_token("", 0)
    while True:
        if closers and closers[-1] == "}":
            if not text.startswith('"', pos):
                raise ValueError(f"expected a key at {pos}")
            pos = consume_token(":", consume_scalar(pos))
        if closer := _CLOSING_BRACKETS.get(text[pos : pos + 1]):
            closers.append(closer)
            item_stack.append([])
            if not text.startswith(closer, pos := consume_token(text[pos], pos)):
                continue
        else:
            pos = consume_scalar(pos)
        while closers and text.startswith(closers[-1], pos):
            closer, items = closers.pop(), item_stack.pop()
            item_stack[-1].append(
                items
                if closer == "]"
                else _build_object(list(zip(items[::2], items[1::2])))
            )
            pos = consume_token(closer, pos)
        if not closers:
            break
        pos = consume_token(",", pos)
    if pos < len(text):
        raise ValueError(f"expected the end at {pos}")
    return item_stack[0][0]


def _canonical_iterative(value) -> str:
    """Serialise to canonical JSON, including decimals, using a stack of open containers and their remaining members."""

    def iter_members(container: dict | list) -> Iterator[tuple[str, object]]:
        if isinstance(container, list):
            return (("," if i else "", item) for i, item in enumerate(container))
        return (
            (f"{',' if i else ''}{canonical(key)}:", container[key])
            for i, key in enumerate(sorted(container))
        )

    parts = []
    stack = [(None, "", iter_members([value]))]
    open_ids = set()
    while stack:
        container_id, closer, remaining = stack[-1]
        for prefix, member in remaining:
            if isinstance(member, dict | list):
                if id(member) in open_ids:
                    raise ValueError("a value contains itself")
                opener = "{" if isinstance(member, dict) else "["
                parts.append(prefix + opener)
                stack.append(
                    (id(member), _CLOSING_BRACKETS[opener], iter_members(member))
                )
                open_ids.add(id(member))
                break
            parts.append(
                prefix
                + (
                    _format_number(member)
                    if isinstance(member, Decimal)
                    else _CANONICAL_ENCODER.encode(member)
                )
            )
        else:
            parts.append(closer)
            stack.pop()
            open_ids.discard(container_id)
    return "".join(parts)


def _build_object(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key repeats")
    return members


def _parse_number(text: str) -> int | Decimal:
    try:
        number = _EXACT_CONTEXT.normalize(_EXACT_CONTEXT.create_decimal(text))
    except ArithmeticError:
        raise ValueError("an exponent is out of range") from None
    if not number.is_finite():
        raise ValueError("a number is not finite")
    return (
        int(number)
        if number.adjusted() <= _MAX_ZEROS and number.as_tuple().exponent >= 0
        else number
    )


def _format_number(number: Decimal) -> str:
    zeros = max(number.as_tuple().exponent, -number.adjusted())
    return format(number, "f" if zeros <= _MAX_ZEROS else "e")
