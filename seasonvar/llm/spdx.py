"""Parse SPDX license expressions, e.g. ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND Zlib)``."""

from __future__ import annotations

import re
from collections import deque
from typing import NamedTuple

TAG = "SPDX-License-Identifier:"

# Ordered from lowest to highest precedence.
_OPERATORS = ("OR", "AND")
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


class Expression(NamedTuple):
    """A parsed expression: its normalized ``spelling``, ``licenses`` and top-level ``operator``."""

    spelling: str
    licenses: tuple[str, ...]
    operator: str | None = None


class _TokenStream:
    def __init__(self, text: str) -> None:
        self._ahead = deque(iter(_TOKEN_PATTERN.scanner(text).match, None))
        self.end = 0

    def _next(self) -> str:
        token = self._ahead.popleft()
        self.end = token.end()
        return token[1]

    def accept(self, expected: str) -> bool:
        return bool(
            self._ahead and self._ahead[0][1].upper() == expected and self._next()
        )

    def identifier(self) -> str:
        if not self._ahead or self._ahead[0][1].upper() in (
            *_OPERATORS,
            "WITH",
            "(",
            ")",
        ):
            raise ValueError("An identifier is missing.")
        return self._next()


def _parse_operand(tokens: _TokenStream) -> Expression:
    if tokens.accept("("):
        inner = _parse_operator_chain(tokens, _OPERATORS)
        if not tokens.accept(")"):
            raise ValueError("A parenthesis is not closed.")
        return inner
    license_id = tokens.identifier()
    exception = f" WITH {tokens.identifier()}" if tokens.accept("WITH") else ""
    return Expression(license_id + exception, (license_id,))


def _parse_operator_chain(
    tokens: _TokenStream, operators: tuple[str, ...]
) -> Expression:
    if not operators:
        return _parse_operand(tokens)
    operator = operators[0]
    operands = [_parse_operator_chain(tokens, operators[1:])]
    while tokens.accept(operator):
        operands.append(_parse_operator_chain(tokens, operators[1:]))
    if len(operands) == 1:
        return operands[0]
    formatted = [
        (
            operand.spelling
            if operand.operator in (None, *operators)
            else f"({operand.spelling})"
        )
        for operand in operands
    ]
    licenses = dict.fromkeys(
        license_id for operand in operands for license_id in operand.licenses
    )
    return Expression(f" {operator} ".join(formatted), tuple(licenses), operator)


def leading_expression(text: str) -> tuple[Expression | None, str]:
    """Parse the expression at the start of ``text`` and return it with the remaining text.

    Returns ``(None, text)`` if the expression is malformed. Operators are case-insensitive, and
    redundant parentheses are dropped. An exception after ``WITH`` is not counted as a license.
    """
    tokens = _TokenStream(text)
    try:
        return _parse_operator_chain(tokens, _OPERATORS), text[tokens.end :]
    except (ValueError, RecursionError):
        return None, text
