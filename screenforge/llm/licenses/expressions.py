"""Parse SPDX licence expressions with the shunting-yard algorithm and evaluate them on a stack.

Both steps are iterative, so parentheses can be nested to any depth.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from screenforge.llm.licenses.catalog import LINKING_EXCEPTIONS, Terms, terms_of

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_ATOM = 4
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


class Expression(NamedTuple):
    """An evaluated expression: its normalised text, its terms and its top-level operator's precedence."""

    text: str
    terms: Terms
    precedence: int = _ATOM

    def within(self, precedence: int) -> str:
        return f"({self.text})" if self.precedence < precedence else self.text


def tokenize_expression(text: bytes, start: int, end: int) -> Iterator[tuple[str, int]]:
    """Yield each lowercased token of the expression at ``start``, with its end offset.

    Stops at the end of the line, at an unsupported character such as a comment terminator, or where
    one operand follows another without an operator, as in prose.
    """
    after_operand = False
    while match := _TOKEN.match(text, start, end):
        token = match[1].decode().lower()
        start = match.end()
        if after_operand and token not in PRECEDENCE and token != ")":
            return
        after_operand = token not in PRECEDENCE and token != "("
        yield token, start


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix order. Raises ``ValueError`` on invalid syntax."""
    output, operators, expects_operand = [], [], True
    for token in tokens:
        if expects_operand == (token in PRECEDENCE or token == ")"):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while (
                operators
                and operators[-1] != "("
                and PRECEDENCE[operators[-1]] >= PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
            elif not operators or operators.pop() != "(":
                raise ValueError("a bracket closes that was not opened")
        expects_operand = token in PRECEDENCE or token == "("
    if expects_operand or "(" in operators:
        raise ValueError("the expression is incomplete")
    return output + operators[::-1]


def evaluate(tokens: Iterable[str]) -> Expression:
    """Evaluate tokens: ``or`` takes the least restrictive terms, ``and`` the most; ``with`` may weaken copyleft."""
    stack: list[Expression] = []
    for token in to_postfix(tokens):
        if token in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(
                _with_exception(left, right)
                if token == "with"
                else combine(token, [left, right])
            )
        else:
            stack.append(Expression(token, terms_of(token)))
    return stack[0]


def combine(operator: str, operands: list[Expression]) -> Expression:
    """Combine one or more expressions with ``and`` or ``or``."""
    if len(operands) == 1:
        return operands[0]
    precedence = PRECEDENCE[operator]
    text = f" {operator.upper()} ".join(
        operand.within(precedence) for operand in operands
    )
    aggregate = min if operator == "or" else max
    return Expression(
        text, aggregate(operand.terms for operand in operands), precedence
    )


def _with_exception(licence: Expression, exception: Expression) -> Expression:
    if licence.precedence != _ATOM or exception.precedence != _ATOM:
        raise ValueError("WITH joins one licence and one exception")
    weakens_copyleft = licence.terms == Terms.COPYLEFT and exception.text.startswith(
        LINKING_EXCEPTIONS
    )
    terms = Terms.WEAK_COPYLEFT if weakens_copyleft else licence.terms
    return Expression(
        f"{licence.text} WITH {exception.text}", terms, PRECEDENCE["with"]
    )
