"""License restriction scores, and evaluation of SPDX expressions that combine licenses with AND, OR and WITH."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

UNKNOWN = "unknown"

# How much each license restricts reuse, from 0 (unrestricted) to 1 (no reuse). This is a policy, not legal advice.
RESTRICTIONS = {
    **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense"], 0.0),
    **dict.fromkeys(
        [
            "apache-2",
            "bsd",
            "bsd-2-clause",
            "bsd-3-clause",
            "bsl-1",
            "cc-by",
            "isc",
            "mit",
            "zlib",
        ],
        0.2,
    ),
    **dict.fromkeys(["epl-2", "lgpl", "lgpl-2.1", "lgpl-3", "mpl-2"], 0.4),
    **dict.fromkeys(
        ["agpl", "agpl-3", "cc-by-sa", "gfdl", "gpl", "gpl-2", "gpl-3"], 0.6
    ),
    **dict.fromkeys(["cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd"], 0.8),
    UNKNOWN: 0.9,
    "all-rights-reserved": 1.0,
}

# Exceptions that may follow WITH, mapped to the cap each puts on a copyleft license's restriction score.
EXCEPTIONS = {
    "classpath-exception-2": 0.4,
    "gcc-exception-3.1": 0.4,
    "linux-syscall-note": 0.4,
    "llvm-exception": 0.2,
}
_COPYLEFT_RESTRICTION = 0.6

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}


class MalformedExpression(ValueError):
    """Raised for an expression with a missing operand or operator, a misplaced WITH, or unbalanced parentheses."""


def normalize_spdx_id(identifier: str) -> str:
    """Normalize an SPDX id to a label, e.g. ``GPL-3.0-or-later`` to ``gpl-3`` and ``CC-BY-NC-4.0`` to ``cc-by-nc``."""
    label = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier.lower())
    return (
        re.sub(r"-\d.*", "", label)
        if label.startswith(("cc-", "cc0", "gfdl"))
        else label
    )


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm. WITH binds tightest, then AND."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if (token in PRECEDENCE or token == ")") == expects_operand:
            raise MalformedExpression(f"{token} is out of place")
        expects_operand = token in PRECEDENCE or token == "("
        if token == "(":
            operator_stack.append(token)
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise MalformedExpression("a bracket is closed that was not opened")
            operator_stack.pop()
        else:
            output.append(token)
    if expects_operand or "(" in operator_stack:
        raise MalformedExpression("the expression is cut off")
    return output + operator_stack[::-1]


def evaluate_restriction(
    tokens: Sequence[str], restrictions: Mapping[str, float] = RESTRICTIONS
) -> float:
    """Return an expression's restriction score: OR takes the minimum, AND the maximum, and WITH applies an exception.

    Unlisted licenses are scored as `UNKNOWN`, and unlisted exceptions have no effect.
    """
    # Entries are (score, label); the label is None for compound expressions.
    stack: list[tuple[float, str | None]] = []
    for token in to_postfix(tokens):
        if token not in PRECEDENCE:
            stack.append(
                (restrictions.get(token, restrictions.get(UNKNOWN, 1.0)), token)
            )
            continue
        (right, exception), (left, license_name) = stack.pop(), stack.pop()
        if token != "WITH":
            stack.append(
                (max(left, right) if token == "AND" else min(left, right), None)
            )
        elif exception and license_name:
            stack.append(
                (
                    (
                        min(left, EXCEPTIONS.get(exception, left))
                        if left <= _COPYLEFT_RESTRICTION
                        else left
                    ),
                    None,
                )
            )
        else:
            raise MalformedExpression("WITH joins one license and one exception")
    return stack[0][0]
