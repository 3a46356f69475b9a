"""License categories and evaluation of SPDX expressions such as `MIT OR (GPL-2.0 AND Zlib)`."""

import re
from dataclasses import dataclass

# Ordered from least to most permissive.
LICENSE_CATEGORIES = (
    "restricted",
    "unknown",
    "copyleft",
    "weak-copyleft",
    "permissive",
)
RESTRICTED, UNKNOWN, COPYLEFT, WEAK_COPYLEFT, PERMISSIVE = range(
    len(LICENSE_CATEGORIES)
)

# Category of each license family, keyed by SPDX identifier prefix.
LICENSE_FAMILIES = {
    "0bsd": PERMISSIVE,
    "agpl": COPYLEFT,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "bsl": PERMISSIVE,
    "busl": RESTRICTED,
    "cc": UNKNOWN,
    "cc-by": PERMISSIVE,
    "cc-by-nc": RESTRICTED,
    "cc-by-nd": RESTRICTED,
    "cc-by-sa": COPYLEFT,
    "cc0": PERMISSIVE,
    "cddl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "eupl": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "isc": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT,
    "mit": PERMISSIVE,
    "mpl": WEAK_COPYLEFT,
    "other": UNKNOWN,
    "proprietary": RESTRICTED,
    "unlicense": PERMISSIVE,
    "zlib": PERMISSIVE,
}

# SPDX identifier prefixes of exceptions that let other code link to or embed a work under its own license.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "bootloader-exception",
    "classpath-exception",
    "ecos-exception",
    "fltk-exception",
    "font-exception",
    "freertos-exception",
    "gcc-exception",
    "gnat-exception",
    "gpl-3.0-linking-exception",
    "libtool-exception",
    "linux-syscall-note",
    "llvm-exception",
    "u-boot-exception",
    "wxwindows-exception",
)

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?")
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(LICENSE_FAMILIES, key=len, reverse=True))})(?:v?[0-9]|[-+]|$)"
)


@dataclass(frozen=True)
class Grant:
    """An evaluated expression: the license families it references and its index in `LICENSE_CATEGORIES`."""

    families: frozenset[str]
    freedom: int


def family_of(identifier: str) -> str:
    """Return the license family of an SPDX identifier, or `other` if it is not recognized."""
    match = _FAMILY_PATTERN.match(identifier.lower())
    return match[1] if match else "other"


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix tokens using the shunting-yard algorithm.

    Operators are case-insensitive, with precedence WITH > AND > OR. Text after a complete expression is ignored.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in (match[0] for match in _TOKEN_PATTERN.finditer(expression)):
        operator = token.upper()
        if expects_operand == (operator in _PRECEDENCE or token == ")"):
            break
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= _PRECEDENCE.get(operator, 0):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(operator)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                break
    if expects_operand or "(" in operator_stack:
        raise ValueError("The licence expression is incomplete")
    return output + operator_stack[::-1]


def evaluate_expression(expression: str) -> Grant:
    """Evaluate an SPDX expression: OR takes the more permissive category, and AND the more restrictive.

    WITH turns copyleft into weak copyleft if it names one of the `LINKING_EXCEPTIONS`; other exceptions have no effect.
    """
    stack: list[Grant | str] = []

    def to_grant(operand: Grant | str) -> Grant:
        if isinstance(operand, Grant):
            return operand
        return Grant(
            frozenset([family := family_of(operand)]), LICENSE_FAMILIES[family]
        )

    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        left_grant = to_grant(left)
        right_grant = to_grant(right)
        if token != "WITH":
            combine = max if token == "OR" else min
            stack.append(
                Grant(
                    left_grant.families | right_grant.families,
                    combine(left_grant.freedom, right_grant.freedom),
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            is_weakened = left_grant.freedom == COPYLEFT and right.lower().startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(
                Grant(
                    left_grant.families,
                    WEAK_COPYLEFT if is_weakened else left_grant.freedom,
                )
            )
        else:
            raise ValueError("WITH must stand between one licence and one exception")
    return to_grant(stack.pop())
