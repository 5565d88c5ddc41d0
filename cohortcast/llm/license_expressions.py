"""Parse SPDX licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)``."""

import re
from typing import NamedTuple

# Ordered from most restrictive to most permissive.
USAGE_CATEGORIES = (
    "reserved",
    "restricted",
    "unknown",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)
RESERVED, RESTRICTED, UNKNOWN, COPYLEFT, WEAK_COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN = (
    range(len(USAGE_CATEGORIES))
)

# Licence families, given as identifier prefixes. The longest matching prefix takes precedence.
_FAMILIES_BY_USAGE = {
    RESERVED: ("all-rights-reserved",),
    RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "elastic", "sspl"),
    COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "python",
        "zlib",
    ),
    PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
}
_USAGE_BY_FAMILY = {
    family: usage
    for usage, families in _FAMILIES_BY_USAGE.items()
    for family in families
}

# Exceptions that let other code link to a work without inheriting its licence.
_LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_VERSION_SUFFIX_PATTERN = re.compile(r"(\.0)?(\+|-only|-or-later)?$")


class LicenseTerms(NamedTuple):
    """The licence labels in an expression, and the most permissive usage category it allows."""

    labels: frozenset[str]
    usage: int


def get_usage_category(label: str) -> int:
    matching_families = (
        family for family in _USAGE_BY_FAMILY if f"{label}-".startswith(f"{family}-")
    )
    return _USAGE_BY_FAMILY.get(max(matching_families, key=len, default=None), UNKNOWN)


def evaluate(line: str) -> LicenseTerms | None:
    """Evaluate the licence expression at the start of a lowercase line. Return None if it is malformed.

    OR takes the more permissive operand and AND the more restrictive one. WITH reduces copyleft to weak copyleft
    when it names a linking exception.
    """
    postfix = to_postfix(line)
    if postfix is None:
        return None
    labels, stack = set(), []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if next_token == "with":
            if token in _PRECEDENCE:
                return None
            if stack[-1] == COPYLEFT and token.startswith(_LINKING_EXCEPTIONS):
                stack[-1] = WEAK_COPYLEFT
        elif token not in _PRECEDENCE:
            label = _VERSION_SUFFIX_PATTERN.sub("", token, count=1)
            labels.add(label)
            stack.append(get_usage_category(label))
        elif token != "with":
            stack.append((max if token == "or" else min)(stack.pop(), stack.pop()))
    return LicenseTerms(frozenset(labels), stack[0])


def to_postfix(line: str) -> list[str] | None:
    """Convert an expression to postfix notation with the shunting-yard algorithm. Return None if it is malformed.

    Parsing stops at the first input that cannot continue the expression, such as a comment terminator.
    """
    output = []
    operator_stack = []
    expects_operand = True
    depth = 0
    pos = 0
    while match := _TOKEN_PATTERN.match(line, pos):
        token, pos = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]
