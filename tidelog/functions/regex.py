"""Driver-side facts about Java regular expressions.

Spark evaluates patterns with ``java.util.regex`` on the executors, so users'
patterns run unchanged.  What Spark does not expose is how many capturing
groups a pattern has and which names they carry; both are needed when a rule
is turned into column expressions (``extract all groups``, ``${name}``
templates).  This module answers those two questions by scanning the pattern
text, skipping escapes, ``\\Q..\\E`` quotes, character classes, lookarounds
and non-capturing groups.  Whether a pattern compiles at all is asked of the
JVM itself (see :mod:`tidelog.operators.rules`).
"""

from __future__ import annotations

import re as _re
from dataclasses import dataclass, field


@dataclass(frozen=True)
class GroupInfo:
    """Capturing groups of one pattern."""

    count: int
    names: dict[str, int] = field(default_factory=dict)
    open_quote: bool = False  # pattern ends inside an unterminated \Q


def _skip_quote(p: str, i: int) -> tuple[int, bool]:
    """``p[i:i+2] == '\\Q'``; return the index after the matching ``\\E``."""
    end = p.find("\\E", i + 2)
    if end < 0:
        return len(p), True
    return end + 2, False


def _skip_class(p: str, i: int) -> int:
    """``p[i] == '['``; return the index after the matching ``]``.

    Java classes nest (``[a-z&&[^e]]``), and a ``]`` right after the opening
    ``[`` or ``[^`` is a literal.
    """
    depth = 0
    n = len(p)
    while i < n:
        c = p[i]
        if c == "\\":
            if i + 1 < n and p[i + 1] == "Q":
                i, _ = _skip_quote(p, i)
                continue
            i += 2
            continue
        if c == "[":
            depth += 1
            i += 1
            if i < n and p[i] == "^":
                i += 1
            if i < n and p[i] == "]":
                i += 1
            continue
        if c == "]":
            depth -= 1
            i += 1
            if depth == 0:
                return i
            continue
        i += 1
    return n


def group_info(pattern: str) -> GroupInfo:
    """Count the capturing groups of a Java pattern and map their names."""
    p = pattern
    n = len(p)
    i = 0
    count = 0
    names: dict[str, int] = {}
    open_quote = False
    comments = False
    while i < n:
        c = p[i]
        if c == "\\":
            if i + 1 < n and p[i + 1] == "Q":
                i, open_quote = _skip_quote(p, i)
                continue
            i += 2
            continue
        if c == "[":
            i = _skip_class(p, i)
            continue
        if comments and c == "#":
            nl = p.find("\n", i)
            i = n if nl < 0 else nl + 1
            continue
        if c == "(":
            if p.startswith("(?", i):
                rest = p[i + 2:]
                if rest[:1] == "<" and rest[1:2] not in ("=", "!") and rest[1:2] != "":
                    close = p.find(">", i + 3)
                    count += 1
                    names[p[i + 3:close]] = count
                    i = close + 1
                    continue
                # inline flags such as (?x) or (?x: switch comment mode on
                j = i + 2
                flags_on = True
                while j < n and p[j] not in ":)":
                    if p[j] == "-":
                        flags_on = False
                    elif p[j] == "x":
                        comments = flags_on
                    elif not p[j].isalpha():
                        break
                    j += 1
                i += 2
                continue
            count += 1
        i += 1
    return GroupInfo(count, names, open_quote)


def whole_match(pattern: str) -> str:
    """Pattern that matches only when ``pattern`` matches the entire text."""
    info = group_info(pattern)
    closer = "\\E" if info.open_quote else ""
    return "\\A(?:" + pattern + closer + ")\\z"


def with_participation(pattern: str, groups: list[int]) -> tuple[str, dict[int, tuple[int, int]]]:
    """Extend ``pattern`` so each listed group reports whether it took part.

    Spark returns ``''`` for a group that did not take part in a match, the
    same as for a group that captured empty text.  After the pattern we add,
    per group ``g``, the zero-width probe ``(?=(?:\\g(?:(?<=(.))|(.)))?)``:
    a backreference to an unset group fails, while one to an empty group
    matches, and then one of the two added groups captures the character
    before or after the match end.  So group ``g`` took part iff its text is
    non-empty or one of its two probe groups is non-empty.  The probes never
    change where the pattern matches.  On an empty line no probe can
    capture, so an empty group there reads as unset.

    Returns the extended pattern and, per group, the indexes of its probes.
    """
    info = group_info(pattern)
    closer = "\\E" if info.open_quote else ""
    probes: dict[int, tuple[int, int]] = {}
    parts = ["(?:" + run_start_hint(pattern + closer) + ")"]
    nxt = info.count + 1
    for g in dict.fromkeys(groups):
        if g == 0:
            continue
        parts.append("(?=(?:\\" + str(g) + "(?:(?<=([\\s\\S]))|([\\s\\S])))?)")
        probes[g] = (nxt, nxt + 1)
        nxt += 2
    return "".join(parts), probes


def is_context_free(pattern: str) -> bool:
    """True when a match depends only on the text it covers.

    Such a pattern has no lookaround, no anchor (``^ $ \\A \\z \\Z \\G``) and no
    word boundary.  Re-matching one of its matches on its own, anchored at both
    ends, then takes the same path through the pattern as the original search
    did, so every group captures the same text.  This lets a line be searched
    once for whole matches, and each short match be re-read for its groups.
    """
    p = pattern
    n = len(p)
    i = 0
    while i < n:
        c = p[i]
        if c == "\\":
            if i + 1 < n and p[i + 1] == "Q":
                i, _ = _skip_quote(p, i)
                continue
            if i + 1 < n and p[i + 1] in "bBAzZG":
                return False
            i += 2
            continue
        if c == "[":
            i = _skip_class(p, i)
            continue
        if c in "^$":
            return False
        if p.startswith("(?=", i) or p.startswith("(?!", i) or p.startswith("(?<=", i) or p.startswith("(?<!", i):
            return False
        i += 1
    return True


# characters that stand for themselves at the top level of a pattern
_PLAIN = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-_ ,:;=@%/!'\"<>~`&#")
# characters that become themselves when escaped
_ESCAPED_PLAIN = set(".-_/\\[](){}*+?|^$ ")


def literal_prefix(pattern: str) -> str:
    """Text every whole match of ``pattern`` starts with ('' when unknown).

    Only a run of plain (or escaped punctuation) characters at the very start
    counts, and none at all when the pattern has an alternation or a group,
    so the prefix is a necessary condition.  A character followed by a
    quantifier is left out, since it may repeat zero times.
    """
    if "|" in pattern or "(" in pattern or "\\Q" in pattern:
        return ""
    out: list[str] = []
    i, n = 0, len(pattern)
    while i < n:
        c = pattern[i]
        if c == "\\" and i + 1 < n and pattern[i + 1] in _ESCAPED_PLAIN:
            ch, step = pattern[i + 1], 2
        elif c in _PLAIN:
            ch, step = c, 1
        else:
            break
        if i + step < n and pattern[i + step] in "?*+{":
            break
        out.append(ch)
        i += step
    return "".join(out)


# a leading "X+" (optionally captured) where X is one character class
_LEADING_RUN = _re.compile(
    r"^(\((?:\?<[A-Za-z][A-Za-z0-9]*>)?)?(\\[wWdDsS]|\[(?:\\.|[^\]\\\[&])+\]|[A-Za-z0-9])\+[?+]?(?(1)\))"
)


def run_start_hint(pattern: str) -> str:
    """An equal pattern that does not retry inside a run of its leading class.

    For a pattern ``X+R`` (``X`` one character class, no alternation, no
    backreference, no ``\\G``) the leftmost match never starts strictly
    inside a run of ``X`` characters unless the search starts there: starting
    at the run's first character would succeed too, and sooner.  So
    ``(?:\\G|(?<!X))`` in front changes no match and no group, but turns the
    quadratic retries of ``find()`` over a long run into one try per run.
    Patterns of any other shape are returned unchanged.
    """
    m = _LEADING_RUN.match(pattern)
    if m is None or "|" in pattern or "\\G" in pattern or "\\k<" in pattern or "\\Q" in pattern:
        return pattern
    if _re.search(r"\\[1-9]", pattern):
        return pattern
    return "(?:\\G|(?<!" + m.group(2) + "))" + pattern
