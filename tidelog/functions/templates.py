"""Header templates of joined-groups rules.

A template is constant text with ``${N}`` (group by index), ``${name}``
(named group) and ``${ref:-default}`` references; ``$${...}`` stands for the
literal text ``${...}``.  Templates are parsed once on the driver into a list
of parts, which :mod:`tidelog.functions.extract` turns into ``concat``
expressions over the per-match group arrays, so captured text is never
expanded again.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Ref:
    """A group reference; ``default`` applies when the group did not take part."""

    key: str
    default: str | None = None


Part = str | Ref


def parse_template(template: str) -> list[Part]:
    """Split a template into constant strings and :class:`Ref` parts."""
    parts: list[Part] = []
    buf: list[str] = []
    i = 0
    n = len(template)
    while i < n:
        if template.startswith("$${", i):
            close = template.find("}", i + 3)
            if close < 0:
                buf.append(template[i:])
                break
            buf.append(template[i + 1:close + 1])
            i = close + 1
            continue
        if template.startswith("${", i):
            close = template.find("}", i + 2)
            if close < 0:
                buf.append(template[i:])
                break
            body = template[i + 2:close]
            if buf:
                parts.append("".join(buf))
                buf = []
            if ":-" in body:
                key, default = body.split(":-", 1)
                parts.append(Ref(key, default))
            else:
                parts.append(Ref(body))
            i = close + 1
            continue
        buf.append(template[i])
        i += 1
    if buf:
        parts.append("".join(buf))
    return parts


def resolve_ref(key: str, group_count: int, names: dict[str, int]) -> int | None:
    """Group index a reference names, or None when it names no group."""
    try:
        idx = int(key)
    except ValueError:
        return names.get(key)
    if idx < 0 or idx > group_count:
        return None
    return idx
