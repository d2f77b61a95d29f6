"""Column expressions that pull message bodies out of a line.

Every function here returns a :class:`~pyspark.sql.Column` built only from
Spark built-ins (``regexp_extract_all``, ``transform``, ``concat`` ...), so
extraction runs inside whole-stage code generation on the executors.  Java
``find()`` semantics carry over unchanged: every non-overlapping match counts,
empty matches included, and a group that did not take part reads as ``''``.

Each distinct group costs one regex pass over the line, so only the groups a
rule asks for are built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelog.functions.regex import group_info, is_context_free, run_start_hint, whole_match, with_participation
from tidelog.functions.templates import Ref, parse_template, resolve_ref


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_arrays(line: Column | str, regex: str, groups: Sequence[int]) -> dict[int, Column]:
    """One ``regexp_extract_all`` per distinct group: match i's text at index i.

    Matches of one pattern over one line are the same for every group, so
    the arrays line up index by index.
    """
    line = _col(line)
    search = run_start_hint(regex)
    return {g: F.regexp_extract_all(line, F.lit(search), g) for g in dict.fromkeys(groups)}


def _zip(arrays: Sequence[Column]) -> Column:
    """Arrays zipped into one array of structs with fields "0", "1", ...

    Each array is evaluated once, outside any lambda: a regex call written
    inside a ``transform`` body would run again for every element.
    """
    return F.arrays_zip(*arrays)


def match_group_arrays(line: Column | str, regex: str, groups: Sequence[int]) -> tuple[Column, dict[int, str]]:
    """Per match, the text of each distinct group: an array of structs.

    Returns the array and the struct field of each group.  A context-free
    pattern is searched once for whole matches and each match is re-read with
    the anchored pattern (a short text); otherwise each group takes its own
    ``regexp_extract_all`` pass over the line and the arrays are zipped.
    """
    line = _col(line)
    distinct = list(dict.fromkeys(groups))
    field = {g: str(i) for i, g in enumerate(distinct)}
    if is_context_free(regex) and any(g != 0 for g in distinct):
        anchored = whole_match(regex)
        whole = F.regexp_extract_all(line, F.lit(run_start_hint(regex)), 0)
        per_match = F.transform(
            whole,
            lambda m: F.struct(
                *[(m if g == 0 else F.regexp_extract(m, anchored, g)).alias(field[g]) for g in distinct]
            ),
        )
        return per_match, field
    search = run_start_hint(regex)
    return _zip([F.regexp_extract_all(line, F.lit(search), g) for g in distinct]), field


def extract_groups(line: Column | str, regex: str, groups: Sequence[int]) -> Column:
    """For every match, the listed groups in list order (repeats allowed).

    Null line gives null; a line without a match gives ``[]``.
    """
    groups = list(groups)
    distinct = list(dict.fromkeys(groups))
    if len(distinct) == 1:
        only = F.regexp_extract_all(_col(line), F.lit(run_start_hint(regex)), distinct[0])
        if len(groups) == 1:
            return only
        return F.flatten(F.transform(only, lambda x: F.array(*([x] * len(groups)))))
    per_match, field = match_group_arrays(line, regex, distinct)
    return F.flatten(F.transform(per_match, lambda s: F.array(*[s.getField(field[g]) for g in groups])))


def all_groups(regex: str) -> list[int]:
    """Groups 0..n of a pattern with n capturing groups."""
    return list(range(group_info(regex).count + 1))


def extract_all_groups(line: Column | str, regex: str) -> Column:
    """Group 0 and every capturing group of every match: n + 1 bodies per match."""
    return extract_groups(line, regex, all_groups(regex))


def _unset(s: Column, text: str, pa: str, pb: str) -> Column:
    return (s.getField(text) == "") & (s.getField(pa) == "") & (s.getField(pb) == "")


def unset_group_in_any_match(line: Column | str, regex: str, groups: Sequence[int]) -> Column:
    """True when in some match a listed group did not take part.

    Uses the participation probes of
    :func:`tidelog.functions.regex.with_participation`.
    """
    line = _col(line)
    probe, slots = with_participation(regex, list(groups))
    if not slots:
        return F.lit(False)
    arrays = []
    checks = []
    for g, (a, b) in slots.items():
        base = len(arrays)
        arrays += [F.regexp_extract_all(line, F.lit(probe), k) for k in (g, a, b)]
        checks.append((str(base), str(base + 1), str(base + 2)))
    zipped = _zip(arrays)

    def any_unset(s):
        out = None
        for t, pa, pb in checks:
            c = _unset(s, t, pa, pb)
            out = c if out is None else (out | c)
        return out

    return F.exists(zipped, any_unset)


def _template_value(parts, field, unset, s):
    pieces = []
    for part in parts:
        if isinstance(part, _GroupRef):
            text = s.getField(field[part.idx])
            if part.default is not None and part.idx in unset:
                text = F.when(_unset(s, *unset[part.idx]), F.lit(part.default)).otherwise(text)
            pieces.append(text)
        else:
            pieces.append(F.lit(part))
    if not pieces:
        return F.lit("")
    return pieces[0] if len(pieces) == 1 else F.concat(*pieces)


@dataclass(frozen=True)
class _GroupRef:
    idx: int
    default: str | None


def _compile_templates(regex: str, headers: Sequence[tuple[str, str]]):
    info = group_info(regex)
    compiled = []
    for name, template in headers:
        parts = []
        for part in parse_template(template or ""):
            if isinstance(part, Ref):
                idx = resolve_ref(part.key, info.count, info.names)
                if idx is None:
                    raise ValueError(f"template of header {name!r} names unknown group {part.key!r}")
                parts.append(_GroupRef(idx, part.default))
            else:
                parts.append(part)
        compiled.append((name, parts))
    return compiled


def render_matches(line: Column | str, regex: str, headers: Sequence[tuple[str, str]]) -> Column:
    """Per match, a struct with one string field per header (template filled).

    Header order is kept as given.  A group that did not take part gives
    ``''``, or the template's ``:-`` default.
    """
    line = _col(line)
    compiled = _compile_templates(regex, headers)
    refs = [p for _, parts in compiled for p in parts if isinstance(p, _GroupRef)]
    used = sorted({p.idx for p in refs} | {0})
    defaulted = sorted({p.idx for p in refs if p.default is not None} - {0})
    if not defaulted:
        per_match, field = match_group_arrays(line, regex, used)
        return F.transform(
            per_match,
            lambda s: F.struct(*[_template_value(parts, field, {}, s).alias(name) for name, parts in compiled]),
        )
    arrays = [F.regexp_extract_all(line, F.lit(run_start_hint(regex)), g) for g in used]
    field = {g: str(i) for i, g in enumerate(used)}
    unset: dict[int, tuple[str, str, str]] = {}
    if defaulted:
        probe, slots = with_participation(regex, defaulted)
        for g, (a, b) in slots.items():
            base = len(arrays)
            arrays += [F.regexp_extract_all(line, F.lit(probe), a), F.regexp_extract_all(line, F.lit(probe), b)]
            unset[g] = (field[g], str(base), str(base + 1))
    zipped = _zip(arrays)
    return F.transform(
        zipped,
        lambda s: F.struct(*[_template_value(parts, field, unset, s).alias(name) for name, parts in compiled]),
    )


def csv_field(value: Column) -> Column:
    """Wrap a field in double quotes, doubling any quote inside."""
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def _csv_literal(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def join_groups(line: Column | str, regex: str, headers: Sequence[tuple[str, str]], delimiter: str = ",") -> Column:
    """One CSV text per line: quoted header row sorted by name, then a row per match.

    Null when the line has no match (or is null).
    """
    ordered = sorted(headers, key=lambda h: h[0])
    rows = render_matches(line, regex, ordered)
    names = [name for name, _ in ordered]
    header_row = delimiter.join(_csv_literal(n) for n in names)
    lines = F.transform(
        rows, lambda r: F.concat_ws(delimiter, *[csv_field(r.getField(n)) for n in names])
    )
    return F.when(
        F.size(rows) > 0, F.concat(F.lit(header_row + "\n"), F.array_join(lines, "\n"))
    )
