"""Brute-force Python reading of extraction rules, for tests.

Walks every line with ``re`` (patterns translated to Java's meaning of ``.``,
``\\w``, ``\\s`` and named groups) and parses times by hand.  Slow and simple
on purpose.
"""

import datetime as dt
import re

from tidelog.functions.timestamps import instant_nanos

NOW_NS = instant_nanos("2024-03-16T00:00:00Z")
# characters Java's "." does not match (line terminators)
JAVA_DOT = "[^\n\r\u0085\u2028\u2029]"


def java_to_python(pattern: str) -> str:
    out, i, n, in_class = [], 0, len(pattern), 0
    while i < n:
        c = pattern[i]
        if c == "\\" and i + 1 < n:
            out.append(pattern[i:i + 2])
            i += 2
            continue
        if c == "[":
            in_class += 1
        elif c == "]" and in_class:
            in_class -= 1
        elif c == "." and not in_class:
            out.append(JAVA_DOT)
            i += 1
            continue
        elif pattern.startswith("(?<", i) and pattern[i + 3:i + 4] not in ("=", "!"):
            out.append("(?P<")
            i += 3
            continue
        out.append(c)
        i += 1
    return re.compile("".join(out), re.ASCII)


def time_regex(fmt: str):
    """A regex reading a Java date-time pattern's fields, and their letters."""
    parts, letters, i = [], [], 0
    while i < len(fmt):
        c = fmt[i]
        if c == "'":
            j = fmt.index("'", i + 1)
            parts.append(re.escape(fmt[i + 1:j]))
            i = j + 1
            continue
        j = i
        while j < len(fmt) and fmt[j] == c:
            j += 1
        run = j - i
        if c.isalpha():
            letters.append(c)
            parts.append(r"(\d{1,%d})" % run if c == "S" else r"(\d{%d})" % run)
        else:
            parts.append(re.escape(fmt[i:j]))
        i = j
    return re.compile("^" + "".join(parts) + "$"), letters


def local_ns(raw: str, fmt: str):
    regex, letters = time_regex(fmt)
    m = regex.match(raw)
    if not m:
        return None
    f = dict(zip(letters, m.groups()))
    try:
        t = dt.datetime(int(f["y"]), int(f["M"]), int(f["d"]), int(f.get("H", 0)), int(f.get("m", 0)), int(f.get("s", 0)))
    except ValueError:
        return None
    frac = int((f.get("S") or "0").ljust(9, "0"))
    return instant_nanos(t.replace(tzinfo=dt.timezone.utc)) + frac


def zone_seconds(zone):
    if not zone or zone in ("UTC", "Z"):
        return 0
    sign = -1 if zone[0] == "-" else 1
    h, m = zone[1:].split(":")
    return sign * (int(h) * 3600 + int(m) * 60)


def csv(fields, delim):
    return delim.join('"' + v.replace('"', '""') + '"' for v in fields)


def render(template, m):
    def sub(x):
        key = x.group(1)
        return (m.group(int(key)) if key.isdigit() else m.group(key)) or ""

    return re.sub(r"\$\{([^}]*)\}", sub, template)


def parse(rule, line):
    if rule.direction_first is None and rule.direction_second is None:
        direction = "FIRST"
    elif line is not None and rule.direction_first and java_to_python(rule.direction_first).search(line):
        direction = "FIRST"
    elif line is not None and rule.direction_second and java_to_python(rule.direction_second).search(line):
        direction = "SECOND"
    else:
        return None
    if line is None:
        return None
    body_re = java_to_python(rule.regexp)
    if rule.join_groups:
        headers = sorted(rule.headers)
        rows = [csv([render(t, m) for _, t in headers], rule.delimiter) for m in body_re.finditer(line)]
        bodies = [csv([h for h, _ in headers], rule.delimiter) + "\n" + "\n".join(rows)] if rows else []
    else:
        groups = rule.body_groups()
        bodies = [m.group(g) or "" for m in body_re.finditer(line) for g in groups]
    if not bodies:
        return None
    raw = ts = err = None
    if rule.timestamp_regexp:
        found = java_to_python(rule.timestamp_regexp).search(line)
        raw = found.group(0) if found else None
        if raw is None:
            err = "timestamp_not_found"
    if rule.timestamp_format and err is None:
        loc = local_ns(raw, rule.timestamp_format)
        if loc is None:
            err = "timestamp_unparsable"
        else:
            ts = loc - zone_seconds(rule.timestamp_zone) * 1_000_000_000
    if err is None and ts is not None and rule.skip_before_ns is not None and ts < rule.skip_before_ns:
        return None
    return direction, bodies, raw, ts, err
