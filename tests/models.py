"""Straightforward Python statements of the parsing rules, used as test models.

They follow the rules literally (split, then index), row by row, so the
column expressions of the library can be checked against them on many
generated inputs.
"""

from __future__ import annotations

import datetime as dt
import re

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def split_dropping_trailing(s: str, sep: str) -> list[str]:
    """Split on a literal separator; trailing empty fields are dropped.

    A string without the separator is one field (so '' gives ['']).
    """
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(line: str | None) -> list[str]:
    if line is None:
        return []
    if line == "":
        return [""]
    kept = line.rstrip(" ")
    if kept == "":
        return []
    return kept.split(" ")


def referer_host(referer: str) -> str:
    parts = split_dropping_trailing(referer.replace("//", "/"), "/")
    return parts[1] if len(parts) > 2 else ""


def signed_int(text: str) -> int | None:
    if re.fullmatch(r"[+-]?[0-9]+", text) is None:
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def course_id(url: str) -> int | None:
    if not url.startswith("/class"):
        return 0
    parts = split_dropping_trailing(url, "/")
    if len(parts) < 3:
        return None
    part = parts[2]
    dot = part.rfind(".")
    if dot < 0:
        return None
    return signed_int(part[:dot])


def log_time(text: str) -> str | None:
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text) is None:
        return None
    try:
        dt.datetime(int(text[0:4]), int(text[5:7]), int(text[8:10]),
                    int(text[11:13]), int(text[14:16]), int(text[17:19]))
    except ValueError:
        return None
    return text.replace("-", "").replace(":", "").replace(" ", "")


def parse_line(line: str):
    """('reject', reason) or ('clean', ip, log_time, course_id, status, referer)."""
    fields = split_dropping_trailing(line, "\t")
    if len(fields) < 5:
        return ("reject", "fields")
    request = split_dropping_trailing(fields[2], " ")
    if len(request) < 2:
        return ("reject", "request")
    url = request[1]
    course = course_id(url)
    if course is None:
        return ("reject", "course_id")
    compact = log_time(fields[1])
    if compact is None:
        return ("reject", "time")
    status = signed_int(fields[3])
    if status is None:
        return ("reject", "status")
    return ("clean", fields[0], compact, course, status, fields[4])


def control_stripped(text: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", text)


def url_decode(text: str) -> str | None:
    """Form decoding: '+' is a space, runs of %XX are UTF-8 bytes; None if an escape is bad."""
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c == "+":
            out.append(" ")
            i += 1
        elif c == "%":
            buf = bytearray()
            while i < n and text[i] == "%":
                pair = text[i + 1:i + 3]
                if len(pair) < 2 or any(ch not in "0123456789abcdefABCDEF" for ch in pair):
                    return None
                buf.append(int(pair, 16))
                i += 3
            out.append(buf.decode("utf-8", "replace"))
        else:
            out.append(c)
            i += 1
    return "".join(out)


def search_term(referer: str) -> str:
    match = re.search(r"\?[^=&#]*=([^&#]*)", referer)
    if match is None:
        return ""
    raw = match.group(1)
    decoded = url_decode(raw)
    return raw if decoded is None else decoded
