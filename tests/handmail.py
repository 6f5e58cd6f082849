"""Plain-Python versions of the mail rules, written from their descriptions.

They share no code with the library (no ``email`` package, no Spark), so the
tests compare two independent readings of the same rules, file by file.
"""

from __future__ import annotations

import re

WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "\x1c\x1d\x1e\x1f"
WS_RUN = re.compile("[" + re.escape(WS_CHARS) + "]+")
HEADER_LINE = re.compile(r"([\x21-\x39\x3b-\x7e]+):(.*)", re.S)

DISCLAIMERS = [
    "This message is intended only for the use of the Addressee",
    "privileged and confidential",
    "If you are not the intended recipient",
    "Any review, retransmission, dissemination",
    "Information contained in this email may be confidential",
]
SIGNOFFS = ["Best regards", "Regards", "Thanks", "Sincerely", "Thank you"]


def decode(content: bytes | None) -> str:
    text = (content or b"").decode("utf-8", errors="ignore")
    return text.replace("\r\n", "\n").replace("\r", "\n")


def lines_of(text: str) -> list[str]:
    """Lines split at line feeds only, each keeping its line feed."""
    return re.findall(r"[^\n]*\n|[^\n]+\Z", text)


def split_headers(text: str) -> tuple[list[tuple[str, str]], str]:
    """``([(name, value)], body)``: headers up to the first empty line."""
    lines = lines_of(text)
    headers: list[list[str]] = []
    i = 0
    while i < len(lines):
        line = lines[i]
        if line in ("\n", ""):
            i += 1
            break
        if line[0] in " \t" and headers:
            headers[-1][1] += line
            i += 1
            continue
        m = HEADER_LINE.fullmatch(line)
        if not m:
            break
        headers.append([m.group(1), m.group(2).lstrip(" \t")])
        i += 1
    body = "".join(lines[i:])
    return [(n, v.rstrip("\n")) for n, v in headers], body


def header(headers, name):
    for n, v in headers:
        if n.lower() == name.lower():
            return v
    return None


def boundary_of(headers) -> str | None:
    ctype = header(headers, "Content-Type")
    if ctype is None or not ctype.split(";")[0].strip().lower().startswith("multipart/"):
        return None
    m = re.search(r'(?i);\s*boundary\s*=\s*(?:"([^"]*)"|([^;\s]+))', ctype)
    if not m:
        return None
    return m.group(1) if m.group(1) is not None else m.group(2)


def first_part(body: str, boundary: str) -> str | None:
    """Text of the first part between delimiter lines; None when there is none."""
    lines = lines_of(body)
    delim = re.compile(re.escape("--" + boundary) + r"(--)?[ \t]*\n?")
    starts = [i for i, ln in enumerate(lines) if delim.fullmatch(ln)]
    if not starts:
        return None
    begin = starts[0] + 1
    end = starts[1] if len(starts) > 1 else len(lines)
    part = "".join(lines[begin:end])
    if len(starts) > 1 and part.endswith("\n"):
        part = part[:-1]
    return part


def parse(content: bytes | None) -> dict:
    """``Date, From, To, raw_body, reason`` of one file."""
    headers, body = split_headers(decode(content))
    out = {"Date": header(headers, "Date"), "From": header(headers, "From"),
           "To": header(headers, "To"), "reason": None}
    boundary = boundary_of(headers)
    if boundary is not None:
        part = first_part(body, boundary)
        if part is not None:
            part_headers, part_body = split_headers(part)
            if boundary_of(part_headers) is not None:
                out.update(raw_body=None, reason="nested multipart")
                return out
            body = part_body
    out["raw_body"] = body
    return out


def collapse(text: str) -> str:
    return WS_RUN.sub(" ", text).strip(WS_CHARS)


WS_CLASS = "[" + re.escape(WS_CHARS) + "]"
FORWARDED = re.compile("(?i)(?:(?<!-)-+" + WS_CLASS + "*Original Message" + WS_CLASS
                       + "*-+|From:[^\n]*|To:[^\n]*|Sent:[^\n]*|Subject:[^\n]*)")
BLANK_LINE = re.compile("\n" + WS_CLASS + "*\n")


def _cut_first(text: str, phrases: list[str]) -> str:
    m = re.search("(?i)(?:" + "|".join(re.escape(p) for p in phrases) + ")", text)
    return text if m is None else text[:m.start()]


def _cut_signature(text: str) -> str:
    body = text[:-1] if text.endswith("\n") else text
    last_bad = max(body.rfind(" "), body.rfind("\n"))
    for i, ch in enumerate(text):
        if ch in "-_" and text.startswith(ch * 2, i) and i + 2 > last_bad:
            return text[:i]
        if ch == "\n":
            m = BLANK_LINE.match(text, i)
            if m and m.end() > last_bad:
                return text[:i]
    return text


def clean_steps(body: str | None) -> list[str]:
    s0 = body or ""
    s1 = FORWARDED.sub("", s0)
    s2 = s1
    for phrase in DISCLAIMERS:
        s2 = _cut_first(s2, [phrase])
    s3 = _cut_signature(s2)
    s4 = _cut_first(s3, SIGNOFFS)
    s5 = collapse(s4)
    return [s0, s1, s2, s3, s4, s5]


def windows(text: str, window: int = 400, overlap: int = 50) -> list[str]:
    tokens = text.split(" ")
    if len(tokens) <= window:
        return [text]
    step = window - overlap
    out, k = [], 0
    while True:
        out.append(" ".join(tokens[k * step:k * step + window]))
        if k * step + window >= len(tokens):
            return out
        k += 1
