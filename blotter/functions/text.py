"""Column functions that clean email bodies for language-model use.

Every rule is one ``regexp_replace`` on the JVM.  The rules run in a fixed
order and are deliberately literal (they are not idempotent, and some cut
more than a reader might expect, e.g. ``Thanksgiving`` matches ``Thanks``):

1. forwarded headers: each ``Original Message`` between dash runs, and each
   ``From:``, ``To:``, ``Sent:`` or ``Subject:`` anywhere, through its line end;
2. disclaimers: for each phrase in turn, cut from its first occurrence to
   the end of the text;
3. signature: cut from the earliest ``--``, ``__`` or blank line that is
   followed only by characters other than space and line break (plus at
   most one final line break);
4. sign-off: cut from the first closing phrase, even inside a word;
5. white space: collapse every run to one space and trim.

Regex notes: ``(?U)`` makes ``\\s`` the Unicode White_Space set and the class
adds U+001C..U+001F, so "white space" matches what Python's ``str.split``
splits on; ``(?d)`` makes ``.`` stop only at ``\\n``; ``(?iu)`` folds case
over Unicode.  Look-behinds keep the scans over long dash runs linear without
changing which match comes first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x{1c}-\x{1f}]"

# Legal disclaimer phrases, cut from their first occurrence (case ignored).
DISCLAIMER_PHRASES = [
    "This message is intended only for the use of the Addressee",
    "privileged and confidential",
    "If you are not the intended recipient",
    "Any review, retransmission, dissemination",
    "Information contained in this email may be confidential",
]

# Closing phrases, cut from the first one found (case ignored).
SIGNOFF_PHRASES = ["Best regards", "Regards", "Thanks", "Sincerely", "Thank you"]

FORWARD_HEADERS_RE = (
    rf"(?iudU)(?:(?<!-)-++{WS}*+Original Message{WS}*+-+|From:.*|To:.*|Sent:.*|Subject:.*)"
)
SIGNOFF_RE = "(?isuU)(?:" + "|".join(SIGNOFF_PHRASES) + ").*"
WHITESPACE_RE = rf"(?U){WS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(c) -> Column:
    """Collapse every white-space run to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RE, " "))


def strip_forward_headers(c) -> Column:
    return F.regexp_replace(_col(c), FORWARD_HEADERS_RE, "")


def strip_disclaimers(c, phrases: list[str] = DISCLAIMER_PHRASES) -> Column:
    out = _col(c)
    for phrase in phrases:
        out = F.regexp_replace(out, "(?isuU)" + _quote(phrase) + ".*", "")
    return out


def strip_signature(c) -> Column:
    """Cut from the earliest mark after which no space or inner line break follows.

    Only the last word of the text and the white space before it can hold such a
    mark, so the text is read from its end: the time doesn't depend on how many
    blank lines or dashes stand before.
    """
    def cut(text: Column) -> Column:
        backwards = F.reverse(text)
        length = F.length(text)
        word = F.length(F.regexp_extract(backwards, r"\A\n?[^ \n]*+", 0))  # the last word, a final line break included
        blank = rf"(?U)\A\n{WS}*\n"
        before = F.regexp_extract(F.substring(backwards, word + 1, length), blank, 0)
        at_end = F.regexp_extract(backwards, blank, 0)
        mark = F.regexp_instr(F.substring(text, length - word + 1, word), F.lit("--|__"))
        start = F.least(
            F.when(before != "", length - word - F.length(before)),
            F.when(at_end != "", length - F.length(at_end)),
            F.when(mark > 0, length - word + mark - 1),
        )
        return F.when(start.isNull(), text).otherwise(F.substring(text, F.lit(1), start))

    return F.transform(F.array(_col(c)), cut)[0]


def strip_signoff(c) -> Column:
    return F.regexp_replace(_col(c), SIGNOFF_RE, "")


def clean_steps(c) -> list[Column]:
    """The text after each cleaning rule, in order (input NULL becomes empty)."""
    s0 = F.coalesce(_col(c), F.lit(""))
    s1 = strip_forward_headers(s0)
    s2 = strip_disclaimers(s1)
    s3 = strip_signature(s2)
    s4 = strip_signoff(s3)
    s5 = normalize_whitespace(s4)
    return [s0, s1, s2, s3, s4, s5]


def clean_body(c) -> Column:
    """All five cleaning rules; NULL or empty input gives empty text."""
    return clean_steps(c)[-1]


def _quote(text: str) -> str:
    """Escape regex metacharacters of a literal phrase."""
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
