"""A plain-Python reading of the quoted CSV dialect, used as a brute-force check.

It walks the text character by character; the library does the same work
with regular expressions inside Spark.
"""

from __future__ import annotations


def _line_end(text: str, i: int) -> int:
    """Index of the line end (or text end) at or after i."""
    j = text.find("\n", i)
    if j < 0:
        return len(text)
    return j - 1 if j > 0 and text[j - 1] == "\r" and j - 1 >= i else j


def _skip_line_end(text: str, i: int) -> int:
    if text.startswith("\r\n", i):
        return i + 2
    if text.startswith("\n", i):
        return i + 1
    return i


def parse(text: str) -> list[tuple[str, bool, list[str]]]:
    """(raw, malformed, fields) for each record, blank lines dropped."""
    out = []
    i, n = 0, len(text)
    while i < n:
        start, fields, bad = i, [], False
        while True:
            if i < n and text[i] == '"':
                j, buf, closed = i + 1, [], False
                while j < n:
                    if text[j] == '"':
                        if j + 1 < n and text[j + 1] == '"':
                            buf.append('"')
                            j += 2
                            continue
                        closed = True
                        j += 1
                        break
                    buf.append(text[j])
                    j += 1
                if not closed:
                    bad, end = True, _line_end(text, i)
                    break
                i = j
                fields.append("".join(buf))
                if i < n and text[i] == ",":
                    i += 1
                    continue
                if i >= n or text.startswith("\n", i) or text.startswith("\r\n", i):
                    end = i
                    break
                bad, end = True, _line_end(text, i)
                break
            j = i
            while j < n and text[j] != "," and text[j] != "\n" and not text.startswith("\r\n", j):
                j += 1
            fields.append(text[i:j])
            i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            end = i
            break
        raw = text[start:end]
        i = _skip_line_end(text, end)
        if bad:
            out.append((raw, True, [raw]))
        elif raw != "":
            out.append((raw, False, fields))
        if end >= n:
            break
    return out
