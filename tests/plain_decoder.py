"""A plain-Python decoder of page-view JSON, written from the decoding rules.

It shares no code with the Spark decoder and serves as the brute-force answer in tests.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal, InvalidOperation

MIN_MS = -62135596800000
MAX_MS = 253402300799999


class Bad(Exception):
    pass


class _Parser:
    """Recursive-descent JSON parser that accepts bare field names and trailing commas."""

    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def peek(self):
        self.ws()
        return self.s[self.i] if self.i < len(self.s) else ""

    def value(self):
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c == '"':
            return ("string", self.string())
        m = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?").match(self.s, self.i)
        if m and m.group(0):
            self.i = m.end()
            txt = m.group(0)
            if m.group(2) is None and m.group(3) is None:
                return ("integer", int(txt))
            return ("number", Decimal(txt))
        for word, val in (("true", ("boolean", True)), ("false", ("boolean", False)), ("null", ("null", None))):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        raise Bad("value")

    def string(self):
        assert self.s[self.i] == '"'
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("cut")
            c = self.s[self.i]
            if c == '"':
                self.i += 1
                break
            if c == "\\":
                e = self.s[self.i + 1 : self.i + 2]
                if e == "u":
                    out.append(chr(int(self.s[self.i + 2 : self.i + 6], 16)))
                    self.i += 6
                    continue
                mapping = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
                if e not in mapping:
                    raise Bad("escape")
                out.append(mapping[e])
                self.i += 2
                continue
            if ord(c) < 0x20:
                raise Bad("control")
            out.append(c)
            self.i += 1
        text = "".join(out)
        # Join surrogate pairs written as two escapes.
        return text.encode("utf-16", "surrogatepass").decode("utf-16")

    def obj(self):
        self.i += 1
        items = {}
        while True:
            c = self.peek()
            if c == "}":
                self.i += 1
                return ("object", items)
            if c == '"':
                name = self.string()
            else:
                m = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*").match(self.s, self.i)
                if not m:
                    raise Bad("name")
                name = m.group(0)
                self.i = m.end()
            if self.peek() != ":":
                raise Bad("colon")
            self.i += 1
            if name in items:
                raise Bad("duplicate")
            items[name] = self.value()
            c = self.peek()
            if c == ",":
                self.i += 1
                continue
            if c == "}":
                continue
            raise Bad("object")

    def arr(self):
        self.i += 1
        items = []
        while True:
            c = self.peek()
            if c == "]":
                self.i += 1
                return ("array", items)
            items.append(self.value())
            c = self.peek()
            if c == ",":
                self.i += 1
            elif c != "]":
                raise Bad("array")


def parse(text: str):
    p = _Parser(text)
    v = p.value()
    if p.peek() != "":
        raise Bad("trailing")
    return v


def _json_text(v) -> str:
    kind, x = v
    if kind == "string":
        return x
    if kind == "integer":
        return str(x)
    if kind == "number":
        return str(x)
    if kind == "boolean":
        return "true" if x else "false"
    return None


def _text(v):
    if v is None or v[0] == "null":
        return None
    if v[0] in ("object", "array"):
        return "<json>"
    return _json_text(v)


def _trunc(d: Decimal) -> int:
    return int(d)  # int() truncates toward zero


def decode(text):
    """(decode_ok, event_name, user_id, page_id, timestamp_ms, event_params or None)."""
    bad = (False, None, None, None, None, None)
    if text is None:
        return bad
    try:
        kind, top = parse(text)
    except (Bad, IndexError, ValueError, InvalidOperation):
        return bad
    if kind != "object":
        return bad
    ts = top.get("timestamp_ms")
    ts_value = None
    if ts is not None and ts[0] != "null":
        if ts[0] == "integer":
            ts_value = ts[1]
        elif ts[0] == "number":
            if not math.isfinite(float(ts[1])):
                return bad
            ts_value = _trunc(ts[1])
        elif ts[0] == "string" and re.fullmatch(r"[+-]?[0-9]+", ts[1]):
            ts_value = int(ts[1])
        else:
            return bad
        if not (MIN_MS <= ts_value <= MAX_MS):
            return bad
    params = None
    ep = top.get("event_params")
    if ep is not None and ep[0] == "object":
        m = ep[1]
        et = m.get("engaged_time")
        if et is None or et[0] == "null":
            engaged = None
        elif et[0] == "integer":
            engaged = et[1] if -(2**63) <= et[1] < 2**63 else 0
        elif et[0] == "number":
            v = _trunc(et[1])
            engaged = v if -(2**63) <= v < 2**63 else 0
        elif et[0] == "string":
            try:
                v = _trunc(Decimal(et[1].strip()))
                engaged = v if -(2**63) <= v < 2**63 else 0
            except InvalidOperation:
                engaged = 0
        else:
            engaged = 0
        te = m.get("test_event")
        if te is None or te[0] == "null":
            test = None
        elif te[0] == "boolean":
            test = te[1]
        elif te[0] == "string":
            test = te[1].lower() == "true"
        else:
            test = False
        params = (engaged, _text(m.get("page_title")), _text(m.get("traffic_source")), test)
    return (True, _text(top.get("event_name")), _text(top.get("user_id")), _text(top.get("page_id")), ts_value, params)
