"""Plain-Python statements of what the jobs compute, used as test oracles.

Each function works row by row on Python values with the standard ``json``
module, independent of Spark, so the Spark plans can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

CODES = ("bad_json", "bad_hashtags", "bad_text", "bad_tag", "missing_lang")


class _Duplicate(ValueError):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Duplicate(k)
        out[k] = v
    return out


def _no_constants(name):
    raise ValueError(name)


def loads_strict(text):
    """One JSON value, rejecting duplicate keys and NaN/Infinity; None if invalid."""
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None


_MISSING = object()


def decode(value):
    """(error, post dict or None) for one raw line, lower-cased first."""
    low = value.lower()
    if low.strip(" \t\r\n") == "":
        return "bad_json", None
    doc = loads_strict(low)
    if not isinstance(doc, dict):
        return "bad_json", None
    ent = doc.get("entities")
    tags = ent.get("hashtags", _MISSING) if isinstance(ent, dict) else _MISSING
    if not isinstance(tags, list):
        return "bad_hashtags", doc
    text = doc.get("text", _MISSING)
    if not isinstance(text, str):
        return "bad_text", doc
    if tags and text != "":
        if any(not (isinstance(h, dict) and isinstance(h.get("text"), str)) for h in tags):
            return "bad_tag", doc
        if "lang" not in doc:
            return "missing_lang", doc
    return None, doc


def _lang(doc):
    lang = doc.get("lang")
    if lang is None:
        return None
    if isinstance(lang, str):
        return lang
    if isinstance(lang, bool):
        return "true" if lang else "false"
    if isinstance(lang, (int, float)):
        return str(lang)
    return None


def post_fields(doc):
    tags = [h.get("text") if isinstance(h, dict) and isinstance(h.get("text"), str) else None
            for h in doc["entities"]["hashtags"]]
    return {"text": doc["text"], "lang": _lang(doc), "hashtags": tags}


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


_CREATED = re.compile(r"^[a-z]{3} ([a-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})$")
_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def created_at(doc):
    raw = doc.get("created_at")
    if not isinstance(raw, str):
        return None
    m = _CREATED.match(raw.lower())
    if not m or m.group(1) not in _MONTHS:
        return None
    mon, day, hh, mm, ss, sign, oh, om, year = m.groups()
    try:
        local = dt.datetime(int(year), _MONTHS.index(mon) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    offset = dt.timedelta(hours=int(oh), minutes=int(om))
    utc = local - offset if sign == "+" else local + offset
    return utc.replace(tzinfo=dt.timezone.utc)


def decoded_rows(lines):
    """lines: iterable of dicts with file_name, line_no, value, received_at."""
    out = []
    for row in lines:
        error, doc = decode(row["value"])
        rec = dict(row, error=error)
        if error is None:
            rec.update(post_fields(doc))
            rec["post_id"] = _int(doc.get("id"))
            user = doc.get("user")
            rec["user_id"] = _int(user.get("id")) if isinstance(user, dict) else None
            rec["created_at"] = created_at(doc)
        out.append(rec)
    return out


def cleaned(rows, lang="es", fold=False):
    out = []
    for r in rows:
        if r["error"] is not None:
            continue
        tags, text, lg = r["hashtags"], r["text"], r["lang"]
        if fold:
            tags = [t.lower() if t is not None else None for t in tags]
            text = text.lower()
            lg = lg.lower() if lg is not None else None
        if tags and text != "" and (lang is None or lg == lang):
            out.append(dict(r, hashtags=tags, text=text, lang=lg))
    return out


def count_first(rows):
    return Counter(r["hashtags"][0] for r in rows)


def top(counter, n):
    items = sorted(counter.items(), key=lambda kv: (kv[1], kv[0].encode("utf-8") if kv[0] is not None else b""), reverse=True)
    return items[:n]


_INT = re.compile(r"^ *[+-]?[0-9]+ *$")


def parse_integer(text):
    if text is None or not _INT.match(text):
        return None
    v = int(text.strip(" "))
    return v if -2**63 <= v < 2**63 else None


def parse_count_line(value):
    if "\t" not in value:
        return None, None
    key, rest = value.split("\t", 1)
    cnt = parse_integer(rest)
    return (key, cnt) if cnt is not None else (None, None)


def cleaned_line_error(value):
    """(error, tags, weight) for a cleaned-post line."""
    if "\t" in value:
        js, rest = value.split("\t", 1)
    else:
        js, rest = value, None
    doc = loads_strict(js) if js.strip(" \t\r\n") else None
    if not isinstance(doc, dict):
        return "bad_json", None, None
    lists = doc.get("hashtags")
    if not isinstance(lists, list) or any(not isinstance(x, list) for x in lists):
        return "bad_hashtags", None, None
    if any(not x or not isinstance(x[0], str) for x in lists):
        return "no_first_tag", None, None
    tags = [x[0] for x in lists]
    if rest is not None:
        w = parse_integer(rest)
        if w is None:
            return "bad_count", tags, None
        return None, tags, w
    return None, tags, 1


def group_count(items):
    c = defaultdict(int)
    for k in items:
        c[k] += 1
    return dict(c)
