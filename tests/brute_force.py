"""Plain-Python versions of the feed, extract and grouping rules, for comparison on small data."""

from __future__ import annotations

import datetime as dt
import json
import re

CHANGED_AT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\Z")
FIELDS = ["first_name", "last_name", "occupation", "email", "ssn", "salary"]
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_line(line: str):
    """(record dict, None) for a valid change line, else (None, reason)."""
    if line.strip() == "":
        return None, "blank"
    try:
        rec = json.loads(line, object_pairs_hook=_pairs, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except Exception:
        return None, "malformed"
    if not isinstance(rec, dict):
        return None, "not_object"
    emp = rec.get("emp_id")
    if not isinstance(emp, int) or isinstance(emp, bool) or not (-(2**63) <= emp < 2**63):
        return None, "emp_id"
    if not isinstance(rec.get("op"), str) or rec["op"] not in ("I", "U", "D"):
        return None, "op"
    ts = rec.get("changed_at")
    if not isinstance(ts, str) or not CHANGED_AT.match(ts):
        return None, "changed_at"
    try:
        changed = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None, "changed_at"
    if "salary" in rec and rec["salary"] is not None:
        s = rec["salary"]
        if isinstance(s, bool):
            return None, "salary"
        if isinstance(s, int):
            ok = INT_MIN <= s <= INT_MAX
        elif isinstance(s, str):
            ok = bool(re.fullmatch(r"[0-9]+", s)) and int(s) <= INT_MAX
            if ok:
                rec["salary"] = int(s)
        else:
            ok = False
        if not ok:
            return None, "salary"
    out = {"emp_id": emp, "op": rec["op"], "changed_at": changed}
    for f in FIELDS:
        if f in rec:
            v = rec[f]
            if f != "salary" and v is not None and not isinstance(v, str):
                v = json.dumps(v) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)
            out[f] = v
    return out, None


def valid_records(rows):
    """rows: (file_name, line_no, line, received_at); one record per (file_name, line_no)."""
    seen = {}
    for file_name, line_no, line, received_at in rows:
        seen[(file_name, line_no)] = (line, received_at)
    out = []
    for (file_name, line_no), (line, received_at) in seen.items():
        rec, _ = parse_line(line)
        if rec is not None:
            out.append({**rec, "file_name": file_name, "line_no": line_no, "received_at": received_at})
    return out


def merge(base: dict, records: list[dict]) -> dict:
    """Apply records in change order to {emp_id: row dict}; returns the new table."""
    table = {k: dict(v) for k, v in base.items()}
    for r in sorted(records, key=lambda r: (r["changed_at"], r["received_at"], r["file_name"], r["line_no"])):
        k = r["emp_id"]
        if r["op"] == "D":
            table.pop(k, None)
            continue
        row = table.get(k) or {"emp_id": k, "first_name": None, "last_name": None, "occupation": None,
                               "email": None, "ssn": None, "salary": None, "dob": None}
        for f in FIELDS:
            if f in r:
                row[f] = r[f]
        table[k] = row
    return table


def components(nodes, edges):
    """Connected components by union-find; returns {node: smallest node of its component}."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}
