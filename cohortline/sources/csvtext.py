"""Parse the CSV members of archives, binding fields by header name.

Survey exports differ in column order and header case, so one schema cannot be
bound by position across files.  Each file is read as a stream in a
``mapInPandas`` task with the standard ``csv`` tokenizer (quoted commas,
doubled quotes and line breaks, CRLF or LF), the header is matched to the
declared raw headers ignoring case, and every record comes out with the
declared column names, a batch at a time.  A file is first read through once,
since one that is damaged further on gives no records at all.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.frames import batch_frame
from cohortline.sources.archives import BLOCK_BYTES, DAMAGED, open_member
from cohortline.spec import Layout

BOM = b"\xef\xbb\xbf"
INDEX_HEADER = "index"
BATCH_ROWS = 8192
LONE_CR = re.compile(r"\r(?!\n)")
#: Spells characters that the tokenizer must not see; where a text holds it, it is doubled.
MARK = "\ue000"
_MARKED = re.compile(MARK + "(.)")


def parsed_schema(layout: Layout) -> T.StructType:
    fields = [
        T.StructField("source_id", T.LongType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("field_count", T.IntegerType()),
        T.StructField("expected", T.IntegerType()),
        T.StructField("has_bom", T.BooleanType()),
        T.StructField("crlf", T.BooleanType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("missing_headers", T.ArrayType(T.StringType())),
        T.StructField("extra_headers", T.ArrayType(T.StringType())),
        T.StructField("case_differs", T.BooleanType()),
        T.StructField("reordered", T.BooleanType()),
        T.StructField("problem", T.StringType()),
        T.StructField("export_index", T.StringType()),
    ]
    fields += [T.StructField(n, T.StringType()) for n in layout.names]
    return T.StructType(fields)


def _header_report(header: list[str], raw_headers: Sequence[str]):
    wanted = {h.lower(): i for i, h in enumerate(raw_headers)}
    position: dict[int, int] = {}
    extra, matched_order, case_differs = [], [], False
    index_pos = None
    for pos, h in enumerate(header):
        i = wanted.get(h.lower())
        if i is None or i in position:
            extra.append(h)
            if h.lower() == INDEX_HEADER and index_pos is None:
                index_pos = pos
            continue
        position[i] = pos
        matched_order.append(i)
        if h != raw_headers[i]:
            case_differs = True
    missing = [raw_headers[i] for i in range(len(raw_headers)) if i not in position]
    reordered = matched_order != sorted(matched_order)
    return position, index_pos, missing, extra, case_differs, reordered


def _defect(file: BinaryIO) -> str | None:
    """Read a file through once; says why it gives no text, if it does not."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        while block := file.read(BLOCK_BYTES):
            decoder.decode(block)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "not_utf8"
    except DAMAGED:
        return "unreadable_member"
    return None


def csv_rows(file: BinaryIO) -> Iterator[list[str]]:
    """Records of a CSV file, which end at LF or CRLF; the tokenizer would also end one at a lone CR."""
    marked = False

    def lines() -> Iterator[str]:
        nonlocal marked
        for line in io.TextIOWrapper(file, "utf-8-sig", newline="\n"):
            if MARK in line or LONE_CR.search(line):
                marked, line = True, LONE_CR.sub(MARK + "r", line.replace(MARK, MARK * 2))
            yield line

    csv.field_size_limit(sys.maxsize)
    for row in csv.reader(lines()):
        yield [_MARKED.sub(lambda m: "\r" if m[1] == "r" else MARK, v) for v in row] if marked else row


def parse_file(source_id, name: str, open_: Callable[[], BinaryIO], layout: Layout) -> Iterator[dict]:
    """Yield one 'member' row describing the file, then one 'record' row per data record.

    ``open_`` opens the file anew at each call.
    """
    names = layout.names
    raw_headers = layout.raw_headers
    base = {"source_id": source_id, "member_name": name}
    with open_() as file:
        defect = _defect(file)
    if defect == "unreadable_member":
        yield dict(base, kind="member", problem=defect)
        return
    with open_() as file:
        first_line = file.readline()
    has_bom, crlf = first_line.startswith(BOM), first_line.endswith(b"\r\n")
    if defect:
        yield dict(base, kind="member", has_bom=has_bom, crlf=crlf, problem=defect)
        return
    header = None
    with open_() as file:
        for row in csv_rows(file):
            if header is None:
                if not row:
                    continue
                header = row
                position, index_pos, missing, extra, case_differs, reordered = _header_report(header, raw_headers)
                problem = "missing_headers" if missing else None
                yield dict(base, kind="member", field_count=len(header), expected=len(header), has_bom=has_bom,
                           crlf=crlf, header=header, missing_headers=missing, extra_headers=extra,
                           case_differs=case_differs, reordered=reordered, problem=problem)
                record_no = 0
                continue
            if not row:
                continue
            record_no += 1
            rec = dict(base, kind="record", record_no=record_no, field_count=len(row), expected=len(header),
                       problem=problem)
            if not missing:
                for i, n in enumerate(names):
                    p = position[i]
                    v = row[p] if p < len(row) else None
                    rec[n] = v if v != "" else None
                if index_pos is not None:
                    v = row[index_pos] if index_pos < len(row) else None
                    rec["export_index"] = v if v != "" else None
            yield rec
    if header is None:
        yield dict(base, kind="member", has_bom=has_bom, crlf=crlf, header=[], missing_headers=list(raw_headers),
                   extra_headers=[], case_differs=False, reordered=False, problem="no_header")


def parse_csv_members(members: DataFrame, layout: Layout) -> DataFrame:
    """Parse listed archive members into member and record rows (see :func:`parsed_schema`).

    A row without packed bytes gives one report row with its problem: of kind
    ``member``, or ``archive`` if it has no name either.
    """
    schema = parsed_schema(layout)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[dict] = []
        for pdf in batches:
            for sid, name, packed, problem in zip(pdf["archive_id"], pdf["member_name"], pdf["packed"], pdf["problem"]):
                if packed is None:
                    out.append({"source_id": int(sid), "member_name": name, "kind": "archive" if name is None else "member", "problem": problem})
                    continue
                for rec in parse_file(int(sid), name, lambda: open_member(packed), layout):
                    out.append(rec)
                    if len(out) >= BATCH_ROWS:
                        yield batch_frame(out, schema)
                        out = []
        if out:
            yield batch_frame(out, schema)

    return members.select("archive_id", "member_name", "packed", "problem").mapInPandas(run, schema)


def records_of(parsed: DataFrame, usable_only: bool = True) -> DataFrame:
    """Record rows; by default only those of files whose header holds every declared field."""
    recs = parsed.where(F.col("kind") == "record")
    return recs.where(F.col("problem").isNull()) if usable_only else recs


def members_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "member")
