"""Unzip, decode and parse file contents. This is the only ingestion step that runs in Python.

Spark cannot open a ZIP stored in a column, validate bytes against a Japanese encoding, or apply NFKC
normalisation, and its CSV reader silently repairs malformed quoting. The standard library handles all
four, one file at a time, inside Arrow batches. All downstream steps use Spark expressions.
"""

import csv
import io
import lzma
import re
import sys
import unicodedata
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Encodings to try, in order, when a payload has no byte order mark.
CANDIDATE_ENCODINGS = ("utf-8", "cp932", "shift_jis", "euc_jp")

# Flush results to Spark when either limit is reached. Each file has buffer overhead, however small its contents.
MAX_BATCH_BYTES = 2 * 2**20
MAX_BATCH_FILES = 128

_BOM = "\N{BYTE ORDER MARK}"
_LONE_CARRIAGE_RETURN = re.compile(r"\r(?!\n)")
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_ORIGIN_FIELDS = {
    "n_members": pa.int32(),
    "member_no": pa.int32(),
    "zip_member": pa.string(),
    "text_encoding": pa.string(),
    "update_line": pa.string(),
}
_TEXT_TYPE = pa.struct(_ORIGIN_FIELDS | {"text": pa.string()})
_CELLS_TYPE = pa.struct(
    _ORIGIN_FIELDS
    | {
        "headers": pa.list_(pa.string()),
        "cells": pa.list_(pa.list_(pa.string())),
        "is_malformed": pa.bool_(),
    }
)


def decode_payload(
    body: Column, encoding: Column, member_hint: Column, has_banner: Column
) -> Column:
    """Decode a file body into a struct of its ``text`` and source metadata.

    ``n_members`` is null unless the body is a readable ZIP, and ``text`` is null if no payload is found.
    """
    return _make_payload_udf(_read_payload, _TEXT_TYPE)(
        body, encoding, member_hint, has_banner
    )


def parse_payload(
    body: Column,
    encoding: Column,
    member_hint: Column,
    has_banner: Column,
    filter_header: Column,
    filter_value: Column,
) -> Column:
    """Like `decode_payload`, but return normalised ``headers`` and each record's ``cells`` instead of the text.

    ``headers`` is null if there are no records, and ``cells`` is null if quoting is malformed. If ``filter_header``
    is given, records whose value in that column is not ``filter_value`` are replaced with null before being sent
    to Spark, which preserves record positions.
    """
    return _make_payload_udf(_read_and_parse_payload, _CELLS_TYPE)(
        body, encoding, member_hint, has_banner, filter_header, filter_value
    )


def _make_payload_udf(
    reader: Callable[..., dict], result_type: pa.StructType
) -> Callable[..., Column]:
    def read_batch(columns: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        rows = ([value.as_py() for value in row] for row in zip(*columns, strict=True))
        # Read consecutive identical files once. Convert each result to Arrow immediately to limit live Python objects.
        for reader_args, group in groupby(rows, lambda row: row[:4]):
            payload = reader(*reader_args)
            for row in group:
                yield pa.array([_filter_records(payload, *row[4:])], result_type)

    def read_payloads(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield from _batch_results(read_batch(columns))

    return arrow_udf(read_payloads, from_arrow_type(result_type))


def _batch_results(results: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Combine per-file results into small batches, since unzipped and parsed data is much larger than the input."""
    pending, pending_bytes = [], 0
    for result in results:
        pending.append(result)
        pending_bytes += result.get_total_buffer_size()
        if pending_bytes >= MAX_BATCH_BYTES or len(pending) == MAX_BATCH_FILES:
            yield pa.concat_arrays(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_arrays(pending)


def _filter_records(
    payload: dict, filter_header: str | None = None, filter_value: str | None = None
) -> dict:
    if "cells" not in payload or filter_header not in payload["headers"]:
        return payload
    index = payload["headers"].index(filter_header)
    return payload | {
        "cells": [
            record if record[index : index + 1] == [filter_value] else None
            for record in payload["cells"]
        ]
    }


def _read_payload(
    body: bytes, encoding: str | None, member_hint: str | None, has_banner: bool | None
) -> dict:
    payload = (
        _find_zip_member(body, encoding, member_hint)
        if member_hint
        else _decode(body, encoding)
    )
    if has_banner and "text" in payload:
        payload["update_line"] = (
            payload["text"].partition("\n")[0].removesuffix("\r").replace('"', "")
        )
    return payload


def _read_and_parse_payload(
    body: bytes, encoding: str | None, member_hint: str | None, has_banner: bool | None
) -> dict:
    payload = _read_payload(body, encoding, member_hint, has_banner)
    text = payload.pop("text", "")
    return payload | _parse_csv(text.partition("\n")[2] if has_banner else text)


def _decode(data: bytes, encoding: str | None) -> dict:
    if encoding is None and data.startswith(_BOM.encode()):
        encoding = "utf-8-sig"
    encoding = encoding or next(
        (name for name in CANDIDATE_ENCODINGS if _is_decodable(data, name)), "utf-8"
    )
    return {
        "text_encoding": encoding,
        "text": data.decode(encoding, "replace").replace(_BOM, ""),
    }


def _is_decodable(data: bytes, encoding: str) -> bool:
    try:
        data.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def _find_zip_member(body: bytes, encoding: str | None, member_hint: str) -> dict:
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            entries = archive.infolist()
            members = (
                {"member_no": member_no, "zip_member": entry.filename}
                | _decode(archive.read(entry), encoding)
                for member_no, entry in enumerate(entries, start=1)
            )
            return {"n_members": len(entries)} | next(
                (member for member in members if member_hint in member["text"]), {}
            )
    except _ZIP_ERRORS:
        return {}


def _parse_csv(text: str) -> dict:
    # A lone carriage return is part of the cell value, but the csv module treats it as a record terminator.
    # Mask it with the BOM, which never appears in decoded text.
    masked, n_masked = _LONE_CARRIAGE_RETURN.subn(_BOM, text)
    csv.field_size_limit(max(len(masked), csv.field_size_limit()))
    lines = io.StringIO(masked, newline="\n")
    header_row = next(filter(None, csv.reader(lines)), None)
    if header_row is None:
        return {}
    headers = [
        unicodedata.normalize("NFKC", cell.replace(_BOM, "\r")).strip().strip('"')
        for cell in header_row
    ]
    try:
        records = list(filter(None, csv.reader(lines, strict=True)))
    except csv.Error:
        return {"headers": headers, "is_malformed": True}
    if n_masked:
        records = [[cell.replace(_BOM, "\r") for cell in record] for record in records]
    return {
        "headers": headers,
        "cells": records,
        "is_malformed": max(map(len, records), default=0) > len(headers),
    }
