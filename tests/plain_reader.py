"""Standard-library reference parser for an archive's landing files, used to verify ingestion."""

from __future__ import annotations

import csv
import json
from dataclasses import dataclass
from datetime import datetime

from backflow.sources.manifest import Source, get_active_sources
from tests.support import read_archive_records


class _RawJsonNumber(str):
    """A JSON number stored as its original text."""


@dataclass
class ParsedFile:
    """The columns and records parsed from one landing file."""

    source: str
    path: str
    landed_at: datetime
    columns: set[str]
    records: list[dict]

    def rows(self, column_names) -> list[dict]:
        """Return the records projected to ``column_names``, plus lineage columns."""
        lineage = {
            "_ingestion_date": self.landed_at,
            "source_file": self.path,
            "_source_system": self.source,
        }
        return [
            {name: record.get(name) for name in column_names} | lineage
            for record in self.records
        ]


def read_landing_files(
    archive: str, source_name: str | None = None
) -> list[ParsedFile]:
    """Parse the landing files of one active source, or of all active sources by default."""
    manifest = sorted(
        read_archive_records(archive, "source_manifest"),
        key=lambda entry: entry["entry_no"],
    )
    return [
        ParsedFile(
            source.name,
            file["file_path"],
            file["landed_at"],
            *_parse_file(file["content"], source),
        )
        for source in get_active_sources(manifest)
        for file in read_archive_records(archive, "landing_files")
        if source_name in (None, source.name)
        and file["file_path"].startswith(source.path)
    ]


def read_landing_records(archive: str, source_name: str, column_names) -> list[dict]:
    """Return all of a source's records projected to ``column_names``, plus lineage columns."""
    return [
        row
        for file in read_landing_files(archive, source_name)
        for row in file.rows(column_names)
    ]


def _parse_file(content: str, source: Source) -> tuple[set[str], list[dict]]:
    content = content.removeprefix("\ufeff")
    lines = [line.rstrip("\r") for line in content.split("\n") if line.strip(" \r")]
    if not lines:
        return set(), []
    if source.file_format == "json":
        texts = [content] if source.multiline else lines
        parsed_records = [
            record
            for text in texts
            for record in _parse_json_objects(text, source.multiline)
        ]
        return {key for record in parsed_records for key in record}, parsed_records
    csv_rows = [next(csv.reader([line], delimiter=source.delimiter)) for line in lines]
    column_names = (
        csv_rows.pop(0)
        if source.header
        else [f"_c{n}" for n in range(len(csv_rows[0]))]
    )
    return set(column_names), [
        {k: v or None for k, v in zip(column_names, fields)} for fields in csv_rows
    ]


def _parse_json_objects(text: str, allow_array: bool) -> list[dict]:
    try:
        document = json.loads(
            text, parse_int=_RawJsonNumber, parse_float=_RawJsonNumber
        )
    except ValueError:
        return [{}]
    items = document if allow_array and isinstance(document, list) else [document]
    if not all(isinstance(item, dict) for item in items):
        return [{}]
    return [
        {
            k: v if v is None or isinstance(v, str) else _to_json(v)
            for k, v in item.items()
        }
        for item in items
    ]


def _to_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{_to_json(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return value if isinstance(value, _RawJsonNumber) else json.dumps(value)
