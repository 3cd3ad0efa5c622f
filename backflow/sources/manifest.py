"""The source manifest, which defines each source's landing path, file format and read options."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from backflow.sources.filesystem import FileSystem

# Supported formats and their default delimiters. "text" is CSV with a different delimiter.
DEFAULT_DELIMITERS = {"csv": ",", "text": "|", "json": None}


@dataclass(frozen=True)
class Source:
    """Configuration for a file source. Build it with :meth:`from_entry` to apply the defaults."""

    name: str
    path: str
    file_format: str
    delimiter: str | None
    header: bool
    multiline: bool

    @classmethod
    def from_entry(cls, entry: Mapping[str, Any]) -> Source:
        """Parse a manifest entry, treating null options as missing."""
        options = {
            option: value for option, value in entry.items() if value is not None
        }
        name = options["source_name"]
        file_format = options.get("file_format", "csv").lower()
        if file_format not in DEFAULT_DELIMITERS:
            raise ValueError(
                f"Source {name!r} has the unsupported format {file_format!r}."
            )
        return cls(
            name=name,
            path=options["source_path"].rstrip("/") + "/",
            file_format=file_format,
            delimiter=options.get("delimiter") or DEFAULT_DELIMITERS[file_format],
            header=options.get("header", True),
            multiline=file_format == "json" and options.get("multiline", False),
        )

    def sent_as(self, columns: Iterable[str]) -> dict[str, str]:
        """Map ``columns`` to their positional bronze names for a headerless delimited source."""
        if self.header or self.file_format == "json":
            return {}
        return {name: f"_c{index}" for index, name in enumerate(columns)}


@dataclass(frozen=True)
class LandingConfig:
    """Configuration for a landing zone and the sources to ingest from it.

    Attributes:
        root: The base directory for relative source paths.
        sources: The sources to ingest.
        arrivals: An arrival log with the ``landed_at`` time of each ``file_path``. Listed files use
            that as their ingestion timestamp and other files use their modification time, so the
            arrival order of duplicates never depends on when or in which batches files are read.
        hashed_names: Whether directories and files are named by the SHA-256 of their paths, as in
            an archive replay. If true, ``arrivals`` must list every file.
    """

    root: str
    sources: tuple[Source, ...]
    arrivals: DataFrame | None = None
    hashed_names: bool = False

    def folder(self, source: Source) -> str:
        """Return the landing directory for a source."""
        path = (
            sha256(source.path.encode()).hexdigest()
            if self.hashed_names
            else source.path
        )
        is_absolute = path.startswith("/") or ":/" in path
        return path if is_absolute else f"{self.root.rstrip('/')}/{path}"


def get_active_sources(entries: Iterable[Mapping[str, Any]]) -> tuple[Source, ...]:
    """Return the active sources, keeping the last active entry for each source name."""
    active_entries = {
        entry["source_name"]: entry for entry in entries if entry.get("active") is True
    }
    return tuple(map(Source.from_entry, active_entries.values()))


def sources_from_json(spark: SparkSession, path: str) -> tuple[Source, ...]:
    """Load the active sources from a manifest file containing a JSON array of entries."""
    return get_active_sources(json.loads(FileSystem(spark, path).read_text(path)))


def sources_from_table(manifest_df: DataFrame) -> tuple[Source, ...]:
    """Load the active sources from a manifest table, ordered by ``entry_no``."""
    entries = manifest_df.where("active").orderBy("entry_no").collect()
    return get_active_sources(entry.asDict() for entry in entries)
