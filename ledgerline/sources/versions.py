"""Versions of a set of books: every job sees what the one before it left.

A books folder holds plain tables.  Jobs that change them keep a history in a folder of their own:

    <home>/_versions/0000000001          which folders make up every changed table
    <home>/data/<table>/<attempt>/part-*.parquet

A job opens a version, reads its tables (any job that takes a books folder takes a
``BooksVersion`` in its place) and commits the next one.  A version's file is created last and
only if no other job has: of two jobs that start from one version the second fails with
``VersionConflict``, publishes nothing, and can run again on the newer version.  Old versions stay
readable.  Each file names the whole state, so opening the newest version lists one folder and
reads one file, however many commits came before.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLES
from ledgerline.sources import store
from ledgerline.sources.store import VersionConflict

VERSIONS = "_versions"


@dataclass(frozen=True)
class BooksVersion:
    """One state of the books: ``root``'s tables, except those that ``tables`` lists folders for."""

    home: str
    root: str
    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        return self.tables.get(name) or [f"{self.root.rstrip('/')}/{name}.parquet"]


def open_books(spark: SparkSession, home: str, root: str | None = None, number: int | None = None) -> BooksVersion:
    """The newest version kept in ``home``, or the one with the given number.

    Version 0 is the tables of ``root`` as they are; later versions remember their root.
    """
    found = [int(name) for name in store.list_names(spark, f"{home}/{VERSIONS}") if name.isdigit()]
    number = max(found, default=0) if number is None else number
    if not number:
        if root is None:
            raise ValueError(f"{home} holds no version yet: name the folder of the first tables")
        return BooksVersion(home, root)
    state = json.loads(store.read_text(spark, f"{home}/{VERSIONS}/{number:010d}"))
    return BooksVersion(home, state["root"], number, state["tables"])


def commit(spark: SparkSession, base: BooksVersion, append: dict[str, DataFrame] | None = None,
           replace: dict[str, DataFrame] | None = None) -> BooksVersion:
    """Write the version after ``base``, with rows added to some tables and others replaced as a whole.

    All tables change together or not at all.  Tables that aren't part of the books (reports,
    rejected lines) are kept the same way.
    """
    attempt, tables = uuid.uuid4().hex, dict(base.tables)
    for changes, keep in ((append or {}, True), (replace or {}, False)):
        for name, rows in changes.items():
            path = f"{base.home}/data/{name}/{attempt}"
            rows.write.parquet(path)
            before = tables.get(name) or ([f"{base.root.rstrip('/')}/{name}.parquet"] if name in TABLES else [])
            tables[name] = [*before, path] if keep else [path]
    new = BooksVersion(base.home, base.root, base.number + 1, tables)
    state = json.dumps({"root": new.root, "tables": new.tables})
    if not store.create(spark, f"{base.home}/{VERSIONS}/{new.number:010d}", state):
        raise VersionConflict(f"{base.home} already has a version {new.number}")
    return new
