"""Read and write small files through Spark's Hadoop file system (local, HDFS or an object store).

This module never overwrites or deletes files.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        temp_name = self.draft_name()
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.reveal(temp_name, name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique temporary name that Spark's readers ignore."""
        return f"_draft-{uuid.uuid4().hex}"

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name. Fails if the destination exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} exists already.")
        parent = name.rpartition("/")[0]
        if parent:
            self._files.mkdirs(self._at(parent))
        if not self._files.rename(self._at(temp_name), self._at(name)):
            raise OSError(f"Could not create {self.path}/{name}.")

    def reading_roots(self) -> list[str]:
        """Return glob patterns for this folder and all hidden subfolders (leading ``_`` or ``.``) that Spark skips."""
        roots, glob_prefix = [self.path], ""
        while self._files.globStatus(self._at(f"{glob_prefix}*")):
            for status in self._files.globStatus(self._at(f"{glob_prefix}[_.]*")):
                name = status.getPath().getName()
                # A name such as _day=1 is a partition directory, which Spark already reads.
                if status.isDirectory() and (name[0] == "." or "=" not in name):
                    roots.append(
                        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", status.getPath().toString())
                    )
            glob_prefix += "*/"
        return roots

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, relative to this folder, or None."""
        matches = self._files.globStatus(self._at(pattern))
        if not matches:
            return None
        parts = matches[len(matches) - 1].getPath().toString().split("/")
        return "/".join(parts[-1 - pattern.count("/") :])


class DocumentLog:
    """Append-only log of numbered JSON documents. The latest is current, and each append is an atomic commit.

    Assumes a single writer; a concurrent writer that uses the same sequence number fails.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def _newest_name(self) -> str | None:
        return self.folder.last_match("[0-9]*.json")

    def newest(self) -> dict[str, Any] | None:
        name = self._newest_name()
        return json.loads(self.folder.read_text(name)) if name else None

    def add(self, document: dict[str, Any]) -> None:
        name = self._newest_name()
        sequence_number = int(name.removesuffix(".json")) + 1 if name else 1
        self.folder.create_text(
            f"{sequence_number:010d}.json", json.dumps(document, ensure_ascii=False)
        )


def folder_fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or modified.

    Only file metadata is read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    count, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{digest}"
