"""Output-path safety: an overwrite must never empty its own input."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _resolved(path: str) -> list[tuple[str, str]]:
    """(file system, path) of everything that ``path`` names, globs expanded and the
    default file system filled in. Links of the local file system are followed."""
    spark = SparkSession.active()
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    matches = files.globStatus(location)
    found = [str(match.getPath()) for match in matches] if matches else [str(files.makeQualified(location))]
    result = []
    for name in found:
        parsed = urlparse(name)
        local = parsed.scheme == "file"
        place = name.partition(":")[2] if not parsed.netloc else name.partition(parsed.netloc)[2]
        place = "/" + place.strip("/")
        result.append((f"{parsed.scheme}://{parsed.netloc}", os.path.realpath(place) if local else place))
    return result


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def refuse_overlap(output: str, inputs: list[str] | tuple[str, ...]) -> None:
    """Raise ``ValueError`` if ``output`` equals, contains or lies inside any input."""
    places = _resolved(output)
    for given in inputs:
        for in_fs, in_path in _resolved(given):
            if any(in_fs == fs and (_inside(path, in_path) or _inside(in_path, path)) for fs, path in places):
                raise ValueError(f"output {output!r} overlaps input {given!r}")
