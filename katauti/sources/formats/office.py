"""Helpers for the Office Open XML ZIP container used by workbooks and Word files."""

import io
import posixpath
from xml.etree import ElementTree
from zipfile import ZipFile


def read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = target
        targets[posixpath.basename(relationship.attrib["Type"])] = target
    return targets


def open_office_file(content: bytes) -> tuple[ZipFile, str]:
    """Open an Office file and return the archive and the name of its main part."""
    archive = ZipFile(io.BytesIO(content))
    return archive, read_relationships(archive, "")["officeDocument"]
