"""Detect licences by matching the digests of canonicalised texts."""

from gridloom.llm.licences.catalogue import built_in_catalogue, read_catalogue
from gridloom.llm.licences.scan import scan_licences

__all__ = ["built_in_catalogue", "read_catalogue", "scan_licences"]
