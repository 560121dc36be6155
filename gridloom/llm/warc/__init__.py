"""Read and write web pages as WARC 1.1 archives, with one gzip member per record."""

from gridloom.llm.warc.reader import read_manifest, read_warc
from gridloom.llm.warc.writer import WarcLayout, write_warc

__all__ = ["WarcLayout", "read_manifest", "read_warc", "write_warc"]
