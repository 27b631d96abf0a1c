"""ZIP archives: list their members, read them wherever they are, and write them out.

Archives are rows with a binary column, or files in a folder.  One task per
archive reads only its directory and gives a row for each member, with the
member's packed bytes or the place of them in the file.  The members are then
spread over tasks of their own, which unpack them block by block, so neither a
large archive nor a large member has to fit into memory.  Archives are never
modified or deleted.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import shutil
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.frames import batch_frame

# Largest member that is returned as a value; Spark binary values are limited to 2 GiB.
MAX_MEMBER_BYTES = 1 << 30
#: Members are unpacked in blocks of this size.
BLOCK_BYTES = 1 << 20
#: Unpacked bytes that one task should read, as far as members can be told apart.
TASK_BYTES = 256 << 20
#: What reading damaged or unsupported packed bytes raises, other than the errors of a file system.
DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, NotImplementedError)

#: Where the packed bytes of a member are: in ``data``, or in the file ``path`` from ``start`` on.
PACKED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("unpacked", T.LongType()),
    T.StructField("method", T.IntegerType()),
    T.StructField("crc", T.LongType()),
    T.StructField("data", T.BinaryType()),
])
_LISTED = [
    T.StructField("archive_id", T.LongType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("byte_size", T.LongType()),
]
LISTING_SCHEMA = T.StructType([*_LISTED, T.StructField("problem", T.StringType()), T.StructField("packed", PACKED)])
MEMBER_SCHEMA = T.StructType([*_LISTED, T.StructField("content", T.BinaryType()), T.StructField("problem", T.StringType())])


def list_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """URI of every file under ``path`` as ``file``, empty files included; Spark lists the folders, and nothing is read."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return spark.createDataFrame([(f,) for f in found.inputFiles()], "file string")


def read_archive_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(archive_id, archive_name, path) of every file under ``path``; their content is not read yet."""
    name = F.url_decode(F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B")))
    return list_files(spark, path, glob).select(F.xxhash64("file").alias("archive_id"), name.alias("archive_name"), F.col("file").alias("path"))


def open_file(uri: str) -> BinaryIO:
    """A file of any file system that Arrow can reach, for reading in any order; a small one is read at once."""
    from pyarrow import fs as pafs

    parts = urlsplit(uri)
    filesystem, base = pafs.FileSystem.from_uri(f"{parts.scheme}://{parts.netloc}/")
    file = filesystem.open_input_file(base.rstrip("/") + unquote(parts.path))
    if file.size() > BLOCK_BYTES:
        return file
    with file:
        return io.BytesIO(file.read())


def _relative_path(name: str) -> str | None:
    """Path of a member below its archive's folder, or None if it would leave that folder.

    Colons and backslashes, which some file systems refuse, are percent-encoded,
    and so is the percent sign, so different names stay different.
    """
    path = posixpath.normpath(name)
    if path.startswith("/") or path in (".", "..") or path.startswith("../"):
        return None
    return path.replace("%", "%25").replace(":", "%3A").replace("\\", "%5C")


def _with_scheme(spark: SparkSession, root: str) -> str:
    """``root`` as a URI; a path without a scheme belongs to the file system that Spark uses by default."""
    if urlsplit(root).scheme:
        return root.replace("file:/", "file:///", 1) if root.startswith("file:/") and not root.startswith("file://") else root
    default = urlsplit(spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS"))
    return f"{default.scheme}://{default.netloc}{root}"


def _directory(archive_id: int, archive: BinaryIO, path: str | None, with_bytes: bool) -> Iterator[dict]:
    """A row for each file member of an archive, or one that says why there is none."""
    try:
        files = [i for i in zipfile.ZipFile(archive).infolist() if not i.is_dir()]
    except (*DAMAGED, ValueError):
        yield {"archive_id": archive_id, "problem": "not_zip"}
        return
    if not files:
        yield {"archive_id": archive_id, "problem": "no_members"}
    for info in files:
        row = {"archive_id": archive_id, "member_name": info.filename, "byte_size": info.file_size}
        archive.seek(info.header_offset)
        header = archive.read(30)
        if info.flag_bits & 1 or header[:4] != b"PK\x03\x04":  # encrypted, or not where the directory says
            yield row | {"problem": "unreadable_member"}
            continue
        start = info.header_offset + 30 + sum(struct.unpack("<HH", header[26:]))
        row["packed"] = {"path": path, "start": start, "size": info.compress_size, "unpacked": info.file_size, "method": info.compress_type, "crc": info.CRC, "data": None}
        if path is None and with_bytes:
            archive.seek(start)
            row["packed"]["data"] = archive.read(info.compress_size)
        yield row


def list_members(archives: DataFrame, with_bytes: bool = True) -> DataFrame:
    """One row per file member of each archive, and one problem row per archive without any.

    ``archives`` has an ``archive_id`` and either the bytes of each archive in
    ``content`` or the file it lies in as ``path``.  Members of the former
    carry their packed bytes, unless ``with_bytes`` is off.  Folder entries give
    no row.  Problem rows have a NULL ``member_name`` and the problem 'not_zip'
    or 'no_members'; encrypted members have the problem 'unreadable_member'.
    """
    column = "content" if "content" in archives.columns else "path"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive_id, source in zip(pdf["_id"], pdf["_source"]):
                path = source if column == "path" else None
                with open_file(path) if path else io.BytesIO(source or b"") as archive:
                    rows, held = [], 0
                    for row in _directory(int(archive_id), archive, path, with_bytes):
                        rows.append(row)
                        held += len((row.get("packed") or {}).get("data") or b"")
                        if len(rows) == 256 or held > BLOCK_BYTES:
                            yield batch_frame(rows, LISTING_SCHEMA)
                            rows, held = [], 0
                    yield batch_frame(rows, LISTING_SCHEMA)

    return archives.select(F.col("archive_id").cast("long").alias("_id"), F.col(column).alias("_source")).mapInPandas(run, LISTING_SCHEMA)


def spread_members(members: DataFrame) -> DataFrame:
    """Deal members with their packed bytes out to tasks of their own, as many as the bytes call for."""
    return members.repartition("archive_id", "member_name")


def spread_files(members: DataFrame, folder: str) -> DataFrame:
    """Deal members that lie in files out to tasks; the rows are written to ``folder`` first to add up their sizes."""
    members.write.mode("overwrite").parquet(folder)
    written = members.sparkSession.read.parquet(folder)
    total = written.agg(F.sum("byte_size")).first()[0] or 0
    tasks = max(members.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    return written.repartition(tasks, "archive_id", "member_name")


def open_member(packed: dict) -> BinaryIO:
    """The unpacked bytes of a member, read as they are asked for; damage shows as an error on the way."""
    info = zipfile.ZipInfo()
    numbers = ("size", "unpacked", "method", "crc")  # pandas may hand them over as floats
    info.compress_size, info.file_size, info.compress_type, info.CRC = (int(packed[n]) for n in numbers)
    source = open_file(packed["path"]) if packed["path"] else io.BytesIO(packed["data"])
    if packed["path"]:
        source.seek(int(packed["start"]))
    return zipfile.ZipExtFile(source, "r", info, close_fileobj=True)


def read_members(listed: DataFrame, max_member_bytes: int = MAX_MEMBER_BYTES) -> DataFrame:
    """Listed members with their content as a value, and the problem rows among them.

    A member that cannot be read whole has no content and the problem
    'unreadable_member'.  One over ``max_member_bytes`` is too large for a row
    and marked 'too_large'; :func:`open_member` and :func:`write_member_files` take any size.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.to_dict("records"):
                packed = row.pop("packed")
                if packed and packed["unpacked"] > max_member_bytes:
                    row["problem"] = "too_large"
                elif packed:
                    try:
                        with open_member(packed) as member:
                            row["content"] = member.read()
                    except DAMAGED:
                        row["problem"] = "unreadable_member"
                yield batch_frame([row], MEMBER_SCHEMA)

    return listed.mapInPandas(run, MEMBER_SCHEMA)


def expand_archives(archives: DataFrame, with_content: bool = True, max_member_bytes: int = MAX_MEMBER_BYTES) -> DataFrame:
    """The members of each archive, with their content if asked for, and its problem row if it has none."""
    listed = list_members(archives, with_bytes=with_content)
    if with_content:
        return read_members(spread_members(listed), max_member_bytes)
    return listed.select("archive_id", "member_name", "byte_size", F.lit(None).cast("binary").alias("content"), "problem")


def is_csv_name(c: str = "member_name"):
    return F.lower(F.col(c)).endswith(".csv")


def archive_problems(listing: DataFrame) -> DataFrame:
    """(archive_id, problem) for archives that yield no survey file: not_zip, no_members or no_csv."""
    per_archive = listing.groupBy("archive_id").agg(
        F.max(F.when(F.col("member_name").isNull(), F.col("problem"))).alias("_p"),
        F.count(F.when(is_csv_name(), F.lit(1))).alias("_csv"),
    )
    problem = F.coalesce(F.col("_p"), F.when(F.col("_csv") == 0, F.lit("no_csv")))
    return per_archive.select("archive_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def write_member_files(members: DataFrame, root: str) -> DataFrame:
    """Write each member's bytes to ``<root>/<archive_id>/<member_name>``; return the written paths.

    ``members`` are listed members, or rows with their ``content``.  Files are
    written block by block from the executors through ``pyarrow.fs``, so
    ``root`` may be any file system Arrow can reach.  A rerun writes the same
    paths with the same bytes.  Members that cannot be read whole leave no file
    and come back with a NULL path, and so do names that would leave their
    archive folder (absolute paths or '..'); colons, backslashes and percent
    signs in names are percent-encoded.
    """
    schema = T.StructType([
        T.StructField("archive_id", T.LongType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("path", T.StringType()),
    ])
    root = root.rstrip("/")
    uri = _with_scheme(members.sparkSession, root)
    column = "packed" if "packed" in members.columns else "content"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(uri)
        for pdf in batches:
            rows = []
            for aid, name, source in zip(pdf["archive_id"], pdf["member_name"], pdf[column]):
                path = None
                inside = _relative_path(name)
                if inside and source is not None:
                    target = f"{base}/{int(aid)}/{inside}"
                    filesystem.create_dir(posixpath.dirname(target), recursive=True)
                    try:
                        with open_member(source) if column == "packed" else io.BytesIO(source) as member, filesystem.open_output_stream(target) as out:
                            shutil.copyfileobj(member, out, BLOCK_BYTES)
                        path = f"{root}/{int(aid)}/{inside}"
                    except DAMAGED:
                        filesystem.delete_file(target)
                rows.append({"archive_id": int(aid), "member_name": name, "path": path})
            yield batch_frame(rows, schema)

    return members.where(F.col("member_name").isNotNull()).select("archive_id", "member_name", column).mapInPandas(run, schema)
