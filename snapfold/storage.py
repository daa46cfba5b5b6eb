"""File system utilities for any storage accessible through the session's Hadoop configuration."""

import hashlib
import re
from collections.abc import Callable, Iterable
from contextlib import closing
from functools import cache, lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession

# Regex and replacement that map Hadoop's S3 URI schemes to Arrow's.
ARROW_SCHEME = ("^s3[an]:", "s3:")

_SEPARATOR = "\0"
_URI_PREFIX_PATTERN = re.compile(r"([^:/]+:(//[^/]*)?)?")


class FileInfo(NamedTuple):
    """File metadata, with the path relative to the listed folder."""

    path: str
    size: int
    modified_millis: int


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def validate_folder_name(name: str) -> str:
    """Return ``name``, or raise if it is empty, contains a slash or starts with a dot.

    Such names could resolve to the parent folder or another location.
    """
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"{name!r} is not a plain folder name.")
    return name


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    file_system, path_class = _store(spark, _URI_PREFIX_PATTERN.match(str(path))[0])
    return file_system, path_class(str(path))


@lru_cache(maxsize=16)
def _store(spark: SparkSession, prefix: str):
    """Return the ``FileSystem`` for a URI prefix, along with the Hadoop ``Path`` class.

    Cached because each lookup copies the entire session configuration.
    """
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class(f"{prefix}/").getFileSystem(hadoop_conf), path_class


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, percent-encoded URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that tasks can access through Arrow's file systems."""
    return re.sub(*ARROW_SCHEME, to_absolute_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob; empty if the folder is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    apache = spark._jvm.org.apache
    entries = file_system.listStatus(hadoop_path, apache.hadoop.fs.GlobFilter(pattern))
    # Fetch all paths as one string to make a single JVM call instead of several per entry.
    paths = apache.hadoop.fs.FileUtil.stat2Paths(entries)
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def list_files(
    spark: SparkSession,
    folder: str,
    should_descend: Callable[[str], bool] = lambda _: True,
) -> list[FileInfo]:
    """Recursively list the files under ``folder``, including empty files.

    Only subfolders whose relative paths satisfy ``should_descend`` are traversed. Like Spark, this
    ignores names that start with a dot or an underscore.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    string_utils = spark._jvm.org.apache.hadoop.util.StringUtils
    splitter = spark._jvm.java.util.regex.Pattern.compile(_SEPARATOR)
    root = file_system.makeQualified(hadoop_path).toString()
    pending_uris, files, depth = [root], [], 0
    while pending_uris:
        folders = string_utils.stringToPath(
            splitter.split(_SEPARATOR.join(pending_uris))
        )
        entries = file_system.listStatus(folders)
        getters = ("getPath", "isDirectory", "getLen", "getModificationTime")
        pending_uris, depth = [], depth + 1
        for uri, is_folder, size, mtime in zip(
            *(_get_entry_properties(spark, entries, getter) for getter in getters)
        ):
            parts = uri.split("/")[-depth:]
            if parts[-1].startswith((".", "_")):
                continue
            if is_folder == "false":
                files.append(FileInfo("/".join(parts), int(size), int(mtime)))
            elif should_descend("/".join(parts)):
                pending_uris.append(uri)
    return sorted(files)


def _get_entry_properties(spark: SparkSession, entries, getter: str) -> list[str]:
    """Return one property of every ``FileStatus`` as a string, avoiding a JVM call per entry."""
    joined = _build_property_joiner(spark._jvm, getter)(entries)
    return joined.split(_SEPARATOR) if joined else []


@cache
def _build_property_joiner(jvm, getter: str) -> Callable[[object], str]:
    invoke = jvm.java.lang.invoke
    collections = jvm.org.apache.commons.collections4
    method = jvm.org.apache.hadoop.fs.FileStatus._java_lang_class.getMethod(
        getter, None
    )
    transformer = invoke.MethodHandleProxies.asInterfaceInstance(
        collections.Transformer._java_lang_class,
        invoke.MethodHandles.publicLookup().unreflect(method),
    )
    wrap = jvm.scala.Predef.genericWrapArray
    as_java = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection
    collect = collections.CollectionUtils.collect
    join = jvm.org.apache.hadoop.util.StringUtils.join
    return lambda entries: join(
        _SEPARATOR, collect(as_java(wrap(entries)), transformer)
    )


def hash_listing(files: Iterable[FileInfo]) -> str:
    """Return a short hash of a listing that changes if any file is added, removed or rewritten."""
    return hashlib.sha256(ascii(sorted(map(tuple, files))).encode()).hexdigest()[:32]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver, avoiding the overhead of a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver, avoiding the overhead of a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file. Creation is atomic, so it can serve as a completion marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()
