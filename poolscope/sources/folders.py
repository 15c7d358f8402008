"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any location that Spark can read.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from threading import Lock
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

ENTRIES_AT_ONCE = 5000

# Check-then-create is not atomic on the local file system, so serialize it across threads.
_file_creation_lock = Lock()
_own_folders: set[str] = set()


class FileStatus(NamedTuple):
    """A file's path relative to the listing root, size in bytes and modification time in ms."""

    object_key: str
    size: int
    modified: int


class _EntryReader:
    """Fetches a listing from the JVM in pages, since per-entry Py4J calls cost far more than the
    listing itself. Hadoop methods are wrapped as Java UnaryOperators and applied to a whole page.
    """

    def __init__(self, jvm):
        handles = jvm.java.lang.invoke.MethodHandles
        util = jvm.java.util
        hadoop = jvm.org.apache.hadoop

        def get_method_handle(java_class, name: str):
            return handles.publicLookup().unreflect(
                java_class._java_lang_class.getMethod(name, None)
            )

        def to_unary_operator(handle):
            interface = util.function.UnaryOperator._java_lang_class
            return jvm.java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
                interface, handle
            )

        has_next, get_next = (
            get_method_handle(hadoop.fs.RemoteIterator, name)
            for name in ("hasNext", "next")
        )
        next_or_null = handles.guardWithTest(
            has_next, get_next, handles.empty(get_next.type())
        )
        getters = "getPath", "isDirectory", "getLen", "getModificationTime"
        self._advance = to_unary_operator(next_or_null)
        self._fields = [
            to_unary_operator(get_method_handle(hadoop.fs.FileStatus, name))
            for name in getters
        ]
        self._list = util.ArrayList
        self._repeat = util.Collections.nCopies
        self._join = jvm.org.apache.commons.lang3.StringUtils.join

    def read(self, entries) -> Iterator[tuple[str, ...]]:
        """Yield each entry's location, directory flag, size and modification time as strings."""
        while entries.hasNext():
            page = self._mapped(self._repeat(ENTRIES_AT_ONCE, entries), self._advance)
            page.removeAll(self._repeat(1, None))
            joined_fields = (
                self._join(self._mapped(page, getter), "\0") for getter in self._fields
            )
            yield from zip(
                *(joined.split("\0") for joined in joined_fields), strict=True
            )

    def _mapped(self, items, operator):
        mapped = self._list(items)
        mapped.replaceAll(operator)
        return mapped


_entry_reader = cache(_EntryReader)


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _locations(spark: SparkSession, statuses) -> list[str]:
    """Return the paths of ``statuses``, fetched from the JVM in bulk rather than per entry."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _open(spark, location)
    return fs.exists(path)


def filter_existing(spark: SparkSession, locations: Iterable[str]) -> list[str]:
    return [location for location in locations if exists(spark, location)]


def walk(spark: SparkSession, folder: str, prefix: str = "") -> Iterator[FileStatus]:
    """Recursively yield the files under ``folder`` whose relative path starts with ``prefix``,
    paginating lazily. Like Spark, skip names that start with a dot or an underscore."""
    name_prefix = prefix.rpartition("/")[2]
    parent = prefix.removesuffix(name_prefix)
    fs, path = _open(spark, f"{folder}/{parent}")
    if not fs.exists(path):
        return
    entries = _entry_reader(spark._jvm).read(fs.listStatusIterator(path))
    for location, is_folder, size, modified in entries:
        name = location.rpartition("/")[2]
        if name.startswith((".", "_")) or not name.startswith(name_prefix):
            continue
        if is_folder == "true":
            yield from walk(spark, folder, f"{parent}{name}/")
        else:
            yield FileStatus(parent + name, int(size), int(modified))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = _open(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(
        child.rpartition("/")[2] for child in _locations(spark, fs.listStatus(path))
    )


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the locations that match a glob pattern."""
    fs, path = _open(spark, pattern)
    return _locations(spark, fs.globStatus(path))


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without scheme or host."""
    fs, path = _open(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including scheme and host."""
    fs, path = _open(spark, location)
    return fs.makeQualified(path).toString()


def create_folder(spark: SparkSession, location: str) -> None:
    fs, path = _open(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _open(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, location: str) -> bool:
    """Create an empty file; return False if the path already exists."""
    fs, path = _open(spark, location)
    try:
        with _file_creation_lock:
            return fs.createNewFile(path)
    except Py4JJavaError:
        if not fs.exists(path):
            raise
        return False


def write_atomic_if_absent(spark: SparkSession, location: str, content: bytes) -> bool:
    """Write a small file atomically; return False if the path already exists.

    Races between concurrent writers are resolved by a rename that fails if the target exists.
    """
    folder, _, name = location.rpartition("/")
    fs, path = _open(spark, location)
    _, temp_path = _open(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    stream.write(content)
    stream.close()
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    rename_option_class = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    try:
        with _file_creation_lock:
            file_context.rename(
                temp_path,
                path,
                spark.sparkContext._gateway.new_array(rename_option_class, 0),
            )
    except Py4JJavaError as error:
        fs.delete(temp_path, False)
        if (
            error.java_exception.getClass().getSimpleName()
            != "FileAlreadyExistsException"
        ):
            raise
        return False
    return True


def own(folder: str) -> str:
    """Register a new folder as owned by this application and return its location."""
    _own_folders.add(folder)
    return folder


def delete_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if this application created it; return whether it was deleted."""
    if folder not in _own_folders:
        return False
    discard(spark, folder)
    _own_folders.remove(folder)
    return True


def discard(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a working folder created by this application."""
    fs, path = _open(spark, own_folder)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a working folder created by this application for deletion on exit."""
    fs, path = _open(spark, own_folder)
    fs.deleteOnExit(path)
